"""salesflow: turn folders of raw sales-order CSV files into clean, month-partitioned Parquet.

The package is a set of composable DataFrame functions plus a few jobs that chain them:

* ``salesflow.functions`` - column expressions: strict order-time parsing, report month,
  row fingerprints, audit-log time stamps and ordered positions.
* ``salesflow.sources``   - readers and writers: CSV folders, the published month-partitioned
  Parquet table and the two audit tables.
* ``salesflow.operators`` - quality checks, cleansing steps, sales reports and audit-log queries.
* ``salesflow.plans``     - the publish job (fail-fast and continue-on-error), incremental
  ingest, and one function per named query taking ``(spark, tables_dir)``.
* ``salesflow.streaming`` - Structured Streaming forms of the ingest and the month counts.

Importing the package has no side effects; every function takes the session, paths and
parameters from its caller.
"""

__version__ = "0.1.0"
