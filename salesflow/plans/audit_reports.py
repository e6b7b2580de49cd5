"""Queries over the audit logs (``process_log`` and ``error_log``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import audit
from salesflow.plans.duckdb_sql import audit_time_sql
from salesflow.sources.tables import read_table

_PT = audit_time_sql("ts_start", " ")
_PE = audit_time_sql("ts_end", " ")
_ET = audit_time_sql("timestamp", "T")


def _process(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "process_log")


def _errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "error_log")


def run_history_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest run's process-log rows in time order, as the validation look-up shows."""
    log = _process(spark, tables_dir)
    return audit.run_history_steps(log, audit.busiest_run(log))


RUN_HISTORY_STEPS_SQL = f"""
WITH run AS (SELECT uuid FROM process_log GROUP BY uuid ORDER BY count(*) DESC, uuid LIMIT 1)
SELECT (row_number() OVER (ORDER BY {_PT} NULLS FIRST, {_PE} NULLS FIRST, sub_process_name))::INT AS seq, p.*
FROM process_log p WHERE uuid = (SELECT uuid FROM run)
"""


def run_history_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest run's error-log rows in time order."""
    log = _errors(spark, tables_dir)
    return audit.run_history_errors(log, audit.busiest_run(log))


RUN_HISTORY_ERRORS_SQL = f"""
WITH run AS (SELECT uuid FROM error_log GROUP BY uuid ORDER BY count(*) DESC, uuid LIMIT 1)
SELECT (row_number() OVER (ORDER BY {_ET} NULLS FIRST, sub_process_name, error_message))::INT AS seq, e.*
FROM error_log e WHERE uuid = (SELECT uuid FROM run)
"""


def error_history_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's errors in time order with a global sequence number."""
    return audit.error_history_all(_errors(spark, tables_dir))


ERROR_HISTORY_ALL_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_ET} NULLS FIRST, uuid, sub_process_name, error_message))::BIGINT AS seq, e.*
FROM error_log e
"""


def audit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs merged into one timeline per run."""
    return audit.audit_timeline(_process(spark, tables_dir), _errors(spark, tables_dir))


AUDIT_TIMELINE_SQL = f"""
WITH ev AS (
  SELECT uuid, {_PT} AS event_time, 'process' AS log, 0 AS r, sub_process_name,
         record_insert::BIGINT AS record_insert, NULL::VARCHAR AS error_message
  FROM (SELECT DISTINCT * FROM process_log)
  UNION ALL
  SELECT uuid, {_ET}, 'error', 1, sub_process_name, NULL::BIGINT, error_message
  FROM (SELECT DISTINCT * FROM error_log))
SELECT uuid, (row_number() OVER (PARTITION BY uuid ORDER BY event_time NULLS FIRST, r,
              sub_process_name, error_message NULLS FIRST, record_insert NULLS FIRST))::INT AS seq,
       event_time, log, sub_process_name, record_insert, error_message
FROM ev
"""


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status line per ingest run."""
    return audit.run_outcomes(_process(spark, tables_dir), _errors(spark, tables_dir))


RUN_OUTCOMES_SQL = f"""
WITH p AS (SELECT uuid, count(*) AS n, bool_or(sub_process_name = 'write parquet') AS wrote,
                  arg_max(sub_process_name, ({_PE}, sub_process_name)) AS last_step
           FROM (SELECT DISTINCT * FROM process_log) GROUP BY uuid),
e AS (SELECT uuid, count(*) AS n,
             bool_or(NOT (starts_with(error_message, 'Null columns:') OR starts_with(error_message, 'Duplicate rows found:'))) AS failed
      FROM (SELECT DISTINCT * FROM error_log) GROUP BY uuid)
SELECT coalesce(p.uuid, e.uuid) AS uuid, coalesce(p.n, 0)::BIGINT AS process_rows,
       coalesce(e.n, 0)::BIGINT AS error_rows, coalesce(p.wrote, false) AS wrote_output,
       p.last_step,
       CASE WHEN coalesce(p.wrote, false) THEN 'complete' WHEN coalesce(e.failed, false) THEN 'failed'
            ELSE 'incomplete' END AS status
FROM p FULL OUTER JOIN e ON p.uuid = e.uuid
"""


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that ran at the same time, and whether the older one wrote last."""
    return audit.overlapping_runs(_process(spark, tables_dir))


OVERLAPPING_RUNS_SQL = f"""
WITH r AS (SELECT uuid, min({_PT}) AS s, max({_PE}) AS e,
                  max({_PE}) FILTER (WHERE sub_process_name = 'write parquet') AS w
           FROM process_log GROUP BY uuid)
SELECT a.uuid AS first_uuid, b.uuid AS second_uuid,
       (epoch_us(least(a.e, b.e)) - epoch_us(b.s)) / 1e6 AS overlap_seconds,
       coalesce(a.w > b.w, false) AS stale_output
FROM r a JOIN r b ON (a.s < b.s OR (a.s = b.s AND a.uuid < b.uuid)) AND a.s < b.e AND b.s < a.e
"""


def run_row_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded versus rows written per completed run."""
    return audit.run_row_loss(_process(spark, tables_dir))


RUN_ROW_LOSS_SQL = """
SELECT uuid, loaded::BIGINT AS loaded, written::BIGINT AS written, (loaded - written)::BIGINT AS removed
FROM (SELECT uuid, max(record_insert) FILTER (WHERE sub_process_name = 'load csv from source') AS loaded,
             max(record_insert) FILTER (WHERE sub_process_name = 'write parquet') AS written
      FROM process_log GROUP BY uuid)
WHERE loaded IS NOT NULL AND written IS NOT NULL
"""


def step_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, fastest, mean and slowest duration of each step across runs."""
    return audit.step_duration_stats(_process(spark, tables_dir))


STEP_DURATION_STATS_SQL = """
SELECT sub_process_name, count(DISTINCT uuid)::BIGINT AS runs, count(*)::BIGINT AS steps,
       min(duration_seconds) AS min_seconds, avg(duration_seconds) AS mean_seconds,
       max(duration_seconds) AS max_seconds
FROM (SELECT DISTINCT * FROM process_log) GROUP BY 1
"""


def approx_step_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each step's duration."""
    return audit.approx_step_duration_percentiles(_process(spark, tables_dir))


def process_log_duration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process rows whose stored duration disagrees with their times."""
    return audit.process_log_duration_check(_process(spark, tables_dir))


PROCESS_LOG_DURATION_CHECK_SQL = f"""
WITH d AS (SELECT *, date_diff('microsecond', {_PT}, {_PE}) / 1000000.0 AS computed_seconds
           FROM (SELECT DISTINCT * FROM process_log))
SELECT uuid, sub_process_name, ts_start, ts_end, duration_seconds, computed_seconds::DOUBLE AS computed_seconds
FROM d WHERE computed_seconds IS NULL OR abs(duration_seconds - computed_seconds) > 0.000001
"""


def duplicate_log_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended more than once to each audit table."""
    return audit.duplicate_log_appends(_process(spark, tables_dir), _errors(spark, tables_dir))


DUPLICATE_LOG_APPENDS_SQL = """
WITH c AS (
  SELECT 'process_log' AS table_name, (SELECT count(*) FROM process_log) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM process_log)) AS distinct_rows
  UNION ALL
  SELECT 'error_log', (SELECT count(*) FROM error_log),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM error_log)))
SELECT table_name, rows::BIGINT AS rows, distinct_rows::BIGINT AS distinct_rows,
       (rows - distinct_rows)::BIGINT AS repeated_rows FROM c
"""


def slow_step_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step executions far slower than usual for the step."""
    return audit.slow_step_outliers(_process(spark, tables_dir))


SLOW_STEP_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM process_log),
t AS (SELECT sub_process_name, avg(duration_seconds) + 3 * stddev_pop(duration_seconds) AS threshold_seconds
      FROM d GROUP BY 1)
SELECT uuid, sub_process_name, ts_start, duration_seconds, threshold_seconds
FROM d JOIN t USING (sub_process_name) WHERE duration_seconds > threshold_seconds
"""


def error_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct error rows and runs per step and kind of error."""
    return audit.error_message_counts(_errors(spark, tables_dir))


ERROR_MESSAGE_COUNTS_SQL = """
SELECT sub_process_name, regexp_replace(split_part(error_message, ':', 1), '^\\s+|\\s+$', '', 'g') AS kind,
       count(*)::BIGINT AS error_rows, count(DISTINCT uuid)::BIGINT AS runs
FROM (SELECT DISTINCT * FROM error_log) GROUP BY 1, 2
"""


def active_runs_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ingest runs were active at each time."""
    found = audit.active_runs_over_time(_process(spark, tables_dir))
    return found.select(F.col("period_start").cast("timestamp"), F.col("period_end").cast("timestamp"), "active_runs")


ACTIVE_RUNS_OVER_TIME_SQL = f"""
WITH r AS (SELECT min({_PT}) AS s, max({_PE}) AS e FROM process_log GROUP BY uuid),
     v AS (SELECT s AS t, 1 AS d FROM r WHERE s < e UNION ALL SELECT e, -1 FROM r WHERE s < e),
     c AS (SELECT t, sum(d) AS d FROM v GROUP BY t HAVING sum(d) <> 0),
     p AS (SELECT t AS period_start, lead(t) OVER (ORDER BY t) AS period_end, (sum(d) OVER (ORDER BY t))::BIGINT AS active_runs
           FROM c)
SELECT * FROM p WHERE period_end IS NOT NULL
"""


def error_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring faults: error messages grouped by what stays the same in them."""
    found = audit.error_message_templates(_errors(spark, tables_dir))
    return found.select("template", "messages", "runs", *[F.col(c).cast("timestamp") for c in ("first_seen", "last_seen")])


ERROR_MESSAGE_TEMPLATES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM error_log),
w AS (SELECT *, list_filter(string_split_regex(regexp_extract(error_message, '^[^\\r\\n]*'), '\\s+'), lambda x: x <> '') AS words FROM m)
SELECT array_to_string(list_transform(words, lambda x: CASE WHEN regexp_matches(x, '[0-9/\\\\]') THEN '<*>' ELSE x END), ' ') AS template,
       count(*) AS messages, count(DISTINCT uuid) AS runs,
       min({audit_time_sql("timestamp", "T")}) AS first_seen, max({audit_time_sql("timestamp", "T")}) AS last_seen
FROM w GROUP BY 1
"""
