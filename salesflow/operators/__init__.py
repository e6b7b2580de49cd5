"""DataFrame-to-DataFrame operators: quality checks, cleansing, reports and audit queries."""
