"""Jobs and named queries. Every query function takes ``(spark, tables_dir)``."""
