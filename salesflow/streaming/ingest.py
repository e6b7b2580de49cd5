"""Structured Streaming ingest of arriving order files.

``start_folder_ingest`` reads a folder of order-row files as a stream (oldest files first),
drops every row whose six data values were already emitted anywhere in the stream, parses
the order time and month, and appends each micro-batch to the published table. Exact
deduplication over the whole stream must remember every distinct row for the life of the
stream, so the state is keyed by the SHA-256 of the row written as JSON (NULLs and
separators kept apart, 32 bytes per row) rather than by the row's text, which can run to
kilobytes. The state lies in RocksDB on the executors' disks, so it isn't held in
memory, and a micro-batch doesn't copy what earlier ones left.

Each micro-batch is written below ``report_month=<m>/micro_batch=<id>/`` with dynamic
partition overwrite, so a batch replayed after a failure replaces exactly the files of
its earlier attempt: the table is exactly-once even though ``foreachBatch`` is
at-least-once. Readers see one folder per month and drop the ``micro_batch`` column.
Every micro-batch also appends one audit row with the rows it wrote.

``start_month_counts`` keeps a running count of distinct order lines per month;
``start_watermarked_dedup`` bounds the dedup state with a watermark on the order time,
dropping rows that arrive later than the watermark.
"""

from __future__ import annotations

import datetime as dt
import uuid as uuidlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesflow.constants import DATA_COLUMNS, DEST_PARQUET, ORDER_TIME_COLUMN, PROCESS_NAME, REPORT_MONTH_COLUMN, STEP_WRITE
from salesflow.functions.dates import parse_order_time, report_month
from salesflow.functions.fingerprints import json_sha256
from salesflow.sources import audit_tables as audit
from salesflow.sources.published import published_schema

MICRO_BATCH_COLUMN = "micro_batch"

# With a changelog a micro-batch stores only what it changed. Counting the state's rows would look
# every new key up a second time.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_files_read_evenly(spark: SparkSession) -> Iterator[None]:
    """Hold this until a stream over thousands of small files has ended, since its source lists and
    deals them out by the session's settings while it runs.

    The files are listed by one task per core instead of one per folder. A micro-batch's files are dealt
    out by their size; counted as 4 MB each, as Spark does by default, the largest ones go to one task.
    """
    with _session_settings(spark, {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "64k",
    }):
        yield


def order_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """Order-row files under ``folder`` as a stream, oldest modification time first."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    # One listing task per core; by default Spark starts one for each of thousands of folders.
    tasks = str(spark.sparkContext.defaultParallelism)
    with _session_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}):
        return reader.parquet(folder)


def _unique_rows(stream: DataFrame, columns: Sequence[str] = DATA_COLUMNS, salts: int = 32) -> DataFrame:
    """Rows whose six data values were not emitted before, state keyed by their digest.

    Only ``columns``, some of the six, are moved between tasks and returned.

    Copies of one row are first deduplicated per (digest, salt), the salt taken from each
    line's file and line number, so a row repeated across a third of the stream is spread
    over up to ``salts`` state partitions; at most ``salts`` copies per row then reach the
    second, digest-only deduplication.
    """
    key = json_sha256(DATA_COLUMNS).alias("__row_key")
    if salts and salts > 1 and {"source_file", "line_no"} <= set(stream.columns):
        salt = F.pmod(F.xxhash64(F.col("source_file"), F.col("line_no")), F.lit(salts))
        keyed = stream.select(*columns, key, salt.alias("__salt"))
        keyed = keyed.dropDuplicates(["__row_key", "__salt"]).drop("__salt")
    else:
        keyed = stream.select(*columns, key)
    return keyed.dropDuplicates(["__row_key"]).drop("__row_key")


def _with_month(df: DataFrame, ntz: bool) -> DataFrame:
    return df.withColumn(ORDER_TIME_COLUMN, parse_order_time(F.col("order_date"), ntz=ntz)).withColumn(
        REPORT_MONTH_COLUMN, report_month(F.col(ORDER_TIME_COLUMN))
    )


def _start_with_state(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with its state in RocksDB, in ``state_partitions`` partitions if given.

    A query copies the session configuration when it starts and its checkpoint then fixes
    the state's store and partition count, so the settings are changed only around ``start()``.
    """
    settings = dict(STATE_SETTINGS)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _session_settings(spark, settings):
        return writer.start()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _batch_writer(output_path: str, tables: audit.AuditTables | None, run_id: str, spark: SparkSession):
    def write(batch: DataFrame, batch_id: int) -> None:
        start = _now()
        observed = Observation()
        tagged = batch.withColumn(MICRO_BATCH_COLUMN, F.lit(batch_id).cast("long")).observe(
            observed, F.count(F.lit(1)).alias("rows")
        )
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(REPORT_MONTH_COLUMN, MICRO_BATCH_COLUMN)
            .parquet(output_path)
        )
        if tables is not None:
            try:
                written = int(observed.get["rows"])
            except Exception:
                written = 0
            audit.append_process_rows(spark, tables, [(
                run_id, audit.process_time_text(start), audit.process_time_text(_now()),
                PROCESS_NAME, f"{STEP_WRITE} batch {batch_id}", DEST_PARQUET, written,
                len(batch.columns),
            )])

    return write


def start_folder_ingest(
    spark: SparkSession,
    source_folder: str,
    source_schema: T.StructType,
    output_path: str,
    checkpoint_path: str,
    tables: audit.AuditTables | None = None,
    run_id: str | None = None,
    max_files_per_trigger: int = 1000,
    ntz: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the continuous ingest; with ``availableNow`` it drains what has arrived."""
    run_id = run_id or str(uuidlib.uuid4())
    if tables is not None:
        audit.ensure_audit_tables(spark, tables)
    stream = order_stream(spark, source_folder, source_schema, max_files_per_trigger)
    unique = _unique_rows(stream)
    writer = (
        _with_month(unique, ntz)
        .writeStream.foreachBatch(_batch_writer(output_path, tables, run_id, spark))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    return _start_with_state(writer, spark, state_partitions)


def read_stream_output(spark: SparkSession, output_path: str, ntz: bool = False) -> DataFrame:
    """The streamed published table without its micro-batch level."""
    schema = published_schema(ntz=ntz).add(MICRO_BATCH_COLUMN, T.LongType())
    try:
        df = spark.read.schema(schema).parquet(output_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        df = spark.createDataFrame([], schema)
    return df.drop(MICRO_BATCH_COLUMN)


def start_month_counts(
    spark: SparkSession,
    source_folder: str,
    source_schema: T.StructType,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1000,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running distinct-line counts per month; the complete result replaces ``output_path``
    after every micro-batch, and the checkpoint carries the state across restarts."""
    stream = order_stream(spark, source_folder, source_schema, max_files_per_trigger)
    unique = _unique_rows(stream, ["order_date"])
    counts = _with_month(unique, True).groupBy(REPORT_MONTH_COLUMN).agg(
        F.count(F.lit(1)).alias("line_count")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    return _start_with_state(writer, spark, state_partitions)


def start_watermarked_dedup(
    spark: SparkSession,
    source_folder: str,
    source_schema: T.StructType,
    output_path: str,
    checkpoint_path: str,
    delay: str = "7 days",
    max_files_per_trigger: int = 1000,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate with state bounded by a watermark on the order time.

    Rows whose order time is older than the watermark (the latest order time seen minus
    ``delay``) are dropped as late, and a row's key is forgotten once the watermark passes
    it. Rows without a parseable order time carry no event time and are not kept.
    The state is small enough to hold the six values themselves, so no row needs a digest.
    """
    stream = order_stream(spark, source_folder, source_schema, max_files_per_trigger)
    timed = stream.select(*DATA_COLUMNS, parse_order_time("order_date").alias(ORDER_TIME_COLUMN)).where(
        F.col(ORDER_TIME_COLUMN).isNotNull()
    )
    unique = (
        timed.withWatermark(ORDER_TIME_COLUMN, delay)
        .dropDuplicatesWithinWatermark(list(DATA_COLUMNS))
        .withColumn(REPORT_MONTH_COLUMN, report_month(ORDER_TIME_COLUMN))
    )
    writer = (
        unique.writeStream.foreachBatch(_batch_writer(output_path, None, "", spark))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    return _start_with_state(writer, spark, state_partitions)
