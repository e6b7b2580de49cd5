"""Queries over the two audit logs: run look-ups, timelines, outcomes and step statistics.

The process log holds one row per successful step, the error log one row per failure or
quality finding. Retried commits can append a row twice, so most reports work on distinct
rows. Times are stored as text in two layouts; they are parsed with the zone-free readers
of ``salesflow.functions.dates`` before any comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.constants import MSG_DUPLICATES, MSG_NULL_COLUMNS, STEP_LOAD, STEP_WRITE
from salesflow.functions.dates import error_log_time, process_log_time, seconds_between
from salesflow.functions.fingerprints import json_sha256
from salesflow.functions.positions import (
    with_global_position,
    with_group_position,
    with_running_total,
)

PROCESS_COLUMNS = (
    "uuid",
    "ts_start",
    "ts_end",
    "duration_seconds",
    "process_name",
    "sub_process_name",
    "table_destination",
    "record_insert",
    "column_length",
)
ERROR_COLUMNS = (
    "timestamp",
    "uuid",
    "process_name",
    "sub_process_name",
    "table_destination",
    "error_message",
)


def busiest_run(log: DataFrame) -> str | None:
    """The run id with the most rows in ``log``; ties go to the smallest id.

    Only this one value reaches the driver, so the run filter that follows is a literal
    the Parquet scan can push down.
    """
    top = (
        log.groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("uuid"))
        .select("uuid")
        .first()
    )
    return None if top is None else top["uuid"]


def run_history_steps(
    process_log: DataFrame, run_id: str | None, limit: int | None = None
) -> DataFrame:
    """One run's process-log rows, repeats kept, with ``seq`` in time order.

    Order: start time, end time, step name; the other columns break remaining ties so that
    identical rows take consecutive positions. ``limit`` keeps the first rows only, as a
    console display would; by default every row is returned.
    """
    rows = process_log.where(F.col("uuid") == F.lit(run_id))
    order = [
        process_log_time("ts_start"),
        process_log_time("ts_end"),
        F.col("sub_process_name"),
        *[F.col(c) for c in PROCESS_COLUMNS],
    ]
    out = with_global_position(rows, order, "seq")
    if limit is not None:
        out = out.where(F.col("seq") <= limit)
    return out.select(F.col("seq").cast("int"), *PROCESS_COLUMNS)


def run_history_errors(
    error_log: DataFrame, run_id: str | None, limit: int | None = None
) -> DataFrame:
    """One run's error-log rows, repeats kept, with ``seq`` in time order; ``limit`` as in
    ``run_history_steps``."""
    rows = error_log.where(F.col("uuid") == F.lit(run_id))
    order = [
        error_log_time("timestamp"),
        F.col("sub_process_name"),
        F.col("error_message"),
        *[F.col(c) for c in ERROR_COLUMNS],
    ]
    out = with_global_position(rows, order, "seq")
    if limit is not None:
        out = out.where(F.col("seq") <= limit)
    return out.select(F.col("seq").cast("int"), *ERROR_COLUMNS)


def error_history_all(error_log: DataFrame) -> DataFrame:
    """Every error row of every run, repeats kept, with a global ``seq`` in time order.

    The numbering is distributed (range partitions plus per-partition offsets), so the whole
    log is never gathered into one task.
    """
    order = [
        error_log_time("timestamp"),
        F.col("uuid"),
        F.col("sub_process_name"),
        F.col("error_message"),
        *[F.col(c) for c in ERROR_COLUMNS],
    ]
    out = with_global_position(error_log, order, "seq")
    return out.select(F.col("seq").cast("bigint"), *ERROR_COLUMNS)


def audit_timeline(process_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Both logs merged into one timeline per run, both time layouts read as one time.

    ``seq`` orders a run's events by time, process rows before error rows at equal times,
    then step name and message. Identical repeated rows count once.
    """
    steps = process_log.select(*PROCESS_COLUMNS).distinct().select(
        "uuid",
        process_log_time("ts_start").alias("event_time"),
        F.lit("process").alias("log"),
        "sub_process_name",
        F.col("record_insert").cast("bigint").alias("record_insert"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(0).alias("__log_rank"),
        F.col("ts_start").alias("__t1"),
        F.col("ts_end").alias("__t2"),
        F.col("table_destination").alias("__dest"),
        F.col("process_name").alias("__proc"),
        F.col("duration_seconds").alias("__dur"),
        F.col("column_length").alias("__cols"),
    )
    errors = error_log.select(*ERROR_COLUMNS).distinct().select(
        "uuid",
        error_log_time("timestamp").alias("event_time"),
        F.lit("error").alias("log"),
        "sub_process_name",
        F.lit(None).cast("bigint").alias("record_insert"),
        "error_message",
        F.lit(1).alias("__log_rank"),
        F.col("timestamp").alias("__t1"),
        F.lit(None).cast("string").alias("__t2"),
        F.col("table_destination").alias("__dest"),
        F.col("process_name").alias("__proc"),
        F.lit(None).cast("double").alias("__dur"),
        F.lit(None).cast("int").alias("__cols"),
    )
    events = steps.unionByName(errors)
    order = [
        F.col(c)
        for c in (
            "event_time", "__log_rank", "sub_process_name", "error_message", "record_insert",
            "__t1", "__t2", "__dest", "__proc", "__dur", "__cols",
        )
    ]
    out = with_group_position(events, ["uuid"], order, "seq")
    return out.select(
        "uuid",
        F.col("seq").cast("int"),
        F.col("event_time").cast("timestamp"),
        "log",
        "sub_process_name",
        "record_insert",
        "error_message",
    )


def run_outcomes(process_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """One status line per run: steps and errors logged, last step, output written, status.

    ``complete`` when the write step was logged; ``failed`` when an error other than a null
    or duplicate warning was logged; otherwise ``incomplete`` (stopped without a record).
    """
    steps = (
        process_log.select(*PROCESS_COLUMNS)
        .distinct()
        .groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("process_rows"),
            F.max(F.col("sub_process_name") == F.lit(STEP_WRITE)).alias("wrote_output"),
            F.max(
                F.struct(
                    process_log_time("ts_end").alias("t"), F.col("sub_process_name").alias("s")
                )
            )["s"].alias("last_step"),
        )
    )
    # The names or figures may follow the colon without a space.
    warning = F.col("error_message").startswith(MSG_NULL_COLUMNS.rstrip()) | F.col(
        "error_message"
    ).startswith(MSG_DUPLICATES.rstrip())
    # Error rows can carry long stack traces; only their identity and the failure flag are
    # needed, so repeats are merged on a narrow (run, row digest, flag) projection.
    errors = (
        error_log.select(
            "uuid",
            json_sha256(ERROR_COLUMNS).alias("__row"),
            (~F.coalesce(warning, F.lit(False))).alias("__failure"),
        )
        .dropDuplicates(["__row"])
        .groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("error_rows"),
            F.max("__failure").alias("has_failure"),
        )
    )
    joined = steps.join(errors, "uuid", "full_outer")
    wrote = F.coalesce(F.col("wrote_output"), F.lit(False))
    status = (
        F.when(wrote, F.lit("complete"))
        .when(F.coalesce(F.col("has_failure"), F.lit(False)), F.lit("failed"))
        .otherwise(F.lit("incomplete"))
    )
    return joined.select(
        "uuid",
        F.coalesce(F.col("process_rows"), F.lit(0)).cast("bigint").alias("process_rows"),
        F.coalesce(F.col("error_rows"), F.lit(0)).cast("bigint").alias("error_rows"),
        wrote.alias("wrote_output"),
        "last_step",
        status.alias("status"),
    )


def run_times(process_log: DataFrame) -> DataFrame:
    """Each run's ``start`` and ``end``, and when it last ``written`` its output."""
    written = F.when(F.col("sub_process_name") == STEP_WRITE, process_log_time("ts_end"))
    return process_log.groupBy("uuid").agg(
        F.min(process_log_time("ts_start")).alias("start"),
        F.max(process_log_time("ts_end")).alias("end"),
        F.max(written).alias("written"),
    )


def active_runs_over_time(process_log: DataFrame) -> DataFrame:
    """How many runs were active at each time: periods as long as the number stays the same.

    A run is two events, whatever its length: it adds one at its start and takes one away at its
    end. Events of one time are summed first, and times that change nothing are left out.
    """
    runs = run_times(process_log).where("start < end")
    events = runs.select(F.col("start").alias("period_start"), F.lit(1).alias("change")).unionAll(
        runs.select("end", F.lit(-1))
    )
    changes = events.groupBy("period_start").agg(F.sum("change").alias("change")).where("change <> 0")
    return (
        with_running_total(changes, "period_start", "change", "active_runs", "period_end")
        .where("period_end IS NOT NULL")
        .select("period_start", "period_end", "active_runs")
    )


def overlapping_runs(process_log: DataFrame, starts_per_bin: int = 256) -> DataFrame:
    """Pairs of runs that ran at the same time, the one that started first on the left.

    ``stale_output`` tells whether the first run still wrote its output after the second had.
    Time is cut into bins with about the same number of starts. The first run is in every bin that it
    touches, the second only in the one it starts in, so each pair is found once. A run overlaps
    with all runs that start in the bins between its own first and last, so copying it to those costs
    little beside the pairs themselves, however long it lasts.
    """
    runs = run_times(process_log).where("start IS NOT NULL")
    times = runs.select(F.col("start").alias("time"), F.lit(1).alias("starts")).unionAll(runs.select("end", F.lit(0)))
    times = times.where("time IS NOT NULL").groupBy("time").agg(F.sum("starts").alias("starts"))
    counted = with_running_total(times, "time", "starts", "so_far", "next")
    before = F.col("so_far") - F.col("starts")

    def bin_of(number: Column) -> Column:
        return F.floor(number / starts_per_bin)

    first_bin = counted.select(F.col("time").alias("start"), bin_of(before).alias("bin"))
    last_bin = counted.select(F.col("time").alias("end"), bin_of(F.greatest(before - 1, F.lit(0))).alias("last_bin"))
    b = runs.join(first_bin, "start")
    bins = F.explode(F.sequence("bin", F.greatest("bin", "last_bin")))
    a = b.join(last_bin, "end").withColumn("bin", bins).alias("a")
    b = b.alias("b")
    first = (F.col("a.start") < F.col("b.start")) | (
        (F.col("a.start") == F.col("b.start")) & (F.col("a.uuid") < F.col("b.uuid"))
    )
    together = (F.col("a.start") < F.col("b.end")) & (F.col("b.start") < F.col("a.end"))
    return a.join(b, (F.col("a.bin") == F.col("b.bin")) & first & together).select(
        F.col("a.uuid").alias("first_uuid"),
        F.col("b.uuid").alias("second_uuid"),
        seconds_between(F.col("b.start"), F.least("a.end", "b.end")).alias("overlap_seconds"),
        F.coalesce(F.col("a.written") > F.col("b.written"), F.lit(False)).alias("stale_output"),
    )


def run_row_loss(process_log: DataFrame) -> DataFrame:
    """Per completed run: rows loaded, rows written, and how many deduplication removed."""
    per_run = (
        process_log.where(F.col("sub_process_name").isin(STEP_LOAD, STEP_WRITE))
        .groupBy("uuid")
        .agg(
            F.max(F.when(F.col("sub_process_name") == STEP_LOAD, F.col("record_insert"))).alias(
                "loaded"
            ),
            F.max(F.when(F.col("sub_process_name") == STEP_WRITE, F.col("record_insert"))).alias(
                "written"
            ),
        )
        .where(F.col("loaded").isNotNull() & F.col("written").isNotNull())
    )
    return per_run.select(
        "uuid",
        F.col("loaded").cast("bigint"),
        F.col("written").cast("bigint"),
        (F.col("loaded") - F.col("written")).cast("bigint").alias("removed"),
    )


def step_duration_stats(process_log: DataFrame) -> DataFrame:
    """Per step across all runs: runs, executions, fastest, mean and slowest duration."""
    return (
        process_log.select(*PROCESS_COLUMNS)
        .distinct()
        .groupBy("sub_process_name")
        .agg(
            F.countDistinct("uuid").cast("bigint").alias("runs"),
            F.count(F.lit(1)).cast("bigint").alias("steps"),
            F.min("duration_seconds").alias("min_seconds"),
            F.avg("duration_seconds").alias("mean_seconds"),
            F.max("duration_seconds").alias("max_seconds"),
        )
    )


def approx_step_duration_percentiles(process_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each step's duration (rank error 1/accuracy)."""
    pct = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (
        process_log.select(*PROCESS_COLUMNS)
        .distinct()
        .groupBy("sub_process_name")
        .agg(pct.alias("p"))
        .select(
            "sub_process_name",
            F.col("p")[0].alias("p50_seconds"),
            F.col("p")[1].alias("p95_seconds"),
        )
    )


def process_log_duration_check(process_log: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Distinct process rows whose stored duration disagrees with their start and end."""
    computed = seconds_between(process_log_time("ts_start"), process_log_time("ts_end"))
    rows = process_log.select(*PROCESS_COLUMNS).distinct().withColumn("computed_seconds", computed)
    bad = F.col("computed_seconds").isNull() | (
        F.abs(F.col("duration_seconds") - F.col("computed_seconds")) > F.lit(tolerance)
    )
    return rows.where(bad).select(
        "uuid", "sub_process_name", "ts_start", "ts_end", "duration_seconds", "computed_seconds"
    )


def duplicate_log_appends(process_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows of each audit table."""

    def measure(df: DataFrame, name: str) -> DataFrame:
        # Rows are counted by their JSON SHA-256 (NULL kept as null), so the shuffle carries
        # 32-byte digests rather than messages of several kilobytes.
        grouped = df.select(json_sha256(df.columns).alias("__row")).groupBy("__row").agg(
            F.count(F.lit(1)).alias("__n")
        )
        return grouped.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        )

    return measure(process_log, "process_log").unionByName(measure(error_log, "error_log"))


def slow_step_outliers(process_log: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Step executions slower than the step's mean plus ``sigmas`` population deviations.

    The per-step thresholds form a table with one row per step name, joined back to the
    rows; adaptive execution broadcasts it once its measured size is small.
    """
    rows = process_log.select(*PROCESS_COLUMNS).distinct()
    limits = rows.groupBy("sub_process_name").agg(
        (F.avg("duration_seconds") + F.lit(sigmas) * F.stddev_pop("duration_seconds")).alias(
            "threshold_seconds"
        )
    )
    return (
        rows.join(limits, "sub_process_name")
        .where(F.col("duration_seconds") > F.col("threshold_seconds"))
        .select("uuid", "sub_process_name", "ts_start", "duration_seconds", "threshold_seconds")
    )


def error_kind(message: str = "error_message"):
    """Text before the first ':' of a message, white space trimmed; the whole message if none."""
    head = F.substring_index(F.col(message), ":", 1)
    return F.regexp_replace(head, r"^\s+|\s+$", "")


def error_message_counts(error_log: DataFrame) -> DataFrame:
    """Distinct error rows and distinct runs per step and kind of error.

    Repeated rows are merged on a narrow projection (step, kind, run and a JSON SHA-256 of
    the whole row) so long messages are never shuffled.
    """
    return (
        error_log.select(
            "sub_process_name",
            error_kind().alias("kind"),
            "uuid",
            json_sha256(ERROR_COLUMNS).alias("__row"),
        )
        .dropDuplicates(["__row"])
        .groupBy("sub_process_name", "kind")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("error_rows"),
            F.countDistinct("uuid").cast("bigint").alias("runs"),
        )
    )


def error_message_templates(error_log: DataFrame) -> DataFrame:
    """Error messages that differ only in numbers, paths, white space or stack trace, as one row.

    The template is a message's first line with every word that holds a digit or a slash replaced by
    ``<*>``. Long stack traces stay out of the grouping: rows are compared by a digest.
    """
    first_line = F.regexp_extract("error_message", r"^[^\r\n]*", 0)
    words = F.filter(F.split(first_line, r"\s+"), lambda w: w != "")
    template = F.array_join(F.transform(words, lambda w: F.when(w.rlike(r"[0-9/\\]"), "<*>").otherwise(w)), " ")
    rows = error_log.select(
        template.alias("template"), "uuid", error_log_time("timestamp").alias("time"), json_sha256(ERROR_COLUMNS).alias("row")
    )
    per_run = (
        rows.distinct()
        .groupBy("template", "uuid")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    )
    return per_run.groupBy("template").agg(
        F.sum("messages").alias("messages"),
        F.count("uuid").alias("runs"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
