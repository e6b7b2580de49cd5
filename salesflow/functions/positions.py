"""1-based positions of rows in a sort order, without moving a whole table into one task.

``row_number()`` over a window with no partition key sends every row to a single task, and a
window partitioned by a hot key sends that key's rows to one task. Here the rows are instead
range-partitioned on the sort key into a fixed number of partitions and sorted inside each;
a row's global position is the number of rows in earlier partitions plus its index within its
own partition. The per-partition row counts form a table with one row per partition, so
broadcasting it is bounded by the partition count, not by the data.

The range partitioner samples its input, and after a shuffle the order inside each input
partition can change from one evaluation to the next, so two evaluations may cut different
ranges. The sorted rows and their partition indexes are therefore written once with a
reliable ``checkpoint()`` (into the session's ``spark.checkpoint.dir``, a shared folder on a
cluster); the counts and the numbering both read that one copy, and recomputing a lost
partition cannot renumber rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.sources.scratch import checkpoint_root

_PID = "__pos_partition"
_IDX = "__pos_index"
_COUNT = "__pos_count"
_OFFSET = "__pos_offset"
_START = "__pos_group_start"
_TIE = "__pos_tie"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row when ``df`` is sorted by ``order``.

    Rows equal in every sort key take consecutive positions in an unspecified order; make
    the order total (add the remaining columns) when that matters.
    """
    n = _partitions(df, num_partitions)
    checkpoint_root(df.sparkSession)
    # A unique id as the last sort key lets the range partitioner split even identical rows
    # (a third of a log may be copies of one row); their relative order does not matter.
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    full_order = [*order, F.col(_TIE)]
    ranked = (
        keyed.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _IDX,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
        .checkpoint()
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .select(_PID, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    )
    return (
        ranked.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFFSET) + F.col(_IDX) + F.lit(1))
        .drop(_PID, _IDX, _OFFSET, _TIE)
    )


def with_group_position(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    name: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group, sorted by ``order``.

    A group's rows may span several range partitions, so one hot group is still spread over
    many tasks. The group's first global position comes from a partially aggregated
    ``groupBy`` and is joined back, a join adaptive execution can split when skewed.
    """
    positioned = with_global_position(
        df, [*[F.col(g) for g in groups], *order], "__pos_global", num_partitions
    )
    keys = [f"__pos_key{i}" for i in range(len(groups))]
    starts = positioned.groupBy(*[F.col(g).alias(k) for g, k in zip(groups, keys)]).agg(
        F.min("__pos_global").alias(_START)
    )
    cond = None
    for g, k in zip(groups, keys):
        term = F.col(g).eqNullSafe(F.col(k))
        cond = term if cond is None else cond & term
    joined = positioned.join(starts, cond).drop(*keys)
    return joined.withColumn(
        name, F.col("__pos_global") - F.col(_START) + F.lit(1)
    ).drop("__pos_global", _START)


def with_running_total(
    df: DataFrame, order: str, value: str, name: str, following: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to this one, and ``following`` = ``order`` of
    the next row (NULL in the last one), when ``df`` is sorted by ``order``.

    ``order`` must differ from row to row. Each range of it is summed in a task of its own; what
    comes before and after a range is found from one row per range.
    """
    checkpoint_root(df.sparkSession)
    placed = (
        df.repartitionByRange(_partitions(df, num_partitions), order)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint()
    )
    ranges = Window.orderBy(_PID)
    offsets = (
        placed.groupBy(_PID)
        .agg(F.sum(value).alias(_COUNT), F.min(order).alias(_START))
        .select(
            _PID,
            F.coalesce(F.sum(_COUNT).over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET),
            F.lead(_START).over(ranges).alias(_START),
        )
    )
    inside = Window.partitionBy(_PID).orderBy(order)
    summed = placed.select(
        "*",
        F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias(_COUNT),
        F.lead(order).over(inside).alias(_IDX),
    )
    return (
        summed.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFFSET) + F.col(_COUNT))
        .withColumn(following, F.coalesce(_IDX, _START))
        .drop(_PID, _COUNT, _IDX, _OFFSET, _START)
    )


def with_previous_row(
    df: DataFrame, groups: Sequence[str], order: str, name: str = "previous", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``, the row before this one in its group when sorted by ``order``, as a struct;
    NULL in a group's first row.

    ``groups`` and ``order`` together must differ from row to row. A large group is spread over many
    ranges; the last row of each range is passed on to the next one.
    """
    checkpoint_root(df.sparkSession)
    keys = [*groups, order]
    row = F.struct(*keys, *[c for c in df.columns if c not in keys])
    placed = (
        df.repartitionByRange(_partitions(df, num_partitions), *keys)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint()
    )
    passed_on = (
        placed.groupBy(_PID)
        .agg(F.max_by(row, F.struct(*keys)).alias(_OFFSET))
        .select(_PID, F.lag(_OFFSET).over(Window.orderBy(_PID)).alias(_OFFSET))
    )
    inside = Window.partitionBy(_PID).orderBy(*keys)
    before = placed.withColumn(name, F.lag(row).over(inside)).join(F.broadcast(passed_on), _PID)
    found = F.coalesce(name, _OFFSET)
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(found[g])
    return before.withColumn(name, F.when(same, found)).drop(_PID, _OFFSET)
