"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words; each of its documents should then be taken
``target / source size`` times, which is rarely a whole number. The whole part is taken outright.
The fractional parts are rounded by pivotal sampling: two fractions meet, mass moves at random
from one to the other until one of them is 0 or 1, and the other goes on to meet the next. Sums
never change, so each source keeps its total. Meetings happen inside small groups of documents of
like size, one open fraction is left per group, and those meet again a level higher: a reduction
tree whose groups stay small whatever the size of the source.

Nulls and odd rows: a null text has size 0; a null source is a source of its own, sorted last; keys
may be null or shared, since rows are told apart by key, source and text. Rows equal in all three are
rounded together and share what the mix takes of them evenly. An empty table gives no rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.positions import with_group_position
from salesflow.sources.scratch import checkpoint_root

FAN_IN_BITS = 7  # documents per group of the tree: 2**7 on average
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3


def text_size(text: Column) -> Column:
    """Number of words, that is runs of anything but ASCII white space."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.size(F.split(trimmed, "[ \\t-\\r]+")).cast("long")
    return F.when(F.length(trimmed) > 0, words).otherwise(0)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``size``.

    Sources in code point order (null last) weigh ``weights`` in turn and share all words by
    weight, but none more than ``MAX_COPIES`` times its own size; what it cannot take goes to the
    others by weight. That is a water level: with sources ordered by size per weight, the first
    ones are full and the rest get ``level * weight``. One narrow row per source is sorted.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighted = per_source.withColumn(
        "weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1),
    ).withColumn("cap", (F.col("source_size") * MAX_COPIES).cast("double"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / rest
    # The water level is that of the first source that is not full, and later ones only give lower levels.
    open_level = F.when(level * F.col("weight") <= F.col("cap"), level)
    return weighted.withColumn("open_level", open_level).withColumn(
        "target",
        F.least("cap", F.coalesce(F.max("open_level").over(everything), F.lit(0.0)) * F.col("weight")),
    ).select("source", "source_size", "n_docs", "target")


def _meet(units: Column, seed: int) -> Column:
    """Fold fractions into decided units and one that stays open.

    ``units`` holds structs (unit, mass), sorted. Two open masses a, b with sum s: if s < 1, one
    of them gets s and the other 0, in proportion to a and b; else one becomes 1 and the other
    s - 1, so that each keeps its expected value.
    """
    start = F.struct(
        F.filter(units, lambda u: F.lit(False)).alias("done"),
        F.get(units, F.lit(0)).alias("open"),
    )

    def step(state: Column, u: Column) -> Column:
        a, b = state["open"]["mass"], u["mass"]
        s = a + b
        draw = F.pmod(
            F.xxhash64(state["open"]["unit"]["draw"], u["unit"]["draw"], F.lit(seed)), F.lit(1 << 30)
        ) / F.lit(float(1 << 30))
        low = s < 1
        # Whether the unit that was open is the one decided now, and what it is decided to be.
        decide_open = F.when(low, draw * s >= a).otherwise(draw * (2 - s) < 1 - b)
        settled = F.when(low, F.lit(0.0)).otherwise(F.lit(1.0))
        left = F.when(low, s).otherwise(s - 1)
        done = F.struct(F.when(decide_open, state["open"]["unit"]).otherwise(u["unit"]).alias("unit"), settled.alias("mass"))
        still = F.struct(F.when(decide_open, u["unit"]).otherwise(state["open"]["unit"]).alias("unit"), left.alias("mass"))
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), still.alias("open"))

    return F.aggregate(F.slice(units, F.lit(2), F.greatest(F.size(units) - 1, F.lit(0))), start, step)


def _class_copies(docs: DataFrame, key: str, text: str, source: str, weights: tuple[int, ...], seed: int) -> DataFrame:
    """How often the mix takes each class of rows that are equal in key, source and text.

    One row per class: ``key, source, sign`` (of the text), ``size, source_size, target``, the number of
    its rows (``rows``) and how many documents are taken of them all together (``total``).
    """
    checkpoint_root(docs.sparkSession)
    sizes = (
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            F.xxhash64(text).alias("sign"),
            F.coalesce(text_size(F.col(text)), F.lit(0)).cast("long").alias("size"),
        )
        .groupBy("key", "source", "sign", "size")
        .agg(F.count(F.lit(1)).alias("rows"))
        .checkpoint()
    )
    targets = source_targets(sizes.select("source", (F.col("size") * F.col("rows")).alias("size")), weights).checkpoint()
    largest = targets.agg(F.max("n_docs")).first()[0] or 1
    bits = max(0, math.ceil(math.log2(largest)) - FAN_IN_BITS)

    each = sizes.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    )
    copies = F.when(F.col("source_size") > 0, F.col("rows") * F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64("key", "size", "sign", F.lit(seed))
    unit = F.struct(
        # Size first: groups are sorted, so that neighbours in size meet.
        "size", draw.alias("draw"), "key", "sign", "rows", "source_size", "target", F.floor(copies).alias("whole")
    )
    level = each.select(
        "source",
        # Documents of like size meet, so that rounding moves few words.
        F.floor(F.log2(F.col("size") + 1) * 4).cast("int").alias("like"),
        F.pmod(draw, F.lit(1 << bits)).cast("int").alias("branch"),
        F.struct(unit.alias("unit"), (copies - F.floor(copies)).alias("mass")).alias("u"),
    )
    # First the groups by branch, then wider branches, then all sizes of a source together.
    wider = range(bits - FAN_IN_BITS, -FAN_IN_BITS, -FAN_IN_BITS) if bits else []
    regroup = [("like", max(0, b)) for b in wider] + [(None, 0)]
    decided = []
    for like, b in [*regroup, (None, None)]:
        met = (
            level.groupBy("source", "like", "branch")
            .agg(_meet(F.sort_array(F.collect_list("u")), seed).alias("m"))
            .checkpoint()
        )
        decided.append(met.select("source", F.explode("m.done").alias("u")))
        if b is not None:
            level = met.select(
                "source",
                F.col(like) if like else F.lit(0).alias("like"),
                F.pmod("m.open.unit.draw", F.lit(1 << b)).cast("int").alias("branch"),
                F.col("m.open").alias("u"),
            )
    # One open fraction is left per source; it becomes 1 with its own probability.
    chance = F.pmod(F.xxhash64("m.open.unit.draw", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    last = F.when(chance < F.col("m.open.mass"), F.lit(1.0)).otherwise(F.lit(0.0))
    decided.append(met.select("source", F.struct(F.col("m.open.unit").alias("unit"), last.alias("mass")).alias("u")))
    return reduce(DataFrame.unionAll, decided).select(
        "source",
        *[F.col(f"u.unit.{c}").alias(c) for c in ("key", "sign", "size", "source_size", "target", "rows")],
        (F.col("u.unit.whole") + F.col("u.mass")).cast("long").alias("total"),
    )


def _share(place: Column) -> Column:
    """Copies of the row in ``place`` (from 1) of its class: the total, shared as evenly as possible."""
    return F.floor(F.col("total") / F.col("rows")) + (place <= F.col("total") % F.col("rows")).cast("long")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 17,
) -> DataFrame:
    """How often to take every document so that sources reach their targets.

    Returns ``key, size, source_size, target, copies, taken`` with one row per input row;
    ``taken`` is ``copies * size``. The same rows give the same result in every run.
    """
    classes = _class_copies(docs, key, text, source, weights, seed)
    rows = classes.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("place"))
    return rows.withColumn("copies", _share(F.col("place"))).select(
        F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their own columns."""
    classes = _class_copies(docs, key, text, source, weights, seed).select(
        F.struct("key", "source", "sign").alias("__class"), F.struct("rows", "total").alias("__mix")
    )
    named = F.struct(F.col(key).alias("key"), F.col(source).alias("source"), F.xxhash64(text).alias("sign"))
    taken = docs.withColumn("__class", named).join(classes.where("__mix.total > 0"), "__class")
    total, rows = F.col("__mix.total"), F.col("__mix.rows")
    each = taken.where(total % rows == 0).withColumn("__copies", F.floor(total / rows))
    # Some rows of these classes are taken once more than others.
    uneven = classes.where((rows > 1) & (total % rows > 0))
    if not uneven.isEmpty():
        placed = with_group_position(taken.where((rows > 1) & (total % rows > 0)), ["__class"], [], "__place")
        more = (F.col("__place") <= total % rows).cast("long")
        each = each.unionByName(placed.withColumn("__copies", F.floor(total / rows) + more).drop("__place"))
    times = F.sequence(F.lit(1).cast("long"), "__copies")
    return each.where("__copies > 0").select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(times).alias("__time")).drop("__time")
