"""How conversations share their openings: a trie of all turn sequences, with subtree totals.

Every distinct sequence of first turns is a node, known by its depth and a 128-bit hash of its
turns. Totals over subtrees go up the trie by bands of fixed height: each node adds its figures to
its ancestors within its own band only; then the totals of the bands' top nodes are completed from
the deepest band upwards, and each is added to the ancestors in the band above it. A node is thus
copied at most twice the height of a band, and there are as many rounds as bands. Bands are 32 turns
high, and higher where a conversation has over 1,024 turns, so that neither number gets large.

Nulls and odd rows: a null role or text counts as empty; turns without a number come first; turns
with equal numbers follow in an order that depends on their role and text alone, so repeated rows
are turns of their own; rows with a null key form one conversation, named last; an empty table gives
no nodes. Only the key, turn, role and text columns are read.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.positions import with_group_position
from salesflow.sources.scratch import new_folder

HEIGHT = 32
_IDS = 4096
_NODE = ["depth", "x", "y"]


def _written(rows: DataFrame) -> DataFrame:
    path = new_folder(rows.sparkSession, "prefix-trie")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _turn_hash(seed: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _paths(turns: DataFrame) -> tuple[DataFrame, int]:
    """One row per turn: its conversation, its node, the node before it and its length; and the
    height of a band."""
    numbered = _written(with_group_position(turns, ["conv"], [F.col("turn").asc_nulls_first(), "a", "b"], "depth"))
    height = max(HEIGHT, math.isqrt(numbered.agg(F.max("depth")).first()[0] or 0) + 1)
    banded = numbered.select(
        "conv",
        "depth",
        F.floor(F.col("depth") / height).alias("band"),
        _turn_hash(1, "depth", "a", "b").alias("own_x"),
        _turn_hash(2, "depth", "a", "b").alias("own_y"),
        "chars",
    )
    # A sequence's hash is the exclusive or of its turns' hashes, put together band by band.
    so_far = Window.partitionBy("conv", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    bands_before = Window.partitionBy("of").orderBy("in_band").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        banded.groupBy(F.col("conv").alias("of"), F.col("band").alias("in_band"))
        .agg(F.bit_xor("own_x").alias("all_x"), F.bit_xor("own_y").alias("all_y"))
        .select("of", "in_band", *[F.coalesce(F.bit_xor(f"all_{k}").over(bands_before), F.lit(0)).alias(f"before_{k}") for k in "xy"])
    )
    joined = banded.select("*", *[F.bit_xor(f"own_{k}").over(so_far).alias(f"here_{k}") for k in "xy"]).join(
        before, F.col("conv").eqNullSafe(F.col("of")) & (F.col("band") == F.col("in_band"))
    )
    node = {k: F.col(f"here_{k}").bitwiseXOR(F.col(f"before_{k}")) for k in "xy"}
    return _written(
        joined.select(
            "conv",
            "depth",
            "band",
            *[node[k].alias(k) for k in "xy"],
            *[node[k].bitwiseXOR(F.col(f"own_{k}")).alias(f"parent_{k}") for k in "xy"],
            "chars",
        )
    ), height


def _upwards(nodes: DataFrame, paths: DataFrame, bands_up: int) -> DataFrame:
    """The figures of ``nodes`` once for each ancestor in their band (themselves included), or in
    the band above."""
    steps = paths.select(F.col("conv").alias("of"), F.col("band").alias("at"), *[F.col(c).alias(f"to_{c}") for c in _NODE])
    # Any member of a node passes through all of its ancestors; take the one that names it.
    same = F.col("conv").eqNullSafe(F.col("of")) & (F.col("band") - bands_up == F.col("at"))
    return nodes.join(steps, same & (F.col("to_depth") <= F.col("depth"))).select(
        *[F.col(f"to_{c}").alias(c) for c in _NODE], "leaves", "saved"
    )


def _sums(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*_NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _completed(tops: DataFrame, paths: DataFrame, height: int) -> DataFrame | None:
    """Band tops with the totals of everything below them, from those of their own band."""
    above = paths.where(F.col("depth") % height == 0).select(
        F.col("conv").alias("of"), F.col("band").alias("at"), F.col("x").alias("up_x"), F.col("y").alias("up_y")
    )
    linked = tops.join(
        above, F.col("conv").eqNullSafe(F.col("of")) & (F.col("band") - 1 == F.col("at")), "left"
    ).select("band", "depth", "x", "y", "conv", "up_x", "up_y", "leaves", "saved")
    linked = _written(linked)
    deepest = linked.agg(F.max("band")).first()[0]
    if deepest is None:
        return None
    level = done = linked.where(F.col("band") == deepest)
    for band in range(deepest - 1, 0, -1):
        below = level.select(
            F.lit(band).cast("long").alias("band"), F.lit(band * height).cast("long").alias("depth"),
            F.col("up_x").alias("x"), F.col("up_y").alias("y"), "leaves", "saved",
        )
        level = (
            linked.where(F.col("band") == band)
            .unionByName(below, allowMissingColumns=True)
            .groupBy("band", "depth", "x", "y")
            .agg(*[F.max(c).alias(c) for c in ("conv", "up_x", "up_y")], *[F.sum(c).alias(c) for c in ("leaves", "saved")])
        )
        level = _written(level)
        done = done.unionByName(level)
    return done


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    Nodes: ``conv`` (the smallest key among the node's members, which with ``depth`` names it),
    ``depth``, ``x, y`` (hash of its turns), ``parent_conv``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved``: over the node's subtree, the characters of last turns that need not
    be read again because another conversation has the same opening. Ends: ``conv, depth, x, y``.
    ``conversations`` may list keys of conversations that have no turns; they end at the root.
    """
    words = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    narrow = turns.select(
        F.col(key).alias("conv"),
        F.col(turn).alias("turn"),
        _turn_hash(1, *words).alias("a"),
        _turn_hash(2, *words).alias("b"),
        F.length(words[1]).cast("long").alias("chars"),
    )
    paths, height = _paths(narrow)
    last = paths.select("conv", F.struct(*_NODE).alias("node"))
    if conversations is not None:
        root = F.struct(*[F.lit(0).cast("long").alias(c) for c in _NODE])
        last = last.unionAll(conversations.select(F.col(key).alias("conv"), root.alias("node")))
    ends = _written(last.groupBy("conv").agg(F.max("node").alias("node")).select("conv", "node.*"))

    nodes = paths.groupBy("band", *_NODE).agg(
        F.min("conv").alias("conv"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("parent_x").alias("parent_x"),
        F.first("parent_y").alias("parent_y"),
        F.first("chars").alias("chars"),
    )
    root = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv")).where("n_convs > 0")
    zeros = [F.lit(0).cast("long").alias(c) for c in ("band", *_NODE, "chars")]
    nodes = _written(nodes.unionByName(root.select("*", *zeros), allowMissingColumns=True))
    children = (
        nodes.where("depth > 0")
        .groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    counted = _written(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]))

    own = counted.select(
        "conv",
        "band",
        *_NODE,
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    # All nodes are below the root, so its totals need no steps.
    whole = own.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select("*", *zeros[1:4])
    in_band = _written(_sums(_upwards(own.where("depth > 0"), paths, 0)))
    tops = own.where((F.col("depth") > 0) & (F.col("depth") % height == 0)).drop("leaves", "saved").join(in_band, _NODE)
    done = _completed(tops, paths, height)
    totals = in_band if done is None else _sums(in_band.unionByName(_upwards(done, paths, 1)))
    totals = totals.unionByName(whole)

    names = counted.select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
        F.col("conv").alias("parent_conv"),
    )
    found = counted.join(totals, _NODE).join(names, ["depth", "parent_x", "parent_y"], "left")
    return found.select(
        "conv", *_NODE, "parent_conv", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved"
    ), ends


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which follow each other, without holding more than one."""
    node, digest = None, None
    schema = pa.schema([*[(c, pa.int64()) for c in _NODE], ("digest", pa.string())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    for batch in batches:
        done = []
        for *at, piece in zip(*[batch[c].to_pylist() for c in (*_NODE, "piece")]):
            if at == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
            digest.update(piece.encode())
        yield batch_of(done)
    if node:
        yield batch_of([(*node, digest.hexdigest())])


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, SHA-256 of their whole-number keys in ascending
    order, joined by commas; null keys are left out.

    Neighbouring keys are joined first, so that a node of very many conversations is hashed in few
    pieces that pass through a task one by one.
    """
    pieces = (
        ends.where("conv IS NOT NULL")
        .groupBy(*_NODE, F.floor(F.col("conv") / _IDS).alias("block"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("piece"))
    )
    return (
        pieces.repartition(*_NODE)
        .sortWithinPartitions(*_NODE, "block")
        .mapInArrow(_hash_pieces, "depth long, x long, y long, digest string")
    )
