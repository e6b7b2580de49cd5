"""Near-duplicate vectors: links between vectors of high cosine similarity, and their components.

Equal vectors are one node. Every node goes to the cells of its nearest pivots, so that cells
overlap. Each cell builds a robust-pruned graph of its nodes; the link lists that a node got in its
cells are put together; and each node looks for its neighbours in its nearest cell, by a greedy search
from the medoid that then widens over everything within range. A cell that holds too many nodes
for one task is dealt into blocks with a graph each, and its nodes search all of them.

Recall is audited: the links of some nodes are counted by comparing these with all vectors. While
fewer are found than wanted, the search is repeated with twice the overlap. Links found are exact,
since each is verified in double precision.

Nulls and odd rows: vectors that are null, all zero, or hold null, NaN or infinite components link
with nothing. Shorter vectors count as filled up with zeros. Equal vectors link with each other,
repeated rows included. A null key never names a component that has another key. An empty table gives
no rows. Only the key and vector columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm import range_graph
from salesflow.llm.components import connected_components
from salesflow.sources.scratch import new_folder

REACH = 0.95
OVERLAP = 3
CELL = 8192  # nodes of a cell, on average over the cells
MOST_PIVOTS = 16384  # a bound on what is broadcast; cells beyond it grow and are dealt into blocks
AUDITED, RECALL = 1024, 0.97
_NEAR_PIVOT = 0.9
_CHUNK = 4096


def _written(rows: DataFrame) -> DataFrame:
    path = new_folder(rows.sparkSession, "vector-links")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _units(vectors: list[bytes] | pa.Array, kind: str) -> np.ndarray:
    """Vectors of length one, in double precision, from the components' bytes."""
    held = vectors if isinstance(vectors, list) else vectors.to_pylist()
    if not held:
        return np.zeros((0, 1))
    raw = np.frombuffer(b"".join(held), kind).reshape(len(held), -1).astype(float)
    raw /= np.abs(raw).max(1)[:, None]
    return raw / np.sqrt((raw * raw).sum(1))[:, None]


def _as_bytes(kind: str, length: int) -> Callable:
    """Components as bytes, filled up with zeros; null for vectors that link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch["vector"].to_pylist():
                full = np.zeros(length, kind)
                if vector:
                    full[: len(vector)] = [np.nan if x is None else x for x in vector]
                packed.append((full + 0).tobytes() if full.any() and np.isfinite(full).all() else None)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(packed, pa.binary())], ["key", "vector"])

    return run


def _pivots(nodes: DataFrame, count: int, overlap: int, kind: str) -> np.ndarray:
    """Some of the nodes' vectors, none of them close to another."""
    wanted = min(math.ceil(count * overlap / CELL), MOST_PIVOTS)
    sample = nodes.orderBy("same").limit(2 * wanted).select("vector").collect()
    units = _units([bytes(r["vector"]) for r in sample], kind)
    chosen: list[int] = []
    for i in range(len(units)):
        if len(chosen) < wanted and (not chosen or (units[chosen] @ units[i]).max() < _NEAR_PIVOT):
            chosen.append(i)
    return units[chosen].astype(np.float32)


def _to_cells(pivots: np.ndarray, overlap: int, kind: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _CHUNK):
                batch = whole.slice(start, _CHUNK)
                cosine = _units(batch["vector"], kind).astype(np.float32) @ pivots.T
                cells = np.argsort(-cosine, 1, kind="stable")[:, :overlap]
                source = pa.array(np.repeat(np.arange(len(cells)), cells.shape[1]))
                home = np.tile(np.arange(cells.shape[1]) == 0, len(cells))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), pa.array(home), *[batch[c].take(source) for c in ("node", "copies", "vector")]],
                    ["cell", "home", "node", "copies", "vector"],
                )

    return run


def _build(kind: str) -> Callable:
    def run(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        links = range_graph.pruned_links(_units(cell["vector"], kind).astype(np.float32))
        ends = np.append(0, np.cumsum((links >= 0).sum(1))).astype(np.int32)
        return pa.table({"node": nodes, "links": pa.ListArray.from_arrays(ends, pa.array(nodes[links[links >= 0]]))})

    return run


def _components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the smallest one reachable over the pairs ``a, b``."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], least)
        np.minimum.at(after, label[b], least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _search(kind: str, reach: float) -> Callable:
    """Neighbours of a cell's queries: how many, and links that join what belongs together."""

    def run(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        held = cell.filter(pa.array(~asks))
        wanted = cell.filter(pa.array(asks))
        order = np.argsort(held["node"].to_numpy())
        held = held.take(pa.array(order))
        nodes, queries = held["node"].to_numpy(), wanted["node"].to_numpy()
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("node", "n", "joined")})
        if not len(nodes) or not len(queries):
            return empty

        lists = held["links"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        ends = lists.flatten().to_numpy()
        place = np.minimum(np.searchsorted(nodes, ends), len(nodes) - 1)
        links = np.full((len(nodes), max(sizes.max(), 1)), -1, np.int32)
        links[np.arange(links.shape[1]) < sizes[:, None]] = np.where(nodes[place] == ends, place, -1)

        own = np.minimum(np.searchsorted(nodes, queries), len(nodes) - 1)
        own = np.where(nodes[own] == queries, own, -1)
        q, v = range_graph.within_range(
            _units(held["vector"], kind), links, _units(wanted["vector"], kind), own, reach
        )
        # What one of two queries has found holds for the other, too.
        asker = np.full(len(nodes), -1)
        asker[own[own >= 0]] = np.flatnonzero(own >= 0)
        back = (asker[v] >= 0) & (own[q] >= 0)
        pairs = np.unique(np.concatenate([q * len(nodes) + v, asker[v[back]] * len(nodes) + own[q[back]]]))
        q, v = np.divmod(pairs, len(nodes))
        other = nodes[v] != queries[q]
        q, v = q[other], v[other]
        if not len(q):
            return empty
        copies = held["copies"].to_numpy()
        n = np.bincount(q, copies[v], len(queries)).astype(np.int64)
        names, at = np.unique(np.concatenate([queries, nodes]), return_inverse=True)
        joined = names[_components(at[q], at[len(queries) + v], len(names))]
        touched = np.unique(at[len(queries) + v])
        used = np.flatnonzero(n)
        return pa.table(
            {
                "node": np.concatenate([queries[used], names[touched]]),
                "n": np.concatenate([n[used], np.zeros(len(touched), np.int64)]),
                "joined": np.concatenate([joined[at[used]], joined[touched]]),
            }
        )

    return run


def _found(nodes: DataFrame, count: int, overlap: int, kind: str, reach: float) -> tuple[DataFrame, int]:
    """``node, n, joined`` of nodes with neighbours, and the number of cells."""
    pivots = _pivots(nodes, count, overlap, kind)
    kept = "node long, copies long, vector binary"
    members = _written(nodes.mapInArrow(_to_cells(pivots, overlap, kind), f"cell long, home boolean, {kept}"))
    sizes = members.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / (2 * CELL)).alias("blocks"), F.ceil(F.count_if("home") / (2 * CELL)).alias("rounds")
    )
    number = F.xxhash64("node")
    members = members.join(F.broadcast(sizes), "cell").withColumn("block", F.pmod(number, "blocks"))
    built = members.groupBy("cell", "block").applyInArrow(_build(kind), "node long, links array<long>")
    lists = built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
    upto = lambda c: F.explode(F.sequence(F.lit(0), F.greatest(F.col(c), F.lit(1)) - 1))
    graph = members.join(lists, "node").select(
        "cell", "block", upto("rounds").alias("round"), F.lit(False).alias("asks"), "node", "copies", "vector", "links"
    )
    queries = members.where("home").select(
        "cell", upto("blocks").alias("block"), F.pmod(number, "rounds").alias("round"), F.lit(True).alias("asks"),
        "node", "copies", "vector", F.lit(None).cast("array<long>").alias("links"),
    )
    found = graph.unionByName(queries).groupBy("cell", "block", "round").applyInArrow(
        _search(kind, reach), "node long, n long, joined long"
    )
    return _written(found), len(pivots)


def _count_near(queries: np.ndarray, kind: str, reach: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, _CHUNK):
                batch = whole.slice(start, _CHUNK)
                near = _units(batch["vector"], kind) @ queries.T >= reach
                total += batch["copies"].to_numpy() @ near
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "n"])

    return run


def recall(nodes: DataFrame, found: DataFrame, kind: str, reach: float = REACH) -> float:
    """Share of the audited nodes' links that are in ``found``; audited are the nodes whose
    digests come last."""
    audited = nodes.orderBy(F.desc("same")).limit(AUDITED).select("node", "copies", "vector")
    rows = audited.collect()
    near = nodes.mapInArrow(_count_near(_units([bytes(r["vector"]) for r in rows], kind), kind, reach), "i long, n long")
    all_links = {r["i"]: r["n"] for r in near.groupBy("i").agg(F.sum("n").alias("n")).collect()}
    names = [r["node"] for r in rows]
    got = {r["node"]: r["n"] for r in found.where(F.col("node").isin(names)).groupBy("node").agg(F.sum("n").alias("n")).collect()}
    true = [all_links[i] - r["copies"] for i, r in enumerate(rows)]
    return sum(min(t, got.get(a, 0)) for t, a in zip(true, names)) / max(sum(true), 1) if any(true) else 1.0


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", reach: float = REACH) -> DataFrame:
    """``key, n_links, component`` for every row: how many other vectors it links with directly,
    and the smallest key among all that it is joined to by links."""
    source = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    kind = "<f4" if source.schema["vector"].dataType.elementType.typeName() == "float" else "<f8"
    length = source.agg(F.max(F.size("vector"))).first()[0] or 0
    named = source.schema["key"].dataType.simpleString()
    rows = _written(
        source.mapInArrow(_as_bytes(kind, max(length, 1)), f"key {named}, vector binary").withColumn("same", F.md5("vector"))
    )
    # The number that a node gets is written with it, since it may differ when counted again.
    nodes = _written(
        rows.where("same IS NOT NULL")
        .groupBy("same")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("first"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    count, overlap = nodes.count(), OVERLAP
    classes = nodes.select("node", "same", "copies", "first")
    if count:
        found, cells = _found(nodes, count, overlap, kind, reach)
        while cells > overlap and recall(nodes, found, kind, reach) < RECALL:
            overlap *= 2
            found, cells = _found(nodes, count, overlap, kind, reach)
        near = found.groupBy("node").agg(F.sum("n").alias("n"))
        joined = connected_components(found.where("node <> joined").select(F.col("node").alias("a"), F.col("joined").alias("b")))
        classes = classes.join(near, "node", "left").join(joined, "node", "left")
        classes = classes.withColumn("class_id", F.coalesce("class_id", "node"))
    else:
        classes = classes.select("*", F.lit(0).alias("n"), F.col("node").alias("class_id"))
    names = classes.groupBy("class_id").agg(F.min("first").alias("component"))
    known = classes.join(names, "class_id").select("same", "copies", "n", "component")
    alone = F.col("copies").isNull()
    return rows.select("key", "same").join(known, "same", "left").select(
        "key",
        F.when(alone, 0).otherwise(F.col("copies") - 1 + F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        F.when(alone, F.col("key")).otherwise(F.col("component")).alias("component"),
    )
