"""Vectors compressed to short codes: one codebook entry for each part of a vector.

A vector's components become integers (256 times their value, rounded down) and are cut into equal
consecutive parts, each with a codebook of its own. Lloyd rounds fit the codebooks: every part takes
the nearest entry (ties to the lower index), then every entry moves to the rounded-down mean of its
parts. All of it is integer arithmetic, so results do not depend on how rows are spread.

A later round knows each part's entry and its exact distance. Where that entry has not moved since,
only the entries that have are compared with the part; all other parts look at the whole codebook.
Every assignment is written as Parquet, and only codebooks and their sums reach the driver.

Nulls and odd rows: vectors that are null or hold null, NaN or infinite components are left out.
Shorter vectors count as filled up with zeros to the longest one, and all to a whole number of
parts. Components beyond 131,072 count as that limit, so that distances stay exact. Repeated rows
count as often as they occur; null keys come last when the first entries are chosen; an empty table
gives no rows. Only the key, vector and label columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.sources.scratch import new_folder

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
LIMIT = 1 << 25
_CHUNK = 2048
_STATE = "values array<int>, codes binary, distances array<long>"


def _whole_numbers(vector: Column) -> Column:
    """``vector`` in integers, or null if a component is missing or not a number."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    near = lambda x: F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(near(x)).cast("int")))


def _written(rows: DataFrame) -> DataFrame:
    path = new_folder(rows.sparkSession, "part-codes")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _parts(lists: pa.Array, parts: int, width: int) -> np.ndarray:
    """Integer vectors as an array of rows, parts and components, with zeros for missing ends."""
    sizes = np.diff(lists.offsets.to_numpy())
    filled = np.zeros((len(lists), parts * width), np.int64)
    filled[np.arange(parts * width) < sizes[:, None]] = lists.flatten().to_numpy()
    return filled.reshape(len(lists), parts, width)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def reassign(
    x: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray, moved: np.ndarray
) -> None:
    """Bring ``code`` and ``distance`` of the parts ``x`` up to date with ``entries``, of which
    only those marked in ``moved`` differ from the ones that they were taken from."""
    again = moved[code]
    if again.any():
        found = _distances(x[again], entries)
        code[again] = found.argmin(1)
        distance[again] = found.min(1)
    active = np.flatnonzero(moved)
    stayed = np.flatnonzero(~again)
    if len(active) and len(stayed):
        found = _distances(x[stayed], entries[active])
        entry, least = active[found.argmin(1)], found.min(1)
        held = distance[stayed]
        nearer = (least < held) | ((least == held) & (entry < code[stayed]))
        code[stayed[nearer]], distance[stayed[nearer]] = entry[nearer], least[nearer]


def _assign(books: np.ndarray, moved: np.ndarray, columns: list[str]) -> Callable:
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _CHUNK):
                batch = whole.slice(start, _CHUNK)
                x = _parts(batch["values"], parts, width)
                codes = np.zeros((len(x), parts), np.int64)
                distances = np.zeros((len(x), parts), np.int64)
                if "codes" in batch.schema.names:
                    codes[:] = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                    distances[:] = batch["distances"].flatten().to_numpy().reshape(-1, parts)
                for p in range(parts):
                    code, distance = codes[:, p].copy(), distances[:, p].copy()
                    reassign(x[:, p], code, distance, books[p], moved[p])
                    codes[:, p], distances[:, p] = code, distance
                ends = np.arange(0, codes.size + 1, parts, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch[c] for c in columns]
                    + [
                        pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                        pa.ListArray.from_arrays(ends, pa.array(distances.ravel())),
                    ],
                    [*columns, "codes", "distances"],
                )

    return run


def _sums(parts: int, entries: int, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((parts * entries), np.int64)
        total = np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _parts(batch["values"], parts, width).reshape(-1, width)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
            slot = (codes + np.arange(parts) * entries).ravel()
            count += np.bincount(slot, minlength=len(count))
            np.add.at(total, slot, x)
        used = np.flatnonzero(count)
        ends = np.arange(0, len(used) * width + 1, width, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(used),
                pa.array(count[used]),
                pa.ListArray.from_arrays(ends, pa.array(total[used].ravel())),
            ],
            ["slot", "n", "total"],
        )

    return run


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every entry in use has moved to the mean of its parts."""
    parts, entries, width = books.shape
    sums = state.select("values", "codes").mapInArrow(
        _sums(parts, entries, width), "slot long, n long, total array<long>"
    )
    rows = (
        sums.groupBy("slot")
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total"))
        .collect()
    )
    flat = books.reshape(-1, width).copy()
    for row in rows:
        flat[row["slot"]] = np.array(row["total"], np.int64) // row["n"]
    return flat.reshape(books.shape)


def encode_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes ``key, label, codes, distances`` of all usable vectors, and the codebooks.

    ``codes`` holds one byte for each part, the index of its entry; ``distances`` the parts' squared
    distances from their entries. The codebooks are an array by part, entry and component. A part
    position's codebook starts as that part of the vectors with the smallest keys.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    whole = vectors.select(
        F.col(key).alias("key"), F.col(label).alias("label"), _whole_numbers(F.col(vector)).alias("values")
    )
    state = _written(whole.where("values IS NOT NULL").withColumn("size", F.size("values")))
    length = state.agg(F.max("size")).first()[0] or 0
    width = max(-(-length // parts), 1)
    first = state.orderBy(F.col("key").asc_nulls_last(), "values").limit(entries).select("values").collect()
    start = _parts(pa.array([r["values"] for r in first], pa.list_(pa.int32())), parts, width)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    kinds = {f.name: f.dataType.simpleString() for f in state.schema.fields}
    kept = f"key {kinds['key']}, label {kinds['label']}"
    state = state.select("key", "label", "values")
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds if len(first) else 0):
        state = _written(state.mapInArrow(_assign(books, moved, ["key", "label", "values"]), f"{kept}, {_STATE}"))
        means = _means(state, books)
        moved = (means != books).any(2)
        books = means
    coded = state.mapInArrow(
        _assign(books, moved, ["key", "label"]), f"{kept}, codes binary, distances array<long>"
    )
    return _written(coded), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with each vector's ``error`` and the sum of it over its label in ``label_error``."""
    total = F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x)
    errors = coded.withColumn("error", total)
    by_label = errors.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return errors.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
