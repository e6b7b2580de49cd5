"""Token-id files with constant-time access by document key.

``write_token_files`` encodes texts and writes them in key order. Layout below the output folder:

* ``shards/part-*``: the ids of all documents of a key range, one after the other, as plain
  little-endian integers (16 bits when the vocabulary allows, else 32), each document followed by
  the end id. After the last document come the shard's index, the index length in 8 bytes and one
  more end id.
* ``catalog``: Parquet with one row per shard: its keys' range and where its ids start.

The index is a minimal perfect hash: keys fall into buckets, each bucket stores the displacement
that sends its keys to free slots, and a slot holds a fingerprint of its key, the record number
and how many records share the key. Spark writes the shards with its text writer (a document is a
"line" whose line end is the end id), so they can live in any storage that Spark reaches and
tasks lost on the way are committed once.

Nulls and odd rows: a null text is empty, so only its end id is stored; rows with a null key come
first and are found by scans, not by key; rows that share a key lie next to each other and are
found together; an empty table gives no shards. Only the key and text columns are read.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.text_encoder import encoder

SHARD_BYTES = 16 << 20  # text per shard, about
_GOLDEN = 0x9E3779B97F4A7C15


def _mix(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each key under a seed."""
    x = keys.view(np.uint64) + np.asarray(seed).astype(np.uint64) * np.uint64(_GOLDEN)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def displacements(keys: np.ndarray) -> np.ndarray:
    """Per bucket the seed that sends its keys to free slots, or -1 - slot for a single key."""
    n = len(keys)
    table = np.zeros(n, np.int64)
    bucket = (_mix(keys, 0) % np.uint64(max(n, 1))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, first, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
    taken = np.zeros(n, bool)
    for k in np.argsort(-sizes, kind="stable").tolist():
        if sizes[k] == 1:
            break
        own = keys[order[first[k] : first[k] + sizes[k]]]
        seed = 1
        while True:  # several seeds at a time; the first that fits is kept
            seeds = np.arange(seed, seed + 16)
            slots = (_mix(own[None, :], seeds[:, None]) % np.uint64(n)).astype(np.int64)
            free = ~taken[slots].any(1) & (np.diff(np.sort(slots, 1), axis=1) > 0).all(1)
            if free.any():
                at = int(np.argmax(free))
                taken[slots[at]] = True
                table[names[k]] = seeds[at]
                break
            seed += 16
    single = names[sizes == 1]
    table[single] = -1 - np.flatnonzero(~taken)[: len(single)]
    return table


def slots_of(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The slot of each key; keys that were not indexed get an arbitrary one."""
    n = np.uint64(len(table))
    seed = table[(_mix(keys, 0) % n).astype(np.int64)]
    return np.where(seed < 0, -1 - seed, (_mix(keys, np.maximum(seed, 0)) % n).astype(np.int64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 0x5EED) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray, n_null: int, sizes: np.ndarray) -> bytes:
    """The index of a shard whose records have these keys (sorted, after ``n_null`` null ones)."""
    unique, first, count = np.unique(keys, return_index=True, return_counts=True)
    table = displacements(unique)
    slot = slots_of(unique, table) if len(unique) else np.zeros(0, np.int64)
    arrays = {"displacement": table, "keys": keys, "sizes": sizes, "n_null": np.array(n_null)}
    for name, values in (
        ("fingerprint", _fingerprints(unique)),
        ("record", first + n_null),
        ("count", count),
    ):
        arrays[name] = np.zeros_like(values)
        arrays[name][slot] = values
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


class Shard:
    """A shard's bytes with its index."""

    def __init__(self, content: memoryview, dtype: str):
        width = np.dtype(dtype).itemsize
        tail = len(content) - width - 8
        size = int.from_bytes(content[tail : tail + 8], "little")
        index = np.load(io.BytesIO(content[tail - size : tail]))
        self.index = {name: index[name] for name in index.files}
        self.ends = np.cumsum(self.index["sizes"])
        self.ids = np.frombuffer(content, dtype, int(self.ends[-1]))

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records of each key; 0 records when it is not here."""
        if not len(self.index["displacement"]):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        slot = slots_of(keys, self.index["displacement"])
        same = self.index["fingerprint"][slot] == _fingerprints(keys)
        return self.index["record"][slot], np.where(same, self.index["count"][slot], 0)

    def record(self, k: int) -> np.ndarray:
        """The ids of record ``k``, its end id included."""
        return self.ids[self.ends[k] - self.index["sizes"][k] : self.ends[k]]

    def documents(self) -> Iterator[tuple[int | None, int]]:
        """(key, record) of every document, in order, the keys looked up in the index."""
        yield from ((None, k) for k in range(int(self.index["n_null"])))
        keys = np.unique(self.index["keys"])
        for key, first, count in zip(keys.tolist(), *(x.tolist() for x in self.locate(keys))):
            yield from ((key, first + k) for k in range(count))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 1,
    dtype: str = "<u2",
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode ``docs`` with the tokenizer file and write shards and catalog below ``path``."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, dtype).encode
        width = np.dtype(dtype).itemsize
        keys, sizes, n_null = [], [], 0
        for batch in _slices(batches):
            ids = [encode(t) for t in batch["text"].to_pylist()]
            n_null += batch["key"].null_count
            keys.append(batch["key"].drop_null().to_numpy(zero_copy_only=False).astype(np.int64))
            sizes += [len(x) // width + 1 for x in ids]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["value"])
        if sizes:
            index = build_index(np.concatenate(keys), n_null, np.array(sizes, np.int64))
            last = index + len(index).to_bytes(8, "little")
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary())], ["value"])

    end = np.array([end_id], dtype).tobytes().decode("latin-1")
    (
        rows.repartitionByRange(max(1, -(-total // shard_bytes)), "key")
        .sortWithinPartitions("key")
        .mapInArrow(pack, "value binary")
        .select(F.col("value").cast("string"))
        .write.options(lineSep=end, encoding="ISO-8859-1", compression="none")
        .text(f"{path}/shards")
    )
    spark = docs.sparkSession

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, shard in _shards(batches, dtype):
            keys = shard.index["keys"]
            ends = [int(keys[0]), int(keys[-1])] if len(keys) else [None, None]
            row = [file, int(file.split("part-")[1][:5]), *ends, len(shard.ends), len(shard.ids)]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], schema=_CATALOG)

    shards = _contents(spark, path).mapInArrow(
        describe, "file string, part long, first_key long, last_key long, n_docs long, n_tokens long"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(
        f"{path}/catalog"
    )


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to hold fewer texts as Python objects at a time."""
    for batch in batches:
        yield from (batch.slice(k, rows) for k in range(0, len(batch), rows))


_CATALOG = pa.schema(
    [("file", pa.string())]
    + [(c, pa.int64()) for c in ("part", "first_key", "last_key", "n_docs", "n_tokens")]
)


def _contents(spark: SparkSession, path: str | list[str]) -> DataFrame:
    files = [f"{path}/shards"] if isinstance(path, str) else path
    return spark.read.format("binaryFile").load(files).where("length > 0").select("path", "content")


def _shards(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[tuple[str, Shard]]:
    for batch in batches:
        for path, content in zip(batch[0].to_pylist(), batch[1]):
            yield unquote(path.rpartition("/")[2]), Shard(memoryview(content.as_buffer()), dtype)


def scan_documents(spark: SparkSession, path: str, dtype: str = "<u2") -> DataFrame:
    """Every document in the files: ``key, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end id, and the
    checksum is taken over the ids as 32-bit little-endian integers.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, shard in _shards(batches, dtype):
            sizes, ends = shard.index["sizes"].tolist(), shard.ends.tolist()
            found = list(shard.documents())
            yield pa.RecordBatch.from_pydict(
                {
                    "file": pa.array([file] * len(found)),
                    "key": pa.array([key for key, _ in found], pa.int64()),
                    "at": pa.array([ends[k] - sizes[k] for _, k in found], pa.int64()),
                    "n_tokens": pa.array([sizes[k] for _, k in found], pa.int64()),
                    "ids_crc32": pa.array(
                        [zlib.crc32(shard.record(k).astype("<u4")) for _, k in found], pa.int64()
                    ),
                }
            )

    documents = _contents(spark, path).mapInArrow(
        check, "file string, key long, at long, n_tokens long, ids_crc32 long"
    )
    catalog = spark.read.parquet(f"{path}/catalog").select("file", "start")
    return documents.join(catalog, "file").select(
        "key", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def fetch_documents(
    spark: SparkSession, path: str, keys: list[int], dtype: str = "<u2"
) -> DataFrame:
    """``key, ids`` of the documents with these keys, opening only the shards that can hold them."""
    catalog = spark.read.parquet(f"{path}/catalog")
    wanted = np.unique(np.array(keys, np.int64))
    between = [F.lit(k).between(F.col("first_key"), F.col("last_key")) for k in wanted.tolist()]
    touched = F.lit(False)
    for condition in between:
        touched = touched | condition
    files = [f"{path}/shards/{r.file}" for r in catalog.where(touched).select("file").collect()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in _shards(batches, dtype):
            rows = [
                (key, shard.record(first + k).tolist())
                for key, first, count in zip(wanted.tolist(), *(x.tolist() for x in shard.locate(wanted)))
                for k in range(count)
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    "key": pa.array([k for k, _ in rows], pa.int64()),
                    "ids": pa.array([i for _, i in rows], pa.list_(pa.int32())),
                }
            )

    if not files:
        return spark.createDataFrame([], "key long, ids array<int>")
    return _contents(spark, files).mapInArrow(fetch, "key long, ids array<int>")
