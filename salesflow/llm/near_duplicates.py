"""Near-duplicate documents by weighted MinHash, banding and an exact check.

Two documents are linked when the weighted Jaccard similarity of their five-word shingles (each
weighing as often as it occurs) is 0.8 or more; linked documents form classes. Texts with the same
words are one class from the start and are searched for only once. Candidates share a band of
their DartMinHash signatures. In each such bucket, every text is first compared with the bucket's two
outermost keys, which settles most buckets at two comparisons a member. Where a bucket still holds
texts of different classes, all of those are compared with each other, a block against a block, so
that every two texts that share a bucket are either in one class or known to be unlike.

Nulls and odd rows: a null text, or one without words, is a class of its own; a text of fewer than
five words is one shingle; repeated rows fall in one class; a null key keeps its row and gets the
class of its text; an empty table gives no rows. Only the key and text columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.components import connected_components
from salesflow.llm.dart_minhash import band_keys, dart_signatures
from salesflow.llm.folding import fold_words
from salesflow.llm.spans import Spans
from salesflow.sources.scratch import ROW, numbered_rows

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 36, 7
BLOCK, BLOCK_BYTES = 512, 2 << 20  # texts of a bucket that are compared at a time
_CHUNK = 1 << 20
_COLUMNS = 1 << 12


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of folded texts: hash, number of occurrences, and text number."""
    flat = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    spaces = np.flatnonzero(flat == 32)
    owner = np.searchsorted(np.cumsum(size), spaces, "right")
    words = np.bincount(owner, minlength=len(texts)) - 1  # a text has one space more than words
    first = np.cumsum(words + 1) - words - 1
    count = np.where(words > 0, np.maximum(words - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), count)
    start = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    end = start + np.minimum(words[text], SHINGLE)
    hashes = Spans(flat).hashes(spaces[start], spaces[end] + 1)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.append(at, len(text))), text[at]


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for t in texts:
        chunk.append(t)
        size += len(t)
        if size >= _CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = [fold_words((t or "").encode()) for t in batch["text"].to_pylist()]
        bands = [np.zeros((0, BANDS), np.uint64)]
        for chunk in _chunks(folded):
            element, count, owner = shingles(chunk)
            signature = dart_signatures(element, count.astype(float), owner, len(chunk), BANDS * ROWS)
            bands.append(band_keys(signature, BANDS))
        flat = pa.array(np.concatenate(bands).view(np.int64).ravel())
        words = [hashlib.blake2b(t, digest_size=16).digest() if len(t) > 1 else None for t in folded]
        yield pa.RecordBatch.from_arrays(
            [
                batch["row"],
                batch["key"],
                pa.array(words, pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat),
                pa.array([len(t) for t in folded], pa.int64()),
            ],
            ["row", "key", "words", "bands", "bytes"],
        )


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    hashes, count, owner = shingles([fold_words(a.encode()), fold_words(b.encode())])
    order = np.argsort(hashes, kind="stable")
    hashes, count = hashes[order], count[order]
    same = np.flatnonzero(hashes[1:] == hashes[:-1])
    shared = np.minimum(count[same], count[same + 1]).sum()
    return float(shared / max(count.sum() - shared, 1))


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch["text_a"].to_pylist(), batch["text_b"].to_pylist()
        alike = [similarity(x, y) >= SIMILARITY for x, y in zip(a, b)]
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def shared_shingles(hashes: np.ndarray, count: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For every two of ``n`` texts, how many shingles they share, repeats included."""
    _, element, texts = np.unique(hashes, return_inverse=True, return_counts=True)
    common = texts[element] > 1
    element, count, owner = element[common], count[common], owner[common]
    # The k-th occurrence of a shingle is a column of its own, so shared ones add up in a product.
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, element, count)
    first = np.cumsum(most) - most
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    column = np.repeat(first[element], count) + nth
    order = np.argsort(column, kind="stable")
    column, owner = column[order], np.repeat(owner, count)[order]
    shared = np.zeros((n, n))
    for low in range(0, int(most.sum()), _COLUMNS):
        at = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        held = np.zeros((n, _COLUMNS), np.float32)
        held[owner[at], column[at] - low] = 1
        shared += held @ held.T
    return shared


def _class_links(block: pa.Table) -> pa.Table:
    """Links ``a, b`` between the classes of the texts in ``block``, as few as join them."""
    folded = [fold_words(t.encode()) for t in block["text"].to_pylist()]
    hashes, count, owner = shingles(folded)
    shared = shared_shingles(hashes, count, owner, len(folded))
    weight = np.bincount(owner, count, len(folded))
    alike = shared / np.maximum(weight[:, None] + weight - shared, 1) >= SIMILARITY
    classes = block["class_id"].to_pylist()
    joined = {c: c for c in classes}
    links = []
    for i, j in zip(*np.nonzero(np.triu(alike, 1))):
        a, b = classes[i], classes[j]
        while joined[a] != a:
            a = joined[a]
        while joined[b] != b:
            b = joined[b]
        if a != b:
            joined[max(a, b)] = min(a, b)
            links.append((min(a, b), max(a, b)))
    return pa.table({k: pa.array([x[i] for x in links], pa.int64()) for i, k in enumerate("ab")})


def _links_left(texts: DataFrame, classes: DataFrame, ends: DataFrame, rows: DataFrame) -> DataFrame:
    """Links ``a, b`` between classes whose texts share a bucket and were not compared so far."""
    held = texts.join(classes, "node", "left").select(
        "node", F.coalesce("class_id", "node").alias("class_id"), "bytes", F.explode("bands").alias("bucket")
    )
    # The outermost texts have been compared with all others, so three texts leave no pair.
    rest = (
        held.join(ends.where("n > 3"), "bucket")
        .where("node <> low AND node <> high")
        .select("bucket", "node", "class_id", "bytes")
        .checkpoint()
    )
    by_class = rest.groupBy("bucket", "class_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bytes").alias("bytes"),
        F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
    )

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK, size / BLOCK_BYTES)).cast("int")

    largest = F.max(F.struct("n", "class_id", "bytes"))
    n, size = F.sum("n"), F.sum("bytes")
    mixed = (
        by_class.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("classes"),
            largest["class_id"].alias("main"),
            # A small bucket is one block; else its largest class, alike already, has its own.
            F.when(blocks(n, size) <= 2, 0).otherwise(blocks(largest["n"], largest["bytes"])).alias("main_blocks"),
            F.when(blocks(n, size) <= 2, 1)
            .otherwise(blocks(n - largest["n"], size - largest["bytes"]))
            .alias("blocks"),
            n.alias("n"),
            F.bit_xor("x").alias("x"),
            F.bit_xor("y").alias("y"),
        )
        .where("classes > 1")
        # Buckets with the same texts are looked at once.
        .groupBy("n", "x", "y")
        .agg(F.min(F.struct("bucket", "main", "main_blocks", "blocks")).alias("b"))
        .select("b.*")
    )
    in_main = (F.col("class_id") == F.col("main")) & (F.col("main_blocks") > 0)
    number = F.xxhash64("node", F.lit(2))
    own = F.when(in_main, F.col("blocks") + F.pmod(number, F.greatest("main_blocks", F.lit(1))))
    own = own.otherwise(F.pmod(number, "blocks")).cast("int")
    last = F.when(in_main, F.col("blocks")).otherwise(F.col("blocks") + F.col("main_blocks")) - 1
    met = (
        rest.join(mixed, "bucket")
        .select("bucket", "node", "class_id", own.alias("own"), last.alias("last"))
        .join(rows.select(F.col("row").alias("node"), "text"), "node")
        .select("bucket", "class_id", "text", "own", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
    )
    return (
        met.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "class_id", "text")
        .groupBy("bucket", "i", "j")
        .applyInArrow(_class_links, "a long, b long")
        .distinct()
        .checkpoint()
    )


def _classes_of_rows(numbered: DataFrame, key: str, text: str) -> DataFrame:
    """``row, key, first_row, class_id`` per row: the row that stands for its class, and its key.

    That is the row with the smallest key; null keys come last.
    """
    rows = numbered.select(F.col(ROW).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    signed = rows.mapInArrow(
        _signatures, f"row long, key {kind}, words binary, bands array<long>, bytes long"
    ).checkpoint()
    # One row per distinct sequence of words; only these are compared.
    texts = (
        signed.where("words IS NOT NULL")
        .groupBy("words")
        .agg(
            F.min("row").alias("node"),
            F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")).alias("first"),
            F.first("bands").alias("bands"),
            F.first("bytes").alias("bytes"),
        )
        .checkpoint()
    )
    members = texts.select("node", F.explode("bands").alias("bucket"))
    ends = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
        .checkpoint()
    )
    hubs = ends.select("bucket", F.explode(F.array("low", "high")).alias("a"))
    pairs = (
        members.join(hubs, "bucket")
        .where("a <> node")
        .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
        .distinct()
    )
    links = (
        pairs.join(rows.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
        .join(rows.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_alike, "a long, b long")
    )
    classes = connected_components(links)
    wider = connected_components(_links_left(texts, classes, ends, rows)).toDF("class_id", "wider_id")
    named = (
        texts.join(classes, "node", "left")
        .select("words", "first", F.coalesce("class_id", "node").alias("class_id"))
        .join(wider, "class_id", "left")
        .select("words", "first", F.coalesce("wider_id", "class_id").alias("class"))
    )
    firsts = named.groupBy("class").agg(F.min("first").alias("stands"))
    named = named.join(firsts, "class").select("words", "stands")
    alone = F.col("stands").isNull()
    return signed.select("row", "key", "words").join(named, "words", "left").select(
        "row",
        "key",
        F.when(alone, F.col("row")).otherwise(F.col("stands.row")).alias("first_row"),
        F.when(alone, F.col("key")).otherwise(F.col("stands.key")).alias("class_id"),
    )


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, class_id`` for every row: the smallest key among the documents it is linked to."""
    classes = _classes_of_rows(numbered_rows(docs.select(key, text)), key, text)
    return classes.select(F.col("key").alias(key), "class_id")


def keep_one_per_class(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each class (smallest key, nulls last), with all its columns."""
    numbered = numbered_rows(docs)
    kept = _classes_of_rows(numbered, key, "text").where("row = first_row").select(F.col("row").alias(ROW))
    return numbered.join(kept, ROW, "left_semi").drop(ROW)
