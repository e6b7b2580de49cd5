"""Finding benchmark passages in documents, and dropping the documents that hold them.

Benchmark items are cut into windows of 13 consecutive words; an item with fewer words is one
window. A Wu-Manber search finds every occurrence of every window in every text. Words are runs
of letters, digits and non-ASCII characters after lower-casing A-Z, so punctuation and layout
do not hide a passage.

Nulls and odd rows: a null text has no words and no hits; null or wordless items give no windows;
items with the same id or text count as they are; repeated documents are judged each on its own;
empty tables give no rows or no hits. Only the key and text columns are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.folding import fold_words
from salesflow.llm.word_search import PatternSet
from salesflow.sources.scratch import ROW, numbered_rows

WINDOW = 13
BLOCK_BYTES = 16 << 20  # benchmark text searched for at a time
_BREAK = b" \xff "  # between texts; 0xFF never occurs in UTF-8, so nothing matches across it

def item_windows(text: str | None, size: int = WINDOW) -> set[bytes]:
    """The windows of one benchmark item, as folded words."""
    words = fold_words((text or "").encode()).split()
    if not words:
        return set()
    return {
        b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))
    }


def _item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[dict[bytes, list[str]]]:
    """Windows with their items, a bounded amount of benchmark text at a time."""
    block, size = defaultdict(list), 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        for window in item_windows(row[1]):
            block[window].append("" if row[0] is None else row[0])
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = defaultdict(list), 0
    yield block


def _search(texts: list[bytes], patterns: PatternSet) -> Iterator[tuple[int, list[int], set[int]]]:
    """Per text: its number of words, the word numbers hit, and the patterns that occur."""
    raw = fold_words(_BREAK.join(texts)) if texts else b""
    flat = np.frombuffer(raw, np.uint8)
    starts = np.flatnonzero(flat[:-1] == 32) + 1
    breaks = np.flatnonzero(flat[starts] == 255)
    first = np.concatenate([[0], breaks + 1])  # number of each text's first word
    end = np.concatenate([breaks, [len(starts)]])
    found = patterns.find(raw)
    if found:
        at = np.array([x for x, _ in found])
        size = np.array([patterns.patterns[k].count(b" ") - 1 for _, k in found])
        begin = np.searchsorted(starts, at + 1)
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + size, -1)
        hit = np.flatnonzero(np.cumsum(cover[:-1]))
        owner = np.searchsorted(first, begin, "right") - 1
    else:
        hit = owner = np.zeros(0, np.int64)
    by_text = defaultdict(set)
    for text, (_, k) in zip(owner.tolist(), found):
        by_text[text].add(k)
    cuts = np.searchsorted(hit, np.stack([first, end]))
    for i, n in enumerate((end - first).tolist()):
        yield n, (hit[cuts[0, i] : cuts[1, i]] - first[i]).tolist(), by_text.get(i, set())


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document: ``key, n_words, hit_words`` (word numbers) and ``items`` (their ids).

    Benchmarks are small next to a corpus, yet nothing here relies on that: their windows are
    sent out in blocks of bounded size, and each block is one more pass over the texts.
    """
    spark = docs.sparkSession
    blocks = _item_blocks(benchmark, item, item_text)
    block, later = next(blocks), next(blocks, None)
    if later is not None and key != ROW:
        # The hits of several blocks are put together row by row, whatever the keys are.
        numbered = numbered_rows(docs.select(key, text))
        found = find_passages(numbered, benchmark, ROW, text, item, item_text)
        return numbered.select(ROW, key).join(found, ROW).drop(ROW)
    kind = docs.schema[key].dataType.simpleString()
    result = None
    for block in chain([block], [] if later is None else [later], blocks):
        windows = spark.sparkContext.broadcast(dict(block))

        def search(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            found = windows.value
            patterns = PatternSet(list(found))
            for batch in batches:
                rows = list(_search([(t or "").encode() for t in batch[1].to_pylist()], patterns))
                items = [sorted({i for k in ks for i in found[patterns.patterns[k]]}) for _, _, ks in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[0],
                        pa.array([n for n, _, _ in rows[: len(batch)]], pa.int64()),
                        pa.array([h for _, h, _ in rows[: len(batch)]], pa.list_(pa.int32())),
                        pa.array(items[: len(batch)], pa.list_(pa.string())),
                    ],
                    ["key", "n_words", "hit_words", "items"],
                )

        part = docs.select(F.col(key), F.col(text)).mapInArrow(
            search, f"key {kind}, n_words long, hit_words array<int>, items array<string>"
        )
        if result is None:
            result = part
        else:  # a later block of a very large benchmark
            result = (
                result.unionAll(part)
                .groupBy("key")
                .agg(
                    F.max("n_words").alias("n_words"),
                    F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                )
            )
    return result.withColumnRenamed("key", key)


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when at least a twentieth of its words lie in windows."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    numbered = numbered_rows(docs)
    found = find_passages(numbered, benchmark, ROW)
    bad = found.where(contaminated(F.size("hit_words"), F.col("n_words"))).select(ROW)
    return numbered.join(bad, ROW, "left_anti").drop(ROW)
