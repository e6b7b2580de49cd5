"""Text quality by the votes of similar labelled texts.

Texts become counts of hashed byte trigrams plus a mark of how much they repeat themselves. The
counts are weighted by rarity over the whole corpus and reduced to latent dimensions fitted on a
bounded sample of labelled texts. Each text is then compared exactly, by blocked cosine products,
with all of that sample, and its nearest neighbours vote, weighted by similarity.

Nulls and odd rows: null and empty texts are like nothing and get the sample's share of good
texts; null labels are not learnt from; repeated rows are scored each on its own; without any
label every score is 0.5. Only the key and text columns are read, and no other is an input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.spans import Spans

TERMS = 2048
REPEAT_STEPS = 8
SAMPLE = 4000
LATENT = 64
NEIGHBOURS = 15
_CHUNK = 1 << 20


def count_terms(texts: list[bytes], marks: bool = True) -> Iterator[np.ndarray]:
    """Term counts of a few texts at a time: trigrams, then one mark for self-repetition.

    Without ``marks`` only the trigrams.
    """
    start = 0
    size = 0
    for k, t in enumerate(texts):
        size += len(t)
        if size >= _CHUNK or k - start >= 255 or k + 1 == len(texts):
            chunk = texts[start : k + 1]
            counts, flat, owner = _trigrams(chunk)
            yield np.concatenate([counts, _repeats(flat, owner, len(chunk))], axis=1) if marks else counts
            start, size = k + 1, 0


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram counts; the joined texts, two zero bytes after each; and the text of every byte."""
    n = len(texts)
    flat = np.frombuffer(b"\0\0".join(texts) + b"\0\0", np.uint8)
    owner = np.repeat(np.arange(n), [len(t) + 2 for t in texts])
    b = flat.astype(np.uint32)
    trigram = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(21)
    real = (flat[:-2] != 0) & (flat[1:-1] != 0) & (flat[2:] != 0)
    place = owner[:-2][real] * TERMS + trigram[real]
    counts = np.bincount(place, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    return counts, flat, owner


def _repeats(flat: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One mark per text: of its 24-byte stretches, at every position, how many came before."""
    at = np.flatnonzero(owner[:-25] == owner[25:])  # two zero bytes follow the text
    repeats = np.zeros((n, REPEAT_STEPS), np.float32)
    if len(at):
        # The text number in the low bits keeps the texts apart.
        seen = Spans(flat).hashes(at, at + 24) << np.uint64(8) | owner[at].astype(np.uint64)
        seen.sort()
        new = np.append(True, seen[1:] != seen[:-1])
        distinct = np.bincount((seen[new] & np.uint64(255)).astype(np.int64), minlength=n)
        total = np.bincount(owner[at], minlength=n)
        share = 1 - distinct / np.maximum(total, 1)
        repeats[np.arange(n), (share * (REPEAT_STEPS - 0.01)).astype(int)] = total > 0
    return repeats


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of the weighted terms, with a fixed share for the repetition mark."""
    terms = np.log1p(counts[:, :TERMS]) * rarity
    terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
    return np.concatenate([terms, counts[:, TERMS:]], axis=1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _bytes(column: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in column.to_pylist()]


def _term_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency of every trigram slot over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for counts in count_terms(_bytes(batch[0]), marks=False):
                found += (counts > 0).sum(0)
                n += len(counts)
        yield pa.RecordBatch.from_pydict({"slot": np.arange(TERMS + 1), "n": np.append(found, n)})

    rows = docs.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n"))
    counts = np.zeros(TERMS + 1)
    for slot, n in rows.collect():  # one row per slot, whatever the corpus
        counts[slot] = n
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32) + 0.1


def _labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, sample: int):
    """Term counts and labels of at most ``sample`` labelled texts, drawn by a hash of the key."""
    chosen = (
        labels.select(F.col(key).alias("k"), F.col("label").cast("double"))
        .dropna()
        .orderBy(F.xxhash64("k"), "k")
        .limit(sample)
    )
    rows = docs.select(F.col(key).alias("k"), text).join(F.broadcast(chosen), "k").select("k", "label", text)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [x.tobytes() for counts in count_terms(_bytes(batch[2])) for x in counts]
            yield pa.RecordBatch.from_arrays(
                [batch[0].cast(pa.string()), batch[1], pa.array(terms, pa.binary())], ["k", "label", "terms"]
            )

    found = sorted(rows.mapInArrow(describe, "k string, label double, terms binary").collect())
    width = TERMS + REPEAT_STEPS
    terms = np.frombuffer(b"".join(r.terms for r in found), np.float32).reshape(-1, width)
    return terms, np.array([r.label for r in found])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    sample: int = SAMPLE,
) -> DataFrame:
    """``key, score`` per row of ``docs``: how likely its label is 1.

    ``labels`` holds ``key`` and ``label`` (0 or 1). At most ``sample`` of them are learnt from,
    so what is sent to every task has a fixed size.
    """
    terms, votes = _labelled_sample(docs, labels, key, text, sample)
    rarity = _term_rarity(docs, text)
    known = _weigh(terms, rarity)
    _, axes = np.linalg.eigh(known.T @ known)
    axes = np.ascontiguousarray(axes[:, -LATENT:]).astype(np.float32)
    model = docs.sparkSession.sparkContext.broadcast((rarity, axes, _unit(known @ axes), votes))
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, axes, known, votes = model.value
        k = min(NEIGHBOURS, len(votes))
        usual = votes.mean() if k else 0.5
        for batch in batches:
            scores = [np.zeros(0)]
            for counts in count_terms(_bytes(batch[1])):
                if not k:
                    scores.append(np.full(len(counts), usual))
                    continue
                alike = _unit(_weigh(counts, rarity) @ axes) @ known.T
                near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(alike, near, 1), 0).astype(float)
                total = weight.sum(1)
                mean = (weight * votes[near]).sum(1) / np.maximum(total, 1e-9)
                scores.append(np.clip(np.where(total > 1e-6, mean, usual), 0, 1))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(np.concatenate(scores))], ["key", "score"])

    return (
        docs.select(F.col(key), F.col(text))
        .mapInArrow(score, f"key {kind}, score double")
        .withColumnRenamed("key", key)
    )
