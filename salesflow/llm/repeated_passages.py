"""Removing passages that an earlier document already has, by prefix-free parsing.

A passage is any run of 50 bytes. Every text is cut into overlapping phrases: a rolling hash over
16-byte grams picks one trigger inside each 50-byte window (the lowest hash, the leftmost of
equals), and the windows with the same trigger form a phrase. Triggers depend on nothing but the
window, so a repeated passage is parsed alike wherever it stands, and every window lies in exactly
one phrase. In repetitive text the same phrases come again and again:

1. The parse: each distinct phrase is looked up once among all texts, with the first document
   that has it. Later documents lose the whole phrase.
2. The dictionary: distinct phrases that share a trigger and its surroundings can still share
   windows, as at the ends of a repeated passage. Their 50-byte suffixes are sorted; equal
   neighbours, taken in document order, show which windows an earlier document has.

Texts are grouped in batches that every step parses anew, and only hashes and marks travel
between steps. Phrases met several times in a batch are sent once, so a phrase that fills a third
of the corpus is one entry a batch.

Nulls and odd rows: a null text is empty; a null key counts as later than every other key; rows
that share a key are never earlier than each other; an empty table gives no rows. Only the key and
text columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.spans import Spans, mix

LENGTH = 50
GRAM = 16
BATCH_BYTES = 4 << 20
MIN_BATCHES = 64
_SIDE = (LENGTH - GRAM) // 2  # a window holds this many bytes before or after its trigger
_LAST = np.iinfo(np.int64).max
_POSITION = np.uint64((1 << 32) - 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` adjacent values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


class Parse:
    """The phrases of a batch of texts: where they stand and which distinct ones there are."""

    def __init__(self, batch: pa.Table, n_shards: int):
        keys = batch["key"].fill_null(_LAST).to_numpy().astype(np.int64)
        texts = [t or b"" for t in batch["text"].to_pylist()]
        order = np.argsort(keys, kind="stable")
        self.rows = order
        self.texts = [texts[k] for k in order.tolist()]
        self.keys = keys[order]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.begin = np.cumsum(sizes) - sizes
        self.flat = np.frombuffer(b"".join(self.texts), np.uint8)
        parts = [np.zeros((6, 0), np.uint64)]
        cut = 0  # parse about a megabyte at a time, always whole texts
        for k in range(len(sizes)):
            if k + 1 == len(sizes) or self.begin[k] + sizes[k] - self.begin[cut] >= 1 << 20:
                parts.append(self._phrases(cut, k + 1, sizes))
                cut = k + 1
        first, last, self_hash, left, right, shard = np.concatenate(parts, axis=1)
        self.first, self.last = first.astype(np.int64), last.astype(np.int64)
        self.owner = np.searchsorted(self.begin, self.first, "right") - 1
        shard = (shard % np.uint64(n_shards)).astype(np.int64)
        # Distinct phrases by shard; texts are in key order, so the first one is the earliest.
        by = np.lexsort((self_hash, shard))
        new = np.ones(len(by), bool)
        new[1:] = (self_hash[by][1:] != self_hash[by][:-1]) | (shard[by][1:] != shard[by][:-1])
        self.distinct = by[new]
        self.number = np.empty(len(by), np.int64)
        self.number[by] = np.cumsum(new) - 1
        self.shard = shard[self.distinct]
        self.entry_key = self.keys[self.owner[self.distinct]]
        self.entry = np.stack([x[self.distinct] for x in (self_hash, left, right)])

    def _phrases(self, start: int, end: int, sizes: np.ndarray) -> np.ndarray:
        offset = int(self.begin[start])
        flat = self.flat[offset : int(self.begin[end - 1] + sizes[end - 1])]
        if len(flat) < LENGTH:
            return np.zeros((6, 0), np.uint64)
        spans = Spans(flat)
        gram = np.arange(len(flat) - GRAM + 1)
        trigger = spans.hashes(gram, gram + GRAM)
        ranked = (trigger & ~_POSITION) | gram.astype(np.uint64)
        chosen = (_lowest(ranked, LENGTH - GRAM + 1) & _POSITION).astype(np.int64)
        inside = np.zeros(len(flat) + 1, np.int64)  # window starts that stay within one text
        long = np.flatnonzero(sizes[start:end] >= LENGTH) + start
        np.add.at(inside, self.begin[long] - offset, 1)
        np.add.at(inside, self.begin[long] - offset + sizes[long] - LENGTH + 1, -1)
        window = np.flatnonzero(np.cumsum(inside[: len(chosen)]))
        if not len(window):
            return np.zeros((6, 0), np.uint64)
        chosen = chosen[window]
        cut = np.flatnonzero((np.diff(chosen) != 0) | (np.diff(window) != 1)) + 1
        first, at = window[np.append(0, cut)], chosen[np.append(0, cut)]
        last = window[np.append(cut, len(window)) - 1]
        before, after = at - _SIDE, at + GRAM + _SIDE
        left = np.where(before >= first, spans.hashes(np.maximum(before, 0), at + GRAM), 0)
        right = np.where(after <= last + LENGTH, spans.hashes(at, np.minimum(after, len(flat))), 0)
        return np.stack(
            [
                (first + offset).astype(np.uint64),
                (last + offset).astype(np.uint64),
                spans.hashes(first, last + LENGTH),
                left >> np.uint64(32),
                right >> np.uint64(32),
                mix(trigger[at]),
            ]
        )

    def by_shard(self) -> list[tuple[int, slice]]:
        """Where each shard's entries lie among the distinct phrases."""
        names, first = np.unique(self.shard, return_index=True)
        ends = np.append(first[1:], len(self.shard))
        return [(n, slice(a, b)) for n, a, b in zip(names.tolist(), first.tolist(), ends.tolist())]


_SENT = pa.schema([("shard", pa.int64()), ("batch", pa.int64()), ("payload", pa.binary())])
_SENT_SQL = "shard long, batch long, payload binary"


def _send(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(x) for x in zip(*rows)], schema=_SENT) if rows else _SENT.empty_table()


def _entries(n_shards: int, batch: pa.Table) -> pa.Table:
    """The distinct phrases of a batch, sent to the shards of their triggers."""
    name, parse = batch["batch"][0].as_py(), Parse(batch, n_shards)
    rows = []
    for shard, part in parse.by_shard():
        phrase, left, right = parse.entry[:, part]
        sides = np.stack([left, right]).astype(np.uint32)
        rows.append((shard, name, phrase.tobytes() + sides.tobytes() + parse.entry_key[part].tobytes()))
    return _send(rows)


def _look_up(shard: pa.Table) -> pa.Table:
    """Per distinct phrase of each batch: 1 if an earlier document has it, 2 if its windows must
    still be compared with those of other phrases."""
    name, batches = shard["shard"][0].as_py(), shard["batch"].to_pylist()
    payloads = [x.as_buffer() for x in shard["payload"]]
    sizes = [len(p) // 24 for p in payloads]
    phrase = np.concatenate([np.frombuffer(p, np.uint64, n) for p, n in zip(payloads, sizes)])
    sides = np.concatenate(
        [np.frombuffer(p, np.uint32, 2 * n, 8 * n).reshape(2, n) for p, n in zip(payloads, sizes)], axis=1
    )
    key = np.concatenate([np.frombuffer(p, np.int64, n, 16 * n) for p, n in zip(payloads, sizes)])
    order = np.lexsort((key, phrase))
    new = np.ones(len(order), bool)
    new[1:] = phrase[order][1:] != phrase[order][:-1]
    heads = order[new]
    earliest = np.empty(len(order), np.int64)
    earliest[order] = key[heads][np.cumsum(new) - 1]
    mark = (key > earliest).astype(np.uint8)
    for side in sides:
        _, number, count = np.unique(side[heads], return_inverse=True, return_counts=True)
        mark[heads[(count[number] > 1) & (side[heads] != 0)]] = 2
    cuts = np.cumsum(sizes)[:-1]
    return _send([(name, b, m.tobytes()) for b, m in zip(batches, np.split(mark, cuts))])


def _marks(parse: Parse, sent: pa.Table) -> np.ndarray:
    marks = np.zeros(len(parse.distinct), np.uint8)
    where = dict(parse.by_shard())
    for shard, payload in zip(sent["shard"].to_pylist(), sent["payload"]):
        marks[where[shard]] = np.frombuffer(payload.as_buffer(), np.uint8)
    return marks


def _open_phrases(n_shards: int, batch: pa.Table, sent: pa.Table) -> pa.Table:
    """The text of phrases whose windows must be compared, sent to the shards of their triggers."""
    if not len(batch) or not len(sent):
        return _send([])
    name, parse = batch["batch"][0].as_py(), Parse(batch, n_shards)
    marks, rows = _marks(parse, sent), []
    for shard, part in parse.by_shard():
        at = np.flatnonzero(marks[part] == 2) + part.start
        if len(at):
            phrase = parse.distinct[at]
            first, last = parse.first[phrase], parse.last[phrase]
            text = b"".join(parse.flat[a : b + LENGTH].tobytes() for a, b in zip(first, last))
            sizes = (last - first + LENGTH).astype(np.int64)
            head = np.array([len(at)], np.int64).tobytes()
            rows.append((shard, name, head + parse.entry_key[at].tobytes() + sizes.tobytes() + text))
    return _send(rows)


def _sort_suffixes(shard: pa.Table) -> pa.Table:
    """Per open phrase one bit for each of its windows that an earlier document has."""
    name, batches = shard["shard"][0].as_py(), shard["batch"].to_pylist()
    keys, sizes, texts, counts = [], [], [], []
    for payload in shard["payload"]:
        data = payload.as_buffer()
        n = int(np.frombuffer(data, np.int64, 1)[0])
        keys.append(np.frombuffer(data, np.int64, n, 8))
        sizes.append(np.frombuffer(data, np.int64, n, 8 + 8 * n))
        texts.append(data.to_pybytes()[8 + 16 * n :])
        counts.append(n)
    key, size = np.concatenate(keys), np.concatenate(sizes)
    text = np.frombuffer(b"".join(texts), np.uint8)
    windows = size - LENGTH + 1
    phrase = np.repeat(np.arange(len(size)), windows)
    nth = np.arange(len(phrase)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = (np.cumsum(size) - size)[phrase] + nth
    suffix = np.ndarray((len(text) - LENGTH + 1,), f"V{LENGTH}", text, strides=(1,))[start]
    words = np.zeros((len(suffix), 56), np.uint8)  # as seven big-endian words, which sort fast
    words[:, :LENGTH] = suffix.view(np.uint8).reshape(-1, LENGTH)
    words = words.view(">u8").astype(np.uint64)
    order = np.lexsort((key[phrase], *words.T[::-1]))
    new = np.ones(len(order), bool)
    new[1:] = (words[order][1:] != words[order][:-1]).any(1)
    earliest = key[phrase][order[new]][np.cumsum(new) - 1]
    late = order[key[phrase][order] > earliest]
    bits = np.zeros(len(size), np.uint64)
    np.bitwise_or.at(bits, phrase[late], np.uint64(1) << nth[late].astype(np.uint64))
    return _send([(name, b, x.tobytes()) for b, x in zip(batches, np.split(bits, np.cumsum(counts)[:-1]))])


def _remove(n_shards: int, batch: pa.Table, sent: pa.Table) -> pa.Table:
    """The texts of a batch without what earlier documents have."""
    parse = Parse(batch, n_shards)
    by_kind = [sent.filter(pa.compute.equal(sent["kind"], k)) for k in (0, 1)]
    marks = _marks(parse, by_kind[0])
    windows = np.zeros(len(marks), np.uint64)
    where = dict(parse.by_shard())
    for shard, payload in zip(by_kind[1]["shard"].to_pylist(), by_kind[1]["payload"]):
        at = np.flatnonzero(marks[where[shard]] == 2) + where[shard].start
        windows[at] = np.frombuffer(payload.as_buffer(), np.uint64)
    number = parse.number
    whole = (marks[number] == 1) | (parse.keys[parse.owner] > parse.entry_key[number])
    cover = np.zeros(len(parse.flat) + 1, np.int64)
    np.add.at(cover, parse.first[whole], 1)
    np.add.at(cover, parse.last[whole] + LENGTH, -1)
    some = np.flatnonzero(~whole & (windows[number] != 0))
    for k in range(LENGTH - GRAM + 1):
        at = parse.first[some[(windows[number[some]] >> np.uint64(k) & np.uint64(1)) == 1]] + k
        np.add.at(cover, at, 1)
        np.add.at(cover, at + LENGTH, -1)
    gone = np.cumsum(cover[:-1]) > 0
    kept, spans = [], []
    for text, begin in zip(parse.texts, parse.begin.tolist()):
        own = gone[begin : begin + len(text)]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
        spans.append(edges.reshape(-1, 2).tolist())
        kept.append(parse.flat[begin : begin + len(text)][~own].tobytes() if len(edges) else text)
    return pa.Table.from_arrays(
        [
            batch["key"].combine_chunks().take(pa.array(parse.rows)),
            pa.array([len(t) for t in parse.texts], pa.int64()),
            pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            pa.array(kept, pa.binary()),
        ],
        ["key", "n_bytes", "removed", "kept"],
    )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, removed, kept`` per row: the size of the text, the [start, end) runs of
    bytes that a document with a smaller key has too, and the bytes that remain."""
    rows = docs.select(
        F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text")
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(MIN_BATCHES, -(-total // BATCH_BYTES))
    batches = rows.withColumn("batch", F.pmod(F.xxhash64("key"), F.lit(n)))
    texts = batches.groupBy("batch")
    marks = (
        texts.applyInArrow(lambda t: _entries(n, t), _SENT_SQL)
        .groupBy("shard")
        .applyInArrow(_look_up, _SENT_SQL)
    )
    windows = (
        texts.cogroup(marks.groupBy("batch"))
        .applyInArrow(lambda t, sent: _open_phrases(n, t, sent), _SENT_SQL)
        .groupBy("shard")
        .applyInArrow(_sort_suffixes, _SENT_SQL)
    )
    found = marks.withColumn("kind", F.lit(0)).unionAll(windows.withColumn("kind", F.lit(1)))
    return texts.cogroup(found.groupBy("batch")).applyInArrow(
        lambda t, sent: _remove(n, t, sent), "key long, n_bytes long, removed array<array<long>>, kept binary"
    ).withColumnRenamed("key", key)
