"""Vector codes against plain integer Lloyd rounds that compare every part with every entry."""

import math
import random

import numpy as np
import pytest

from salesflow.llm.part_codes import codebook_digest, encode_vectors, reassign, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, key int, size int"


def plain_rounds(rows, parts, entries, rounds):
    """Codes and errors by row number, and the codebooks, of rows ``(id, vector, label)``."""
    kept = {
        i: [math.floor(256 * x) for x in v]
        for i, (_, v, _) in enumerate(rows)
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    width = -(-max(len(v) for v in kept.values()) // parts)
    kept = {i: v + [0] * (parts * width - len(v)) for i, v in kept.items()}
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    order = sorted(kept, key=lambda i: (rows[i][0] is None, rows[i][0] or 0, kept[i]))
    books = [[cut[i][p] for i in order[:entries]] for p in range(parts)]

    def nearest():
        far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        return {
            i: [min((far(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)]
            for i, v in cut.items()
        }

    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for k in range(len(books[p])):
                held = [cut[i][p] for i in found if found[i][p][1] == k]
                if held:
                    books[p][k] = [sum(c) // len(held) for c in zip(*held)]
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in nearest().items()}, books


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(14)] for _ in range(6)]
    vectors = [[float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(centres)] for _ in range(300)]
    found = [(i, v, rng.choice([1, 2, None])) for i, v in enumerate(vectors, 10)]
    found += [found[5], found[5], (None, vectors[7], 3), (400, vectors[8][:9], 3), (401, [], 1), (402, [0.0] * 14, 1)]
    found += [(403, None, 1), (404, [None] + vectors[0][1:], 1), (405, [math.nan] * 14, 2), (1, [math.inf] * 14, 2)]
    return found


def test_codes_equal_plain_rounds(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(5)
    coded, books = encode_vectors(df, parts=4, entries=8, rounds=3)
    want, want_books = plain_rounds(rows, 4, 8, 3)
    assert books.tolist() == want_books
    got = sorted((r["key"] or -1, r["label"] or -1, list(r["codes"]), r["error"]) for r in with_label_errors(coded).collect())
    assert got == sorted((rows[i][0] or -1, rows[i][2] or -1, c, e) for i, (c, e) in want.items())
    assert len(codebook_digest(books)) == 64


def test_label_errors_add_up(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    found = with_label_errors(encode_vectors(df, parts=4, entries=8)[0]).collect()
    for label in {r["label"] for r in found}:
        same = [r for r in found if r["label"] == label]
        assert {r["label_error"] for r in same} == {sum(r["error"] for r in same)}


def test_moved_entries_suffice_for_parts_whose_entry_stayed():
    rng = np.random.default_rng(1)
    x = rng.integers(-9, 9, (500, 2))
    entries = rng.integers(-9, 9, (12, 2))
    code, distance = np.zeros(500, np.int64), np.zeros(500, np.int64)
    reassign(x, code, distance, entries, np.ones(12, bool))
    for _ in range(20):
        moved = rng.random(12) < 0.3
        entries = np.where(moved[:, None], rng.integers(-9, 9, (12, 2)), entries)
        reassign(x, code, distance, entries, moved)
        all_distances = ((x[:, None] - entries) ** 2).sum(2)
        assert (code == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def test_few_and_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert with_label_errors(encode_vectors(empty)[0]).count() == 0
    one = spark.createDataFrame([(1, [1e30, -1e30, 0.5], None, "", 0, 0)], SCHEMA)
    found = with_label_errors(encode_vectors(one)[0]).collect()
    assert [(r["key"], r["error"], r["label_error"]) for r in found] == [(1, 0, 0)]
