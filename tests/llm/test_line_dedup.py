"""Line deduplication against comparing every line with all earlier ones."""

import random

import pytest

from salesflow.llm import line_dedup
from salesflow.llm.line_dedup import drop_similar_lines


def plain_removals(docs):
    """For documents in order, the numbers of lines that an earlier line matches."""
    earlier, found = [], []
    for text in docs:
        gone = []
        for i, line in enumerate(text.split("\n") if text is not None else []):
            words = set(line.split())
            if words:
                if any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                    gone.append(i)
                earlier.append(words)
        found.append(gone)
    return found


@pytest.mark.parametrize(("neighbours", "early"), [(1, 1), (4, 16)])
def test_removed_lines_equal_comparing_all_lines(spark, monkeypatch, neighbours, early):
    monkeypatch.setattr(line_dedup, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(line_dedup, "EARLY", early)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 40))] for _ in range(30)]

    def line():
        found = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 4, 8])):
            found[rng.randrange(len(found))] = rng.choice(words)
        if rng.random() < 0.3:
            found.insert(0, rng.choice(words))
        return rng.choice([" ", "\t", "  "]).join(found)

    docs = {k: "\n".join(rng.choice([line(), line(), ""]) for _ in range(rng.randint(0, 12))) for k in range(120)}
    df = spark.createDataFrame([(k, t, 5, "x") for k, t in docs.items()], "doc_id long, text string, line int, key string")
    got = {r["doc_id"]: r for r in drop_similar_lines(df.repartition(5)).collect()}
    for k, gone in zip(docs, plain_removals(docs.values())):
        parts = docs[k].split("\n")
        assert got[k]["removed_lines"] == gone
        assert got[k]["text"] == "\n".join(p for i, p in enumerate(parts) if i not in gone)


def test_rows_that_share_a_key_or_have_none(spark):
    a, b, c = ("one two three four five six", "red green blue black white grey", "x y z u v w")
    rows = [(None, a), (3, a), (7, a), (7, b), (7, b + "\n" + c), (9, c), (None, None), (8, "")]
    found = drop_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((str(r["doc_id"]), r["text"] or "", r["n_lines"]) for r in found)
    # Of the two texts with key 7 that hold line b, either may be the earlier one.
    assert [t for t in texts if t[0] != "7"] == [("3", "", 1), ("8", "", 1), ("9", "", 1), ("None", "", 0), ("None", a, 1)]
    left = [t for k, t, _ in texts if k == "7"]
    assert sorted("\n".join(left).split()) == sorted((b + " " + c).split())
    assert drop_similar_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
