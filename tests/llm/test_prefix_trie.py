"""The trie of conversation openings against plain dictionaries of turn sequences."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesflow.llm import prefix_trie as trie
from salesflow.llm.queries import opening_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int, conv string"


def plain_nodes(conversations):
    """Rows of the trie of ``{key: [(role, text), ...]}``."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        cost = len(node[-1][1]) if node else 0
        saved[node] = (len(members[node]) - 1) * cost + sum(saved[b] for b in below)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children.get(n, [])), leaves[n], saved[n], digest(ends.get(n, [])))
        for n, m in members.items()
    )


def compare(spark, conversations, listed=()):
    # Invented chat turns.
    rows = [(c, i, r, t, 7, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    keys = spark.createDataFrame([(c,) for c in listed], "conv_id long")
    got = [tuple(-1 if v is None else v for v in r) for r in opening_nodes(turns, keys).collect()]
    assert sorted(got) == plain_nodes(conversations | {c: [] for c in listed if c not in conversations})


def test_nodes_equal_plain_trie(spark):
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "ok", "grüße", ""]))
    conversations = {c: [turn() for _ in range(rng.randint(1, 6))] for c in range(5000, 5120)}
    conversations |= {c: conversations[5000] for c in range(1, 9000, 450)}  # equal ones, far apart
    compare(spark, conversations, listed=[3, 5000, 99999])


def test_totals_pass_through_many_bands(spark, monkeypatch):
    monkeypatch.setattr(trie, "HEIGHT", 3)
    rng = random.Random(4)
    long = [("user", str(i)) for i in range(40)]
    conversations = {c: long[: rng.randint(1, 40)] + [("user", "end" + str(c % 5))] for c in range(30)}
    compare(spark, conversations)


def test_null_and_repeated_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "", ""), (2, 5, "user", "a")]
    rows += [(None, 1, "user", "b"), (None, 2, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, ends = trie.prefix_trie(turns)
    found = {(r["conv"], r["depth"]): (r["n_convs"], r["n_children"], r["saved"]) for r in nodes.collect()}
    assert found == {
        (1, 0): (3, 2, 1), (1, 1): (2, 1, 1), (1, 2): (2, 1, 1), (1, 3): (1, 0, 0), (None, 1): (1, 1, 0), (None, 2): (1, 0, 0)
    }
    assert {(r["conv"], r["depth"]) for r in ends.collect()} == {(1, 3), (2, 2), (None, 2)}


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert opening_nodes(turns, turns.select("conv_id")).count() == 0


def test_keys_are_hashed_in_order_over_many_pieces(spark):
    ids = [c * 3000 for c in range(-5, 400)]
    ends = spark.createDataFrame([(c,) for c in ids], "conv long").select(
        "conv", *[F.lit(k).cast("long").alias(c) for k, c in enumerate(("depth", "x", "y"))]
    )
    want = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert [r["digest"] for r in trie.end_digests(ends.repartition(7)).collect()] == [want]
