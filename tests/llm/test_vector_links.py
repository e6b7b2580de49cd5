"""Links between near-duplicate vectors against comparing all pairs."""

import math

import numpy as np
import pytest

from salesflow.llm import vector_links
from salesflow.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<float>, node int, same string, label int"


def plain_links(rows, reach=0.95):
    usable = [
        i for i, (_, v) in enumerate(rows) if v and any(v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    length = max((len(rows[i][1]) for i in usable), default=0)
    units = np.array([rows[i][1] + [0.0] * (length - len(rows[i][1])) for i in usable], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= reach
    links, group = {}, list(range(len(rows)))
    for a, i in enumerate(usable):
        links[i] = int(near[a].sum()) - 1
    for _ in range(len(usable)):
        new = [min(group[usable[b]] for b in np.flatnonzero(near[a])) for a in range(len(usable))]
        if all(group[i] == g for i, g in zip(usable, new)):
            break
        for i, g in zip(usable, new):
            group[i] = g
    smallest = {}
    for i, g in enumerate(group):
        if rows[i][0] is not None:
            smallest[g] = min(smallest.get(g, rows[i][0]), rows[i][0])
    return [(rows[i][0], links.get(i, 0), smallest.get(g)) for i, g in enumerate(group)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(300, 24))
    near = np.concatenate([base[i] + rng.normal(scale=0.12 + i / 100, size=(40, 24)) for i in range(8)])
    vectors = np.concatenate([base, near]).astype(np.float32).astype(float)
    order = rng.permutation(len(vectors))
    found = [(int(i), vectors[j].tolist()) for i, j in enumerate(order)]
    found += [found[4], found[4], (None, found[9][1]), (None, [5.0] + [0.0] * 23), (900, [7.0]), (901, [])]
    found += [(902, None), (903, [0.0] * 24), (904, [None] * 24), (905, [math.nan] * 24), (906, [math.inf] * 24)]
    return found + [(907, [3e38] * 24), (908, [1e-30] * 24)]


def result(df):
    return sorted(((r["key"], r["n_links"], r["component"]) for r in df.collect()), key=str)


def test_one_cell_finds_all_links(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(4)
    assert result(link_vectors(df)) == sorted(plain_links(rows), key=str)


@pytest.mark.parametrize("most_pivots", [16384, 2])
def test_many_cells_and_blocks(spark, rows, monkeypatch, most_pivots):
    monkeypatch.setattr(vector_links, "CELL", 64)
    monkeypatch.setattr(vector_links, "MOST_PIVOTS", most_pivots)
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(4)
    got, want = result(link_vectors(df)), sorted(plain_links(rows), key=str)
    true = {k: n for k, n, _ in want if k is not None}
    assert all(n <= true[k] for k, n, _ in got if k is not None)
    assert sum(n for _, n, _ in got) >= 0.97 * sum(n for _, n, _ in want)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
