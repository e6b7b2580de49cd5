"""A graph over unit vectors in memory: robust-pruned links, and a greedy search that widens over
everything within range."""

from __future__ import annotations

import numpy as np

DEGREE, POOL, FAR = 24, 48, 8
STRETCH = 1.2  # a link is dropped if a kept one leads this much closer to its end
BEAM, STEP = 24, 4
SLACK = 0.05  # nodes this far out of range still lead on to others
_BLOCK = 256


def _gap(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def pruned_links(units: np.ndarray) -> np.ndarray:
    """For each vector up to ``DEGREE`` others, -1 filling the rest of its row.

    Candidates are its nearest ones and a few far ones. Taken from near to far, each kept candidate
    removes those that it is itself much closer to, so that links lead in all directions.
    """
    n = len(units)
    links = np.full((n, DEGREE), -1, np.int32)
    if n < 2:
        return links
    pool = min(POOL, n - 1)
    rng = np.random.default_rng(n)
    for start in range(0, n, _BLOCK):
        here = np.arange(start, min(start + _BLOCK, n))
        cosine = units[here] @ units.T
        cosine[np.arange(len(here)), here] = -np.inf
        near = np.argpartition(-cosine, pool - 1, 1)[:, :pool]
        near = np.hstack([near, rng.integers(0, n, (len(here), FAR))])
        own = np.take_along_axis(cosine, near, 1)
        order = np.argsort(-own, 1, kind="stable")
        near, own = np.take_along_axis(near, order, 1), np.take_along_axis(own, order, 1)
        ends = units[near]
        between = STRETCH * _gap(ends @ ends.transpose(0, 2, 1))
        away = _gap(np.maximum(own, -1))
        alive = np.isfinite(own)
        count = np.zeros(len(here), int)
        for j in range(near.shape[1]):
            take = np.flatnonzero(alive[:, j] & (count < DEGREE))
            links[here[take], count[take]] = near[take, j]
            count[take] += 1
            alive[take] &= between[take, j] > away[take]
    return links


class _Search:
    """What a block of queries has seen of the graph so far."""

    def __init__(self, units: np.ndarray, links: np.ndarray, queries: np.ndarray, reach: float):
        self.units, self.links, self.queries = units, links, queries
        self.last = np.full((len(queries), len(units)), -1, np.int32)  # -1 where not seen yet
        self.reach = reach
        self.rows, self.ids, self.cosines = [], [], []

    def visit(self, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs not seen before, each once, with their cosines."""
        new = (ids >= 0) & (self.last[rows, ids] < 0)
        rows, ids = rows[new], ids[new]
        turn = np.arange(len(rows), dtype=np.int32)
        self.last[rows, ids] = turn
        once = self.last[rows, ids] == turn
        rows, ids = rows[once], ids[once]
        cosine = np.empty(len(rows), np.float32)
        for start in range(0, len(rows), 1 << 16):
            at = slice(start, start + (1 << 16))
            cosine[at] = np.einsum("ij,ij->i", self.queries[rows[at]], self.units[ids[at]])
        close = cosine >= self.reach - SLACK
        self.rows.append(rows[close])
        self.ids.append(ids[close])
        self.cosines.append(cosine[close])
        return rows, ids, cosine

    def follow(self, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ends = self.links[ids]
        return self.visit(np.repeat(rows, ends.shape[1]), ends.ravel())


def _approach(search: _Search, starts: np.ndarray) -> None:
    """Greedy search: follow the nearest vectors seen until none of the best leads on."""
    n = len(search.queries)
    beam = np.full((n, BEAM), -1)
    cosines = np.full((n, BEAM), -np.inf, np.float32)
    open_ = np.zeros((n, BEAM), bool)
    rows, ids, found = search.visit(np.repeat(np.arange(n), starts.shape[1]), starts.ravel())
    while len(rows):
        count = np.bincount(rows, minlength=n)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        more = np.full((3, n, count.max()), -np.inf)
        more[0][rows, place], more[1][rows, place], more[2][rows, place] = ids, found, 1
        cosines = np.hstack([cosines, more[1].astype(np.float32)])
        best = np.argsort(-cosines, 1, kind="stable")[:, :BEAM]
        pick = lambda a: np.take_along_axis(a, best, 1)
        cosines = pick(cosines)
        beam = pick(np.hstack([beam, np.where(more[2] > 0, more[0], -1).astype(int)]))
        open_ = pick(np.hstack([open_, more[2] > 0]))
        first = open_ & (np.cumsum(open_, 1) <= STEP)
        open_ &= ~first
        at = np.nonzero(first)
        rows, ids, found = search.follow(at[0], beam[at])


def _widen(search: _Search) -> None:
    """Follow everything within range, until that shows nothing new within range."""
    rows, ids = np.concatenate(search.rows), np.concatenate(search.ids)
    while len(rows):
        known = len(search.rows)
        for start in range(0, len(rows), 1 << 15):
            search.follow(rows[start : start + (1 << 15)], ids[start : start + (1 << 15)])
        rows, ids = np.concatenate(search.rows[known:]), np.concatenate(search.ids[known:])


def within_range(
    units: np.ndarray, links: np.ndarray, queries: np.ndarray, own: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector of the graph found to have a cosine of ``reach`` or more.

    ``own`` is each query's place in the graph, or -1. Every search starts at the medoid, and at the
    query's own place if it has one. Found pairs are verified in double precision.
    """
    exact_units, exact_queries = units, queries
    units, queries = units.astype(np.float32), queries.astype(np.float32)
    medoid = int(np.argmax(units @ units.mean(0)))
    rows, ids = [np.zeros(0, int)], [np.zeros(0, int)]
    for start in range(0, len(queries), _BLOCK):
        at = slice(start, start + _BLOCK)
        search = _Search(units, links, queries[at], reach)
        _approach(search, np.stack([np.full(len(own[at]), medoid), own[at]], 1))
        _widen(search)
        q, v = np.concatenate(search.rows) + start, np.concatenate(search.ids)
        near = np.concatenate(search.cosines) >= reach - 1e-4
        q, v = q[near], v[near]
        for low in range(0, len(q), 1 << 16):
            part = slice(low, low + (1 << 16))
            true = np.einsum("ij,ij->i", exact_queries[q[part]], exact_units[v[part]]) >= reach
            rows.append(q[part][true])
            ids.append(v[part][true])
    return np.concatenate(rows), np.concatenate(ids)
