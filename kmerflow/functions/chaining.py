"""Colinear chaining of seed anchors and primary/secondary selection.

Anchors are ``(x, y)`` pairs: ``x`` a target position, ``y`` a query position
on the anchor's strand. Within one (query, target, strand) group sorted by
``(x, y)``, anchor ``i`` may extend any of the previous ``lookback`` anchors
``j`` whose ``dx = x_i - x_j`` and ``dy = y_i - y_j`` both lie in
``(0, max_gap]``:

    gap(0) = 0,  gap(l) = (k * l) div 100 + floor(log2(l)) div 2
    f(i) = max(k, max_j f(j) + min(dx, dy, k) - gap(|dx - dy|))

The best ``j`` (ties to the largest) becomes the predecessor when its value
exceeds ``k``. Chains are read back from unused anchors by descending ``f``
then ascending index; a walk that meets a used anchor stops before it and
subtracts that anchor's ``f`` from the score.

The recurrence is sequential inside a group, so the kernel first splits
groups at x jumps over ``max_gap`` (no link can cross one), then runs it for
all runs of a batch at once: groups are ordered by size and step ``t`` updates
the ``t``-th anchor of every group still that long, with the lookback as a
second vector dimension.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np

_NEG = np.int64(-(1 << 60))


def gap_cost(l: np.ndarray, k: int) -> np.ndarray:
    """Integer gap penalty for a diagonal difference ``l >= 0``."""
    l = np.asarray(l, dtype=np.int64)
    exp = np.frexp(np.maximum(l, 1).astype(np.float64))[1].astype(np.int64) - 1
    return np.where(l > 0, (k * l) // 100 + exp // 2, 0)


def chain_scores(x: np.ndarray, y: np.ndarray, gstart: np.ndarray, glen: np.ndarray,
                 k: int, max_gap: int, lookback: int):
    """Best score ``f`` and predecessor of every anchor (groups laid end to end)."""
    n = x.size
    f = np.full(n, k, dtype=np.int64)
    pred = np.full(n, -1, dtype=np.int64)
    if n == 0 or glen.size == 0:
        return f, pred
    order = np.argsort(-glen, kind="stable")
    gs = gstart[order]
    gl = glen[order]
    asc = gl[::-1]
    for t in range(1, int(gl[0])):
        na = gl.size - int(np.searchsorted(asc, t, side="right"))
        if na == 0:
            break
        ii = gs[:na] + t
        d = min(t, lookback)
        jj = ii[:, None] - np.arange(1, d + 1, dtype=np.int64)[None, :]
        dx = x[ii][:, None] - x[jj]
        dy = y[ii][:, None] - y[jj]
        ok = (dx > 0) & (dx <= max_gap) & (dy > 0) & (dy <= max_gap)
        val = f[jj] + np.minimum(np.minimum(dx, dy), k) - gap_cost(np.abs(dx - dy), k)
        val = np.where(ok, val, _NEG)
        b = np.argmax(val, axis=1)
        rows = np.arange(na)
        bv = val[rows, b]
        link = bv > k
        f[ii] = np.where(link, bv, k)
        pred[ii] = np.where(link, jj[rows, b], -1)
    return f, pred


def backtrack(f: np.ndarray, pred: np.ndarray, gid: np.ndarray):
    """Cut anchors into chains; returns per-anchor chain id and per-chain end/stop.

    An anchor belongs to the best end among all anchors whose predecessors lead
    to it. These are found by jumps of doubling length along the predecessors.
    """
    n = f.size
    order = np.lexsort((np.arange(n), -f, gid))
    best = np.empty(n, dtype=np.int64)
    best[order] = np.arange(n)
    ahead = pred.copy()
    while (at := np.flatnonzero(ahead >= 0)).size:
        np.minimum.at(best, ahead[at], best[at])
        ahead[at] = ahead[ahead[at]]
    places, chain_of = np.unique(best, return_inverse=True)
    first = np.full(places.size, n, dtype=np.int64)
    np.minimum.at(first, chain_of, np.arange(n))
    return chain_of, order[places], pred[first]


def chain_groups(row, tid, shard, strand, x, y, k=15, max_gap=5000, lookback=50,
                 min_anchors=3, min_score=40):
    """Chains of anchors grouped by (row, tid, strand).

    Returns a dict of per-chain arrays: row, tid, shard, strand, x/y of first
    and last anchors, n_anchors, score, n_match.
    """
    out_keys = ("row", "tid", "shard", "strand", "x0", "x1", "y0", "y1",
                "n_anchors", "score", "n_match")
    if row.size == 0:
        return {key: np.zeros(0, np.int64) for key in out_keys}
    o = np.lexsort((y, x, strand, tid, row))
    row, tid, shard, strand, x, y = (a[o] for a in (row, tid, shard, strand, x, y))
    brk = np.ones(row.size, dtype=bool)
    brk[1:] = (row[1:] != row[:-1]) | (tid[1:] != tid[:-1]) | (strand[1:] != strand[:-1])
    # No link spans a jump in x larger than max_gap (every earlier anchor is
    # farther than that), so such jumps split a group into independent runs.
    # This bounds the sequential part of the recurrence by the longest run.
    brk[1:] |= (x[1:] - x[:-1]) > max_gap
    gstart = np.nonzero(brk)[0]
    glen = np.diff(np.append(gstart, row.size))
    # Groups smaller than min_anchors can never yield a chain.
    keep_g = glen >= min_anchors
    gid_all = np.repeat(np.arange(gstart.size), glen)
    keep_a = keep_g[gid_all]
    if not keep_a.any():
        return {key: np.zeros(0, np.int64) for key in out_keys}
    row, tid, shard, strand, x, y = (a[keep_a] for a in (row, tid, shard, strand, x, y))
    glen = glen[keep_g]
    gstart = np.concatenate([[0], np.cumsum(glen)[:-1]]).astype(np.int64)
    gid = np.repeat(np.arange(glen.size), glen)
    f, pred = chain_scores(x, y, gstart, glen, k, max_gap, lookback)
    chain_of, ends, stops = backtrack(f, pred, gid)
    nch = ends.size
    n_anchors = np.bincount(chain_of, minlength=nch)
    first = np.full(nch, np.iinfo(np.int64).max, dtype=np.int64)
    np.minimum.at(first, chain_of, np.arange(chain_of.size))
    score = f[ends] - np.where(stops >= 0, f[np.maximum(stops, 0)], 0)
    # Matches: k plus min(dx, dy, k) over the links followed inside each chain.
    p = pred
    linked = (p >= 0) & (chain_of[np.maximum(p, 0)] == chain_of)
    pm = np.maximum(p, 0)
    term = np.where(linked, np.minimum(np.minimum(x - x[pm], y - y[pm]), k), 0)
    n_match = k + np.bincount(chain_of, weights=term, minlength=nch).astype(np.int64)
    ok = (n_anchors >= min_anchors) & (score >= min_score)
    e, s = ends[ok], first[ok]
    return {
        "row": row[e], "tid": tid[e], "shard": shard[e], "strand": strand[e],
        "x0": x[s], "x1": x[e], "y0": y[s], "y1": y[e],
        "n_anchors": n_anchors[ok], "score": score[ok], "n_match": n_match[ok],
    }


def mapq_value(score: float, second: float, n_anchors: int) -> int:
    """Mapping quality of a primary chain."""
    v = 40.0 * (1.0 - second / score) * min(1.0, n_anchors / 10.0) * math.log(score)
    return min(60, math.floor(v))


class PrimarySpans:
    """The query spans of the primaries found so far, searchable by place.

    Two primaries share less than half of the shorter one. So none lies inside
    another, at most two cover one position, and in order of their starts they
    are in order of their ends too. Of the primaries that a span meets, only the
    two that reach over each of its edges need a comparison; those inside it are
    all shared, and a tree over their starts tells which of them came first.
    """

    def __init__(self, starts: list[int]):
        self.places = sorted(set(starts))
        self.size = 1 << len(self.places).bit_length()
        self.none = len(starts)
        self.first = [self.none] * (2 * self.size)
        self.spans: list[tuple[int, int, int]] = []

    def owner(self, start: int, end: int) -> int:
        """Number of the first primary that shares half of the shorter span with this one, or -1."""
        low, high = bisect_left(self.spans, (start,)), bisect_left(self.spans, (end,))
        found = [n for a, b, n in (*self.spans[max(0, low - 2):low], *self.spans[max(low, high - 2):high])
                 if (shared := min(b, end) - max(a, start)) > 0 and 2 * shared >= min(b - a, end - start)]
        if high - low > 2:
            found.append(self._first_from(bisect_left(self.places, start),
                                          bisect_left(self.places, self.spans[high - 2][0])))
        return min(found, default=-1)

    def _first_from(self, a: int, b: int) -> int:
        a, b, least = a + self.size, b + self.size, self.none
        while a < b:
            if a & 1:
                least, a = min(least, self.first[a]), a + 1
            if b & 1:
                b -= 1
                least = min(least, self.first[b])
            a, b = a >> 1, b >> 1
        return least

    def add(self, start: int, end: int, number: int) -> None:
        """Numbers must rise from one call to the next."""
        insort(self.spans, (start, end, number))
        at = bisect_left(self.places, start) + self.size
        while at and self.first[at] > number:
            self.first[at] = number
            at >>= 1


def primary_owners(starts: list[int], ends: list[int]) -> list[int]:
    """For the hits of one query in visiting order: the number of the primary that each is secondary to, or -1."""
    if len(starts) == 1:
        return [-1]
    primaries, owners = PrimarySpans(starts), []
    for n, (start, end) in enumerate(zip(starts, ends, strict=True)):
        # An empty span shares no position with any other.
        owner = primaries.owner(start, end) if end > start else -1
        if owner < 0 and end > start:
            primaries.add(start, end, n)
        owners.append(owner)
    return owners


def settle_primaries(group: np.ndarray, score: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_anchors: np.ndarray):
    """Primary flags, mapq and second score (-1 for secondary hits) of hits in visiting order, ``group`` after ``group``.

    A primary with a score or number of anchors below 1 has mapq 0.
    """
    n = score.size
    primary, mapq, second = np.zeros(n, bool), np.zeros(n, np.int64), np.full(n, -1, np.int64)
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=group[:1] - 1)), n).tolist()
    starts, ends, scores = starts.tolist(), ends.tolist(), score.tolist()
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        best: dict[int, int] = {}
        for i, owner in enumerate(primary_owners(starts[a:b], ends[a:b]), a):
            if owner < 0:
                best[i] = 0
            elif scores[i] > best[a + owner]:
                best[a + owner] = scores[i]
        for i, other in best.items():
            primary[i], second[i] = True, other
            if scores[i] >= 1 and n_anchors[i] >= 1:
                mapq[i] = mapq_value(scores[i], other, int(n_anchors[i]))
    return primary, mapq, second


def select_primary(group, score, tid, strand, ts, qs, te, qe, n_anchors):
    """Primary flags, mapq and second score for chains grouped by ``group``.

    Chains of a group are visited by descending score, then ascending target,
    strand, target_start, query_start, target_end, query_end. A chain is
    secondary to the first primary it overlaps on the query by at least half
    the shorter query span; otherwise it is primary.
    """
    order = np.lexsort((qe, te, qs, ts, strand, tid, -score, group))
    results = settle_primaries(*(a[order] for a in (group, score, qs, qe, n_anchors)))
    back = np.argsort(order)
    return tuple(r[back] for r in results)


def brute_force_chains(anchors, k=15, max_gap=5000, lookback=50, min_anchors=3, min_score=40):
    """Straightforward loop form of the chaining rule for one group; for tests."""
    a = sorted(anchors)
    n = len(a)
    f = [k] * n
    pred = [-1] * n
    for i in range(n):
        best, bj = None, -1
        for j in range(max(0, i - lookback), i):
            dx, dy = a[i][0] - a[j][0], a[i][1] - a[j][1]
            if 0 < dx <= max_gap and 0 < dy <= max_gap:
                d = abs(dx - dy)
                g = 0 if d == 0 else (k * d) // 100 + (d.bit_length() - 1) // 2
                v = f[j] + min(dx, dy, k) - g
                if best is None or v >= best:
                    best, bj = v, j
        if best is not None and best > k:
            f[i], pred[i] = best, bj
    used = [False] * n
    chains = []
    for e in sorted(range(n), key=lambda i: (-f[i], i)):
        if used[e]:
            continue
        cur, mem = e, []
        while cur != -1 and not used[cur]:
            used[cur] = True
            mem.append(cur)
            cur = pred[cur]
        score = f[e] - (f[cur] if cur != -1 else 0)
        if len(mem) >= min_anchors and score >= min_score:
            s = mem[-1]
            nm = k + sum(min(a[m][0] - a[pm][0], a[m][1] - a[pm][1], k)
                         for m, pm in zip(mem[:-1], mem[1:]))
            chains.append((a[s][0], a[e][0] + k, a[s][1], a[e][1] + k, len(mem), score, nm))
    return chains
