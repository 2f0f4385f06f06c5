"""A flat proximity graph over unit vectors, searched greedily from medoids.

Everything works on many vectors at once; similarities are cosines.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
BEAM = 24
SLACK = 1.0  # an edge is dropped if a kept neighbour is this many times closer to its end
BATCH = 512


def greedy_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the ``beam`` best nodes met on the way, -1 where there are fewer.

    ``starts`` has one row of different nodes per query, or one row for all.
    ``edges`` has one row of neighbours per node, padded with -1.  The best
    node not yet expanded is expanded until none of the beam is left.
    """
    m, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((m, len(vectors) + 1), bool)  # the last column stands for padding
    seen[:, -1] = True
    pool = np.full((m, beam), -1)
    starts = np.broadcast_to(starts, (m, np.shape(starts)[-1]))[:, :beam]
    pool[:, :starts.shape[1]] = starts
    near = np.where(pool >= 0, np.einsum("qbd,qd->qb", vectors[pool], queries), -2.0)
    seen[rows, pool] = True
    done = pool < 0
    while True:
        open_ = np.where(done, -3.0, near)
        best = open_.argmax(1)
        live = np.flatnonzero(open_[np.arange(m), best] > -3)
        if not len(live):
            return pool
        done[live, best[live]] = True
        new = edges[pool[live, best[live]]]
        new = np.where(seen[live[:, None], new], -1, new)
        seen[live[:, None], new] = True
        close = np.where(new >= 0, np.einsum("qbd,qd->qb", vectors[new], queries[live]), -2.0)
        every = np.hstack([near[live], close])
        keep = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        near[live] = np.take_along_axis(every, keep, 1)
        pool[live] = np.take_along_axis(np.hstack([pool[live], new]), keep, 1)
        done[live] = np.take_along_axis(np.hstack([done[live], new < 0]), keep, 1)


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Neighbours of each node: the nearest candidate first, without those that a kept one leads to."""
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    candidates = -np.sort(-candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1  # repeats
    apart = np.where(candidates >= 0, 1 - np.einsum("qbd,qd->qb", vectors[candidates], vectors[nodes]), np.inf)
    out = np.full((len(nodes), degree), -1)
    rows = np.arange(len(nodes))
    for i in range(degree):
        best = apart.argmin(1)
        ok = np.isfinite(apart[rows, best])
        if not ok.any():
            break
        kept = candidates[rows, best]
        out[ok, i] = kept[ok]
        between = 1 - np.einsum("qbd,qd->qb", vectors[candidates], vectors[kept])
        apart[SLACK * between <= apart] = np.inf
        apart[rows, best] = np.inf
    return out


def medoid(vectors: np.ndarray) -> int:
    """The node nearest to the mean direction."""
    return int((vectors @ vectors.mean(0)).argmax())


def padded_lists(nodes: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs grouped by node: the nodes, and their targets padded with -1."""
    order = np.argsort(nodes, kind="stable")
    nodes, targets = nodes[order], targets[order]
    at = np.flatnonzero(np.diff(nodes, prepend=-1))
    sizes = np.diff(at, append=len(nodes))
    out = np.full((len(at), sizes.max(initial=1)), -1)
    out[np.repeat(np.arange(len(at)), sizes), np.arange(len(nodes)) - np.repeat(at, sizes)] = targets
    return nodes[at], out


def _starts(nodes: np.ndarray, middle: int) -> np.ndarray:
    """The medoid and each node's own place."""
    return np.stack([nodes, np.where(nodes == middle, -1, middle)], 1)


def build(vectors: np.ndarray) -> np.ndarray:
    """Insert all vectors in batches that double, then search and prune each once more.

    Vectors of one batch do not see each other at first; the second pass,
    which starts from their own places, links them.
    """
    n, middle = len(vectors), medoid(vectors)
    edges = np.full((n, DEGREE), -1)
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[middle], order[order != middle]])

    def link(nodes: np.ndarray, starts: np.ndarray) -> None:
        found = greedy_search(vectors, edges, vectors[nodes], starts)
        edges[nodes] = ends = robust_prune(vectors, nodes, np.hstack([found, edges[nodes]]))
        back, sources = padded_lists(ends[ends >= 0], np.repeat(nodes, (ends >= 0).sum(1)))
        for at in range(0, len(back), BATCH):
            part = back[at:at + BATCH]
            edges[part] = robust_prune(vectors, part, np.hstack([edges[part], sources[at:at + BATCH]]))

    done = 1
    while done < n:
        new = order[done:done + min(done, BATCH // 4)]
        link(new, np.array([middle]))
        done += len(new)
    for at in range(0, n, BATCH // 4):
        link(order[at:at + BATCH // 4], _starts(order[at:at + BATCH // 4], middle))
    return edges


def range_search(vectors: np.ndarray, nodes: np.ndarray, targets: np.ndarray, least: float, beam: int = BEAM) -> list[np.ndarray]:
    """For each node all nodes met with a cosine of at least ``least``.

    ``nodes`` and ``targets`` are the ends of the graph's edges, which are
    followed both ways: many nodes of a dense group are named only in their own
    lists.  The greedy search starts from the medoid and the node's own place.
    From its result, neighbours are followed as long as new nodes within a
    slightly wider range turn up.
    """
    n, middle = len(vectors), medoid(vectors)
    a, b = np.concatenate([nodes, targets]), np.concatenate([targets, nodes])
    order = np.argsort(a, kind="stable")
    ends = np.split(b[order], np.searchsorted(a[order], np.arange(1, n)))
    short = np.full((n, 2 * DEGREE), -1)  # a bounded number of steps from each node for the greedy part
    for i, e in enumerate(ends):
        short[i, :len(e[:2 * DEGREE])] = e[:2 * DEGREE]
    wide, out = least - 0.03, []
    for at in range(0, n, BATCH):
        some = vectors[at:at + BATCH]
        for q, pool in zip(some, greedy_search(vectors, short, some, _starts(np.arange(at, at + len(some)), middle), beam)):
            front = np.unique(pool[pool >= 0])
            seen = np.zeros(n, bool)
            seen[front] = True
            hits = []
            while len(front):
                near = vectors[front] @ q
                hits.append(front[near >= least])
                reach = np.concatenate([ends[i] for i in front[near >= wide]] or [front[:0]])
                front = np.unique(reach[~seen[reach]])
                seen[front] = True
            out.append(np.concatenate(hits))
    return out
