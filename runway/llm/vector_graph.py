"""A search graph over the vectors of one shard, built and searched with numpy for many vectors at once.

Every vector links to a limited number of others. A greedy search follows links
from a fixed entry and keeps the nearest vectors seen. To insert a vector, such a
search proposes neighbours; a candidate is dropped when a neighbour already kept
is clearly nearer to it than the vector itself, which leaves links in all
directions. Linked vectors link back under the same rule.

Distances are Euclidean between vectors with one more component, which makes all
of them equally long, so the nearest vector to a query has the largest inner product.
"""

from __future__ import annotations

import numpy as np

LINKS = 28
BEAM = 72
EXPAND = 6
RELAXATION = 1.2
INSERTED_AT_ONCE = 512


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a last component that makes their lengths equal."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))]).astype(np.float32)


def beam_search(vectors: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``beam`` nearest vectors found and their distances, nearest first (-1: none).

    Vectors are equally long, so twice one minus the inner product orders like the distance.
    """
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    seen[:, -1] = True
    seen[:, entry] = True
    found = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), np.inf, dtype=np.float32)
    done = np.ones((len(queries), beam), dtype=bool)
    found[:, 0], near[:, 0], done[:, 0] = entry, -(queries @ vectors[entry]), False
    active = np.arange(len(queries))
    while len(active):
        order = np.argsort(done[active], axis=1, kind="stable")[:, :EXPAND]
        chosen = np.take_along_axis(found[active], order, 1)
        chosen[np.take_along_axis(done[active], order, 1)] = -1
        done[active[:, None], order] = True
        new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        width = max(1, int((new >= 0).sum(axis=1).max()))
        new = np.sort(new, axis=1)[:, -width:]
        distance = -np.einsum("qd,qnd->qn", queries[active], vectors[new])
        distance[new < 0] = np.inf
        all_found = np.concatenate([found[active], new], axis=1)
        all_near = np.concatenate([near[active], distance], axis=1)
        all_done = np.concatenate([done[active], new < 0], axis=1)
        best = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(all_found, best, 1)
        near[active] = np.take_along_axis(all_near, best, 1)
        done[active] = np.take_along_axis(all_done, best, 1)
        active = active[~done[active].all(axis=1)]
    return found, near


def prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` diverse neighbours of each node among its candidates (-1: none)."""
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    candidates.sort(axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    own = vectors[candidates]
    length = float(vectors[0] @ vectors[0])
    distance = 2 * (length - np.einsum("nd,nkd->nk", vectors[nodes], own))
    distance[candidates < 0] = np.inf
    order = np.argsort(distance, axis=1)
    candidates, distance = np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)
    own = np.take_along_axis(own, order[:, :, None], 1)
    between = 2 * (length - own @ own.transpose(0, 2, 1))
    alive = candidates >= 0
    links = np.full((len(nodes), LINKS), -1)
    count = np.zeros(len(nodes), dtype=np.int64)
    for i in range(candidates.shape[1]):
        take = np.flatnonzero(alive[:, i] & (count < LINKS))
        if not len(take):
            continue
        links[take, count[take]] = candidates[take, i]
        count[take] += 1
        alive[take] &= RELAXATION**2 * between[take, i] > distance[take]
    return links


def build_graph(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """The links of each of the equally long vectors, and the entry, the vector nearest to their mean."""
    random = np.random.default_rng(seed)
    entry = int(np.argmax(vectors @ vectors.mean(axis=0))) if len(vectors) else 0
    links = random.integers(0, max(len(vectors), 1), (len(vectors), LINKS))
    order = random.permutation(len(vectors))
    for i in range(0, len(order), INSERTED_AT_ONCE):
        nodes = order[i:i + INSERTED_AT_ONCE]
        proposed, _ = beam_search(vectors, links, entry, vectors[nodes], BEAM)
        links[nodes] = prune(vectors, nodes, np.concatenate([proposed, links[nodes]], axis=1))
        _link_back(vectors, links, nodes)
    return links, entry


def _link_back(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Offer each new link's source to its target; each target prunes what it has and is offered."""
    targets, sources = links[nodes].ravel(), np.repeat(nodes, LINKS)
    kept = targets >= 0
    targets, sources = targets[kept], sources[kept]
    while len(targets):
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        unique, first = np.unique(targets, return_index=True)
        place = np.arange(len(targets)) - np.repeat(first, np.diff(np.append(first, len(targets))))
        now = place < LINKS
        offered = np.full((len(unique), LINKS), -1)
        offered[np.searchsorted(unique, targets[now]), place[now]] = sources[now]
        for i in range(0, len(unique), 2048):
            part = unique[i:i + 2048]
            links[part] = prune(vectors, part, np.concatenate([links[part], offered[i:i + 2048]], axis=1))
        targets, sources = targets[~now], sources[~now]
