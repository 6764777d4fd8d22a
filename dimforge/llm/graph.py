"""Hierarchical navigable small-world graphs as flat neighbour arrays.

Many nodes or queries walk the graph together, one array step at a time: a
layer is a matrix with the neighbours of each node, and -1 where it has fewer.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 64
LAYER_RATIO = 16
#: Nodes that are inserted together; they find earlier nodes and each other.
BATCH = 512


def _products(many: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Inner products of each row of ``one`` with its own set of vectors."""
    return (many @ one[:, :, None])[:, :, 0]


def _merge(ids: np.ndarray, scores: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best distinct ids of each row, best first; -1 is no id."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    scores = np.where(ids < 0, -np.inf, scores)
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    return np.where(np.isneginf(scores), -1, ids), scores


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, by inner product, walking from its ``entries``.

    Each step opens the best node of every beam that is not open yet; a query
    is done when its whole beam is open.
    """
    count = len(queries)
    scores = _products(vectors[entries], queries)
    ids, scores = _merge(np.where(entries < 0, -1, entries), scores, beam)
    if ids.shape[1] < beam:
        pad = beam - ids.shape[1]
        ids, scores = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1), np.pad(scores, ((0, 0), (0, pad)), constant_values=-np.inf)
    seen = np.zeros((count, len(vectors)), bool)
    opened = np.zeros((count, len(vectors)), bool)
    active = np.arange(count)
    while len(active):
        held = ids[active]
        waiting = (held >= 0) & ~opened[active[:, None], held]
        some = waiting.any(axis=1)
        active, held, waiting = active[some], held[some], waiting[some]
        if not len(active):
            break
        node = held[np.arange(len(active)), waiting.argmax(axis=1)]
        opened[active, node] = True
        near = links[node]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(near < 0, node[:, None], near)] = True
        found = np.where(fresh, _products(vectors[near], queries[active]), -np.inf)
        ids[active], scores[active] = _merge(np.hstack([held, np.where(fresh, near, -1)]), np.hstack([scores[active], found]), beam)
    return ids, scores


def _spread(vectors: np.ndarray, nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` neighbours per node: first those not nearer to a chosen one than to the node, then the nearest left."""
    ids = np.where(ids == nodes[:, None], -1, ids)
    near = vectors[ids]
    gram = near @ near.transpose(0, 2, 1)
    size = np.einsum("nd,nd->n", vectors[nodes], vectors[nodes])[:, None]
    square = np.einsum("naa->na", gram)
    to_node = size + square - 2 * np.where(ids < 0, 0, scores)
    between = square[:, :, None] + square[:, None, :] - 2 * gram
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        covered = (chosen & (between[:, i] < to_node[:, i, None])).any(axis=1)
        chosen[:, i] = (ids[:, i] >= 0) & ~covered & (chosen.sum(axis=1) < width)
    order = np.argsort(np.where(ids < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :width]
    kept = np.take_along_axis(ids, order, 1)
    return np.pad(kept, ((0, 0), (0, width - kept.shape[1])), constant_values=-1)


class Graph:
    """Layers from the top down; node numbers fall into the upper layers by their order.

    Vectors must come in an order that does not depend on their position in
    space. Every LAYER_RATIO-th node of a layer is also in the layer above.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.steps = [LAYER_RATIO**i for i in range(8) if i == 0 or len(vectors) > 4 * LAYER_RATIO**i][::-1]
        self.links = [self._build(vectors[::step]) for step in self.steps]

    @staticmethod
    def _build(vectors: np.ndarray) -> np.ndarray:
        """The neighbour array of one layer, grown batch by batch."""
        width = 2 * LINKS
        links = np.full((len(vectors), width), -1, np.int32)
        for first in range(0, len(vectors), BATCH):
            new = np.arange(first, min(first + BATCH, len(vectors)))
            own = vectors[new] @ vectors[new].T
            best = np.argsort(-own, axis=1, kind="stable")[:, : BUILD_BEAM // 2 + 1]
            ids, scores = new[best], np.take_along_axis(own, best, 1)
            if first:
                entries = np.repeat(np.arange(0, first, max(1, first // 32))[None, :32], len(new), 0)
                old, old_scores = search_layer(vectors[:first], links[:first], vectors[new], entries, BUILD_BEAM)
                ids, scores = _merge(np.hstack([ids, old]), np.hstack([scores, old_scores]), BUILD_BEAM)
            links[new, :LINKS] = _spread(vectors, new, ids, scores, LINKS)
            # links back: each touched node chooses again among its neighbours and the new ones
            source = np.repeat(new, LINKS)
            target = links[new, :LINKS].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            touched, begin, n = np.unique(target, return_index=True, return_counts=True)
            if not len(touched):
                continue
            place = np.arange(len(target)) - np.repeat(begin, n)
            offered = np.full((len(touched), min(int(n.max()), LINKS)), -1)
            fits = place < offered.shape[1]
            offered[np.repeat(np.arange(len(touched)), n)[fits], place[fits]] = source[fits]
            both = np.hstack([links[touched], offered])
            ids, scores = _merge(both, _products(vectors[both], vectors[touched]), both.shape[1])
            links[touched] = _spread(vectors, touched, ids, scores, width)
        return links

    def search(self, queries: np.ndarray, count: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Node numbers and inner products of up to ``count`` near nodes per query, best first."""
        entries = np.zeros((len(queries), 1), np.int64)
        for step, links in zip(self.steps, self.links, strict=True):
            last = step == 1
            ids, scores = search_layer(self.vectors[::step], links, queries, entries, max(beam, count) if last else 8)
            entries = np.where(ids < 0, -1, ids * LAYER_RATIO)
        return ids[:, :count], scores[:, :count]
