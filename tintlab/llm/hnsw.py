"""A hierarchical navigable small-world graph over the vectors of one shard, in flat arrays.

Every node is in layer 0; each higher layer keeps one node in ``LINKS`` on average. Per layer
there is one array of neighbours, -1 where a node has fewer. A search walks down the layers
and keeps the ``ef`` nearest nodes met in layer 0. Many queries walk at once, a step at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16
CANDIDATES = 48
_TOGETHER = 256


@dataclass
class Graph:
    """``members[l]`` are the nodes of layer l and ``neighbours[l]`` has a row of nodes for each of them."""

    members: list[np.ndarray]
    neighbours: list[np.ndarray]


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


def _diverse(vectors: np.ndarray, near: np.ndarray, distance: np.ndarray, most: int) -> np.ndarray:
    """Which candidates to link: those nearer to the node than to any candidate linked before, nearest first."""
    x = vectors[near]
    size = _squares(x)
    between = size[:, :, None] + size[:, None, :] - 2 * (x @ x.transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        hidden = (chosen & (between[:, j] < distance[:, j, None])).any(axis=1)
        chosen[:, j] = ~hidden & (chosen.sum(axis=1) < most) & np.isfinite(distance[:, j])
    return chosen


def _layer(vectors: np.ndarray, most: int) -> np.ndarray:
    """Neighbours of each vector, at most ``2 * most``: its diverse near ones, and the nodes that chose it."""
    n = len(vectors)
    size, c = _squares(vectors), min(CANDIDATES, n - 1)
    edges = []
    for lo in range(0, n if c else 0, _TOGETHER):
        here = np.arange(lo, min(n, lo + _TOGETHER))
        distance = size[here][:, None] + size - 2 * (vectors[here] @ vectors.T)
        distance[np.arange(len(here)), here] = np.inf
        near = np.argpartition(distance, c - 1, axis=1)[:, :c]
        distance = np.take_along_axis(distance, near, axis=1)
        order = np.argsort(distance, axis=1, kind="stable")
        near, distance = np.take_along_axis(near, order, axis=1), np.take_along_axis(distance, order, axis=1)
        i, j = np.nonzero(_diverse(vectors, near, distance, most))
        edges.append((here[i], near[i, j], distance[i, j]))
    out = np.full((n, 2 * most), -1, np.int32)
    if edges:
        a, b, distance = (np.concatenate(e) for e in zip(*edges, strict=True))
        _, one = np.unique(np.concatenate([a * n + b, b * n + a]), return_index=True)
        a, b, distance = np.concatenate([a, b])[one], np.concatenate([b, a])[one], np.concatenate([distance, distance])[one]
        order = np.lexsort((distance, a))
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        out[a[place < 2 * most], place[place < 2 * most]] = b[place < 2 * most]
    return out


def build(vectors: np.ndarray) -> Graph:
    """The graph of distinct vectors. The candidates for a node's links are its exact nearest, found block by block."""
    height = np.floor(-np.log(1 - np.random.default_rng(0).random(len(vectors))) / np.log(LINKS)).astype(int)
    members, neighbours = [], []
    for layer in range(int(height.max(initial=0)) + 1):
        nodes = np.flatnonzero(height >= layer).astype(np.int32)
        local = _layer(vectors[nodes], LINKS)
        members.append(nodes)
        neighbours.append(np.where(local >= 0, nodes[local], -1).astype(np.int32))
    return Graph(members, neighbours)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, ef: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``ef`` nearest nodes that each query meets from its start nodes, nearest first; -1 at infinite distance fills up."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for missing neighbours
    seen[:, -1] = True
    nodes, distance = np.full((n, ef), -1, np.int32), np.full((n, ef), np.inf, np.float32)
    nodes[:, : start.shape[1]] = start
    seen[rows, start] = True
    distance[:, : start.shape[1]] = np.where(start >= 0, _squares(vectors[start] - queries[:, None]), np.inf)
    opened = nodes < 0
    active = np.arange(n)
    while len(active):
        at = np.argmin(np.where(opened[active], np.inf, distance[active]), axis=1)
        open_left = ~opened[active, at]
        active, at = active[open_left], at[open_left]
        if not len(active):
            break
        opened[active, at] = True
        new = links[nodes[active, at]]
        fresh = ~seen[active[:, None], new]
        seen[active[:, None], new] = True
        far = np.full(new.shape, np.inf, np.float32)
        i, j = np.nonzero(fresh)
        far[i, j] = _squares(vectors[new[i, j]] - queries[active[i]])
        both = np.concatenate([distance[active], far], axis=1)
        best = np.argpartition(both, ef - 1, axis=1)[:, :ef]
        distance[active] = np.take_along_axis(both, best, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], np.where(fresh, new, -1)], axis=1), best, axis=1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~fresh], axis=1), best, axis=1)
    order = np.argsort(distance, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(distance, order, axis=1)


def search(vectors: np.ndarray, graph: Graph, queries: np.ndarray, ef: int) -> np.ndarray:
    """For each query up to ``ef`` near nodes, -1 where fewer were met."""
    found = []
    for lo in range(0, len(queries), _TOGETHER):
        q = queries[lo : lo + _TOGETHER]
        start = np.repeat(graph.members[-1][:1][None], len(q), axis=0)
        for layer in range(len(graph.members) - 1, -1, -1):
            links = np.full((len(vectors), graph.neighbours[layer].shape[1]), -1, np.int32)
            links[graph.members[layer]] = graph.neighbours[layer]
            start = _walk(vectors, links, q, start, ef if layer == 0 else LINKS)[0]
        found.append(start)
    return np.concatenate(found) if found else np.zeros((0, ef), np.int32)
