"""A hierarchical navigable small-world (HNSW) graph stored in flat arrays, with batched search.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Similarity is the inner product. The points are
in random order, and layer ``l`` holds the first ``n / degree**l`` of them, so node 0 is the entry
point and a node has the same id in every layer. Each layer is an adjacency table padded with -1.
"""

from typing import NamedTuple

import numpy as np

from tallyshire.llm.arrays import concat_ranges, find_runs

# Number of queries searched together; each needs one byte per node for its visited mask.
SEARCH_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4


class HnswGraph(NamedTuple):
    """The indexed ``points`` and the concatenated adjacency tables, bottom layer first."""

    points: np.ndarray
    neighbours: np.ndarray
    degree: int

    def layers(self) -> list[np.ndarray]:
        """Return a writable view of each layer's adjacency table."""
        shapes = _layer_shapes(len(self.points), self.degree)
        ends = np.cumsum([n_nodes * width for n_nodes, width in shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(self.neighbours, ends), shapes)
        ]

    def search(self, queries: np.ndarray, ef: int) -> np.ndarray:
        """Return the ``ef`` approximate nearest neighbours of each query, padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers()))):
            nearest, _ = _search_layer(
                self.points, layer, queries, nearest, 4 if level else ef
            )
        return nearest


def build_graph(points: np.ndarray, degree: int, ef: int) -> HnswGraph:
    """Insert unit vectors in order, in batches that are small relative to the current graph."""
    n_slots = sum(
        n_nodes * width for n_nodes, width in _layer_shapes(len(points), degree)
    )
    graph = HnswGraph(points, np.full(n_slots, -1, np.int32), degree)
    layers, n_inserted = graph.layers(), 1
    while n_inserted < len(points):
        level_end = min(len(layer) for layer in layers if len(layer) > n_inserted)
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 8 + 1, SEARCH_BATCH_SIZE), level_end),
        )
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(layers):
            in_layer = n_inserted < len(layer)
            nearest, similarities = _search_layer(
                points, layer, points[new_nodes], nearest, ef if in_layer else 4
            )
            if in_layer:
                layer[new_nodes, :degree] = _select_diverse_neighbours(
                    points, nearest, similarities, degree
                )
                _add_reverse_links(points, layer, new_nodes)
        n_inserted += len(new_nodes)
    return graph


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


def _search_layer(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    ef: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first search until each query's ``ef`` nearest nodes have all been expanded."""
    nodes = np.full((len(queries), ef), -1, np.int32)
    similarities = np.full(nodes.shape, -np.inf, np.float32)
    pending = np.zeros(nodes.shape, bool)
    # The -1 padding indexes the extra last column, so it always counts as visited.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True

    active = np.arange(len(queries))
    candidates = entry_points[:, None, :]
    while len(active):
        unvisited = np.empty(candidates.shape, bool)
        for i in range(candidates.shape[1]):
            unvisited[:, i] = ~visited[active[:, None], candidates[:, i]]
            visited[active[:, None], candidates[:, i]] = True
        candidates = candidates.reshape(len(active), -1)
        unvisited = unvisited.reshape(len(active), -1)
        candidates = _compact_rows(candidates, unvisited, unvisited.sum(axis=1).max())
        scores = np.hstack(
            [
                similarities[active],
                _compute_similarities(points, candidates, queries[active]),
            ]
        )
        top_k = np.arange(len(active))[:, None], np.argsort(-scores, axis=1)[:, :ef]
        similarities[active] = scores[top_k]
        nodes[active] = np.hstack([nodes[active], candidates])[top_k]
        pending[active] = np.hstack([pending[active], candidates >= 0])[top_k]

        active = active[pending[active].any(axis=1)]
        to_expand = pending[active] & (
            pending[active].cumsum(axis=1) <= _EXPANDED_PER_STEP
        )
        pending[active] &= ~to_expand
        expanded = _compact_rows(nodes[active], to_expand, _EXPANDED_PER_STEP)
        candidates = np.where(expanded[:, :, None] >= 0, layer[expanded], -1)
    return nodes, similarities


def _compute_similarities(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    products = (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes >= 0, products, -np.inf)


def _compact_rows(nodes: np.ndarray, mask: np.ndarray, width: int) -> np.ndarray:
    """Left-align the nodes selected by ``mask`` (at most ``width`` per row) and pad with -1."""
    packed = np.full((len(nodes), width), -1, np.int32)
    packed[np.arange(width) < mask.sum(axis=1)[:, None]] = nodes[mask]
    return packed


def _select_diverse_neighbours(
    points: np.ndarray,
    candidates: np.ndarray,
    similarities: np.ndarray,
    max_degree: int,
) -> np.ndarray:
    """Select candidates that are closer to the base node than to any already selected neighbour.

    Candidates must be sorted nearest first. The heuristic spreads links across directions, which
    keeps tight clusters connected to the rest of the graph. Short lists are backfilled to half of
    ``max_degree`` with the nearest pruned candidates.
    """
    vectors = points.take(candidates, axis=0)
    occludes = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
    selected = candidates >= 0
    for rank in range(candidates.shape[1] - 1):
        selected[:, rank + 1 :] &= ~(
            occludes[:, rank, rank + 1 :] & selected[:, rank, None]
        )
    pruned = ~selected & (candidates >= 0)
    selected |= pruned & (
        pruned.cumsum(axis=1) <= max_degree // 2 - selected.sum(axis=1)[:, None]
    )
    return _compact_rows(
        candidates, selected & (selected.cumsum(axis=1) <= max_degree), max_degree
    )


def _add_reverse_links(
    points: np.ndarray, layer: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Link each neighbour back to the new nodes, pruning adjacency lists that overflow."""
    width = layer.shape[1]
    row, slot = np.nonzero(layer[new_nodes] >= 0)
    targets = layer[new_nodes[row], slot]
    order = np.argsort(targets, kind="stable")
    starts, counts = find_runs(targets[order])
    unique_targets = targets[order][starts]
    degrees = (layer[unique_targets] >= 0).sum(axis=1)
    adjacency = np.pad(
        layer[unique_targets], ((0, 0), (0, counts.max())), constant_values=-1
    )
    adjacency[
        np.arange(len(unique_targets)).repeat(counts), concat_ranges(degrees, counts)
    ] = new_nodes[row[order]]
    layer[unique_targets] = adjacency[:, :width]

    overflowing = np.flatnonzero(degrees + counts > width)
    for start in range(0, len(overflowing), SEARCH_BATCH_SIZE):
        batch = overflowing[start : start + SEARCH_BATCH_SIZE]
        similarities = _compute_similarities(
            points, adjacency[batch], points[unique_targets[batch]]
        )
        ranking = np.arange(len(batch))[:, None], np.argsort(-similarities, axis=1)
        layer[unique_targets[batch]] = _select_diverse_neighbours(
            points, adjacency[batch][ranking], similarities[ranking], width
        )
