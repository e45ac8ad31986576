"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Inserts and searches run in lockstep batches so that NumPy can vectorise them. Points must be in
random order, because each layer holds a prefix of the input.

A dense cluster of near-duplicates would saturate the beam and trap searches. A point very close to
an existing node is therefore left out of the graph and recorded as a *follower* of that node, its
*leader*. Finding a leader counts as finding its followers too.
"""

from typing import NamedTuple

import numpy as np

from freightloom.llm.arrays import concat_ranges

DEGREE = 32
NEW_LINKS = 16
LAYER_RATIO = 16
EF_CONSTRUCTION = 32
INSERT_BATCH_SIZE = 256

_NO_NODE = -1


class HnswGraph(NamedTuple):
    """Unit vectors, their adjacency lists per layer (top layer first), and each point's leader."""

    points: np.ndarray
    layers: list[np.ndarray]
    leaders: np.ndarray

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` approximate nearest neighbours per query, with cosine similarities.

        Unfilled slots have a similarity of -inf.
        """
        nodes = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            nodes, _ = _search_layer(self.points, links, queries, nodes[:, 0], 1)
        return _search_layer(
            self.points, self.layers[-1], queries, nodes[:, 0], beam_width
        )


def build_graph(points: np.ndarray, follow_cosine: float) -> HnswGraph:
    """Build an HNSW graph. A point within ``follow_cosine`` of a node becomes its follower."""
    graph = HnswGraph(
        points, [np.full((1, DEGREE), _NO_NODE, np.int32)], np.arange(len(points))
    )
    layer_sizes = [len(points)]
    while layer_sizes[0] >= 2 * LAYER_RATIO:
        layer_sizes.insert(0, layer_sizes[0] // LAYER_RATIO)
    for size in layer_sizes:
        num_inserted = len(graph.layers[-1])
        links = np.pad(
            graph.layers[-1],
            [(0, size - num_inserted), (0, 0)],
            constant_values=_NO_NODE,
        )
        graph.layers.append(links)
        while num_inserted < size:
            batch = np.arange(
                num_inserted,
                min(size, num_inserted + min(num_inserted, INSERT_BATCH_SIZE)),
            )
            num_inserted += len(batch)
            candidates, cosines = graph.search(points[batch], EF_CONSTRUCTION)
            is_follower = cosines.max(axis=1) >= follow_cosine
            graph.leaders[batch[is_follower]] = candidates[
                is_follower, cosines[is_follower].argmax(axis=1)
            ]
            nodes = batch[~is_follower]
            links[nodes, :NEW_LINKS] = _select_diverse_neighbours(
                points, nodes, candidates[~is_follower]
            )[:, :NEW_LINKS]
            _add_reverse_links(points, links, nodes)
    return graph


def _cosine_similarities(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    dot_products = (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes == _NO_NODE, -np.inf, dot_products)


def _search_layer(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    active = np.arange(len(queries))
    nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
    nodes[:, 0] = entry_points
    cosines = np.full(nodes.shape, -np.inf, np.float32)
    cosines[:, :1] = _cosine_similarities(points, nodes[:, :1], queries)
    pending = nodes != _NO_NODE
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[active, entry_points] = True
    while len(active):
        best = np.where(pending[active], cosines[active], -np.inf).argmax(axis=1)
        pending[active, best] = False
        neighbours = links[nodes[active, best]]
        neighbours[visited[active[:, None], neighbours]] = _NO_NODE
        visited[active[:, None], neighbours] = True
        merged_cosines = np.hstack(
            [cosines[active], _cosine_similarities(points, neighbours, queries[active])]
        )
        top_k = (
            np.arange(len(active))[:, None],
            np.argpartition(-merged_cosines, beam_width - 1)[:, :beam_width],
        )
        cosines[active] = merged_cosines[top_k]
        nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
        pending[active] = np.hstack([pending[active], neighbours != _NO_NODE])[top_k]
        active = active[pending[active].any(axis=1)]
    return nodes, cosines


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Rank each node's candidates with the HNSW neighbour selection heuristic.

    Candidates are sorted nearest first, except that those closer to an already selected neighbour
    than to the node itself are moved to the end.
    """
    cosines = _cosine_similarities(points, candidates, points[nodes])
    order = np.argsort(-cosines, kind="stable")
    candidates, cosines = (
        np.take_along_axis(array, order, 1) for array in (candidates, cosines)
    )
    vectors = points[candidates]
    dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
    is_selected = candidates != _NO_NODE
    for rank in range(candidates.shape[1]):
        is_selected[:, rank + 1 :] &= ~(
            is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    return np.take_along_axis(candidates, np.argsort(~is_selected, kind="stable"), 1)


def _add_reverse_links(
    points: np.ndarray, links: np.ndarray, nodes: np.ndarray
) -> None:
    """Add reverse links for the new nodes and prune adjacency lists that exceed ``DEGREE``."""
    rows, columns = np.nonzero(links[nodes] != _NO_NODE)
    sources = nodes[rows]
    targets = links[nodes[rows], columns]
    affected_nodes, counts = np.unique(targets, return_counts=True)
    incoming = np.full((len(affected_nodes), counts.max(initial=0)), _NO_NODE, np.int32)
    slots = np.repeat(np.arange(len(affected_nodes)), counts), concat_ranges(0, counts)
    incoming[slots] = sources[np.argsort(targets, kind="stable")]
    adjacency = -np.sort(-np.hstack([links[affected_nodes], incoming]))
    overflow_rows = np.flatnonzero((adjacency != _NO_NODE).sum(axis=1) > DEGREE)
    for batch in np.split(
        overflow_rows, range(INSERT_BATCH_SIZE, len(overflow_rows), INSERT_BATCH_SIZE)
    ):
        adjacency[batch] = _select_diverse_neighbours(
            points, affected_nodes[batch], adjacency[batch]
        )
    links[affected_nodes] = adjacency[:, :DEGREE]
