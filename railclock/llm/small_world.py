"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes arrive in random order, so layer ``l`` can simply hold the first ``n / degree**l`` nodes, with
node 0 as the entry point. Searches are batched so that the work stays vectorized in NumPy.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NO_NODE = -1

# Number of searches per batch, and number of nodes each search expands per step.
_SEARCH_BATCH_SIZE = 256
_NODES_EXPANDED_PER_STEP = 4


@dataclass(frozen=True)
class HnswGraph:
    """Vectors and per-layer adjacency arrays (bottom layer first, one row of links per node)."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build the graph, inserting vectors in batches that are small relative to its size."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        layers = [
            np.full(shape, NO_NODE, np.int32) for shape in zip(layer_sizes, max_degrees)
        ]
        graph, n_inserted = cls(_scale_to_float32(vectors), layers), 1
        while n_inserted < len(vectors):
            layer_end = min(size for size in layer_sizes if size > n_inserted)
            stop = min(
                n_inserted + 1 + n_inserted // 8,
                n_inserted + _SEARCH_BATCH_SIZE,
                layer_end,
            )
            graph._insert(np.arange(n_inserted, stop), degree, beam)
            n_inserted = stop
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, links: np.ndarray, offsets: np.ndarray
    ) -> Self:
        """Reconstruct a graph from the output of ``flat_links``."""
        lengths = np.diff(offsets)
        base_width = int(lengths[-1])
        bounds = [0, *range(base_width, int(lengths[0]) + 1, base_width // 2)]
        layers = [
            links[offsets[:-1][lengths >= stop, None] + np.arange(start, stop)]
            for start, stop in zip(bounds, bounds[1:])
        ]
        return cls(_scale_to_float32(vectors), layers)

    def flat_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all links in one array, ordered by node and then layer, with per-node offsets."""
        sources = np.concatenate(
            [np.indices(layer.shape)[0].ravel() for layer in self.layers]
        )
        links = np.concatenate([layer.ravel() for layer in self.layers])
        return (
            links[np.argsort(sources, kind="stable")],
            np.r_[0, np.cumsum(np.bincount(sources))],
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, best first, padded with ``NO_NODE``."""
        queries = _scale_to_float32(queries, axis=1)
        nodes = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nodes = self._walk(
                self.layers[level],
                queries,
                nodes,
                _NODES_EXPANDED_PER_STEP if level else beam,
            )
        return nodes

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for links in reversed(self.layers):
            in_layer = new_nodes[0] < len(links)
            nodes = self._walk(
                links,
                self.vectors[new_nodes],
                nodes,
                beam if in_layer else _NODES_EXPANDED_PER_STEP,
            )
            if in_layer:
                neighbours = self._spread_out(new_nodes, nodes, degree)
                links[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(links, new_nodes, neighbours)

    def _walk(
        self, links: np.ndarray, queries: np.ndarray, nodes: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a best-first search on one layer until every node in every beam is expanded."""
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[rows, nodes] = visited[:, NO_NODE] = True
        scores = self._scores(queries, nodes)
        pending = nodes != NO_NODE
        while pending.any():
            expansions = []
            for _ in range(_NODES_EXPANDED_PER_STEP):
                best = np.where(pending, scores, -np.inf).argmax(axis=1)[:, None]
                neighbours = links[nodes[rows, best][:, 0]]
                neighbours = np.where(
                    pending[rows, best] & ~visited[rows, neighbours],
                    neighbours,
                    NO_NODE,
                )
                pending[rows, best], visited[rows, neighbours] = False, True
                expansions.append(neighbours)
            frontier = np.hstack(expansions)
            nodes = np.hstack([nodes, frontier])
            pending = np.hstack([pending, frontier != NO_NODE])
            scores = np.hstack([scores, self._scores(queries, frontier)])
            if nodes.shape[1] > beam:
                best = np.argpartition(-scores, beam, axis=1)[:, :beam]
                nodes = nodes[rows, best]
                scores = scores[rows, best]
                pending = pending[rows, best]
        return nodes[rows, np.argsort(-scores, axis=1, kind="stable")]

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(nodes.shape, -np.inf, np.float32)
        valid_idx = np.nonzero(nodes != NO_NODE)
        scores[valid_idx] = np.einsum(
            "ij,ij->i",
            self.vectors.take(nodes[valid_idx], 0),
            queries.take(valid_idx[0], 0),
        )
        return scores

    def _spread_out(
        self, sources: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select the top ``count`` neighbours using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the source node rank last.
        """
        rows = np.arange(len(sources))[:, None]
        scores = self._scores(self.vectors[sources], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates = candidates[rows, order]
        scores = scores[rows, order]
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return candidates[rows, np.argsort(pruned, axis=1, kind="stable")[:, :count]]

    def _link_back(
        self, links: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links to the new nodes, pruning any adjacency row that overflows."""
        valid_idx = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[valid_idx], kind="stable")
        sources, group_starts, row = np.unique(
            neighbours[valid_idx][order], return_index=True, return_inverse=True
        )
        column = np.arange(len(row)) - group_starts[row]
        width = links.shape[1]
        backlinks = np.full((len(sources), column.max() + 1), NO_NODE, np.int32)
        backlinks[row, column] = new_nodes[valid_idx[0]][order]
        for start in range(0, backlinks.shape[1], _NODES_EXPANDED_PER_STEP):
            has_backlink = backlinks[:, start] != NO_NODE
            to_update = sources[has_backlink]
            merged = -np.sort(
                -np.hstack(
                    [
                        links[to_update],
                        backlinks[
                            has_backlink, start : start + _NODES_EXPANDED_PER_STEP
                        ],
                    ]
                )
            )
            overflows = merged[:, width] != NO_NODE
            links[to_update] = merged[:, :width]
            links[to_update[overflows]] = self._spread_out(
                to_update[overflows], merged[overflows], width
            )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Rescale and cast to float32 without overflow; a common factor preserves the ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
