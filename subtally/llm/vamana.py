"""Vamana nearest-neighbor graph for one shard, based on Subramanya et al., "DiskANN" (2019).

Points are inserted in growing batches, as in Manohar et al., "ParlayANN" (2024), so every step is
vectorized over many searches. Node lists use the number of points as the sentinel for "no node".
"""

import numpy as np

_ENTRY_POINTS = 64
_BATCH = 256
_NODE_MASK = np.uint64(0x7FFFFFFF)
_ONE = np.uint64(1)


class Graph:
    """A directed graph over distinct vectors, with one row of neighbors per node in `edges`.

    Search runs in float32, on vectors that are centered and scaled to fit that precision.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray) -> None:
        self.edges = edges
        self.none = len(vectors)
        self._centre = np.median(vectors, axis=0)
        self._scale = np.median(np.abs(vectors - self._centre).max(axis=1)) or 1.0
        self._points = np.pad(self._fitted(vectors), ((0, 1), (0, 0)))
        self._norms = np.append(
            np.square(self._points[:-1]).sum(axis=1), np.float32(np.inf)
        )
        medoid = np.argmin(self._norms)
        shuffled = np.random.default_rng(0).permutation(self.none)
        self._order = np.append(medoid, shuffled[shuffled != medoid])

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> "Graph":
        """Link each point to a pruned subset of the nodes visited when searching for it, and add
        reverse edges. A node can accumulate 1.5 times `degree` edges before it is pruned again.
        """
        graph = cls(
            vectors,
            np.full((len(vectors), degree + degree // 2), len(vectors), np.int32),
        )
        num_inserted = 1
        while num_inserted < graph.none:
            nodes = graph._order[
                num_inserted : num_inserted + min(num_inserted // 4 + 1, _BATCH)
            ]
            _, visited = graph._walk(
                graph._points[nodes], beam_width, min(num_inserted, _ENTRY_POINTS)
            )
            graph.prune(nodes, visited, degree, alpha)
            graph._link_back(nodes, degree, alpha)
            num_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbors of each query."""
        return self._walk(self._fitted(queries), beam_width, _ENTRY_POINTS)[0]

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Select up to `degree` neighbors per node from its distinct candidates, nearest first.
        Skip candidates that are closer to a selected neighbor than to the node, then fill any
        remaining slots with those that are not `alpha` times closer to a selected neighbor.
        """
        distance = self._distances(self._points[nodes], candidates)
        order = np.argsort(distance, axis=1)
        candidates, distance = (
            np.take_along_axis(x, order, 1) for x in (candidates, distance)
        )
        points = self._points[candidates]
        norms = self._norms[candidates]
        dot_products = points @ points.transpose(0, 2, 1)
        min_neighbor_dist = np.full_like(distance, np.inf)
        out_degree = np.zeros(len(nodes), int)
        self.edges[nodes] = self.none
        for factor in (1.0, alpha**2):
            while (
                eligible := (factor * min_neighbor_dist > distance)
                & (out_degree < degree)[:, None]
            ).any():
                rows = np.flatnonzero(eligible.any(axis=1))
                nearest = eligible[rows].argmax(axis=1)
                self.edges[nodes[rows], out_degree[rows]] = candidates[rows, nearest]
                neighbor_dist = (
                    norms[rows]
                    + norms[rows, nearest, None]
                    - 2 * dot_products[rows, nearest]
                )
                min_neighbor_dist[rows] = np.minimum(
                    min_neighbor_dist[rows], neighbor_dist
                )
                min_neighbor_dist[rows, nearest] = 0
                out_degree[rows] += 1

    def _fitted(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1e15, 1e15).astype(
            np.float32
        )

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distances from each query to its corresponding row of `nodes`."""
        dot_products = (self._points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        query_norms = np.square(queries).sum(axis=1, keepdims=True)
        return np.abs(self._norms[nodes] + query_norms - 2 * dot_products)

    def _walk(
        self, queries: np.ndarray, beam_width: int, num_entry_points: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search from the first inserted nodes; return the final beams and expanded nodes.

        A beam entry packs the distance, node id and an "expanded" bit into one sortable integer.
        """
        seen = np.zeros((len(queries), self.none + 1), bool)
        active = np.arange(len(queries))
        beams = self._entries(queries, np.full((len(queries), beam_width), self.none))
        candidates = np.tile(self._order[:num_entry_points], (len(queries), 1))
        visited = []
        while len(active):
            candidates = np.where(
                seen[active[:, None], candidates], self.none, candidates
            )
            seen[active[:, None], candidates] = True
            merged = np.hstack(
                [beams[active], self._entries(queries[active], candidates)]
            )
            beams[active] = merged = np.sort(merged, axis=1)[:, :beam_width]
            next_idx = (merged & _ONE).argmin(axis=1)
            has_unexpanded = beams[active, next_idx] & _ONE == 0
            active = active[has_unexpanded]
            next_idx = next_idx[has_unexpanded]
            beams[active, next_idx] |= _ONE
            visited.append(np.full(len(queries), self.none))
            visited[-1][active] = beams[active, next_idx] >> _ONE & _NODE_MASK
            candidates = self.edges[visited[-1][active]]
        return (beams >> _ONE & _NODE_MASK).astype(np.int64), np.column_stack(visited)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distance = self._distances(queries, nodes).view(np.uint32).astype(np.uint64)
        return (
            distance << np.uint64(32)
            | nodes.astype(np.uint64) << _ONE
            | (nodes == self.none)
        )

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        row, column = np.nonzero(self.edges[nodes] != self.none)
        order = np.argsort(neighbors := self.edges[nodes[row], column], kind="stable")
        targets, starts, counts = np.unique(
            neighbors[order], return_index=True, return_counts=True
        )
        incoming = np.full((len(targets), counts.max(initial=0)), self.none, np.int32)
        slot = np.arange(len(order)) - np.repeat(starts, counts)
        incoming[np.repeat(np.arange(len(targets)), counts), slot] = nodes[row[order]]

        capacity = self.edges.shape[1]
        merged = np.sort(np.hstack([self.edges[targets], incoming]), axis=1)
        self.edges[targets] = merged[:, :capacity]
        overflow_rows = np.flatnonzero((merged[:, capacity:] != self.none).any(axis=1))
        for start in range(0, len(overflow_rows), _BATCH):
            batch = overflow_rows[start : start + _BATCH]
            self.prune(targets[batch], merged[batch], degree, alpha)
