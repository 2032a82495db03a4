"""Vectorized nearest-neighbour search within one cell, run by a single task over batches of query points."""

import numpy as np

# Distances that are equal when rounded to this many decimals are tied.
RANKED_DECIMALS = 6
TIE_TOLERANCE = 10.0**-RANKED_DECIMALS

_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 256

SearchResult = tuple[np.ndarray, np.ndarray, np.ndarray]


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in an ascending array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


class PointTree:
    """A k-d tree of points (one per column), split on the highest-variance dimension, with a bounding box per node."""

    def __init__(self, points: np.ndarray, k: int):
        num_points = points.shape[1]
        self._wanted, self._boxes = k, []
        self._depth = max((num_points // max(_LEAF_SIZE, k)).bit_length() - 1, 0)
        # Pad with duplicate points so that all leaves have the same size. The padding is masked with NaN at the end.
        order = np.arange(num_points + -num_points % (1 << self._depth))
        for level in range(self._depth + 1):
            order = order.reshape(1 << level, -1)
            node_points = points.take(order % num_points, axis=1)
            self._boxes.append((node_points.min(axis=2), node_points.max(axis=2)))
            if level < self._depth:
                split_coords = node_points[
                    node_points.std(axis=2).argmax(axis=0), np.arange(len(order))
                ]
                order = np.take_along_axis(
                    order, split_coords.argpartition(order.shape[1] // 2), axis=1
                )
        self._numbers = order
        self._leaves = np.where(order < num_points, node_points, np.nan)

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray | float = np.inf
    ) -> SearchResult:
        """Return query indices, point indices and distances for the k nearest points within each query's radius.

        Results are sorted by query and then by rounded distance. Ties go to the lower point index.
        """
        radii = np.broadcast_to(radii, queries.shape[1])
        results = []
        for start in range(0, max(len(radii), 1), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, *matches = self._within(
                queries[:, batch], np.fmin(radii[batch], self._reach(queries[:, batch]))
            )
            results.append((query_idx + start, *matches))
        return tuple(map(np.concatenate, zip(*results)))

    def _reach(self, queries: np.ndarray) -> np.ndarray | float:
        """Return a search radius covering the k nearest points and their ties, based on two leaves near each query."""
        if not self._depth:
            return np.inf
        nodes = np.zeros(queries.shape[1], int)
        for level in range(1, self._depth):
            nodes = 2 * nodes + (
                self._gaps(level, 2 * nodes + 1, queries)
                < self._gaps(level, 2 * nodes, queries)
            )
        leaf_distances = np.hstack(
            [self._distances(2 * nodes + child, queries) for child in (0, 1)]
        )
        return (
            np.partition(leaf_distances, self._wanted - 1)[:, self._wanted - 1]
            + TIE_TOLERANCE
        )

    def _within(self, queries: np.ndarray, radii: np.ndarray) -> SearchResult:
        query_idx = np.arange(len(radii))
        nodes = np.zeros(len(radii), int)
        for level in range(1, self._depth + 1):
            query_idx = query_idx.repeat(2)
            nodes = np.stack([2 * nodes, 2 * nodes + 1], axis=1).ravel()
            in_range = np.flatnonzero(
                self._gaps(level, nodes, queries.take(query_idx, axis=1))
                <= radii[query_idx]
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
        distances = self._distances(nodes, queries.take(query_idx, axis=1))
        pair_idx, leaf_offset = np.nonzero(distances <= radii[query_idx, None])
        query_idx = query_idx[pair_idx]
        neighbour_idx = self._numbers[nodes[pair_idx], leaf_offset]
        distances = distances[pair_idx, leaf_offset]
        # Round half up to match Spark. NumPy's own rounding is half to even.
        rounded = np.floor(distances * 10**RANKED_DECIMALS)
        rounded += distances >= (rounded + 0.5) / 10**RANKED_DECIMALS
        top_k_idx = np.lexsort((neighbour_idx, rounded, query_idx))[
            positions_in_runs(query_idx) < self._wanted
        ]
        return query_idx[top_k_idx], neighbour_idx[top_k_idx], distances[top_k_idx]

    def _gaps(self, level: int, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        dimensions = zip(*self._boxes[level], queries)
        return np.sqrt(
            sum(
                (np.minimum(np.maximum(coords, low[nodes]), high[nodes]) - coords) ** 2
                for low, high, coords in dimensions
            )
        )

    def _distances(self, leaves: np.ndarray, queries: np.ndarray) -> np.ndarray:
        dimensions = zip(self._leaves, queries)
        return np.sqrt(
            sum(
                (leaf_coords.take(leaves, axis=0) - coords[:, None]) ** 2
                for leaf_coords, coords in dimensions
            )
        )
