"""A KD-tree for batched maximum inner product search over one shard of integer vectors."""

import heapq
from typing import NamedTuple

import numpy as np

LOWEST_SCORE = np.iinfo(np.int64).min
HIGHEST_ID = np.iinfo(np.int64).max
SATURATED = (LOWEST_SCORE + 1, HIGHEST_ID)


class _Node(NamedTuple):
    """A range of the tree's points and their minimum bounding box, stored as upper corner then lower corner."""

    start: int
    stop: int
    box: np.ndarray
    children: tuple["_Node", ...]


class KDTree:
    """A KD-tree that splits at the median of the widest dimension until each leaf has at most `leaf_size` points.

    Vector components are integers of any magnitude. Scores that overflow int64 are clamped to the SATURATED range.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.ids, self.points = ids.copy(), points.copy()
        self.root = self._build(0, len(ids), leaf_size)
        self.scored = 0

    def _build(self, start: int, stop: int, leaf_size: int) -> _Node:
        ids = self.ids[start:stop]
        points = self.points[start:stop]
        upper = points.max(axis=0)
        lower = points.min(axis=0)
        children = ()
        if len(ids) > leaf_size:
            mid = len(ids) // 2
            order = np.argpartition(points[:, np.argmax(upper - lower)], mid)
            ids[:], points[:] = ids[order], points[order]
            children = self._build(start, start + mid, leaf_size), self._build(
                start + mid, stop, leaf_size
            )
        return _Node(
            start, stop, np.concatenate([upper, lower]).astype(np.float64), children
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        cutoff_scores: np.ndarray,
        cutoff_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query ids, point ids, scores) for each query's top `k` points that rank above its cutoff.

        Points are ranked by descending score, with ties broken by lowest id. Self-matches are excluded. Nodes are
        visited best-first by upper bound, and pruned for any query whose kth score exceeds that bound.
        """
        scores = np.repeat(cutoff_scores[:, None], k, axis=1)
        ids = np.repeat(cutoff_ids[:, None], k, axis=1)
        float_queries = queries.astype(np.float64)
        corner_weights = np.hstack(
            [np.maximum(float_queries, 0), np.minimum(float_queries, 0)]
        )
        max_abs_scores = np.abs(float_queries) @ np.abs(self.root.box).reshape(
            2, -1
        ).max(axis=0)
        # float64 multiplication is fastest and is exact below 2 ** 53. Above that, pad the bounds for rounding error.
        tolerance = np.where(max_abs_scores < 2**52, 0, 1e-9 * max_abs_scores)

        frontier = []

        def push_node(node: _Node, rows: np.ndarray) -> None:
            bounds = np.nan_to_num(
                corner_weights[rows] @ node.box + tolerance[rows], nan=np.inf
            ).clip(LOWEST_SCORE)
            heapq.heappush(frontier, (-bounds.max(), node.start, node, rows, bounds))

        push_node(self.root, np.arange(len(queries)))
        while frontier:
            *_, node, rows, bounds = heapq.heappop(frontier)
            rows = rows[bounds >= scores[rows, -1]]
            if not len(rows):
                continue
            for child in node.children:
                push_node(child, rows)
            if not node.children:
                self._scan(
                    node, rows, query_ids[rows], float_queries[rows], scores, ids
                )

        is_hit = (scores != cutoff_scores[:, None]) | (ids != cutoff_ids[:, None])
        return (
            np.broadcast_to(query_ids[:, None], is_hit.shape)[is_hit],
            ids[is_hit],
            scores[is_hit],
        )

    def _scan(
        self,
        leaf: _Node,
        rows: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge a leaf's points into the sorted top-k `scores` and `ids` of the queries in `rows`, in place."""
        leaf_ids = self.ids[leaf.start : leaf.stop]
        products = _exact_products(queries, self.points[leaf.start : leaf.stop])
        self.scored += products.size
        kth_score = scores[rows, -1:]
        kth_id = ids[rows, -1:]
        is_better = (products > kth_score) | (products == kth_score) & (
            leaf_ids < kth_id
        )
        query_idx, point_idx = np.nonzero(is_better & (leaf_ids != query_ids[:, None]))

        updated_rows = np.unique(rows[query_idx])
        k = scores.shape[1]
        all_rows = np.concatenate([np.repeat(updated_rows, k), rows[query_idx]])
        all_scores = np.concatenate(
            [scores[updated_rows].ravel(), products[query_idx, point_idx]]
        )
        all_ids = np.concatenate([ids[updated_rows].ravel(), leaf_ids[point_idx]])
        order = np.lexsort((all_ids, ~all_scores, all_rows))
        top_k = order[
            np.searchsorted(all_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        scores[updated_rows], ids[updated_rows] = all_scores[top_k], all_ids[top_k]


def _exact_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products using the fastest numeric type that is exact for the input magnitudes."""
    max_abs_score = np.abs(queries).sum(axis=1).max() * np.abs(points).max()
    if max_abs_score < 2**52:
        return (queries @ points.T).astype(np.int64)
    if max_abs_score < 2**62:
        return queries.astype(np.int64) @ points.astype(np.int64).T
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(queries) @ to_python_int(points).T)
        .clip(*SATURATED)
        .astype(np.int64)
    )
