"""Connected components using union-find within each partition, followed by a distributed merge across partitions."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.batches import Batches
from touchline.operators.matching.components import connected_components
from touchline.runtime import MaterializedTable, get_max_rows_per_task


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root (smallest member) of the node's set, applying path compression."""
        root = node
        while root in self._parents:
            root = self._parents[root]
        while node != root:
            self._parents[node], node = root, self._parents[node]
        return root

    def union(self, left: int, right: int) -> None:
        """Merge the sets of two nodes."""
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def stars(self) -> pa.RecordBatch:
        """Return a (`node`, `root`) edge for every non-root node."""
        nodes = list(self._parents)
        columns = [
            pa.array(ids, pa.int64())
            for ids in (nodes, [self.find(node) for node in nodes])
        ]
        return pa.record_batch(columns, names=["node", "root"])


def find_component_roots(edges: MaterializedTable) -> DataFrame:
    """Given (`node`, `root`) edges, map each node to the smallest id in its component. Roots themselves are omitted."""

    def contract_partition(batches: Batches) -> Batches:
        union_find = UnionFind()
        for batch in batches:
            for src, dst in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                union_find.union(src, dst)
        yield union_find.stars()

    n_partitions = max(
        1, math.ceil(edges.rows / get_max_rows_per_task(edges.table.sparkSession))
    )
    star_edges = edges.table.repartition(n_partitions).mapInArrow(
        contract_partition, "node long, root long"
    )
    return (
        star_edges
        if n_partitions == 1
        else connected_components(star_edges, "node", "root")
    )
