"""Minimum-degree elimination on a graph Laplacian, which keeps the remaining matrix sparse.

Eliminating a node connects all its neighbours to one another (fill-in), so order matters. Nodes with the fewest
neighbours are eliminated first (Tinney and Walker, 1967), and non-adjacent nodes are eliminated in the same round
(Liu, 1985). A few rounds of joins remove chains, trees and small leagues, leaving a dense core for the tiled solver.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from touchline.operators.joins import join_group_summary
from touchline.runtime import materialize_iteration_state

# Nodes with more neighbours would cause too much fill-in, so they are left for the tiled solver.
MAX_DEGREE = 64


class Graph(NamedTuple):
    """A graph per group: nodes (`host`, `degree`, right-hand sides `x` and `y`) and edges (`host`, `other`, `weight`)."""

    hosts: DataFrame
    links: DataFrame
    by: Sequence[str]

    def size(self) -> int:
        """Return the number of nodes in the largest group."""
        return self.hosts.groupBy(*self.by).count().agg(F.max("count")).first()[0] or 0


def eliminate_low_degree_nodes(
    graph: Graph, tile_size: int
) -> tuple[Graph, list[DataFrame]]:
    """Return the remaining core graph and each round's eliminated nodes, with their values at elimination.

    Stops when the core fits in one tile or a round eliminates fewer than `tile_size / 4` nodes.
    """
    eliminated, size = [], graph.size()
    while size > tile_size:
        if not eliminated:
            graph = graph._replace(links=materialize_iteration_state(graph.links))
        eliminated.append(
            materialize_iteration_state(_select_independent_set(graph, len(eliminated)))
        )
        graph = _schur_complement(graph, eliminated[-1])
        previous_size, size = size, graph.size()
        if previous_size - size < tile_size / 4:
            break
    return graph, eliminated


def _select_independent_set(graph: Graph, seed: int) -> DataFrame:
    """Select low-degree nodes that rank before all their neighbours by approximate edge count, breaking ties by hash."""
    src_keys = [*graph.by, "host"]
    dst_keys = [*graph.by, "other"]
    candidates = (
        graph.links.groupBy(*src_keys).count().filter(col("count") <= MAX_DEGREE)
    )
    priorities = candidates.selectExpr(
        *src_keys, f"struct(ceil(log2(count)), xxhash64(host, {seed}), host) AS turn"
    )
    adjacent_pairs = join_group_summary(
        join_group_summary(graph.links, priorities, src_keys),
        priorities.toDF(*dst_keys, "other_turn"),
        dst_keys,
    )
    selected_nodes = join_group_summary(
        priorities.drop("turn"),
        adjacent_pairs.filter("other_turn < turn").select(*src_keys),
        src_keys,
        "left_anti",
    )
    return join_group_summary(graph.hosts, selected_nodes, src_keys)


def _schur_complement(graph: Graph, eliminated: DataFrame) -> Graph:
    """Remove the `eliminated` nodes, distributing their right-hand sides and edges to their neighbours by weight."""
    by = graph.by
    src_keys = [*graph.by, "host"]
    dst_keys = [*graph.by, "other"]
    incident_edges = join_group_summary(graph.links, eliminated, src_keys).withColumn(
        "share", expr("weight / degree")
    )
    neighbour_pairs = join_group_summary(
        incident_edges,
        incident_edges.selectExpr(
            *src_keys, "other AS third", "weight AS third_weight"
        ),
        src_keys,
    )
    fill_edges = neighbour_pairs.filter("other <> third").selectExpr(
        *by, "other", "third", "share * third_weight"
    )
    remaining_edges = join_group_summary(
        graph.links, eliminated.select(*src_keys), src_keys, "left_anti"
    )
    remaining_edges = join_group_summary(
        remaining_edges,
        eliminated.select(*src_keys).toDF(*dst_keys),
        dst_keys,
        "left_anti",
    ).select(*src_keys, "other", "weight")
    edges = materialize_iteration_state(
        remaining_edges.union(fill_edges)
        .groupBy(*src_keys, "other")
        .agg(F.sum("weight").alias("weight"))
    )

    rhs_updates = incident_edges.selectExpr(*dst_keys, "share * x", "share * y")
    rhs = (
        graph.hosts.select(*src_keys, "x", "y")
        .union(rhs_updates)
        .groupBy(*src_keys)
        .agg(*[F.sum(name).alias(name) for name in "xy"])
    )
    # The last node of a component is dropped: it has no edges left and explains no further variance.
    degrees = edges.groupBy(*src_keys).agg(F.sum("weight").alias("degree"))
    return Graph(
        materialize_iteration_state(join_group_summary(degrees, rhs, src_keys)),
        edges,
        by,
    )
