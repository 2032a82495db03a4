"""Connected components, for clustering names that match transitively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from touchline.operators.joins import join_group_summary
from touchline.runtime import materialize_iteration_state


def connected_components(
    df: DataFrame, src_column: str, dst_column: str, block_keys: Sequence[str] = ()
) -> DataFrame:
    """Map each `node` in an edge list to its `root`, the smallest node in its component. Roots have no row.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star. Each iteration halves path lengths and never increases the edge count. A node's neighbours are
    only aggregated and joined, never collected, so high-degree nodes are not a bottleneck.
    """
    node_keys = [*block_keys, "node"]
    endpoints = greatest(src_column, dst_column).alias("node"), least(
        src_column, dst_column
    ).alias("root")
    edges_df = materialize_iteration_state(
        df.select(*block_keys, *endpoints).filter("node <> root").distinct()
    )
    while not _is_star_forest(edges_df, block_keys):
        neighbours_df = _symmetrize_edges(edges_df, block_keys)
        min_neighbour_df = neighbours_df.groupBy(*node_keys).agg(
            least("node", F.min("root")).alias("lowest")
        )
        large_star_df = join_group_summary(
            neighbours_df.filter("root > node"), min_neighbour_df, node_keys
        )
        large_star_df = large_star_df.selectExpr(
            *block_keys, "root AS node", "lowest AS root"
        )

        small_star_df = join_group_summary(
            large_star_df,
            large_star_df.groupBy(*node_keys).agg(F.min("root").alias("lowest")),
            node_keys,
        )
        small_star_df = small_star_df.selectExpr(
            *block_keys, "IF(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges_df = materialize_iteration_state(small_star_df.distinct())
    return edges_df


def _symmetrize_edges(edges_df: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    return edges_df.selectExpr(
        *block_keys,
        "inline(array(struct(node, root), struct(root AS node, node AS root)))"
    )


def _is_star_forest(edges_df: DataFrame, block_keys: Sequence[str]) -> bool:
    """Return True if every node that has a smaller neighbour has degree one."""
    is_intermediate = expr("count(1) > 1 AND min(root) < node AS midway")
    return (
        _symmetrize_edges(edges_df, block_keys)
        .groupBy(*block_keys, "node")
        .agg(is_intermediate)
        .filter("midway")
        .isEmpty()
    )
