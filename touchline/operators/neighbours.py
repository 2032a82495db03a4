"""Exact k-nearest-neighbour search in low dimensions, within groups of any size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct, xxhash64

from touchline.operators.joins import join_group_summary
from touchline.operators.point_tree import TIE_TOLERANCE, PointTree, positions_in_runs
from touchline.operators.ranking import top_rows
from touchline.runtime import (
    MaterializedTable,
    materialize_iteration_state,
    prepare_lookup_table,
    materialize,
    measure,
)


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    dimensions: Sequence[str],
    by: Sequence[str],
    k: int,
    cell_points: int = 32_768,
) -> DataFrame:
    """Return each row's `k` nearest neighbours as the struct `peer`, with their Euclidean `distance` and `peer_rank`.

    `id_col` is unique within a group and breaks ties, and the `dimensions` must be finite. Space is partitioned into
    cells of at most `cell_points` points. Each cell receives a halo of potential neighbours from other cells, so that
    a single task can compute the result for all its rows.
    """
    points_df = materialize(
        df.withColumn("_point", array(*[col(dim) + 0.0 for dim in dimensions])).drop(
            *dimensions
        )
    )
    # Only the first k + 1 IDs at the same point can be a neighbour of any row. Hashing avoids array comparisons.
    hashed_df = points_df.withColumn("_hash", xxhash64("_point"))
    candidates_df = materialize(
        top_rows(hashed_df, k + 1, "_place", ["_hash", *by, "_point"], [id_col]).drop(
            "_hash"
        )
    )
    candidates_df, levels = _partition_into_cells(
        candidates_df, by, len(dimensions), cell_points
    )
    members_df = candidates_df
    if len(levels) > 1:
        queries_df = _find_candidate_cells(
            candidates_df, levels, by, len(dimensions), k + 1
        )
        members_df = candidates_df.unionByName(
            materialize(
                _replicate_halo_points(candidates_df, queries_df, id_col, by, k + 1)
            )
        )
    neighbours_df = _knn_within_cells(members_df, id_col, by, k, 1)

    # All rows beyond the first k + 1 at a point have the same neighbours as that point's last candidate.
    saturated_points = measure(
        candidates_df.filter(col("_place") > k).select(
            *by, "_cell", "_point", col(id_col).alias("_last")
        )
    )
    if not saturated_points.rows:
        return neighbours_df
    affected_members_df = join_group_summary(
        members_df,
        saturated_points.for_join().select(*by, "_cell"),
        [*by, "_cell"],
        "left_semi",
    )
    shared_peers_df = _knn_within_cells(
        affected_members_df, id_col, by, k, k + 1
    ).select(*by, col(id_col).alias("_last"), "peer_rank", "peer", "distance")
    overflow_df = join_group_summary(
        points_df, saturated_points.for_join(), [*by, "_point"]
    ).filter(col(id_col) > col("_last"))
    return neighbours_df.union(
        join_group_summary(
            overflow_df, prepare_lookup_table(shared_peers_df), [*by, "_last"]
        ).select(*neighbours_df.columns)
    )


def _partition_into_cells(
    points_df: DataFrame, by: Sequence[str], num_dims: int, max_points: int
) -> tuple[DataFrame, list[MaterializedTable]]:
    """Split oversized cells at the quartiles of their highest-variance dimension until none exceeds `max_points`.

    Also returns the bounding boxes of each level. A cell ID is one digit followed by the ID of its parent cell.
    """

    def per_dimension_sql(agg_template: str) -> str:
        return f"array({', '.join(agg_template.format(f'_point[{dim}]') for dim in range(num_dims))})"

    points_df = points_df.withColumn("_cell", lit(""))
    levels = []
    while True:
        cell_stats_df = points_df.groupBy(*by, "_cell").agg(
            expr(f"count_if(_place = 1) > {max_points} AS _crowded"),
            expr(f"{per_dimension_sql('min({})')} AS _low"),
            expr(f"{per_dimension_sql('max({})')} AS _high"),
            expr(
                f"{per_dimension_sql('IF(min({0}) < max({0}), stddev_pop({0}), -1)')} AS _spread"
            ),
            expr(
                f"{per_dimension_sql('percentile_approx({}, array(0.25D, 0.5D, 0.75D), 100)')} AS _quartiles"
            ),
        )
        levels.append(
            measure(
                cell_stats_df.selectExpr(
                    "*", "int(array_position(_spread, array_max(_spread))) - 1 AS _axis"
                )
            )
        )
        if levels[-1].table.filter("_crowded").isEmpty():
            return points_df, levels
        # The maximum always goes to the last child, so a cell is split even if all its quartiles equal the maximum.
        child_index_sql = "IF(_point[_axis] = _high[_axis], 3, size(filter(_quartiles[_axis], edge -> edge < _point[_axis])))"
        joined_df = join_group_summary(points_df, levels[-1].for_join(), [*by, "_cell"])
        cell_id = expr(f"string(IF(_crowded, {child_index_sql}, 0)) || _cell")
        points_df = materialize_iteration_state(
            joined_df.withColumn("_cell", cell_id).select(*points_df.columns)
        )


def _find_candidate_cells(
    candidates_df: DataFrame,
    levels: Sequence[MaterializedTable],
    by: Sequence[str],
    num_dims: int,
    k: int,
) -> DataFrame:
    """Pair each point with every other `_cell` whose bounding box is within the `_radius` of its `k` nearest in `_home`."""

    def with_radius(cell: pa.Table) -> pa.Table:
        points = _coordinates(cell)
        radii = np.full(len(cell), np.inf)
        if len(cell) >= k:
            *_, distances = PointTree(points, k).nearest(points)
            radii = distances[k - 1 :: k] + TIE_TOLERANCE
        return cell.append_column("_radius", pa.array(radii))

    points_df = candidates_df.selectExpr(*by, "_cell AS _home", "_point")
    queries_df = points_df.groupBy(*by, "_home").applyInArrow(
        with_radius, points_df.selectExpr("*", "0D AS _radius").schema
    )
    queries_df = queries_df.withColumn("_cell", lit(""))
    distance_template = (
        "pow(greatest(_low[{0}] - _point[{0}], _point[{0}] - _high[{0}], 0), 2)"
    )
    distance_terms = [distance_template.format(dim) for dim in range(num_dims)]
    for cells in levels[1:]:
        boxes_df = cells.for_join().selectExpr(
            *by, "substr(_cell, 2) AS _cell", "_cell AS _child", "_low", "_high"
        )
        queries_df = join_group_summary(queries_df, boxes_df, [*by, "_cell"]).filter(
            f"sqrt({' + '.join(distance_terms)}) <= _radius"
        )
        queries_df = queries_df.selectExpr(
            *by, "_point", "_home", "_radius", "_child AS _cell"
        )
    return queries_df.filter("_cell <> _home")


def _replicate_halo_points(
    candidates_df: DataFrame,
    queries_df: DataFrame,
    id_col: str,
    by: Sequence[str],
    k: int,
) -> DataFrame:
    """Copy the neighbours within each query's radius to the query's home cell, once per cell, with `_place` 0."""

    def find_halo_rows(cell: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(queries):
            return cell.slice(0, 0)
        cell = cell.sort_by(id_col)
        tree = PointTree(_coordinates(cell), k)
        query_idx, neighbour_idx, _ = tree.nearest(
            _coordinates(queries), queries["_radius"].to_numpy()
        )
        assignments = pa.table(
            {"home": queries["_home"].take(query_idx), "row": neighbour_idx}
        )
        assignments = assignments.group_by(
            assignments.column_names, use_threads=False
        ).aggregate([])
        replicas = cell.take(assignments["row"])
        return replicas.set_column(
            replicas.column_names.index("_cell"), "_cell", assignments["home"]
        )

    cell_keys = [*by, "_cell"]
    halo_df = (
        candidates_df.groupBy(*cell_keys)
        .cogroup(queries_df.groupBy(*cell_keys))
        .applyInArrow(find_halo_rows, candidates_df.schema)
    )
    return halo_df.withColumn("_place", lit(0))


def _knn_within_cells(
    members_df: DataFrame, id_col: str, by: Sequence[str], k: int, min_rank: int
) -> DataFrame:
    """Find the `k` nearest neighbours within the same cell for each row whose `_place` is at least `min_rank`."""
    output_cols = [
        column
        for column in members_df.columns
        if column not in ("_point", "_place", "_cell")
    ]
    peer_cols = [
        id_col,
        *[column for column in output_cols if column not in (*by, id_col)],
    ]
    peer_aliases = [f"_peer_{i}" for i in range(len(peer_cols))]
    peer_exprs = [
        col(column).alias(alias) for column, alias in zip(peer_cols, peer_aliases)
    ]
    schema = members_df.select(
        *output_cols, *peer_exprs, lit(0).alias("peer_rank"), lit(0.0).alias("distance")
    ).schema

    def rank_neighbours(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(id_col)
        points = _coordinates(cell)
        query_rows = np.flatnonzero(cell["_place"].to_numpy() >= min_rank)
        query_idx, neighbour_idx, distances = PointTree(points, k + 1).nearest(
            points.take(query_rows, axis=1)
        )
        non_self_idx = np.flatnonzero(query_rows[query_idx] != neighbour_idx)
        top_k_idx = non_self_idx[positions_in_runs(query_idx[non_self_idx]) < k]
        queries = cell.select(output_cols).take(query_rows[query_idx[top_k_idx]])
        peers = cell.select(peer_cols).take(neighbour_idx[top_k_idx])
        ranks = positions_in_runs(query_idx[top_k_idx]).astype(np.int32) + 1
        return pa.table(
            [*queries.columns, *peers.columns, ranks, distances[top_k_idx]],
            names=schema.names,
        )

    peer = struct(
        *[col(alias).alias(column) for column, alias in zip(peer_cols, peer_aliases)]
    ).alias("peer")
    return (
        members_df.groupBy(*by, "_cell")
        .applyInArrow(rank_neighbours, schema)
        .select(*output_cols, "peer_rank", peer, "distance")
    )


def _coordinates(table: pa.Table) -> np.ndarray:
    return (
        table["_point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .T.copy()
    )
