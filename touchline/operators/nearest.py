"""Nearest-neighbour join on a single numeric column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    last,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from touchline.functions.arithmetic import FINEST_LEVEL, value_bucket
from touchline.operators.joins import join_group_summary
from touchline.runtime import measure, get_max_rows_per_task


def nearest_join(
    left: DataFrame, right: DataFrame, value_col: str, by: Sequence[str], tie_break: str
) -> DataFrame:
    """Join each left row to the right row in its group that is closest in `value_col`, as the struct `nearest`.

    Ties in either direction go to the lowest `tie_break`. Left rows whose group has no right row are
    dropped. No candidate pairs are generated: both sides are reduced to their distinct values and sorted
    together, so the nearest row is either the preceding or the following right row.
    """
    payload_cols = [
        tie_break,
        *[name for name in right.columns if name not in (*by, tie_break)],
    ]
    candidates_df = right.select(*by, value_col, struct(*payload_cols).alias("_offer"))
    points = measure(
        candidates_df.unionByName(left.select(*by, value_col), allowMissingColumns=True)
        .filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.min("_offer").alias("_offer"))
    )
    if points.fits_one_task():
        neighbours_df = points.table.withColumns(
            _neighbours(by, value_col, "_offer", "_offer", reach=0)
        )
    else:
        neighbours_df = _neighbours_by_bucket(points.table, by, value_col)

    def with_distance(neighbour_col: str) -> Column:
        distance = F.abs(col(neighbour_col)[value_col] - col(value_col))
        return when(
            isnotnull(neighbour_col),
            struct(distance.alias("distance"), col(neighbour_col).alias("row")),
        )

    matches_df = neighbours_df.select(
        *by,
        value_col,
        least(with_distance("_below"), with_distance("_above"))["row"].alias("nearest"),
    )
    return join_group_summary(
        left,
        matches_df.filter(isnotnull("nearest")).hint(points.join_strategy()),
        [*by, value_col],
    )


def _neighbours(
    by: Sequence[str], order_col: str, below_col: str, above_col: str, reach: int
) -> dict[str, Column]:
    """Build window expressions for the last non-null `below_col` up to a row and the first `above_col` from it onwards.

    `reach=-1` excludes the current row. Both frames start at `unboundedPreceding`, because Spark takes quadratic
    time to evaluate a shrinking frame.
    """
    window = Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, reach)
    return {
        "_below": last(below_col, ignorenulls=True).over(window.orderBy(order_col)),
        "_above": last(above_col, ignorenulls=True).over(
            window.orderBy(desc(order_col))
        ),
    }


def _neighbours_by_bucket(
    points_df: DataFrame, by: Sequence[str], value_col: str, level: int = 0
) -> DataFrame:
    """Find neighbours within narrow buckets, falling back to the boundary candidates of the surrounding buckets.

    If any bucket is still too large for one task, recurse with finer buckets.
    """
    bucket_col = f"_bucket_{level}"
    candidate_value = col("_offer")[value_col]
    bucket_keys = [*by, bucket_col]
    points_df = points_df.withColumn(bucket_col, value_bucket(value_col, level))
    bounds_df = points_df.groupBy(*bucket_keys).agg(
        max_by("_offer", candidate_value).alias("_top"),
        min_by("_offer", candidate_value).alias("_bottom"),
        count("*").alias("_values"),
    )
    bucket_neighbours = measure(
        bounds_df.withColumns(
            _neighbours(by, bucket_col, "_top", "_bottom", reach=-1)
        ).drop("_top", "_bottom")
    )
    if (
        level == FINEST_LEVEL
        or bucket_neighbours.table.filter(
            col("_values") > get_max_rows_per_task(points_df.sparkSession)
        ).isEmpty()
    ):
        within_bucket_df = points_df.withColumns(
            _neighbours(bucket_keys, value_col, "_offer", "_offer", reach=0)
        )
    else:
        within_bucket_df = _neighbours_by_bucket(
            points_df, bucket_keys, value_col, level + 1
        )
    fallback_df = bucket_neighbours.for_join().selectExpr(
        *bucket_keys, "_below AS _earlier", "_above AS _later"
    )
    neighbour_exprs = {
        "_below": coalesce("_below", "_earlier"),
        "_above": coalesce("_above", "_later"),
    }
    return (
        join_group_summary(within_bucket_df, fallback_df, bucket_keys)
        .withColumns(neighbour_exprs)
        .drop("_earlier", "_later")
    )
