"""Deduplication, top-N rows and most frequent categories. All ties are broken, so results are deterministic."""

import sys
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    least,
    lit,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from touchline.functions.arithmetic import MAX_BUCKETS, value_bucket
from touchline.functions.text import quoted
from touchline.operators.prefix_sums import with_ordinals
from touchline.runtime import materialize, get_max_rows_per_task

FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the entire first row per key, including its nulls. Rows that tie on `order_by` must be exact duplicates.

    Each partition is reduced to one row per key before the shuffle, so hot keys add no extra cost.
    """
    return _one_row_per_key(df, keys, order_by, last=False)


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key. Otherwise behaves like `dedup_keep_first`."""
    return _one_row_per_key(df, keys, order_by, last=True)


def sort_limit(
    df: DataFrame,
    order_by: Sequence[str],
    n: int | None = None,
    descending: Sequence[str] = (),
) -> DataFrame:
    """Sort with nulls last in either direction. With a limit `n`, each partition keeps only its top rows."""
    sorted_df = df.orderBy(
        *[
            (desc_nulls_last if name in descending else asc_nulls_last)(name)
            for name in order_by
        ]
    )
    return sorted_df if n is None else sorted_df.limit(n)


def with_rank(
    df: DataFrame,
    rank_col: str,
    by: Sequence[str],
    order_by: Sequence[str],
    descending: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, nulls last. Each group is sorted in one task, so use only on aggregated data."""
    partition_sql = f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""
    order_sql = ", ".join(
        f"{quoted(name)} {'DESC' if name in descending else 'ASC'} NULLS LAST"
        for name in order_by
    )
    return df.withColumn(
        rank_col, expr(f"row_number() OVER ({partition_sql} ORDER BY {order_sql})")
    )


def top_rows(
    df: DataFrame,
    n: int,
    rank_col: str,
    by: Sequence[str],
    order_by: Sequence[str],
    descending: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows of each group with their rank.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark limits each partition to `n`
    rows per group before the shuffle, so groups of any size are safe.
    """
    return with_rank(df, rank_col, by, order_by, descending).filter(
        f"{quoted(rank_col)} <= {n}"
    )


def top_complete_keys(
    scores_df: DataFrame, keys: Sequence[str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the `n` keys with the lowest `null_score`, with their rank. Ties go to the lower key."""
    return lowest_rows(
        scores_df.select(*keys, "null_score"), "null_score", keys, n, rank_col
    )


def lowest_rows(
    df: DataFrame, score_col: str, tie_break: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the `n` rows with the lowest numeric `score_col`, nulls last, with their 1-based rank.

    If `n` rows fit in one task, the top rows of each partition are merged and ranked there. Otherwise, a histogram of
    the scores locates the cutoff bucket, and only the rows up to that bucket are sorted and numbered, in parallel.
    """
    order_by = [score_col, *tie_break]
    if n <= get_max_rows_per_task(df.sparkSession):
        return with_rank(sort_limit(df, order_by, n), rank_col, [], order_by)
    materialized_df = materialize(df)
    bucket = value_bucket(least(score_col, lit(sys.float_info.max)))
    histogram = sorted(materialized_df.groupBy(bucket).count().take(MAX_BUCKETS))
    cumulative_histogram = zip(histogram, accumulate(count for _, count in histogram))
    cutoff = next(
        (edge for (edge, _), total in cumulative_histogram if total >= n), None
    )
    candidates_df = (
        materialized_df if cutoff is None else materialized_df.filter(bucket <= cutoff)
    )
    ranked_df = with_ordinals(
        candidates_df, rank_col, [asc_nulls_last(name) for name in order_by]
    ).filter(col(rank_col) <= n)
    return ranked_df.withColumn(
        rank_col, col(rank_col).cast("int" if n < 2**31 else "long")
    )


def top_categories(
    df: DataFrame, category_col: str, by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the `n` most frequent non-null categories of each group, with their count as `category_rows`."""
    counts_df = (
        df.filter(isnotnull(category_col))
        .groupBy(*by, category_col)
        .agg(F.count("*").alias("category_rows"))
    )
    return top_rows(
        counts_df, n, "_rank", by, ["category_rows", category_col], ["category_rows"]
    ).drop("_rank")


def residual_extremes(
    df: DataFrame,
    residual_col: str,
    tie_break: Sequence[str],
    n: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Each group's `n` largest residuals as 'Over-valued' and its `n` smallest as 'Under-valued'.

    The lists are independent, so in a group of fewer than `2 * n` rows some appear in both.
    """
    scored_df = df.filter(isnotnull(residual_col))
    order_by = [residual_col, *tie_break]
    overvalued_df = top_rows(
        scored_df, n, "extreme_rank", by, order_by, [residual_col]
    ).withColumn("verdict", lit("Over-valued"))
    undervalued_df = top_rows(scored_df, n, "extreme_rank", by, order_by).withColumn(
        "verdict", lit("Under-valued")
    )
    return overvalued_df.unionByName(undervalued_df)


def _one_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool
) -> DataFrame:
    non_key_fields = [field for field in df.schema if field.name not in keys]
    if len(order_by) > 1 or not all(
        isinstance(field.dataType, FIXED_WIDTH_TYPES) for field in non_key_fields
    ):
        return top_rows(df, 1, "_rank", keys, order_by, order_by if last else ()).drop(
            "_rank"
        )
    # Fixed-width values can be selected column by column in a hash aggregation, which avoids sorting.
    agg_func = "max_by" if last else "min_by"
    order_sql = quoted(order_by[0])
    agg_exprs = [
        expr(f"{agg_func}({quoted(field.name)}, {order_sql}) AS {quoted(field.name)}")
        for field in non_key_fields
    ]
    return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*map(quoted, df.columns))
