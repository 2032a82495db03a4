"""Grouped descriptive statistics: z-scores, trends and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    covar_pop,
    expr,
    isnotnull,
    stddev_pop,
    try_divide,
    when,
)

from touchline.functions.text import quoted
from touchline.operators.joins import join_group_summary
from touchline.runtime import prepare_lookup_table


def zscore(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add `<column>_z`, the z-score within each group, using the population standard deviation.

    Nulls are ignored, and the z-score is null for groups where the column is constant. The statistics
    are aggregated and joined back, because a window would pull each group into one task.
    """
    aggregations, z_scores = [], {}
    for index, column in enumerate(columns):
        column_sql = quoted(column)
        stddev_sql = (
            f"IF(min({column_sql}) < max({column_sql}), stddev_pop({column_sql}), NULL)"
        )
        aggregations += [
            expr(f"avg({column_sql}) AS _mean_{index}"),
            expr(f"{stddev_sql} AS _spread_{index}"),
        ]
        z_scores[f"{column}_z"] = expr(
            f"try_divide({column_sql} - _mean_{index}, _spread_{index})"
        )
    group_stats = prepare_lookup_table(df.groupBy(*by).agg(*aggregations))
    return (
        join_group_summary(df, group_stats, by)
        .withColumns(z_scores)
        .selectExpr(*map(quoted, [*df.columns, *z_scores]))
    )


def group_mean_trend(
    df: DataFrame, period: str, value_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count `n`, `mean` and centered `sum_squares` of the non-null values per group and period."""
    column_sql = quoted(value_column)
    return (
        df.filter(isnotnull(value_column))
        .groupBy(*by, period)
        .agg(
            expr("count(1) AS n"),
            expr(
                f"IF(min({column_sql}) < max({column_sql}), avg({column_sql}), min({column_sql})) AS mean"
            ),
            expr(
                f"IF(min({column_sql}) < max({column_sql}), var_pop({column_sql}) * count(1), 0) AS sum_squares"
            ),
        )
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair over the `n` rows where both are non-null, in one scan.

    `first` and `second` are indices into `columns`. The correlation is null if either column is constant.
    """
    pairs_sql = ", ".join(
        f"struct({i} AS first, {j} AS second, double({quoted(a)}) AS a, double({quoted(b)}) AS b)"
        for (i, a), (j, b) in combinations(enumerate(columns), 2)
    )
    return (
        df.select(*by, expr(f"inline(array({pairs_sql}))"))
        .withColumns(
            {"a": expr("IF(b IS NULL, NULL, a)"), "b": expr("IF(a IS NULL, NULL, b)")}
        )
        .groupBy(*by, "first", "second")
        .agg(
            count("a").alias("n"),
            when(
                expr("min(a) < max(a) AND min(b) < max(b)"),
                try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b")),
            ).alias("correlation"),
        )
    )
