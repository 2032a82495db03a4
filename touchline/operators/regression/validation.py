"""Least-squares fits on subsets of folds for cross-validation and backtests, in one scan for any number of folds."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, lit, sqrt, struct

from touchline.operators.columns import drop_null_rows
from touchline.operators.joins import join_group_summary
from touchline.operators.regression.least_squares import fit_moments
from touchline.operators.regression.moments import linear_prediction, compute_moments
from touchline.runtime import prepare_lookup_table


def cross_validate(
    df: DataFrame, y: str, xs: Sequence[str], fold: str, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each fold with a model trained on the group's other folds. Assumes few folds, such as seasons.

    Returns `n_train`, `n_test`, `rmse`, `mae`, and the `baseline_rmse` of predicting the training
    mean. A fold is skipped if its training data is rank deficient.
    """
    fold_keys = [*by, fold]
    models = _fit_on_folds(
        df, y, xs, fold, by, lambda other, current: ~other.eqNullSafe(current)
    )
    full_rank_models = models.filter(col("rank") == len(xs) + 1).select(
        *fold_keys,
        col("n").alias("n_train"),
        "coefficients",
        col("means")[len(xs)].alias("_mean"),
    )
    error = col(y) - linear_prediction("coefficients", xs)
    baseline_error = col(y) - col("_mean")
    return (
        join_group_summary(
            drop_null_rows(df, [*xs, y]),
            prepare_lookup_table(full_rank_models),
            fold_keys,
        )
        .groupBy(*fold_keys, "n_train")
        .agg(
            count("*").alias("n_test"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(baseline_error * baseline_error)).alias("baseline_rmse"),
        )
    )


def ols_expanding(
    df: DataFrame, y: str, xs: Sequence[str], period: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit the `ols_multi` model per group over an expanding window: each `period` and all earlier ones."""
    return _fit_on_folds(df, y, xs, period, by, lambda other, current: other <= current)


def _fit_on_folds(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    fold: str,
    by: Sequence[str],
    is_training_fold: Callable[[Column, Column], Column],
) -> DataFrame:
    """Fit one model per fold on the pooled moments of the folds selected by `is_training_fold`.

    Moments are summed rather than subtracted from a total, so held-out values cannot leak in through rounding error.
    """
    fold_moments = compute_moments(df, [*xs, y], [*by, fold])
    num_variables = len(xs) + 1
    group_moments = collect_list(
        struct(col(fold).alias("fold"), "n", "means", "products")
    ).over(Window.partitionBy(*by))
    training_moments = fold_moments.select(
        *by,
        fold,
        F.filter(group_moments, lambda m: is_training_fold(m["fold"], col(fold))).alias(
            "parts"
        ),
    )

    def build_sum_sql(term: str) -> str:
        return f"aggregate(parts, 0D, (total, part) -> total + {term})"

    means_sql = ", ".join(
        f"{build_sum_sql(f'part.n * part.means[{i}]')} / n"
        for i in range(num_variables)
    )
    products_sql = ", ".join(
        build_sum_sql(
            f"part.products[{index}] + part.n * (part.means[{i}] - means[{i}]) * (part.means[{j}] - means[{j}])"
        )
        for index, (i, j) in enumerate(
            combinations_with_replacement(range(num_variables), 2)
        )
    )
    pooled_moments = (
        training_moments.filter("size(parts) > 0")
        .selectExpr("*", f"bigint({build_sum_sql('part.n')}) AS n")
        .selectExpr("*", f"array({means_sql}) AS means")
        .selectExpr("*", f"array({products_sql}) AS products")
        .drop("parts")
    )
    return fit_moments(pooled_moments, lit(len(xs)))
