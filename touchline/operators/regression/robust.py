"""Huber regression, which penalizes large residuals linearly rather than quadratically."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pandas_udf, posexplode
from pyspark.sql.types import ArrayType, DoubleType, StructType

from touchline.functions.text import quoted
from touchline.operators.columns import drop_null_rows
from touchline.operators.joins import join_group_summary
from touchline.operators.quantiles import MEDIAN, exact_quantiles, value_counts
from touchline.operators.ranking import dedup_keep_first
from touchline.operators.regression.least_squares import ols_multi
from touchline.operators.regression.moments import linear_prediction, symmetric
from touchline.runtime import MaterializedTable, prepare_lookup_table, measure

# Huber's constant for 95% efficiency under normal errors, divided by the standard normal's median absolute deviation.
THRESHOLD_PER_MEDIAN = 1.345 / 0.6745

# A median absolute residual below this fraction of the target's standard deviation is zero up to rounding error.
ZERO_MEDIAN_TOLERANCE = 1e-11

# Weight of the outliers' contribution to the Hessian in each trial step. Near 0 gives Newton's method, which
# converges in a few steps but can overshoot; 1 gives reweighted least squares, which always reduces the loss.
DAMPING_FACTORS = (1e-6, 0.1, 1.0)

STEPS_SCHEMA = (
    StructType()
    .add("trials", ArrayType(ArrayType(DoubleType())))
    .add("gain", DoubleType())
)


def huber_regression(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    by: Sequence[str],
    tolerance: float = 1e-9,
    max_iterations: int = 200,
) -> DataFrame:
    """Minimize each group's Huber loss, using a fixed threshold derived from its median absolute OLS residual.

    Returns `n`, `threshold`, `coefficients` (intercept first), `loss` and `iterations`. Groups with
    collinear terms, no residual degrees of freedom or a threshold of 0 are skipped. Each iteration scans
    `df` once, so materialize it first. A group converges when the loss reduction predicted by Newton's
    method is at most `tolerance` times its loss.
    """
    complete_df = drop_null_rows(df, [*xs, y]).select(*by, *xs, y)
    initial_fits = ols_multi(complete_df, y, xs, by).where(
        f"rank = {len(xs) + 1} AND sse > 0"
    )
    initial_fits = prepare_lookup_table(
        initial_fits.select(*by, "coefficients", expr("sqrt(sst / n) AS _spread"))
    )
    abs_residuals = join_group_summary(complete_df, initial_fits, by).withColumn(
        "_miss", F.abs(col(y) - linear_prediction("coefficients", xs))
    )
    medians = exact_quantiles(
        value_counts(abs_residuals, "_miss", by), {"_median": MEDIAN}, by
    )
    state = measure(
        join_group_summary(medians, initial_fits, by)
        .where(f"_median > {ZERO_MEDIAN_TOLERANCE} * _spread")
        .select(
            *by,
            (col("_median") * THRESHOLD_PER_MEDIAN).alias("threshold"),
            array("coefficients").alias("trials"),
            lit(False).alias("done"),
        )
    )
    for iteration in range(1, max_iterations + 1):
        updated_fits = _select_best_trial(complete_df, state, y, xs, by).withColumns(
            {
                "done": col("gain") <= tolerance * col("loss"),
                "iterations": lit(iteration),
            }
        )
        state = measure(
            updated_fits.unionByName(
                state.table.where("done"), allowMissingColumns=True
            )
        )
        if state.table.where("NOT done").isEmpty():
            return state.table.select(
                *by, "n", "threshold", "coefficients", "loss", "iterations"
            )
    raise RuntimeError(f"The Huber fit did not converge in {max_iterations} iterations")


def _select_best_trial(
    df: DataFrame,
    state: MaterializedTable,
    y: str,
    xs: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Score each unconverged group's trial coefficients in one scan, keep the best, and propose the next trials."""
    terms = ["1D", *map(quoted, xs)]
    product_exprs = [f"{a} * {b}" for a, b in combinations_with_replacement(terms, 2)]

    def build_weighted_sums(weight_col: str, value_exprs: Sequence[str]) -> str:
        return f"array({', '.join(f'sum({weight_col} * {value})' for value in value_exprs)})"

    trials = (
        state.for_join()
        .where("NOT done")
        .select(*by, "threshold", posexplode("trials").alias("_trial", "_at"))
    )
    scored_trials = (
        join_group_summary(df, trials, by)
        .withColumn("_r", col(y) - linear_prediction("_at", xs))
        .selectExpr(
            "*",
            "greatest(-threshold, least(threshold, _r)) AS _pull",
            "double(abs(_r) <= threshold) AS _inner",
            "IF(abs(_r) <= threshold, 0D, threshold / abs(_r)) AS _outer",
        )
        .groupBy(*by, "_trial")
        .agg(
            expr("count(1) AS n"),
            expr("max(threshold) AS threshold"),
            expr(
                f"array({', '.join(f'max(_at[{i}])' for i in range(len(terms)))}) AS coefficients"
            ),
            expr("sum(_pull * (_r - _pull / 2)) AS loss"),
            expr(f"{build_weighted_sums('_pull', terms)} AS _descent"),
            expr(f"{build_weighted_sums('_inner', product_exprs)} AS _inner"),
            expr(f"{build_weighted_sums('_outer', product_exprs)} AS _outer"),
        )
    )
    best_trials = dedup_keep_first(scored_trials, by, ["loss", "_trial"])
    proposals = best_trials.withColumn(
        "_steps", _propose_steps("coefficients", "_descent", "_inner", "_outer")
    )
    return proposals.select(*by, "n", "threshold", "coefficients", "loss", "_steps.*")


@pandas_udf(STEPS_SCHEMA)
def _propose_steps(
    coefficients: pd.Series, descents: pd.Series, inner: pd.Series, outer: pd.Series
) -> pd.DataFrame:
    proposals = []
    for current_coefs, neg_gradient, inlier_gram, outlier_gram in zip(
        coefficients, descents, inner, outer
    ):
        scale = np.sqrt(np.diag(symmetric(inlier_gram + outlier_gram)))
        hessians = [
            symmetric(inlier_gram + damping * outlier_gram) / np.outer(scale, scale)
            for damping in DAMPING_FACTORS
        ]
        steps = [
            np.linalg.lstsq(hessian, neg_gradient / scale)[0] / scale
            for hessian in hessians
        ]
        proposals.append(
            (
                [current_coefs + step for step in steps],
                max(neg_gradient @ step for step in steps) / 2,
            )
        )
    return pd.DataFrame(proposals, columns=STEPS_SCHEMA.names)
