"""Ordinary least squares with an intercept, fitted for all groups in a single scan.

A model is a DataFrame with one row per group: `n`, the `rank` of the design matrix, the `coefficients`
(intercept first), their `variance_factors` (the diagonal of the inverse of X'X), the residual and
total sums of squares `sse` and `sst`, and `r_squared`.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pandas_udf, when
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from touchline.operators.columns import drop_null_rows
from touchline.operators.joins import join_group_summary
from touchline.operators.regression.moments import (
    RANK_TOLERANCE,
    linear_prediction,
    compute_moments,
    solve_centred,
    symmetric,
)
from touchline.runtime import prepare_lookup_table

R_SQUARED_SQL = "1 - try_divide(sse, sst) AS r_squared"

FIT_SCHEMA = (
    StructType()
    .add("rank", IntegerType())
    .add("coefficients", ArrayType(DoubleType()))
    .add("variance_factors", ArrayType(DoubleType()))
    .add("sse", DoubleType())
    .add("sst", DoubleType())
    .add("condition_number", DoubleType())
)


def ols_simple(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a simple linear regression entirely in the JVM. If `x` is constant, the rank is 1 and the fit is null.

    The model also includes `x_mean`, `x_min`, `x_max` and `sxx`, the centred sum of squares of `x`.
    """
    group_stats = (
        drop_null_rows(df, [x, y])
        .select(
            *by, col(x).cast("double").alias("_x"), col(y).cast("double").alias("_y")
        )
        .groupBy(*by)
        .agg(
            expr("count(1) AS n"),
            expr("avg(_x) AS x_mean"),
            expr("min(_x) AS x_min"),
            expr("max(_x) AS x_max"),
            expr("avg(_y) AS _y_mean"),
            expr("IF(min(_x) < max(_x), var_pop(_x) * count(1), NULL) AS sxx"),
            expr("IF(min(_y) < max(_y), var_pop(_y) * count(1), 0) AS sst"),
            expr("IF(min(_y) < max(_y), covar_pop(_x, _y) * count(1), 0) AS _sxy"),
        )
        .selectExpr(
            "*",
            "try_divide(_sxy, sxx) AS _slope",
            "sst - try_divide(_sxy * _sxy, sxx) AS _left",
        )
    )
    model = group_stats.selectExpr(
        "*",
        "IF(_slope IS NULL, 1, 2) AS rank",
        "array(_y_mean - _slope * x_mean, _slope) AS coefficients",
        "array(try_divide(1, n) + try_divide(x_mean * x_mean, sxx), try_divide(1, sxx)) AS variance_factors",
        f"IF(_left <= {RANK_TOLERANCE} * sst, 0, _left) AS sse",
    )
    return (
        model.where("n > 0")
        .selectExpr("*", R_SQUARED_SQL)
        .drop("_y_mean", "_sxy", "_slope", "_left")
    )


def ols_multi(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    by: Sequence[str] = (),
    width: Column | None = None,
) -> DataFrame:
    """Regress `y` on all of `xs`, using complete rows only. The model also includes a `condition_number`.

    Collinear terms produce the minimum-norm solution, a lower `rank` and a null condition number. If
    groups have different numbers of predictors, pass `width`, an expression over `by` that gives the
    number of leading `xs` each group uses.
    """
    return fit_moments(
        compute_moments(df, [*xs, y], by), lit(len(xs)) if width is None else width
    )


def fit_moments(moments_df: DataFrame, width: Column) -> DataFrame:
    """Fit a model to each row of `compute_moments` output, using the last variable as the target."""
    fitted_df = moments_df.withColumn("_fit", _solve("n", "means", "products", width))
    return (
        fitted_df.select("*", "_fit.*")
        .drop("_fit", "products")
        .selectExpr("*", R_SQUARED_SQL)
    )


def ols_residuals(
    df: DataFrame, model: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `predicted` and `residual` (actual minus predicted) to the rows that `model` was fitted on.

    A perfect fit has residuals of exactly 0, so that rounding noise is never ranked or tested.
    """
    padded_coefs = expr(
        f"concat(coefficients, array_repeat(0D, {len(xs) + 1} - size(coefficients))) AS _coefficients"
    )
    model_lookup = prepare_lookup_table(
        model.select(*by, padded_coefs, expr("sse = 0 AS _perfect"))
    )
    return (
        join_group_summary(drop_null_rows(df, [*xs, y]), model_lookup, by)
        .withColumn(
            "predicted",
            when(col("_perfect"), col(y)).otherwise(
                linear_prediction("_coefficients", xs)
            ),
        )
        .withColumn("residual", col(y) - col("predicted"))
        .drop("_coefficients", "_perfect")
    )


@pandas_udf(FIT_SCHEMA)
def _solve(
    n: pd.Series, means: pd.Series, products: pd.Series, width: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(map(_fit, n, means, products, width), columns=FIT_SCHEMA.names)


def _fit(n: int, means: np.ndarray, triangle: np.ndarray, width: int) -> tuple:
    if not np.isfinite(triangle).all():
        return None, [None] * (width + 1), [None] * (width + 1), None, None, None
    indices = [*range(width), -1]
    means = means[indices]
    products = symmetric(triangle)[np.ix_(indices, indices)]
    slopes = solve_centred(n, means, products)

    # `transform` maps slopes to coefficients of the uncentred design, whose intercept absorbs the means.
    transform = np.vstack([-means[:-1], np.eye(width)])
    coefficients = transform @ slopes.values
    coefficients[0] += means[-1]
    inverse = transform @ slopes.inverse @ transform.T
    inverse[0, 0] += 1 / n

    if slopes.free.size:
        null_basis, _ = np.linalg.qr(transform @ slopes.free)
        projection = np.eye(width + 1) - null_basis @ null_basis.T
        coefficients = projection @ coefficients
        inverse = projection @ inverse @ projection
        condition_number = None
    else:
        design_means = np.append(1.0, means[:-1])
        gram = n * np.outer(design_means, design_means) + np.pad(
            products[:-1, :-1], (1, 0)
        )
        condition_number = np.sqrt(np.linalg.norm(gram, 2) * np.linalg.norm(inverse, 2))
    rank = width + 1 - slopes.free.shape[1]
    return (
        rank,
        coefficients,
        np.diag(inverse).clip(0),
        slopes.sse,
        slopes.sst,
        condition_number,
    )
