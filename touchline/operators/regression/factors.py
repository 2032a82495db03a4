"""Least squares with one categorical factor, whose lowest level is the baseline.

No indicator column is ever built. Rows are reduced to one summary per level, the slopes come from
the variation within levels, and each level's effect follows from its means. The windows here run
over those summaries only.

Both operators return one row per term, ready for `with_inference`: its `estimate` and
`variance_factor`, its `level` and `level_rows`, and its model's `baseline`, `n`, `rank`, `sse`,
`sst` and `r_squared`. The baseline's row holds the intercept.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StructType

from touchline.operators.regression.least_squares import R_SQUARED_SQL
from touchline.operators.regression.moments import (
    CONSTANT_TOLERANCE,
    compute_moments,
    solve_centred,
    symmetric,
)
from touchline.operators.summaries import group_mean_trend

WITHIN_FIT_SCHEMA = (
    StructType()
    .add("slopes", ArrayType(DoubleType()))
    .add("inverse", ArrayType(DoubleType()))
    .add("collinear", BooleanType())
    .add("sse", DoubleType())
    .add("within_sst", DoubleType())
)

MODEL_COLUMNS = ("baseline", "n", "rank", "sse", "sst")


def ols_one_way(
    df: DataFrame, y: str, factor: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit `y` on the factor alone: each level's mean less the baseline's. Rows also keep their level's `mean`."""
    levels = group_mean_trend(df.where(isnotnull(factor)), factor, y, by)
    levels = _with_model_totals(
        levels.withColumnsRenamed({factor: "level", "n": "level_rows"}), "mean", by
    )
    return (
        levels.withColumn("sse", F.sum("sum_squares").over(Window.partitionBy(*by)))
        .selectExpr(
            "*",
            "_levels AS rank",
            "sse + _between AS sst",
            "IF(level = baseline, mean, mean - _base.mean) AS estimate",
            "1 / level_rows + IF(level = baseline, 0, 1 / _base.level_rows) AS variance_factor",
        )
        .select(
            *by,
            "level",
            "level_rows",
            "mean",
            "estimate",
            "variance_factor",
            *MODEL_COLUMNS,
            expr(R_SQUARED_SQL),
        )
    )


def ols_fixed_effects(
    df: DataFrame, y: str, xs: Sequence[str], factor: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit `y` on `xs` and the factor. A slope's row names its `predictor` and has no level.

    A group whose terms are collinear has no unique effects, and gives no rows.
    """
    group = Window.partitionBy(*by)
    places = range(len(xs))
    k = len(xs)
    levels = compute_moments(df.where(isnotnull(factor)), [*xs, y], [*by, factor])
    levels = levels.withColumnsRenamed({factor: "level", "n": "level_rows"}).withColumn(
        "mean", col("means")[k]
    )
    pooled = _with_model_totals(levels, "means", by).withColumns(
        {
            "_sizes": array(
                *[expr(f"max(abs(means[{i}]))").over(group) for i in range(k + 1)]
            ),
            "_within": array(
                *[
                    expr(f"sum(products[{i}])").over(group)
                    for i in range((k + 1) * (k + 2) // 2)
                ]
            ),
        }
    )
    # A level is compared with the baseline, and the baseline with the origin.
    gaps = ", ".join(
        f"means[{i}] - IF(level = baseline, 0, _base.means[{i}])" for i in range(k + 1)
    )
    solved = (
        pooled.withColumn("_fit", _solve_within("n", "_sizes", "_within"))
        .selectExpr("*", "_fit.*", f"array({gaps}) AS _gap", f"_levels + {k} AS rank")
        .where("NOT collinear")
        .selectExpr("*", "within_sst + _between AS sst")
        .withColumn("_predictors", lit(list(xs)))
    )
    explained = " + ".join(f"slopes[{i}] * _gap[{i}]" for i in places)
    leverage = " + ".join(
        f"_gap[{i}] * inverse[{i * k + j}] * _gap[{j}]" for i in places for j in places
    )
    effect = f"""struct(
        string(NULL) AS predictor, level, level_rows, _gap[{k}] - ({explained}) AS estimate,
        1 / level_rows + IF(level = baseline, 0, 1 / _base.level_rows) + {leverage} AS variance_factor)"""
    slopes = ", ".join(
        f"struct(_predictors[{i}] AS predictor, NULL AS level, NULL AS level_rows,"
        f" slopes[{i}] AS estimate, inverse[{i * k + i}] AS variance_factor)"
        for i in places
    )
    terms = (
        f"inline(slice(array({effect}, {slopes}), 1, IF(level = baseline, {k + 1}, 1)))"
    )
    return solved.select(*by, expr(terms), *MODEL_COLUMNS, expr(R_SQUARED_SQL))


def _with_model_totals(levels: DataFrame, centre: str, by: Sequence[str]) -> DataFrame:
    """Add the group's size, its baseline with that level's `centre`, and the squares `_between` its levels."""
    group = Window.partitionBy(*by)
    totals = levels.withColumns(
        {
            "n": F.sum("level_rows").over(group),
            "baseline": F.min("level").over(group),
            "_levels": count("*").over(group),
            "_base": min_by(struct("level_rows", centre), "level").over(group),
            "_total": expr("sum(level_rows * mean)").over(group),
        }
    )
    between = expr("sum(level_rows * pow(mean - _total / n, 2))").over(group)
    rounding = expr(f"pow({CONSTANT_TOLERANCE} * _total, 2) / n")
    return totals.withColumn(
        "_between", when(between > rounding, between).otherwise(0.0)
    )


def _within_fits(n: pd.Series, sizes: pd.Series, products: pd.Series) -> pd.DataFrame:
    fits = map(solve_centred, n, sizes, map(symmetric, products))
    rows = [
        (fit.values, fit.inverse.ravel(), fit.free.size > 0, fit.sse, fit.sst)
        for fit in fits
    ]
    return pd.DataFrame(rows, columns=WITHIN_FIT_SCHEMA.names)


# Marked non-deterministic only so that the filter on its result does not solve a second time.
_solve_within = pandas_udf(_within_fits, WITHIN_FIT_SCHEMA).asNondeterministic()
