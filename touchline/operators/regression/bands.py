"""95% confidence bands for a fitted line, based on normal theory or the bootstrap."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json

from touchline.functions.distributions import t_critical
from touchline.operators.columns import drop_null_rows
from touchline.operators.joins import join_group_summary
from touchline.operators.regression.least_squares import ols_simple
from touchline.runtime import measure

RESAMPLE_SUMS = ("weight", "sum_x", "sum_y", "sum_xx", "sum_xy")
RESAMPLE_SCHEMA = ", ".join(
    [
        "resample long",
        *[f"{name} double" for name in (*RESAMPLE_SUMS, "low", "high")],
        "_group string",
    ]
)

# Number of random draws that cost about as much as processing one row.
DRAWS_PER_ROW = 50

# Round the bounds so that task completion order cannot affect their last digits.
BAND_DECIMALS = 9


def regression_band(
    model: DataFrame, x: str, by: Sequence[str] = (), points: int = 100
) -> DataFrame:
    """Return `fitted`, `band_low` and `band_high` at evenly spaced values of `x` for each `ols_simple` model."""
    margin_scale = t_critical(col("n") - 2) * expr("sqrt(sse / (n - 2))")
    half_width = "_reach * sqrt(1 / n + pow(_at - x_mean, 2) / sxx)"
    return _build_prediction_grid(
        _filter_valid_fits(model).withColumn("_reach", margin_scale), points
    ).select(
        *by,
        "point_no",
        col("_at").alias(x),
        "fitted",
        expr(f"fitted - {half_width} AS band_low"),
        expr(f"fitted + {half_width} AS band_high"),
    )


def bootstrap_band(
    df: DataFrame,
    y: str,
    x: str,
    by: Sequence[str] = (),
    points: int = 100,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the columns of `regression_band`, using the 2.5th and 97.5th percentiles of bootstrap fits as bounds.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, so tasks sample
    independently and emit only five sums per resample. Each distinct (x, y) pair is seeded from its
    values, so the band does not depend on partitioning or task retries.
    """
    group_id = to_json(struct(lit(seed), *by)).alias("_group")
    models = measure(_filter_valid_fits(ols_simple(df, y, x, by)).select("*", group_id))
    pair_counts = measure(
        join_group_summary(drop_null_rows(df, [x, y]), models.for_join(), by)
        .groupBy(
            "_group",
            col(x).cast("double").alias("x"),
            col(y).cast("double").alias("y"),
            "x_min",
        )
        .count()
        .selectExpr(
            "_group",
            "x - x_min AS x",
            "y",
            "count",
            "shiftrightunsigned(xxhash64(_group, x, y), 1) AS seed",
        )
    )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, group_pdf in batch.groupby("_group"):
                yield _resample_sums(group_pdf, resamples).assign(_group=group_key)

    bootstrap_fits = (
        pair_counts.spread(resamples // DRAWS_PER_ROW)
        .mapInPandas(resample_partition, RESAMPLE_SCHEMA)
        .groupBy("_group", "resample")
        .agg(
            *[F.sum(name).alias(name) for name in RESAMPLE_SUMS],
            expr("min(low) < max(high) AS varies"),
        )
        .where("varies")
        .selectExpr(
            "*",
            "try_divide(weight * sum_xy - sum_x * sum_y, weight * sum_xx - sum_x * sum_x) AS slope",
        )
        .selectExpr("_group", "slope", "(sum_y - slope * sum_x) / weight AS start")
    )
    # The exact percentile buffers one value per resample in each group, regardless of input size.
    bounds = expr("percentile(start + slope * (_at - x_min), array(0.025D, 0.975D))")
    return (
        _build_prediction_grid(
            models.table.join(bootstrap_fits, "_group", "left"), points
        )
        .groupBy(*by, "point_no", col("_at").alias(x), "fitted")
        .agg(
            F.round(bounds[0], BAND_DECIMALS).alias("band_low"),
            F.round(bounds[1], BAND_DECIMALS).alias("band_high"),
        )
    )


def _filter_valid_fits(model: DataFrame) -> DataFrame:
    return model.where("rank = 2 AND n >= 3")


def _build_prediction_grid(model: DataFrame, points: int) -> DataFrame:
    return (
        model.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
        .selectExpr("*", f"x_min + (x_max - x_min) * point_no / {points - 1} AS _at")
        .selectExpr("*", "coefficients[0] + coefficients[1] * _at AS fitted")
    )


def _resample_sums(pair_counts: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """Return each resample's partial sums and sampled x range for one batch of distinct (x, y) pairs."""
    sums = np.zeros((len(RESAMPLE_SUMS), resamples))
    x_min = np.full(resamples, np.inf)
    x_max = np.full(resamples, -np.inf)
    for start in range(0, len(pair_counts), 500):
        chunk = pair_counts.iloc[start : start + 500]
        x = chunk["x"].to_numpy()
        y = chunk["y"].to_numpy()
        generators = map(np.random.default_rng, chunk["seed"])
        weights = np.array(
            [
                rng.poisson(count, resamples)
                for rng, count in zip(generators, chunk["count"])
            ],
            dtype=float,
        )
        sums += np.array([np.ones_like(x), x, y, x * x, x * y]) @ weights
        x_min = np.minimum(x_min, np.where(weights > 0, x[:, None], np.inf).min(axis=0))
        x_max = np.maximum(
            x_max, np.where(weights > 0, x[:, None], -np.inf).max(axis=0)
        )
    return pd.DataFrame(
        {
            "resample": np.arange(resamples),
            **dict(zip(RESAMPLE_SUMS, sums)),
            "low": x_min,
            "high": x_max,
        }
    )
