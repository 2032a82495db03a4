"""Backtest of whether the market later corrects apparent mispricing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from touchline.functions.arithmetic import to_millions
from touchline.operators.quantiles import quantile_bins
from touchline.operators.regression.least_squares import ols_residuals
from touchline.operators.regression.validation import ols_expanding
from touchline.plans.mart.build import build_mart_from_sources
from touchline.plans.mart.reports import with_next_season
from touchline.plans.mart.views import (
    METRIC_FORMULAS,
    METRIC_SLOTS,
    VALUE_MILLIONS_COLUMN,
    complete_rows,
    role_metrics,
)
from touchline.runtime import materialize
from touchline.sources.catalog import Sources


def mispricing_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether players who looked under- or over-valued gained or lost value in the next season.

    Each season is scored by a model fitted on an expanding window up to that season. Rows are binned into residual
    quintiles, from 0 (most under-valued) to 4, and each bin is tracked into the next season regardless of role changes.
    """
    player_seasons = with_next_season(
        build_mart_from_sources(Sources.at(spark, source_dir))
    )
    metrics = role_metrics(player_seasons, {**METRIC_FORMULAS, "change": "change"})
    complete_df = materialize(complete_rows(metrics, "season", "change"))
    group_cols = ["role", "season"]
    num_terms = len(METRIC_SLOTS) + 1
    models = ols_expanding(
        complete_df, VALUE_MILLIONS_COLUMN, METRIC_SLOTS, "season", ["role"]
    ).filter(f"n > {num_terms} AND rank = {num_terms}")
    residuals = ols_residuals(
        complete_df, models, VALUE_MILLIONS_COLUMN, METRIC_SLOTS, group_cols
    ).withColumn("residual", F.round("residual", 6))
    return (
        quantile_bins(residuals, "residual", "residual_q", 5, group_cols)
        .groupBy(*group_cols, "residual_q")
        .agg(
            count("*").alias("n"),
            avg("residual").alias("mean_residual"),
            count("change").alias("followed"),
            expr("count_if(change > 0) AS risers"),
            to_millions(avg("change")).alias("mean_change_m"),
        )
    )
