"""Overvalued and undervalued players, relative to the market value predicted from their performance."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from touchline.football import PLAYER_SEASON_KEY, ROLE_METRICS
from touchline.functions.text import row_label
from touchline.operators.columns import drop_null_rows
from touchline.operators.joins import join_group_summary
from touchline.operators.ranking import residual_extremes, with_rank
from touchline.operators.regression.least_squares import ols_multi, ols_residuals
from touchline.plans.mart.views import (
    VALUE_MILLIONS_COLUMN,
    RoleMetrics,
    complete_rows,
    read_role_metrics,
    slots,
)
from touchline.plans.studies.findings import StudyResult, format_model_summaries
from touchline.runtime import prepare_lookup_table, materialize, measure

log = logging.getLogger(__name__)


def fit_and_predict_values(
    metrics: DataFrame, by_role: RoleMetrics = ROLE_METRICS
) -> tuple[DataFrame, DataFrame]:
    """Regress market value on each role's metrics. Return the complete cases with predictions and residuals, and the models."""
    complete_df = materialize(
        complete_rows(metrics, *PLAYER_SEASON_KEY, "club_name", by_role=by_role)
    )
    models = ols_multi(complete_df, VALUE_MILLIONS_COLUMN, slots(by_role), ["role"])
    predictions = ols_residuals(
        complete_df, models, VALUE_MILLIONS_COLUMN, slots(by_role), ["role"]
    )
    return (
        predictions.select(
            *PLAYER_SEASON_KEY,
            "role",
            "club_name",
            VALUE_MILLIONS_COLUMN,
            "predicted",
            "residual",
        ),
        models,
    )


def compute_prediction_ranges(predictions: DataFrame) -> DataFrame:
    """Return the minimum and maximum prediction per role."""
    return predictions.groupBy("role").agg(
        F.min("predicted").alias("predicted_min"),
        F.max("predicted").alias("predicted_max"),
    )


def mispriced_entities(
    metrics: DataFrame, top_n: int = 10, by_role: RoleMetrics = ROLE_METRICS
) -> StudyResult:
    """Predict market value for all complete cases and list each role's `top_n` largest residuals in each direction."""
    predictions, models = fit_and_predict_values(metrics, by_role)
    ranges = measure(compute_prediction_ranges(predictions))
    for role, predicted_min, predicted_max in ranges.table.take(len(by_role)):
        log.info(
            "%s: predictions run from %s to %s million",
            role,
            predicted_min,
            predicted_max,
        )
    extremes = residual_extremes(
        predictions, "residual", PLAYER_SEASON_KEY, top_n, ["role"]
    ).select(
        "role",
        "verdict",
        "extreme_rank",
        *PLAYER_SEASON_KEY,
        row_label(*PLAYER_SEASON_KEY).alias("label"),
        VALUE_MILLIONS_COLUMN,
        "predicted",
        "residual",
    )
    predictions_with_ranges = join_group_summary(
        predictions, ranges.for_join(), ["role"]
    )
    tables = {
        "mispriced_players": extremes,
        "value_predictions": predictions_with_ranges,
    }
    return StudyResult("mispriced_players", tables, format_model_summaries(models))


def mispriced_players(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each role's ten most overvalued and ten most undervalued player-seasons."""
    return mispriced_entities(read_role_metrics(spark, source_dir)).store(
        spark, output_dir
    )


def value_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the predicted market value and residual for every player-season with complete data."""
    predictions, _ = fit_and_predict_values(read_role_metrics(spark, source_dir))
    return join_group_summary(
        predictions,
        prepare_lookup_table(compute_prediction_ranges(predictions)),
        ["role"],
    )


def club_mispricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank clubs within each season by their players' mean residual (actual minus predicted market value)."""
    predictions, _ = fit_and_predict_values(read_role_metrics(spark, source_dir))
    club_stats = (
        drop_null_rows(predictions, ["club_name"])
        .groupBy("club_name", "season")
        .agg(
            count("*").alias("n"),
            F.sum(VALUE_MILLIONS_COLUMN).alias("total_value"),
            F.sum("predicted").alias("total_predicted"),
            avg("residual").alias("mean_residual"),
            expr("count_if(residual > 0) AS over_valued"),
            expr("min_by(player, struct(-residual, player)) AS top_player"),
        )
    )
    return with_rank(
        club_stats,
        "club_rank",
        ["season"],
        ["mean_residual", "club_name"],
        descending=["mean_residual"],
    )
