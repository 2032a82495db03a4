"""League effects on market value, controlling for performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from touchline.operators.joins import join_group_summary
from touchline.operators.ranking import top_categories
from touchline.operators.regression.factors import ols_fixed_effects
from touchline.operators.regression.inference import INFERENCE_COLUMNS, with_inference
from touchline.plans.mart.views import (
    METRIC_SLOTS,
    VALUE_MILLIONS_COLUMN,
    complete_rows,
    read_role_metrics,
    scored,
)
from touchline.plans.studies.boxes import BOX_PLOT_COLUMNS, compute_value_box_stats
from touchline.plans.studies.findings import StudyResult, format_model_summaries
from touchline.runtime import run_concurrently, materialize


def compute_quintile_box_stats(scores: DataFrame, num_leagues: int = 5) -> DataFrame:
    """Compute market value box plot statistics for the most frequent leagues in each role and performance quintile."""
    group_cols = ["role", "perf_q", "competition"]
    top_leagues = top_categories(scores, "competition", ["role", "perf_q"], num_leagues)
    box_stats = join_group_summary(
        top_leagues,
        compute_value_box_stats(scores, "market_value_in_eur", group_cols),
        group_cols,
        "left",
    )
    return box_stats.fillna(0, ["n", "outliers"]).select(
        *group_cols, col("category_rows").alias("league_rows"), "n", *BOX_PLOT_COLUMNS
    )


def league_bias(scores: DataFrame) -> StudyResult:
    """Regress market value on performance score with league fixed effects, across all leagues and quintiles."""
    fits, box_stats = run_concurrently(
        scores.sparkSession,
        lambda: materialize(
            ols_fixed_effects(
                scores, VALUE_MILLIONS_COLUMN, ["perf_score"], "competition", ["role"]
            )
        ),
        lambda: compute_quintile_box_stats(scores),
    )
    term = expr(
        "coalesce(predictor, IF(level = baseline, 'intercept', 'league:' || level)) AS term"
    )
    tables = {
        "league_bias_study": with_inference(fits).select(
            "role", term, "baseline", "n", *INFERENCE_COLUMNS
        ),
        "league_value_by_quintile": box_stats,
    }
    return StudyResult(
        "league_bias_study",
        tables,
        format_model_summaries(fits.filter("level = baseline")),
    )


def league_bias_study(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate, per role, each league's premium in millions over the baseline league, controlling for performance."""
    return league_bias(scored(read_role_metrics(spark, source_dir))).store(
        spark, output_dir
    )


def league_value_by_quintile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare market values across the five most frequent leagues within each role and performance quintile."""
    return compute_quintile_box_stats(scored(read_role_metrics(spark, source_dir)))


def league_premium_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each league's premium per role and season, controlling for all five role metrics."""
    complete_df = complete_rows(
        read_role_metrics(spark, source_dir), "season", "competition"
    )
    effects = ols_fixed_effects(
        complete_df,
        VALUE_MILLIONS_COLUMN,
        METRIC_SLOTS,
        "competition",
        ["role", "season"],
    )
    return with_inference(effects.filter("level IS NOT NULL AND n > rank")).selectExpr(
        "role",
        "season",
        "level AS competition",
        "baseline",
        "level_rows AS league_rows",
        "IF(level = baseline, 0, estimate) AS premium",
        "IF(level = baseline, NULL, std_error) AS std_error",
    )
