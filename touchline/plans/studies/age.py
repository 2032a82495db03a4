"""Age premium study: the value gap between young and older players with similar performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from touchline.functions.arithmetic import to_millions
from touchline.operators.columns import unpivot_values
from touchline.operators.regression.bands import bootstrap_band, regression_band
from touchline.operators.regression.diagnostics import model_summary
from touchline.operators.regression.inference import (
    INFERENCE_COLUMNS,
    ols_coefficient_table,
)
from touchline.operators.regression.least_squares import ols_residuals, ols_simple
from touchline.plans.mart.views import age_pair_view
from touchline.plans.studies.boxes import BOX_PLOT_COLUMNS, compute_value_box_stats
from touchline.plans.studies.findings import StudyResult, format_model_summaries
from touchline.runtime import run_concurrently, materialize


def with_age_and_value_gaps(pairs: DataFrame) -> DataFrame:
    """Add each pair's `age_gap` in years and its `value_gap`, young minus older, in millions."""
    return pairs.withColumns(
        {
            "age_gap": expr("older_age - young_age"),
            "value_gap": to_millions(expr("young_mv - older_mv")),
        }
    )


def fit_age_gap_regressions(pairs: DataFrame) -> DataFrame:
    """Regress value gap on age gap per role. Roles with only one distinct age gap are excluded."""
    return ols_simple(
        with_age_and_value_gaps(pairs), "value_gap", "age_gap", ["role"]
    ).filter("rank = 2")


def summarize_values_by_age_group(pairs: DataFrame) -> DataFrame:
    """Compute box plot statistics of market value per role for young players and their older matches."""
    values = unpivot_values(
        pairs,
        ["role"],
        {"young_mv": "Young", "older_mv": "Old"},
        "player_type",
        "euros",
    )
    return compute_value_box_stats(values, "euros", ["role", "player_type"]).select(
        "role", "player_type", "n", *BOX_PLOT_COLUMNS
    )


def age_value_analysis(pairs: DataFrame) -> StudyResult:
    """Regress value gap on age gap for the matched pairs, and compare market values between the two age groups."""
    pairs = materialize(pairs)
    models, box_stats = run_concurrently(
        pairs.sparkSession,
        lambda: materialize(fit_age_gap_regressions(pairs)),
        lambda: summarize_values_by_age_group(pairs),
    )
    coefficients = ols_coefficient_table(models, lit(["age_gap"]))
    tables = {
        "age_value_study": coefficients.select(
            "role", "term", "n", "r_squared", *INFERENCE_COLUMNS
        ),
        "age_value_distribution": box_stats,
        "age_gap_regression_band": regression_band(models, "age_gap", ["role"]),
    }
    return StudyResult("age_value_study", tables, format_model_summaries(models))


def age_value_study(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure, per role, how the value gap between performance-matched players grows with their age gap."""
    return age_value_analysis(age_pair_view(spark, source_dir)).store(spark, output_dir)


def age_value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the market values of young players and their older matches. Older players are counted once per pair."""
    return summarize_values_by_age_group(age_pair_view(spark, source_dir))


def age_gap_regression_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each role's age-gap regression line and its 95% confidence band, evaluated at 100 points."""
    return regression_band(
        fit_age_gap_regressions(age_pair_view(spark, source_dir)), "age_gap", ["role"]
    )


def age_gap_model_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fit statistics and diagnostics for each role's age-gap regression, with residuals ordered by young player."""
    gaps = materialize(with_age_and_value_gaps(age_pair_view(spark, source_dir)))
    models = materialize(fit_age_gap_regressions(gaps))
    residuals = ols_residuals(gaps, models, "value_gap", ["age_gap"], ["role"])
    return model_summary(models, residuals, ["young_player", "season"], ["role"])


def age_gap_bootstrap_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence band for each role's age-gap regression, without assuming normal errors."""
    gaps = materialize(
        with_age_and_value_gaps(age_pair_view(spark, source_dir)).select(
            "role", "age_gap", "value_gap"
        )
    )
    return bootstrap_band(gaps, "value_gap", "age_gap", ["role"])
