"""Comparison of the three roles' market value models: intercepts, coefficients, fit statistics and residuals."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from touchline.football import COMPARISON_METRICS, PLAYER_SEASON_KEY
from touchline.operators.regression.diagnostics import ols_residual_diagnostics
from touchline.operators.regression.inference import (
    INFERENCE_COLUMNS,
    ols_coefficient_table,
    ols_fit_statistics,
)
from touchline.operators.regression.least_squares import ols_multi, ols_residuals
from touchline.plans.mart.views import (
    VALUE_MILLIONS_COLUMN,
    RoleMetrics,
    complete_rows,
    read_role_metrics,
    slot_metric_names,
    slots,
)
from touchline.plans.studies.findings import StudyResult, format_model_summaries
from touchline.runtime import materialize

log = logging.getLogger(__name__)


def filter_complete_cases(
    metrics: DataFrame, by_role: RoleMetrics = COMPARISON_METRICS
) -> DataFrame:
    """Keep rows that have a market value and all comparison metrics for their role."""
    return complete_rows(metrics, *PLAYER_SEASON_KEY, by_role=by_role)


def fit_role_models(
    df: DataFrame, by_role: RoleMetrics = COMPARISON_METRICS
) -> DataFrame:
    """Fit one model per role in `df`, flagging it as `fitted` if it has at least as many rows as terms."""
    num_predictors = size(slot_metric_names(by_role))
    return ols_multi(
        df, VALUE_MILLIONS_COLUMN, slots(by_role), ["role"], num_predictors
    ).withColumn("fitted", col("n") > num_predictors)


def build_coefficient_table(
    models: DataFrame, by_role: RoleMetrics = COMPARISON_METRICS
) -> DataFrame:
    """Return coefficients and significance tests for the fitted models from `fit_role_models`."""
    terms = ols_coefficient_table(models.filter("fitted"), slot_metric_names(by_role))
    return terms.select("role", "term", "df_resid", *INFERENCE_COLUMNS)


def build_fit_statistics_table(models: DataFrame) -> DataFrame:
    """Return fit statistics for the fitted models from `fit_role_models`."""
    return ols_fit_statistics(models.filter("fitted"), ["role"])


def build_diagnostics_table(
    df: DataFrame, models: DataFrame, by_role: RoleMetrics = COMPARISON_METRICS
) -> DataFrame:
    """Return residual diagnostics for the fitted models from `fit_role_models`, ordering residuals by player and season."""
    residuals = ols_residuals(
        df, models.filter("fitted"), VALUE_MILLIONS_COLUMN, slots(by_role), ["role"]
    )
    return ols_residual_diagnostics(residuals, "residual", PLAYER_SEASON_KEY, ["role"])


def compare_roles(
    metrics: DataFrame, by_role: RoleMetrics = COMPARISON_METRICS
) -> StudyResult:
    """Fit one model per role. Roles with too few rows are skipped with a warning."""
    complete_df = materialize(filter_complete_cases(metrics, by_role))
    models = materialize(fit_role_models(complete_df, by_role))
    row_counts = dict(models.select("role", "n").take(len(by_role)))
    for role, metric_names in by_role.items():
        if row_counts.get(role, 0) <= len(metric_names):
            log.warning(
                "%s is skipped: %d complete rows are too few",
                role,
                row_counts.get(role, 0),
            )
    fitted_models = models.filter("fitted")
    tables = {
        "role_model_comparison": fitted_models.selectExpr(
            "role", "n", "coefficients[0] AS intercept", "r_squared"
        ),
        "role_model_coefficients": build_coefficient_table(models, by_role),
        "role_model_fit_statistics": build_fit_statistics_table(models),
        "residual_diagnostics": build_diagnostics_table(complete_df, models, by_role),
    }
    return StudyResult(
        "role_model_comparison", tables, format_model_summaries(fitted_models)
    )


def role_model_comparison(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the intercept and goodness of fit of the three roles' market value models."""
    return compare_roles(read_role_metrics(spark, source_dir)).store(spark, output_dir)


def role_model_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each role model's coefficients, in millions per unit of the metric, with significance tests."""
    return build_coefficient_table(
        fit_role_models(filter_complete_cases(read_role_metrics(spark, source_dir)))
    )


def role_model_fit_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each role model: explained variance, F test, information criteria and conditioning."""
    return build_fit_statistics_table(
        fit_role_models(filter_complete_cases(read_role_metrics(spark, source_dir)))
    )


def residual_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each role model's residuals for skew, heavy tails and serial correlation."""
    complete_df = materialize(
        filter_complete_cases(read_role_metrics(spark, source_dir))
    )
    return build_diagnostics_table(complete_df, fit_role_models(complete_df))
