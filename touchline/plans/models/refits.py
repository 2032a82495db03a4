"""Per-role value models refitted under alternative assumptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, col, explode, map_from_arrays

from touchline.operators.columns import drop_null_rows
from touchline.operators.regression.least_squares import ols_multi
from touchline.operators.regression.robust import huber_regression
from touchline.operators.regression.two_way import two_way_fixed_effects
from touchline.operators.regression.validation import cross_validate
from touchline.plans.mart.views import (
    METRIC_SLOTS,
    VALUE_MILLIONS_COLUMN,
    complete_rows,
    read_role_metrics,
    slot_metric_names,
    with_performance_score,
)
from touchline.runtime import materialize

NUM_MODEL_TERMS = len(METRIC_SLOTS) + 1


def club_role_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a value model for every club and role, to see where playing metrics explain value best.

    Coefficients follow the order of the role's metrics, and are null if the metrics are collinear.
    """
    metrics = drop_null_rows(
        complete_rows(read_role_metrics(spark, source_dir), "club_name"), ["club_name"]
    )
    models = ols_multi(
        metrics, VALUE_MILLIONS_COLUMN, METRIC_SLOTS, ["club_name", "role"]
    ).filter(col("n") >= NUM_MODEL_TERMS)
    term_names = ["intercept", *[f"coef_{i}" for i in range(1, NUM_MODEL_TERMS)]]
    term_exprs = [
        f"IF(rank = {NUM_MODEL_TERMS}, coefficients[{i}], NULL) AS {name}"
        for i, name in enumerate(term_names)
    ]
    return models.selectExpr("club_name", "role", "n", *term_exprs, "r_squared")


def role_model_cross_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each role's value model with leave-one-season-out cross-validation."""
    metrics = materialize(complete_rows(read_role_metrics(spark, source_dir), "season"))
    return cross_validate(
        metrics, VALUE_MILLIONS_COLUMN, METRIC_SLOTS, "season", ["role"]
    )


def robust_value_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit each role's value model with Huber regression to limit the influence of outlying values and rates."""
    fits = huber_regression(
        materialize(complete_rows(read_role_metrics(spark, source_dir))),
        VALUE_MILLIONS_COLUMN,
        METRIC_SLOTS,
        ["role"],
    )
    terms = map_from_arrays(
        array_prepend(slot_metric_names(), "intercept"), "coefficients"
    )
    return fits.select("*", explode(terms).alias("term", "estimate")).selectExpr(
        "role", "term", "n", "threshold", "estimate", "loss", "iterations AS rounds"
    )


def player_club_fixed_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the value of one performance score point, controlling for player and club fixed effects."""
    scores = with_performance_score(read_role_metrics(spark, source_dir))
    fits = two_way_fixed_effects(
        scores,
        VALUE_MILLIONS_COLUMN,
        "perf_score",
        unit="player",
        host="club_name",
        by=["role"],
    )
    return fits.withColumnsRenamed(
        {
            "unit_count": "player_count",
            "host_count": "club_count",
            "iterations": "rounds",
        }
    )
