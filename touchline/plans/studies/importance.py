"""Importance of performance metrics as predictors of market value, and correlations between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    expr,
    get,
    greatest,
    least,
    posexplode,
)

from touchline.football import ROLE_METRICS
from touchline.operators.ranking import with_rank
from touchline.operators.regression.inference import INFERENCE_COLUMNS, with_inference
from touchline.operators.regression.least_squares import ols_simple
from touchline.operators.summaries import pairwise_correlations
from touchline.plans.mart.views import (
    VALUE_MILLIONS_COLUMN,
    RoleMetrics,
    complete_rows,
    read_role_metrics,
    slot_metric_names,
    slots,
    with_metric_slots,
)
from touchline.plans.studies.findings import StudyResult, format_model_summaries
from touchline.runtime import materialize

# Round R-squared before ranking so that fits differing only by floating-point error tie.
RANKING_DECIMALS = 12


def rank_metrics(metrics: DataFrame, by_role: RoleMetrics = ROLE_METRICS) -> DataFrame:
    """Rank each role's metrics by univariate R-squared against market value, using the same complete cases and a single scan."""
    exploded_slots = posexplode(array(*slots(by_role))).alias("slot", "x")
    long_df = complete_rows(metrics, by_role=by_role).select(
        "role", VALUE_MILLIONS_COLUMN, exploded_slots
    )
    slopes = ols_simple(
        long_df, VALUE_MILLIONS_COLUMN, "x", ["role", "slot"]
    ).withColumns(
        {
            "metric": get(slot_metric_names(by_role), "slot"),
            "intercept": expr("coefficients[0]"),
            "estimate": expr("coefficients[1]"),
            "variance_factor": expr("variance_factors[1]"),
            "strength": F.round("r_squared", RANKING_DECIMALS),
        }
    )
    slopes = slopes.filter("metric IS NOT NULL")
    ranked_df = with_rank(
        slopes,
        "importance_rank",
        ["role"],
        ["strength", "metric"],
        descending=["strength"],
    )
    return with_inference(ranked_df).select(
        "role",
        "metric",
        "n",
        "intercept",
        "r_squared",
        *INFERENCE_COLUMNS,
        "importance_rank"
    )


def importance_analysis(
    metrics: DataFrame, by_role: RoleMetrics = ROLE_METRICS
) -> StudyResult:
    """Return the metric ranking as a `StudyResult` for the study suite."""
    ranked_df = materialize(rank_metrics(metrics, by_role))
    return StudyResult(
        "metric_importance",
        {"metric_importance": ranked_df},
        format_model_summaries(ranked_df, model=col("metric")),
    )


def metric_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each role's five metrics by the variance in market value that each explains on its own."""
    return rank_metrics(read_role_metrics(spark, source_dir))


def metric_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate each role's metrics with one another and with market value, using pairwise complete observations."""
    correlations = pairwise_correlations(
        with_metric_slots(read_role_metrics(spark, source_dir)),
        [*slots(), VALUE_MILLIONS_COLUMN],
        ["role"],
    )
    variable_names = array_append(slot_metric_names(), VALUE_MILLIONS_COLUMN)
    pair_names = variable_names[col("first")], variable_names[col("second")]
    return correlations.select(
        "role",
        least(*pair_names).alias("variable_a"),
        greatest(*pair_names).alias("variable_b"),
        "n",
        "correlation",
    )
