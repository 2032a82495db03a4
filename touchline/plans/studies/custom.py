"""Run the four metric-driven studies on user-specified metrics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.football import ALL_ROUND_METRICS
from touchline.operators.family import union_all
from touchline.plans.mart.views import RoleMetrics, read_role_metrics, scored
from touchline.plans.studies.findings import StudyResult
from touchline.plans.studies.importance import importance_analysis
from touchline.plans.studies.leagues import league_bias
from touchline.plans.studies.mispricing import mispriced_entities
from touchline.plans.studies.roles import compare_roles
from touchline.runtime import run_concurrently, materialize, resolve_output_folder
from touchline.sources.stored import ParquetTable


def custom_metric_studies(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    by_role: RoleMetrics = ALL_ROUND_METRICS,
) -> DataFrame:
    """Run the metric importance, league bias, role comparison and mispricing studies with custom metrics per role.

    Each study writes its own tables. Returns each study's `estimate` per role and `item`, with the `n` and
    `r_squared` of the underlying model.
    """
    by_role = {role: sorted(set(names)) for role, names in by_role.items()}
    results_dir = resolve_output_folder(spark, "custom_metric_studies", output_dir)
    metrics = materialize(read_role_metrics(spark, source_dir))

    def run_study(
        study: Callable[..., StudyResult],
        table_name: str,
        model_expr: str,
        item_expr: str,
        estimate_expr: str,
    ) -> DataFrame:
        result = study(metrics, by_role=by_role)
        result.store(spark, results_dir)
        estimates = ParquetTable(spark, results_dir, table_name).read()
        estimates = estimates.selectExpr(
            "role",
            f"{model_expr} AS model",
            f"{item_expr} AS item",
            f"{estimate_expr} AS estimate",
        )
        joined_df = estimates.join(
            result.models.withColumnRenamed("role_label", "role"), ["role", "model"]
        )
        return joined_df.select(
            lit(result.study).alias("study"),
            "role",
            "item",
            "n",
            "r_squared",
            "estimate",
        )

    studies = [
        partial(
            run_study,
            importance_analysis,
            "metric_importance",
            "metric",
            "metric",
            "estimate",
        ),
        partial(
            run_study,
            _league_bias_from_metrics,
            "league_bias_study",
            "'main'",
            "term",
            "estimate",
        ),
        partial(
            run_study,
            compare_roles,
            "role_model_coefficients",
            "'main'",
            "term",
            "estimate",
        ),
        partial(
            run_study,
            mispriced_entities,
            "mispriced_players",
            "'main'",
            "verdict || ':' || label",
            "residual",
        ),
    ]
    return union_all(run_concurrently(spark, *studies))


def _league_bias_from_metrics(metrics: DataFrame, by_role: RoleMetrics) -> StudyResult:
    return league_bias(scored(metrics, by_role=by_role))
