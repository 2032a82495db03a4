"""Run all six studies as a single job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.operators.family import union_all
from touchline.plans.load.publishing import publish_sources, read_published
from touchline.plans.mart.build import (
    STAT_COLUMNS_BY_TABLE,
    build_mart,
    build_mart_from_sources,
)
from touchline.plans.mart.views import age_pairs, role_metrics, scored
from touchline.plans.studies.age import age_value_analysis
from touchline.plans.studies.evolution import value_evolution
from touchline.plans.studies.findings import StudyResult
from touchline.plans.studies.importance import importance_analysis
from touchline.plans.studies.leagues import league_bias
from touchline.plans.studies.mispricing import mispriced_entities
from touchline.plans.studies.roles import compare_roles
from touchline.runtime import run_concurrently, materialize, resolve_output_folder
from touchline.sources.catalog import Sources
from touchline.sources.stored import ParquetTable


def run_studies(mart: DataFrame, output_dir: str) -> DataFrame:
    """Run the studies concurrently on one mart, write their tables, and return a summary of the fitted models."""
    spark = mart.sparkSession
    mart = materialize(mart)
    metrics = role_metrics(mart)

    def run_study(
        study: Callable[[DataFrame], StudyResult], input_df: DataFrame
    ) -> DataFrame:
        result = study(input_df)
        result.store(spark, output_dir)
        return result.models.select(lit(result.study).alias("study"), "*")

    def run_score_studies() -> DataFrame:
        scores = scored(metrics)
        return union_all(
            run_concurrently(
                spark,
                lambda: run_study(age_value_analysis, age_pairs(scores)),
                partial(run_study, league_bias, scores),
            )
        )

    metric_studies = [
        partial(run_study, study, metrics)
        for study in (importance_analysis, mispriced_entities, compare_roles)
    ]
    models = run_concurrently(
        spark,
        run_score_studies,
        partial(run_study, value_evolution, mart),
        *metric_studies,
    )
    return ParquetTable(spark, output_dir, "fitted_models").store(union_all(models))


def study_suite(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all six market value studies on the raw sources, overwriting any previous results in `output_dir`."""
    return run_studies(
        build_mart_from_sources(Sources.at(spark, source_dir)),
        resolve_output_folder(spark, "study_suite", output_dir),
    )


def build_mart_from_published(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart from the tables published in `folder`. They have one row per player-season, so row order is irrelevant."""
    statistics, valuations = read_published(spark, folder)
    stats_with_row_order = {
        name: statistics[name].withColumn("row_order", lit(0))
        for name in STAT_COLUMNS_BY_TABLE
    }
    return build_mart(stats_with_row_order, valuations).replace(
        "", None, ["role", "club_name", "competition"]
    )


def published_cohort_studies(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohort from the raw sources, then run all six studies on the published tables."""
    folder = resolve_output_folder(spark, "published_cohort_studies", output_dir)
    publish_sources(Sources.at(spark, source_dir), f"{folder}/published")
    return run_studies(
        build_mart_from_published(spark, f"{folder}/published"), f"{folder}/studies"
    )
