"""Missing-value profiling for the raw, cleaned and published tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from touchline.football import PLAYER_SEASON_KEY
from touchline.operators.family import TableFamily, stack_tables, union_all
from touchline.operators.profiling import (
    incomplete_columns,
    key_null_score,
    missing_cell_totals,
    missing_counts,
    most_incomplete_columns,
    row_null_count_sql,
)
from touchline.plans.load.cleaning import CLEANED_PREFIX, Cleaner
from touchline.plans.load.cohort import Cohort, cleaned_null_counts
from touchline.plans.load.publishing import INTERNAL_COLUMNS, statistics_with_lineage
from touchline.plans.load.valuations import CONFORMED_TABLE, conformed_valuations
from touchline.runtime import (
    run_concurrently,
    run_per_table,
    materialize,
    resolve_output_folder,
)
from touchline.sources.catalog import Sources
from touchline.sources.stored import CsvTable

log = logging.getLogger(__name__)

# Maps the missing-value report's columns to their CSV headers.
REPORT_HEADERS = {
    "table_name": "file",
    "column_name": "column",
    "total_rows": "rows",
    "missing": "missing",
    "missing_pct": "%missing",
    "example_non_null": "example_non_null",
}


def null_profile(
    spark: SparkSession,
    source_dir: str,
    top_n: int = 10,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """List the columns with the most missing values in each cleaned statistics table and the conformed valuations."""
    sources = Sources.at(spark, source_dir)
    tables = sources.statistics(full_width=True)

    def profile_statistics() -> DataFrame:
        cleaner = Cleaner.learn(sources)
        cleaned_tables = run_per_table(
            spark, tables, lambda name: cleaner.clean(tables[name])
        )
        return materialize(
            missing_counts(
                {CLEANED_PREFIX + name: df for name, df in cleaned_tables.items()}
            )
        )

    def profile_valuations() -> DataFrame:
        conformed_df = conformed_valuations(sources, crosswalk=crosswalk).drop(
            "first_seen"
        )
        return materialize(missing_counts({CONFORMED_TABLE: conformed_df}))

    if all(
        name in sources
        for name in ("player_valuations", "clubs", "competitions", "player_possession")
    ):
        counts = union_all(
            run_concurrently(spark, profile_statistics, profile_valuations)
        )
    else:
        log.warning(
            "%s is skipped, because a table that it is made from is absent",
            CONFORMED_TABLE,
        )
        counts = profile_statistics()
    complete_tables = (
        counts.groupBy("table_name")
        .agg(F.sum("missing").alias("missing"))
        .filter("missing = 0")
    )
    for table in complete_tables.take(len(tables) + 1):
        log.info("%s has no missing values", table.table_name)
    return most_incomplete_columns(counts, top_n).select(
        "table_name",
        "column_name",
        "missing_rank",
        "total_rows",
        "missing",
        "missing_pct",
        "affected_columns",
    )


def write_missing_report(counts: DataFrame, table: CsvTable) -> DataFrame:
    """Write and return a report of incomplete columns, given `missing_counts` output with example values."""
    report_df = materialize(incomplete_columns(counts).select(*REPORT_HEADERS))
    # The report has only one row per table and column, so write a single sorted file for readability.
    table.write(
        report_df.coalesce(1)
        .sortWithinPartitions("table_name", "column_name")
        .toDF(*REPORT_HEADERS.values())
    )
    return report_df


def missing_value_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write CSV reports of the incomplete columns in the raw and published statistics, with example values."""
    sources = Sources.at(spark, source_dir)
    report_dir = resolve_output_folder(spark, "missing_value_report", output_dir)

    def write_stage_report(stage: str, tables: TableFamily) -> DataFrame:
        counts = missing_counts(tables, example_order="row_order")
        report_df = write_missing_report(
            counts, CsvTable(spark, report_dir, f"missing_value_report_{stage}")
        )
        return report_df.select(lit(stage).alias("stage"), "*")

    def write_published_report() -> DataFrame:
        tables = statistics_with_lineage(Cohort.select(sources))
        return write_stage_report(
            "published", {name: df.drop("rk") for name, df in tables.items()}
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: write_stage_report("raw", sources.statistics(full_width=True)),
            write_published_report,
        )
    )


def missing_cells_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missing cells in each statistics table at the raw, cleaned and published stages."""
    cohort = Cohort.select(Sources.at(spark, source_dir))
    published_tables = {
        name: df.drop(*INTERNAL_COLUMNS)
        for name, df in statistics_with_lineage(cohort).items()
    }
    null_counts_by_stage = {
        "raw": stack_tables(cohort.statistics, lambda df: [row_null_count_sql(df)]),
        "cleaned": cleaned_null_counts(cohort.statistics, cohort.cleaner),
        "published": stack_tables(
            published_tables, lambda df: [row_null_count_sql(df)]
        ),
    }
    return union_all(
        missing_cell_totals(null_counts, cohort.statistics).select(
            lit(stage).alias("stage"), "*"
        )
        for stage, null_counts in null_counts_by_stage.items()
    )


def key_null_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every player-season by its missing cells across the raw statistics tables."""
    statistics = Sources.at(spark, source_dir).statistics(full_width=True)
    return key_null_score(
        stack_tables(
            statistics, lambda df: [*PLAYER_SEASON_KEY, row_null_count_sql(df)]
        ),
        PLAYER_SEASON_KEY,
    )
