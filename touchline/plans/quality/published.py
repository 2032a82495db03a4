"""Data quality checks on the published tables, read back from storage."""

from pyspark.sql import DataFrame, SparkSession

from touchline.football import COHORT_SIZE, PLAYER_SEASON_KEY
from touchline.operators.sets import catalog_columns, compare_keysets
from touchline.plans.load.cohort import SELECTED_VALUATIONS
from touchline.plans.load.publishing import (
    PUBLISHED_STATISTICS,
    publish_sources,
    read_published,
    read_stored_tables,
)
from touchline.runtime import run_per_table, resolve_output_folder
from touchline.sources.catalog import Sources
from touchline.sources.stored import TextTable

CATALOG_TABLE = "all_unique_columns"


def check_keysets(
    spark: SparkSession, published_dir: str, size: int = COHORT_SIZE
) -> DataFrame:
    """Compare the player-season keys of each statistics table in `published_dir` with those of the valuations."""
    statistics, valuations = read_published(spark, published_dir)
    return compare_keysets(valuations, statistics, PLAYER_SEASON_KEY, size)


def write_column_catalog(
    spark: SparkSession, published_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Build a column catalog from the table headers in `published_dir`, and write the column names as text."""
    tables = read_stored_tables(
        spark, published_dir, [*PUBLISHED_STATISTICS, SELECTED_VALUATIONS]
    )
    catalog = catalog_columns(
        spark, run_per_table(spark, tables, lambda name: tables[name].header())
    )
    TextTable(spark, report_dir or published_dir, CATALOG_TABLE).write(
        catalog.select("column_name")
    )
    return catalog


def keyset_consistency(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    size: int = COHORT_SIZE,
) -> DataFrame:
    """Publish the cohort and check that all tables have the same player-season keys. Mismatches are reported, not raised."""
    published_dir = resolve_output_folder(spark, "keyset_consistency", output_dir)
    publish_sources(Sources.at(spark, source_dir), published_dir, size)
    return check_keysets(spark, published_dir, size)


def column_catalog(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohort and list every column name in its statistics and valuations tables."""
    published_dir = resolve_output_folder(spark, "column_catalog", output_dir)
    publish_sources(Sources.at(spark, source_dir), published_dir)
    return write_column_catalog(spark, published_dir)
