"""Merge the eight raw statistics tables into one wide table and report its completeness."""

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.football import SPELL_KEY
from touchline.operators.columns import nan_as_null
from touchline.operators.family import TableFamily
from touchline.operators.profiling import column_completeness
from touchline.operators.wide_merge import merged_missing_counts, wide_outer_merge
from touchline.sources.catalog import Sources

log = logging.getLogger(__name__)

# The first table takes precedence for any column that it shares with another.
MERGE_ORDER = (
    "passing",
    "passing_type",
    "possession",
    "shooting",
    "standard_stats",
    "defense",
    "gca",
    "misc",
)


def wide_stats_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer join the raw statistics tables on player, season, squad and league."""
    merged_df, row_count = wide_outer_merge(
        _read_merge_inputs(spark, source_dir), SPELL_KEY
    )
    log.info("The merged statistics have %d rows", row_count)
    return merged_df


def wide_merge_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the completeness of each column after merging all statistics tables."""
    return column_completeness(
        merged_missing_counts(_read_merge_inputs(spark, source_dir), SPELL_KEY)
    )


def _read_merge_inputs(spark: SparkSession, source_dir: str) -> TableFamily:
    statistics = Sources.at(spark, source_dir).statistics(full_width=True)
    tables = {
        name.removeprefix("player_"): nan_as_null(df).drop("row_order")
        for name, df in statistics.items()
    }
    return {name: tables[name] for name in MERGE_ORDER if name in tables}
