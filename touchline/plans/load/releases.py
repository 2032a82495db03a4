"""Compare two releases of the published tables to find the rows a delivery inserted, deleted or updated."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from touchline.football import PLAYER_SEASON_KEY
from touchline.operators.changes import CHANGE_TYPES, UNCHANGED, diff_rows
from touchline.operators.family import stack_tables
from touchline.plans.load.cohort import SELECTED_VALUATIONS
from touchline.plans.load.publishing import (
    PUBLISHED_STATISTICS,
    SELECTED_PLAYERS,
    read_stored_tables,
)
from touchline.runtime import run_per_table, resolve_output_folder
from touchline.sources.stored import ParquetTable, drop_stale_tables

log = logging.getLogger(__name__)

CHANGES_PREFIX = "changes_"


def compare_releases(
    spark: SparkSession, old_dir: str, new_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a row-level diff of two folders of published tables without modifying either.

    Each table's changes, including the full old and new rows, are written to `changes_TABLE` in `output_dir`. A table
    present in only one release is reported as all inserts or all deletes.
    """
    folder = resolve_output_folder(spark, "release_changes", output_dir)
    table_names = (*PUBLISHED_STATISTICS, SELECTED_VALUATIONS, SELECTED_PLAYERS)
    old_tables, new_tables = (
        read_stored_tables(spark, release_dir, table_names)
        for release_dir in (old_dir, new_dir)
    )
    if not old_tables or not new_tables:
        raise FileNotFoundError(
            f"{new_dir if old_tables else old_dir} holds no published table"
        )

    def compare_table(name: str) -> DataFrame:
        old_df = (
            old_tables[name].read()
            if name in old_tables
            else new_tables[name].read().limit(0)
        )
        new_df = new_tables[name].read() if name in new_tables else old_df.limit(0)
        observation = Observation()
        metrics = [
            count_if(col("change_type") == change_type).alias(change_type)
            for change_type in CHANGE_TYPES
        ]
        diff_df = diff_rows(
            old_df,
            new_df,
            ["player_id"] if name == SELECTED_PLAYERS else PLAYER_SEASON_KEY,
        )
        changes = diff_df.observe(observation, *metrics).filter(
            col("change_type") != UNCHANGED
        )
        stored = ParquetTable(spark, folder, CHANGES_PREFIX + name).store(changes)
        log.info(
            "%s: %d inserted, %d deleted, %d updated, %d unchanged",
            name,
            *map(observation.get.get, CHANGE_TYPES),
        )
        return stored

    def build_summary_exprs(changes: DataFrame) -> list[str]:
        key_exprs = [
            name if name in changes.columns else f"NULL AS {name}"
            for name in PLAYER_SEASON_KEY
        ]
        player_id_expr = "IF(new IS NULL, old.player_id, new.player_id) AS player_id"
        return [
            player_id_expr,
            *key_exprs,
            "change_type",
            "array_join(changed_columns, ',') AS changed_columns",
        ]

    drop_stale_tables(
        spark,
        folder,
        CHANGES_PREFIX,
        [CHANGES_PREFIX + name for name in old_tables | new_tables],
    )
    return stack_tables(
        run_per_table(spark, old_tables | new_tables, compare_table),
        build_summary_exprs,
    ).drop("table_no")
