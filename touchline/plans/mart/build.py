"""Build the mart used by all studies, with one row per player-season that has a valuation."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, sort_array

from touchline.football import PLAYER_SEASON_KEY
from touchline.functions.arithmetic import to_millions
from touchline.functions.casts import finite_or_null, is_float
from touchline.operators.columns import filter_values, rename_columns
from touchline.operators.family import TableFamily
from touchline.operators.joins import KeySet, anti_join_keys
from touchline.operators.ranking import dedup_keep_first
from touchline.plans.market import first_valuations
from touchline.runtime import run_per_table, materialize, measure, resolve_output_folder
from touchline.sources.catalog import Sources
from touchline.sources.stored import SeasonPartitionedTable

log = logging.getLogger(__name__)

MART_TABLE = "player_season_mart"

PROFILE_COLUMN_MAPPING = {
    "general_position": "role",
    "squad": "club_name",
    "comp": "competition",
    "age": "age",
}
STAT_COLUMNS_BY_TABLE = {
    "player_standard_stats": (
        "ninety_mins_played",
        "goals",
        "goals_per_90",
        "assists_per_90",
        "non_penalty_xg_per_90",
    ),
    "player_shooting": ("shots",),
    "player_passing": ("progressive_passes", "pass_completion_pct"),
    "player_gca": ("sca_per_90",),
    "player_defense": ("tackles", "interceptions", "clearances", "blocks"),
}
MART_STAT_COLUMNS = tuple(
    column for columns in STAT_COLUMNS_BY_TABLE.values() for column in columns
)


def build_mart(
    statistics: TableFamily | Sources, market_values: DataFrame
) -> DataFrame:
    """Join each player-season's `market_value_in_eur` in `market_values` to its first row in five statistics tables.

    Each input is first deduplicated to one row per player-season. This is the only shuffle, because it leaves
    the join inputs co-partitioned. Spark also prunes any table whose columns are not used downstream.
    """
    join_keys = list(PLAYER_SEASON_KEY)
    standard_table, *other_tables = STAT_COLUMNS_BY_TABLE

    def deduplicate_table(name: str) -> DataFrame:
        columns = [
            *(PROFILE_COLUMN_MAPPING if name == standard_table else ()),
            *STAT_COLUMNS_BY_TABLE[name],
        ]
        table = statistics[name].selectExpr(*join_keys, "row_order", *columns)
        return (
            dedup_keep_first(table, join_keys, ["row_order"])
            .drop("row_order")
            .hint("merge")
        )

    deduplicated = run_per_table(
        market_values.sparkSession, STAT_COLUMNS_BY_TABLE, deduplicate_table
    )
    mart = deduplicated[standard_table].join(
        market_values.select(*join_keys, "market_value_in_eur"), join_keys
    )
    for name in other_tables:
        mart = mart.join(deduplicated[name], join_keys, "left")
    return select_mart_columns(mart, join_keys)


def select_mart_columns(joined: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Select `leading_columns` followed by the mart columns, replacing NaN and infinite values with null."""
    mart = joined.withColumns(
        {
            field.name: finite_or_null(field.name)
            for field in joined.schema
            if is_float(field)
        }
    )
    return rename_columns(mart, PROFILE_COLUMN_MAPPING).select(
        *leading_columns,
        *PROFILE_COLUMN_MAPPING.values(),
        "market_value_in_eur",
        to_millions("market_value_in_eur").alias("market_value_m"),
        *MART_STAT_COLUMNS,
    )


def build_mart_from_sources(
    sources: Sources, valuations: DataFrame | None = None
) -> DataFrame:
    """Build the mart from the raw sources, without cohort filtering or imputation."""
    return build_mart(sources, first_valuations(sources, valuations))


def player_season_mart(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart and write it partitioned by season, so each season can be read and overwritten independently."""
    table = SeasonPartitionedTable(
        spark, resolve_output_folder(spark, MART_TABLE, output_dir), MART_TABLE
    )
    return table.store(
        build_mart_from_sources(Sources.at(spark, source_dir)),
        SeasonPartitionedTable.WHOLE,
    )


def refresh_mart(
    table: SeasonPartitionedTable, sources: Sources, late_valuations: DataFrame
) -> DataFrame:
    """Insert new player-seasons from late-arriving valuations, and return the mart with them flagged as `added`.

    Existing player-seasons keep their value, because the first valuation received takes precedence. Only
    statistics matching the batch's keys are shuffled. Only season partitions with new rows are overwritten,
    in a single commit, so the refresh is atomic and idempotent.
    """
    existing = table.read()
    late_key_set = KeySet(
        measure(first_valuations(sources, late_valuations)), PLAYER_SEASON_KEY
    )
    new_valuations = anti_join_keys(
        late_key_set.keys.table, late_key_set.prefilter(existing), PLAYER_SEASON_KEY
    )
    statistics = {
        name: late_key_set.prefilter(sources[name]) for name in STAT_COLUMNS_BY_TABLE
    }
    new_rows = materialize(build_mart(statistics, new_valuations))
    seasons = new_rows.agg(sort_array(collect_set("season"))).first()[0]
    if seasons:
        table.write(filter_values(existing, "season", seasons).unionByName(new_rows))
    log.info("%s: seasons replaced: %s", table.name, seasons or "none")
    flags = new_rows.select(*PLAYER_SEASON_KEY, lit(True).alias("added"))
    return (
        table.read()
        .join(flags, list(PLAYER_SEASON_KEY), "left")
        .fillna({"added": False})
    )
