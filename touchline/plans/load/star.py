"""Load the published tables into a star schema with two fact tables and four dimensions."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when, xxhash64

from touchline.functions.casts import season_label
from touchline.operators.family import TableFamily, stack_tables, union_all
from touchline.operators.joins import anti_join_keys
from touchline.operators.ranking import dedup_keep_first
from touchline.operators.wide_merge import deduplicate_columns
from touchline.plans.load.cleaning import DETAIL_COLUMNS
from touchline.plans.load.publishing import (
    SELECTED_PLAYERS,
    publish_sources,
    read_published,
)
from touchline.runtime import run_per_table, materialize, resolve_output_folder
from touchline.sources.catalog import Sources
from touchline.sources.stored import CsvTable, ParquetTable

log = logging.getLogger(__name__)

FACT_KEY = ["player_id", "season"]
TABLE_KEYS = {
    "dim_player": ["player_id"],
    "dim_club": ["club_key"],
    "dim_league": ["league_key"],
    "dim_season": ["season"],
    "fact_valuation": FACT_KEY,
    "fact_performance": FACT_KEY,
}

# Key of the unknown dimension member. Facts without a club or league reference it, so foreign keys are never null.
UNKNOWN_KEY = 0


def surrogate_key(name_column: str) -> Column:
    """Hash a name column into a deterministic surrogate key that is stable across loads and needs no lookup."""
    return when(isnull(name_column), lit(UNKNOWN_KEY).cast("bigint")).otherwise(
        xxhash64(name_column)
    )


def build_star_tables(
    statistics: TableFamily, valuations: DataFrame, players: DataFrame
) -> dict[str, DataFrame]:
    """Build the dimension and fact tables for one release, keyed by table name."""
    # The standard statistics take precedence when tables conflict on a player-season.
    table_order = sorted(statistics, key=lambda name: name != "player_standard_stats")
    statistics = {
        name.removeprefix("player_"): statistics[name] for name in table_order
    }
    attribute_columns = ["player", "squad", "comp", *DETAIL_COLUMNS]
    player_seasons = materialize(
        dedup_keep_first(
            stack_tables(statistics, [*FACT_KEY, *attribute_columns]),
            FACT_KEY,
            ["table_no"],
        )
    )

    performance = player_seasons.select(
        *FACT_KEY,
        surrogate_key("squad").alias("club_key"),
        surrogate_key("comp").alias("league_key"),
        "age",
    )
    for measures in deduplicate_columns(
        {name: df.drop(*attribute_columns) for name, df in statistics.items()}, FACT_KEY
    ).values():
        performance = performance.join(measures, FACT_KEY, "left")

    latest_details = player_seasons.groupBy("player_id").agg(
        expr("max_by(struct(nation, continent, born), season) AS details")
    )
    player_names = valuations.select(
        "player_id", col("player").alias("player_name")
    ).distinct()
    clubs = [
        player_seasons.select("squad"),
        valuations.select("club_name"),
        valuations.select("club_in_season"),
    ]
    leagues = [player_seasons.select("comp"), valuations.select("competition_name")]
    return {
        "dim_player": player_names.join(players, "player_id", "left").join(
            latest_details.select("player_id", "details.*"), "player_id", "left"
        ),
        "dim_club": _build_dimension(clubs, "club_key", "club_name"),
        "dim_league": _build_dimension(leagues, "league_key", "league_name"),
        "dim_season": valuations.select(
            "season", season_label("season").alias("season_label")
        ).distinct(),
        "fact_valuation": valuations.select(
            *FACT_KEY,
            surrogate_key("club_in_season").alias("club_key"),
            surrogate_key("club_name").alias("valuing_club_key"),
            surrogate_key("competition_name").alias("league_key"),
            "market_value_in_eur",
        ),
        "fact_performance": performance,
    }


def load_star(
    spark: SparkSession, published_dir: str, warehouse_dir: str
) -> dict[str, DataFrame]:
    """Upsert the tables published in `published_dir` into the warehouse, and return its tables.

    Dimensions are loaded first to preserve referential integrity if the load is interrupted. Tables with
    no new or changed rows are not rewritten.
    """
    statistics, valuations = read_published(spark, published_dir)
    incoming = build_star_tables(
        statistics, valuations, CsvTable(spark, published_dir, SELECTED_PLAYERS).read()
    )

    def load_table(name: str) -> DataFrame:
        return _upsert(
            ParquetTable(spark, warehouse_dir, name), incoming[name], TABLE_KEYS[name]
        )

    dimensions = run_per_table(
        spark, [name for name in incoming if name.startswith("dim_")], load_table
    )
    return {
        **dimensions,
        **run_per_table(
            spark, [name for name in incoming if name not in dimensions], load_table
        ),
    }


def warehouse_star_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohort and load it into the star schema. Return the valuation facts joined to their dimensions."""
    folder = resolve_output_folder(spark, "warehouse_star_load", output_dir)
    publish_sources(Sources.at(spark, source_dir), f"{folder}/published")
    star_tables = load_star(spark, f"{folder}/published", f"{folder}/star")
    facts = star_tables["fact_valuation"]
    for name in ("dim_player", "dim_club", "dim_league", "dim_season"):
        facts = facts.join(star_tables[name], TABLE_KEYS[name])
    return facts.select(
        *FACT_KEY,
        "club_key",
        "league_key",
        "player_name",
        "club_name",
        "league_name",
        "market_value_in_eur",
    )


def _build_dimension(
    name_dfs: list[DataFrame], key_column: str, name_column: str
) -> DataFrame:
    return (
        union_all(df.toDF(name_column) for df in name_dfs)
        .distinct()
        .select(surrogate_key(name_column).alias(key_column), name_column)
    )


def _upsert(table: ParquetTable, incoming: DataFrame, keys: list[str]) -> DataFrame:
    if table.exists():
        existing = table.read()
        changes = materialize(incoming.subtract(existing))
        if changes.isEmpty():
            log.info("%s is unchanged", table.name)
            return existing
        incoming = anti_join_keys(existing, changes, keys).unionByName(changes)
    log.info("%s now holds %d rows", table.name, table.write(incoming).rows)
    return table.read()
