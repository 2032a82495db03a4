"""Publish the cohort for the warehouse: add player ids, drop internal columns and conform column names."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.football import CLUB_ALIASES, COHORT_SIZE, PLAYER_SEASON_KEY
from touchline.operators.columns import (
    key_column_first,
    nan_as_null,
    project_columns,
    rename_columns,
)
from touchline.operators.family import TableFamily, stack_tables, union_entities
from touchline.operators.joins import (
    build_entity_id_lookup,
    lookup_join,
    semi_join_keys,
)
from touchline.plans.load.cleaning import DETAIL_COLUMNS
from touchline.plans.load.cohort import (
    SELECTED_PREFIX,
    SELECTED_VALUATIONS,
    Cohort,
    select_tables,
    write_csv_tables,
)
from touchline.plans.market import named_players
from touchline.runtime import run_per_table, prepare_lookup_table, resolve_output_folder
from touchline.sources.catalog import Sources, find_tables, open_expected_tables
from touchline.sources.schemas import STATISTICS_TABLES
from touchline.sources.stored import CsvTable, StoredTable, rewrite_table

SELECTED_PLAYERS = "selected_players"
PUBLISHED_STATISTICS = tuple(SELECTED_PREFIX + name for name in STATISTICS_TABLES)

# Maps valuation column names to the naming used by the statistics tables.
CONFORMED_NAMES = {
    "player_name": "player",
    "year": "season",
    "club_in_year": "club_in_season",
}
INTERNAL_COLUMNS = ("rk", "row_order")
PLAYER_COLUMNS = ("player_id", "country_of_birth", "country_of_citizenship")


def select_cohort_players(players: DataFrame, player_names: DataFrame) -> DataFrame:
    """Return every player whose `player` name is in `player_names`, including players who share a name."""
    return semi_join_keys(named_players(players), player_names, ["player"]).select(
        "player", *PLAYER_COLUMNS
    )


def get_published_ids(players: DataFrame) -> DataFrame:
    """Map each name from `select_cohort_players` to its published id. Shared names use the last player's id."""
    return prepare_lookup_table(
        build_entity_id_lookup(players, "player", "player_id").drop("candidates")
    )


def conform_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to match the statistics tables and move `player_id` to the front."""
    return key_column_first(rename_columns(df, CONFORMED_NAMES), "player_id")


def published(
    selected: DataFrame,
    id_lookup: DataFrame,
    dropped: Collection[str] = INTERNAL_COLUMNS,
) -> DataFrame:
    """Convert a selected table to the schema published for the warehouse. This is idempotent."""
    conformed = conform_column_names(
        project_columns(selected, drop=["player_id", *dropped])
    )
    return key_column_first(
        lookup_join(nan_as_null(conformed), id_lookup, ["player"]), "player_id"
    )


def build_published_tables(
    selected: TableFamily,
    players: DataFrame,
    player_names: DataFrame,
    dropped: Collection[str] = INTERNAL_COLUMNS,
) -> dict[str, DataFrame]:
    """Return all selected tables in their published form, plus the player dimension filtered to `player_names`."""
    cohort_players = select_cohort_players(players, player_names)
    id_lookup = get_published_ids(cohort_players)
    tables = run_per_table(
        players.sparkSession,
        selected,
        lambda name: published(selected[name], id_lookup, dropped),
    )
    return {**tables, SELECTED_PLAYERS: cohort_players.drop("player")}


def publish_folder(spark: SparkSession, folder: str, players: DataFrame) -> None:
    """Overwrite the selected tables in `folder` with their published form."""
    tables = read_stored_tables(
        spark,
        folder,
        [*find_tables(spark, folder, prefix=SELECTED_PREFIX), SELECTED_VALUATIONS],
    )
    selected = run_per_table(spark, tables, lambda name: tables[name].read())
    player_names = prepare_lookup_table(
        union_entities(selected, ["player", "player_name"])
    )
    write_csv_tables(
        spark, folder, build_published_tables(selected, players, player_names)
    )


def publish_sources(
    sources: Sources,
    folder: str,
    size: int = COHORT_SIZE,
    aliases: Mapping[str, str] = CLUB_ALIASES,
) -> None:
    """Select and publish the cohort, writing each table only once."""
    cohort, selected = select_tables(sources, size, aliases)
    write_csv_tables(
        sources.spark,
        folder,
        build_published_tables(selected, sources["players"], cohort.pairs.for_join()),
    )


def read_stored_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, CsvTable]:
    """Return the named tables that exist in `folder`, and report any that are missing."""
    tables = {name: CsvTable(spark, folder, name) for name in names}
    return open_expected_tables(
        spark, names, [name for name in names if tables[name].exists()], tables.get
    )


def read_published(spark: SparkSession, folder: str) -> tuple[TableFamily, DataFrame]:
    """Read the published statistics tables, keyed by source table name, and the valuations from `folder`."""
    tables = read_stored_tables(spark, folder, PUBLISHED_STATISTICS)
    stored = run_per_table(spark, tables, lambda name: tables[name].read())
    statistics = {name.removeprefix(SELECTED_PREFIX): df for name, df in stored.items()}
    return statistics, CsvTable(spark, folder, SELECTED_VALUATIONS).read()


def conform_stored_valuations(table: StoredTable) -> DataFrame:
    """Conform a stored valuations table's column names and order in place, replacing empty strings with null.

    The rewrite is idempotent and atomic: an interrupted run leaves either the old or the new table intact.
    """
    return rewrite_table(table, lambda df: conform_column_names(df).replace("", None))


def publish_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    size: int = COHORT_SIZE,
    aliases: Mapping[str, str] = CLUB_ALIASES,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Select the cohort, publish all ten tables, and return the published valuations."""
    sources = Sources.at(spark, source_dir)
    folder = resolve_output_folder(spark, "publish_tables", output_dir)
    _, selected = select_tables(sources, size, aliases, crosswalk)
    write_csv_tables(spark, folder, selected)
    publish_folder(spark, folder, sources["players"])
    return CsvTable(spark, folder, SELECTED_VALUATIONS).read()


def statistics_with_lineage(cohort: Cohort) -> TableFamily:
    """Return the published statistics with their internal lineage columns retained."""
    id_lookup = get_published_ids(
        select_cohort_players(cohort.sources["players"], cohort.pairs.for_join())
    )
    tables = cohort.selected_statistics(
        then=lambda df: lookup_join(df, id_lookup, ["player"])
    )
    return {name: nan_as_null(df) for name, df in tables.items()}


def publish_stats(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    size: int = COHORT_SIZE,
) -> DataFrame:
    """Publish the statistics tables filtered to the cohort. Return each row's keys, lineage and player details."""
    tables = statistics_with_lineage(Cohort.select(Sources.at(spark, source_dir), size))
    output_tables = {
        SELECTED_PREFIX + name: project_columns(df, drop=INTERNAL_COLUMNS)
        for name, df in tables.items()
    }
    write_csv_tables(
        spark, resolve_output_folder(spark, "publish_stats", output_dir), output_tables
    )
    result_columns = [
        "player_id",
        *PLAYER_SEASON_KEY,
        "row_order AS source_row",
        "squad",
        "comp",
        *DETAIL_COLUMNS,
    ]
    return stack_tables(tables, result_columns).drop("table_no")


def publish_players(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    size: int = COHORT_SIZE,
) -> DataFrame:
    """Publish the player dimension filtered to the player names in the cohort."""
    sources = Sources.at(spark, source_dir)
    cohort_players = select_cohort_players(
        sources["players"], Cohort.select(sources, size).pairs.for_join()
    )
    table = CsvTable(
        spark,
        resolve_output_folder(spark, "publish_players", output_dir),
        SELECTED_PLAYERS,
    )
    return table.store(cohort_players.drop("player"))
