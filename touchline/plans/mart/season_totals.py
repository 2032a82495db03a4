"""Full-season totals across all of a player's club spells. The mart keeps only the first spell."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from touchline.football import PLAYER_SEASON_KEY, SPELL_KEY
from touchline.functions.casts import finite_or_null
from touchline.operators.family import TableFamily
from touchline.runtime import resolve_output_folder
from touchline.sources.catalog import Sources
from touchline.sources.schemas import LONG, STATISTICS_SCHEMAS
from touchline.sources.stored import ParquetTable

log = logging.getLogger(__name__)

TOTALS_TABLE = "full_season_totals"

# Count columns that are renamed in the output, mostly to avoid name collisions between tables.
TOTAL_COLUMN_ALIASES = {
    ("player_standard_stats", "min"): "minutes",
    ("player_passing", "assists"): "assists_passing",
    ("player_passing_type", "passes_attempted"): "passes_attempted_passing_type",
}
MAIN_COUNT_COLUMNS = (
    "mp starts minutes goals assists shots passes_completed passes_attempted progressive_passes crosses touches "
    "shot_creating_actions tackles interceptions clearances blocks fouls"
).split()

# Rate name -> (scale factor, numerator, denominator).
RATE_DEFINITIONS = {
    "goals_per_90": (90, "goals", "minutes"),
    "assists_per_90": (90, "assists", "minutes"),
    "npxg_per90": (1, "non_penalty_xg_per_90 * minutes", "minutes"),
    "conv_rate": (1, "goals", "shots"),
    "sca_per90": (90, "shot_creating_actions", "minutes"),
    "progressive_passes_per90": (90, "progressive_passes", "minutes"),
    "pass_accuracy": (100, "passes_completed", "passes_attempted"),
    "tackles_per90": (90, "tackles", "minutes"),
    "interceptions_per90": (90, "interceptions", "minutes"),
    "clearances_per90": (90, "clearances", "minutes"),
    "blocks_per90": (90, "blocks", "minutes"),
}


def get_count_column_mapping(table: str) -> dict[str, str]:
    """Map each count column of a statistics table to its name in the totals table."""
    count_columns = [
        field.name
        for field in STATISTICS_SCHEMAS[table]
        if field.dataType == LONG and field.name != "row_order"
    ]
    return {
        name: TOTAL_COLUMN_ALIASES.get((table, name), name) for name in count_columns
    }


def get_latest_spells(statistics: TableFamily | Sources) -> DataFrame:
    """Return one row per spell with each table's latest counts and its number of superseded rows (`replaced_<table>`).

    Each table is reduced to its latest rows and shuffles only its own columns. One aggregation then merges the tables.
    """
    spells = None
    for table in STATISTICS_SCHEMAS:
        stat_columns = {
            alias: col(name) for name, alias in get_count_column_mapping(table).items()
        }
        if table == "player_standard_stats":
            stat_columns["non_penalty_xg_per_90"] = finite_or_null(
                "non_penalty_xg_per_90"
            )
        latest_exprs = [
            max_by(column, "row_order").alias(name)
            for name, column in stat_columns.items()
        ]
        table_spells = (
            statistics[table]
            .groupBy(*SPELL_KEY)
            .agg(*latest_exprs, (count("*") - 1).alias(f"replaced_{table}"))
        )
        spells = (
            table_spells
            if spells is None
            else spells.unionByName(table_spells, allowMissingColumns=True)
        )
    return spells.groupBy(*SPELL_KEY).agg(
        *[F.max(name).alias(name) for name in spells.columns if name not in SPELL_KEY]
    )


def aggregate_season_totals(spells: DataFrame) -> DataFrame:
    """Aggregate the output of `get_latest_spells` by player-season into a spell count, summed counts and rates."""
    count_columns = [field.name for field in spells.schema if field.dataType == LONG]
    return spells.groupBy(*PLAYER_SEASON_KEY).agg(
        count("*").alias("spells"),
        *[F.sum(name).alias(name) for name in count_columns],
        *[
            _rate(*definition).alias(name)
            for name, definition in RATE_DEFINITIONS.items()
        ],
    )


def full_season_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each player's spells per season, using the latest record for each spell, and derive rates from the sums.

    The stored table has every count column from the eight tables. The returned DataFrame has only the main ones.
    """
    observation = Observation()
    replaced_count_columns = {
        table: f"replaced_{table}" for table in STATISTICS_SCHEMAS
    }
    totals = aggregate_season_totals(get_latest_spells(Sources.at(spark, source_dir)))
    observed = totals.observe(
        observation,
        *[
            F.sum(column).alias(table)
            for table, column in replaced_count_columns.items()
        ],
    )
    table = ParquetTable(
        spark, resolve_output_folder(spark, TOTALS_TABLE, output_dir), TOTALS_TABLE
    )
    stored = table.store(observed.drop(*replaced_count_columns.values()))
    for name in replaced_count_columns:
        log.info(
            "%s: %d rows replaced by a later one", name, observation.get[name] or 0
        )
    return stored.select(
        *PLAYER_SEASON_KEY, "spells", *MAIN_COUNT_COLUMNS, *RATE_DEFINITIONS
    )


def _rate(factor: int, numerator: str, denominator: str) -> Column:
    """Return a scaled ratio of sums over spells where both terms are non-null, so missing data does not dilute it."""
    both_non_null = f"{numerator} IS NOT NULL AND {denominator} IS NOT NULL"
    numerator_sum, denominator_sum = (
        f"sum(IF({both_non_null}, {term}, NULL))" for term in (numerator, denominator)
    )
    return expr(f"try_divide({factor}D * {numerator_sum}, {denominator_sum})")
