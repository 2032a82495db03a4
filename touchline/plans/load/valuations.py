"""Resolve the IDs in raw valuations to names so they can be joined to the name-keyed statistics."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit

from touchline.football import (
    CLUB_ALIASES,
    FIRST_SEASON,
    MAJOR_LEAGUES,
    PLAYER_SEASON_KEY,
)
from touchline.functions.casts import parse_date_year
from touchline.operators.joins import Dimension, enrich_dimensions, lookup_join
from touchline.plans.linking.clubs import build_club_crosswalk, get_season_squads
from touchline.plans.market import (
    club_dimension,
    competition_dimension,
    league_valuations,
    player_dimension,
)
from touchline.runtime import (
    MaterializedTable,
    run_concurrently,
    measure,
    resolve_output_folder,
)
from touchline.sources.catalog import Sources
from touchline.sources.stored import CsvTable, ParquetTable, StoredTable

log = logging.getLogger(__name__)

NAMED_TABLE = "player_valuations_processed"
CONFORMED_TABLE = "valuations_with_season_club"
QUARANTINE_TABLE = "valuation_quarantine"

CLUB_IN_YEAR_SQL = "coalesce(squad, club_name)"
CONFORMED_COLUMNS = (
    "row_order",
    "market_value_in_eur",
    "player AS player_name",
    "club_name",
    "competition_name",
    "season AS year",
    f"{CLUB_IN_YEAR_SQL} AS club_in_year",
)
# Extra columns stored in the stage table for downstream stages and `remap_club_names`.
STAGE_COLUMNS = ("squad", "current_club_id")

# Validation failures that cause the load to drop a valuation. Rows with other failures are kept.
REJECTION_REASONS = (
    "unknown_competition",
    "other_league",
    "bad_date",
    f"before_{FIRST_SEASON}",
)


def with_player_names(valuations: DataFrame, sources: Sources) -> DataFrame:
    """Add the `player` name to every valuation, or null if it cannot be resolved."""
    return enrich_dimensions(valuations, [player_dimension(sources["players"])])


def enrich_valuations(named_valuations: DataFrame, sources: Sources) -> DataFrame:
    """Replace the player, club and competition IDs in the output of `with_player_names` with names."""
    dimensions = [
        club_dimension(sources["clubs"]),
        competition_dimension(sources["competitions"]),
    ]
    return enrich_dimensions(named_valuations, dimensions).selectExpr(
        "row_order",
        "date AS date_text",
        "market_value_in_eur",
        "player AS player_name",
        "club_name",
        "competition_name",
    )


def build_club_lookup(
    sources: Sources,
    aliases: Mapping[str, str] = CLUB_ALIASES,
    crosswalk: DataFrame | None = None,
) -> MaterializedTable:
    """Map each `current_club_id` to its resolved `club_name`. Passing a stored `crosswalk` skips name matching."""
    clubs = (
        build_club_crosswalk(sources, aliases=aliases)
        if crosswalk is None
        else crosswalk
    )
    return measure(
        clubs.selectExpr("club_id AS current_club_id", "resolved_name AS club_name")
    )


def get_valuation_season_squads(sources: Sources) -> DataFrame:
    """Return the result of `get_season_squads` for seasons from FIRST_SEASON onward."""
    return get_season_squads(
        {
            name: df.filter(col("season") >= FIRST_SEASON)
            for name, df in sources.statistics().items()
        }
    )


def conform(
    valuations: DataFrame,
    sources: Sources,
    clubs: MaterializedTable,
    squads: DataFrame,
    extra_columns: Sequence[str] = ("first_seen",),
) -> DataFrame:
    """Filter to major-league valuations since 2018, then add the player's name and club for that year.

    `clubs` comes from `build_club_lookup` and `squads` from `get_season_squads`. A transfer produces one row per
    squad, with `first_seen` giving their order. If no squad matches, the valuation's club is the fallback.
    `extra_columns` lists the intermediate columns to keep.
    """
    named_valuations = with_player_names(
        league_valuations(valuations, sources["competitions"]), sources
    )
    # Join club names last so that the shuffles by player carry only club IDs.
    with_squads = lookup_join(named_valuations, squads, PLAYER_SEASON_KEY)
    return lookup_join(with_squads, clubs.for_join(), ["current_club_id"]).selectExpr(
        *CONFORMED_COLUMNS, *extra_columns
    )


def conformed_valuations(
    sources: Sources,
    aliases: Mapping[str, str] = CLUB_ALIASES,
    crosswalk: DataFrame | None = None,
    extra_columns: Sequence[str] = ("first_seen",),
) -> DataFrame:
    """Conform all valuations in `sources`."""
    clubs = build_club_lookup(sources, aliases, crosswalk)
    return conform(
        sources["player_valuations"],
        sources,
        clubs,
        get_valuation_season_squads(sources),
        extra_columns,
    )


def remap_club_names(
    conformed: DataFrame, sources: Sources, crosswalk: DataFrame
) -> DataFrame:
    """Recompute club names using a different `crosswalk`. `conformed` must include STAGE_COLUMNS."""
    clubs = build_club_lookup(
        sources, crosswalk=crosswalk.select("club_id", "resolved_name").distinct()
    )
    remapped = lookup_join(
        conformed.drop("club_name"), clubs.for_join(), ["current_club_id"]
    )
    return remapped.withColumn("club_in_year", expr(CLUB_IN_YEAR_SQL)).select(
        conformed.columns
    )


def write_conformed_valuations(
    conformed: DataFrame, table: StoredTable, label: str = ""
) -> DataFrame:
    """Write conformed valuations and log how many have a `club_in_year`, counted in the same pass."""
    observation = Observation()
    observed = conformed.observe(
        observation, count("club_in_year").alias("placed"), count("*").alias("rows")
    )
    stored = table.store(observed, label)
    log.info(
        "%s: %d of %d rows have a club_in_year",
        table.name,
        observation.get["placed"],
        observation.get["rows"],
    )
    return stored


def denormalize_valuations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the player, club and competition IDs of every valuation with names, and write the result as CSV."""
    table = CsvTable(
        spark,
        resolve_output_folder(spark, "denormalize_valuations", output_dir),
        NAMED_TABLE,
    )
    sources = Sources.at(spark, source_dir)
    return table.store(
        enrich_valuations(
            with_player_names(sources["player_valuations"], sources), sources
        )
    )


def conform_valuations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    aliases: Mapping[str, str] = CLUB_ALIASES,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Write the denormalized valuations and the conformed ones (major leagues since 2018, with resolved clubs)."""
    sources = Sources.at(spark, source_dir)
    folder = resolve_output_folder(spark, "conform_valuations", output_dir)

    # Repeating the name join on the filtered rows is cheaper than caching all rows, and keeps the writes independent.
    def write_denormalized() -> None:
        named_valuations = with_player_names(sources["player_valuations"], sources)
        CsvTable(spark, folder, NAMED_TABLE).write(
            enrich_valuations(named_valuations, sources)
        )

    def write_conformed() -> DataFrame:
        conformed = conformed_valuations(sources, aliases, crosswalk).drop("first_seen")
        return write_conformed_valuations(
            conformed, CsvTable(spark, folder, CONFORMED_TABLE)
        )

    return run_concurrently(spark, write_conformed, write_denormalized)[0]


def valuation_rejects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine valuations that the load drops or that lack a name or value, recording the first failed check."""
    sources = Sources.at(spark, source_dir)
    valuations = sources["player_valuations"]
    is_major = coalesce(col("name").isin(list(MAJOR_LEAGUES)), lit(False)).alias(
        "is_major"
    )
    dimensions = [
        competition_dimension(sources["competitions"])._replace(label=is_major),
        Dimension(
            sources["players"],
            "player_id",
            "player_id",
            isnotnull("last_name").alias("has_last_name"),
        ),
        club_dimension(sources["clubs"]),
    ]
    failure_conditions = {
        "unknown_competition": "is_major IS NULL",
        "other_league": "NOT is_major",
        "bad_date": "year IS NULL",
        f"before_{FIRST_SEASON}": f"year < {FIRST_SEASON}",
        "unknown_player": "has_last_name IS NULL",
        "no_last_name": "NOT has_last_name",
        "unknown_club": "club_name IS NULL",
        "no_value": "market_value_in_eur IS NULL",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in failure_conditions.items()
    )
    validated = enrich_dimensions(
        valuations.withColumn("year", parse_date_year("date")), dimensions
    ).selectExpr(*valuations.columns, f"CASE {when_clauses} END AS reason")

    observation = Observation()
    count_exprs = [
        expr(f"count_if(reason = '{reason}') AS {reason}")
        for reason in failure_conditions
    ]
    quarantine = ParquetTable(
        spark,
        resolve_output_folder(spark, "valuation_rejects", output_dir),
        QUARANTINE_TABLE,
    )
    rejects = quarantine.store(
        validated.observe(observation, count("*").alias("read"), *count_exprs).filter(
            "reason IS NOT NULL"
        )
    )
    counts = observation.get
    dropped_count = sum(counts[reason] for reason in REJECTION_REASONS)
    log.info(
        "Valuations: %d read, %d kept, %d dropped",
        counts["read"],
        counts["read"] - dropped_count,
        dropped_count,
    )
    for reason in failure_conditions:
        log.info(
            "%s: %d rows, %s",
            reason,
            counts[reason],
            "dropped" if reason in REJECTION_REASONS else "kept",
        )

    is_dropped = col("reason").isin(*REJECTION_REASONS).alias("dropped")
    grouped_rejects = rejects.groupBy(
        "row_order", "player_id", col("date").alias("date_text"), "reason", is_dropped
    )
    return grouped_rejects.agg(count("*").alias("copies"))
