"""Market data transformations shared by all jobs: name lookups and valuation eligibility filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from touchline.football import FIRST_SEASON, MAJOR_LEAGUES, PLAYER_SEASON_KEY
from touchline.functions.casts import parse_date
from touchline.functions.text import full_name
from touchline.operators.columns import filter_min_year, recode_allowlist
from touchline.operators.joins import Dimension, enrich_dimensions
from touchline.operators.ranking import dedup_keep_first
from touchline.operators.sets import distinct_values
from touchline.sources.catalog import Sources


def named_players(players: DataFrame) -> DataFrame:
    """Add each player's full name as `player`, the join key used by the statistics tables."""
    return players.withColumn("player", full_name())


def player_dimension(players: DataFrame, label: str = "player") -> Dimension:
    """Return the player dimension for valuations. The name is null if the last name is missing."""
    return Dimension(
        players, "player_id", "player_id", full_name(strict=True).alias(label)
    )


def club_dimension(clubs: DataFrame, name_column: str = "name") -> Dimension:
    """Return the club dimension for valuations, labeled by `name_column` (the official name by default)."""
    return Dimension(
        clubs, "club_id", "current_club_id", col(name_column).alias("club_name")
    )


def competition_dimension(competitions: DataFrame) -> Dimension:
    """Return the competition dimension for valuations."""
    label = col("name").alias("competition_name")
    return Dimension(
        competitions, "competition_id", "player_club_domestic_competition_id", label
    )


def parse_valuation_dates(
    valuations: DataFrame, min_year: int | None = None
) -> DataFrame:
    """Parse `date` into `day`, dropping invalid dates and any before `min_year`. `season` is the calendar year."""
    valid_rows = (
        filter_min_year(valuations, "date", min_year)
        if min_year
        else valuations.filter(parse_date("date").isNotNull())
    )
    return valid_rows.selectExpr("*", "try_cast(date AS DATE) AS day").withColumn(
        "season", year("day")
    )


def league_valuations(valuations: DataFrame, competitions: DataFrame) -> DataFrame:
    """Filter valuations to the five major leagues since 2018 and add `competition_name`."""
    leagues = competition_dimension(
        recode_allowlist(competitions, "name", MAJOR_LEAGUES)
    )
    return enrich_dimensions(
        parse_valuation_dates(valuations, FIRST_SEASON), [leagues], "inner"
    )


def join_player_names(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Add the `player` name, dropping valuations for which it cannot be resolved."""
    return enrich_dimensions(
        valuations, [player_dimension(players.filter("last_name IS NOT NULL"))], "inner"
    )


def get_eligible_valuations(
    sources: Sources, valuations: DataFrame | None = None
) -> DataFrame:
    """Return valuations eligible to join the statistics on `player` and `season`, from the source or a given batch."""
    valuations = sources["player_valuations"] if valuations is None else valuations
    return join_player_names(
        league_valuations(valuations, sources["competitions"]), sources["players"]
    )


def get_valued_player_seasons(sources: Sources, *extra_columns: str) -> DataFrame:
    """Return the distinct combinations of `player`, `season` and `extra_columns` among eligible valuations.

    Deduplicating by ID before joining player names shrinks the join and removes skew from hot keys.
    """
    eligible = league_valuations(sources["player_valuations"], sources["competitions"])
    deduplicated = distinct_values(eligible, ["player_id", "season", *extra_columns])
    return distinct_values(
        join_player_names(deduplicated, sources["players"]),
        [*PLAYER_SEASON_KEY, *extra_columns],
    )


def first_valuations(
    sources: Sources, valuations: DataFrame | None = None
) -> DataFrame:
    """Return each player-season's first market value by `row_order`, regardless of date and even if it is null."""
    valuations = sources["player_valuations"] if valuations is None else valuations
    columns = ["season", "market_value_in_eur", "row_order"]
    eligible = league_valuations(valuations, sources["competitions"]).selectExpr(
        "player_id", *columns
    )
    deduplicated = dedup_keep_first(eligible, ["player_id", "season"], ["row_order"])
    named_valuations = join_player_names(deduplicated, sources["players"]).selectExpr(
        "player", *columns
    )
    return dedup_keep_first(named_valuations, PLAYER_SEASON_KEY, ["row_order"]).drop(
        "row_order"
    )
