"""Resolution of official club names to statistics squad names, and per-player squad lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from touchline.football import (
    CLUB_ALIASES,
    CLUB_STOP_WORDS,
    MATCH_THRESHOLD,
    PLAYER_SEASON_KEY,
)
from touchline.functions.text import strip_terms
from touchline.operators.family import TableFamily, union_distinct_lookup
from touchline.operators.joins import lookup_join
from touchline.operators.matching.resolution import (
    prepare_choices,
    resolve_names,
    find_weighted_matches,
)
from touchline.operators.ranking import with_rank
from touchline.operators.sets import distinct_values, value_differences, value_overlap
from touchline.plans.market import league_valuations, get_valued_player_seasons
from touchline.runtime import materialize
from touchline.sources.catalog import Sources


def build_squad_choices(
    sources: Sources, stop_words: Sequence[str] = CLUB_STOP_WORDS
) -> DataFrame:
    """Return the cleaned squad names that a club name can resolve to."""
    return prepare_choices(
        sources["player_possession"], "squad", "row_order", stop_words
    )


def build_club_crosswalk(
    sources: Sources,
    stop_words: Sequence[str] = CLUB_STOP_WORDS,
    aliases: Mapping[str, str] = CLUB_ALIASES,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Map each club to its `resolved_name`. Names are matched once per club rather than once per valuation."""
    resolved = resolve_names(
        sources["clubs"],
        "name",
        build_squad_choices(sources, stop_words),
        aliases,
        stop_words,
        threshold,
    )
    return resolved.select(
        "club_id", "cleaned_name", "resolved_name", "method", "score"
    )


def get_season_squads(statistics: TableFamily) -> DataFrame:
    """Return the distinct (player, season, squad) rows across all statistics tables, including null squads."""
    return union_distinct_lookup(statistics, [*PLAYER_SEASON_KEY, "squad"], "row_order")


def resolve_club_names(
    spark: SparkSession,
    source_dir: str,
    stop_words: Sequence[str] = CLUB_STOP_WORDS,
    aliases: Mapping[str, str] = CLUB_ALIASES,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Map each official club name to its statistics spelling using cleaning, aliases and fuzzy matching."""
    return build_club_crosswalk(
        Sources.at(spark, source_dir), stop_words, aliases, threshold
    )


def club_name_scores(
    spark: SparkSession, source_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """List all club and squad name pairs that score above the threshold, so competing candidates can be reviewed."""
    sources = Sources.at(spark, source_dir)
    club_names = sources["clubs"].select(
        strip_terms("name", CLUB_STOP_WORDS).alias("cleaned_name")
    )
    matches = find_weighted_matches(
        club_names, "cleaned_name", build_squad_choices(sources), threshold
    )
    return matches.withColumnRenamed("choice", "cleaned_squad")


def season_club_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the clubs that each player appeared for in each season, numbered by first appearance."""
    squads = get_season_squads(Sources.at(spark, source_dir).statistics())
    squad_count = count("*").over(Window.partitionBy(*PLAYER_SEASON_KEY)).cast("int")
    return with_rank(squads, "squad_no", PLAYER_SEASON_KEY, ["first_seen"]).select(
        *PLAYER_SEASON_KEY,
        "squad",
        "table_count",
        squad_count.alias("squad_count"),
        "squad_no"
    )


def club_overlap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which club names appear in both sources after resolution, and which appear in only one."""
    sources = Sources.at(spark, source_dir)
    valuations = league_valuations(
        sources["player_valuations"], sources["competitions"]
    )
    valued_club_ids = distinct_values(valuations, ["current_club_id"]).toDF("club_id")
    clubs = build_club_crosswalk(sources).join(valued_club_ids, "club_id")
    side_labels = ("valuations_only", "stats_only")
    differences = materialize(
        value_differences(
            clubs, "resolved_name", sources["player_possession"], "squad", side_labels
        )
    )
    return differences.toDF("club_name", "side").withColumn(
        "common_pct", value_overlap(differences, side_labels[0]).scalar()
    )


def club_match_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each resolved club name against the squad that the club's valued players actually appear for.

    A mismatch indicates a false match or a missing alias.
    """
    sources = Sources.at(spark, source_dir)
    return compute_match_evidence(sources, build_club_crosswalk(sources))


def compute_match_evidence(sources: Sources, crosswalk: DataFrame) -> DataFrame:
    """Find the most common squad among each club's valued players, and whether it `agrees` with the crosswalk."""
    valued_seasons = get_valued_player_seasons(sources, "current_club_id")
    appearances = distinct_values(
        sources["player_possession"], [*PLAYER_SEASON_KEY, "squad"]
    )
    squad_counts = (
        lookup_join(valued_seasons, appearances, PLAYER_SEASON_KEY, "inner")
        .groupBy("current_club_id", "squad")
        .count()
    )
    top_squads = squad_counts.groupBy(col("current_club_id").alias("club_id")).agg(
        expr("min_by(squad, struct(-count, squad)) AS top_squad"),
        F.max("count").alias("top_votes"),
        F.sum("count").alias("total_votes"),
    )
    matches_top_squad = col("resolved_name").isin(
        col("top_squad"), strip_terms("top_squad", CLUB_STOP_WORDS)
    )
    return top_squads.join(crosswalk, "club_id").select(
        "club_id",
        "resolved_name",
        "method",
        "top_squad",
        "top_votes",
        "total_votes",
        coalesce(matches_top_squad, lit(False)).alias("agrees"),
    )
