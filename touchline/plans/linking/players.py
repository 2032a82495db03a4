"""Player linkage by exact name, with audits of unmatched and ambiguous names."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    xxhash64,
)

from touchline.football import PLAYER_SEASON_KEY
from touchline.functions.arithmetic import percent
from touchline.functions.casts import season_label
from touchline.operators.family import stack_tables
from touchline.operators.joins import attach_entity_id, key_overlap_join
from touchline.operators.ranking import dedup_keep_first, sort_limit
from touchline.operators.sets import distinct_values
from touchline.plans.market import (
    get_eligible_valuations,
    parse_valuation_dates,
    named_players,
    get_valued_player_seasons,
    join_player_names,
)
from touchline.runtime import materialize
from touchline.sources.catalog import Sources

log = logging.getLogger(__name__)

ALL_SEASONS = "All"

# 2^14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def attach_player_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up a player id by name for every standard statistics row, and report ambiguous names."""
    sources = Sources.at(spark, source_dir)
    stats = sources["player_standard_stats"].select("row_order", *PLAYER_SEASON_KEY)
    return attach_entity_id(
        stats, named_players(sources["players"]), "player", "player_id"
    )


def player_name_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every player name in either source, and report which sources contain it."""
    sources = Sources.at(spark, source_dir)
    market_players = named_players(sources["players"]).filter("player <> ''")
    name_counts = (
        stack_tables(
            {"players": market_players, **sources.statistics()},
            ["player AS player_name"],
        )
        .groupBy("player_name")
        .agg(
            expr("count_if(table_no = 0) AS market_players"),
            expr("count_if(table_no > 0) AS stats_rows"),
            expr(
                "bit_count(shiftright(bit_or(shiftleft(1L, table_no)), 1)) AS stats_tables"
            ),
        )
    )
    side_sql = "CASE WHEN stats_rows = 0 THEN 'market_only' WHEN market_players = 0 THEN 'stats_only' ELSE 'both' END"
    return name_counts.selectExpr(
        "player_name",
        f"{side_sql} AS side",
        "market_players",
        "stats_rows",
        "stats_tables",
    )


def namesake_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find names shared by multiple players, and count the rows misattributed by joining on name.

    The cleaning step takes values from a name's lowest player id, while publishing attaches the highest.
    """
    sources = Sources.at(spark, source_dir)
    valuation_counts = (
        sources["player_valuations"]
        .groupBy("player_id")
        .agg(count("*").alias("valuations"))
    )
    players = (
        named_players(sources["players"])
        .filter("player <> ''")
        .join(valuation_counts, "player_id", "left")
    )
    stats_counts = (
        sources["player_standard_stats"]
        .groupBy("player")
        .agg(count("*").alias("stats_rows"))
    )
    return (
        players.fillna({"valuations": 0})
        .groupBy("player")
        .agg(
            count("*").alias("namesakes"),
            F.min("player_id").alias("first_id"),
            F.max("player_id").alias("last_id"),
            count_distinct("date_of_birth").alias("birth_dates"),
            count_distinct("country_of_citizenship").alias("citizenships"),
            F.sum("valuations").alias("valuation_rows"),
            expr(
                "sum(valuations) - max_by(valuations, player_id) AS misattributed_rows"
            ),
        )
        .filter("namesakes > 1")
        .join(stats_counts, "player", "left")
        .fillna({"stats_rows": 0})
        .withColumnRenamed("player", "player_name")
    )


def link_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, per league and season, the player-seasons that remain at each step of linking to valuations."""
    sources = Sources.at(spark, source_dir)
    stats = sources["player_standard_stats"].select(
        *PLAYER_SEASON_KEY, "comp", "row_order"
    )
    valued_seasons = get_valued_player_seasons(sources).withColumn(
        "is_valued", lit(True)
    )
    player_seasons = dedup_keep_first(stats, PLAYER_SEASON_KEY, ["row_order"]).join(
        valued_seasons, list(PLAYER_SEASON_KEY), "left"
    )
    return (
        attach_entity_id(
            player_seasons, named_players(sources["players"]), "player", "player_id"
        )
        .groupBy("comp", "season")
        .agg(
            count("*").alias("player_seasons"),
            expr("count_if(candidates > 0) AS named"),
            expr("count_if(candidates > 1) AS ambiguous"),
            count("is_valued").alias("valued"),
        )
        .withColumn("valued_pct", percent("valued", "player_seasons"))
    )


def player_season_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the matches between statistics rows and valuations on player name and season, per season and overall."""
    sources = Sources.at(spark, source_dir)
    common_keys = materialize(
        key_overlap_join(
            get_eligible_valuations(sources),
            sources["player_possession"],
            PLAYER_SEASON_KEY,
            PLAYER_SEASON_KEY,
        )
    )
    for example in sort_limit(common_keys, PLAYER_SEASON_KEY).take(5):
        log.info(
            "In both sources, for example: %s (%d)", example.player, example.season
        )
    aggregations = expr("coalesce(sum(joined_rows), 0) AS joined_rows"), expr(
        "count(1) AS common_pairs"
    )
    per_season = common_keys.groupBy(season_label("season").alias("season_label")).agg(
        *aggregations
    )
    return per_season.union(common_keys.agg(lit(ALL_SEASONS), *aggregations))


def approx_source_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct player names in each source and in both, using HyperLogLog sketches."""
    sources = Sources.at(spark, source_dir)
    valued_seasons = distinct_values(
        parse_valuation_dates(sources["player_valuations"]), ["player_id", "season"]
    )
    market_seasons = join_player_names(valued_seasons, sources["players"])
    # Hash the names first, because the sketch ignores empty strings.
    sketches = (
        stack_tables(
            {"market": market_seasons, **sources.statistics()}, PLAYER_SEASON_KEY
        )
        .groupBy("season", expr("table_no = 0 AS in_market"))
        .agg(hll_sketch_agg(xxhash64("player"), SKETCH_BITS).alias("names"))
        .withColumn(
            "season_label", explode(array(season_label("season"), lit(ALL_SEASONS)))
        )
    )
    # Emit the overall row even when the input is empty.
    overall = spark.range(0, 1, 1, 1).select(lit(ALL_SEASONS).alias("season_label"))
    intersection_sql = "greatest(0, least(stats_names + market_names - union_names, stats_names, market_names))"
    return (
        sketches.unionByName(overall, allowMissingColumns=True)
        .groupBy("season_label")
        .agg(
            expr(
                "hll_sketch_estimate(hll_union_agg(IF(in_market, NULL, names))) AS stats_names"
            ),
            expr(
                "hll_sketch_estimate(hll_union_agg(IF(in_market, names, NULL))) AS market_names"
            ),
            expr("hll_sketch_estimate(hll_union_agg(names)) AS union_names"),
        )
        .withColumn("common_names", expr(intersection_sql))
    )
