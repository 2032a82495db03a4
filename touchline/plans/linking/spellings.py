"""Fuzzy matching of player names that are spelled differently in the two sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from touchline.football import MATCH_THRESHOLD
from touchline.operators.family import union_entities
from touchline.operators.joins import lookup_join
from touchline.operators.matching.components import connected_components
from touchline.operators.matching.similar_names import similar_names
from touchline.operators.ranking import dedup_keep_first
from touchline.operators.sets import distinct_values
from touchline.plans.market import named_players
from touchline.runtime import materialize
from touchline.sources.catalog import Sources


def find_unlinked_names(names: DataFrame, players: DataFrame) -> DataFrame:
    """Return the rows of `names` with no exact name match in `players`. `names` must have one row per `player`."""
    known_names = players.groupBy("player").agg(count("*").alias("_bearers"))
    return (
        names.join(known_names, "player", "left")
        .filter("_bearers IS NULL")
        .drop("_bearers")
    )


def player_name_match(
    spark: SparkSession, source_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Match each unlinked statistics player to the most similar name among players of the same country."""
    sources = Sources.at(spark, source_dir)
    players = named_players(sources["players"]).withColumnRenamed(
        "country_of_citizenship", "country"
    )
    first_country = expr(
        "min_by(country, IF(country IS NULL, NULL, row_order)) AS country"
    )
    unmatched = materialize(
        find_unlinked_names(
            sources["player_standard_stats"].groupBy("player").agg(first_country),
            players,
        )
    )

    id_lookup = (
        players.groupBy("player", "country")
        .agg(F.min("player_id"))
        .toDF("matched_name", "country", "matched_id")
    )
    matches = similar_names(
        unmatched, players, "player", threshold, ["country"]
    ).withColumn("distance", -col("score"))
    matches = lookup_join(matches, id_lookup, ["matched_name", "country"], "inner")
    best_matches = dedup_keep_first(
        matches.drop("country"), ["player"], ["distance", "matched_id"]
    )
    return unmatched.join(best_matches, "player", "left").select(
        "player", "country", "matched_id", "matched_name", "score"
    )


def approx_player_name_match(
    spark: SparkSession, source_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Find all players whose name is similar to an unlinked statistics name, without blocking on another attribute."""
    sources = Sources.at(spark, source_dir)
    players = named_players(sources["players"])
    unmatched = find_unlinked_names(
        union_entities(sources.statistics(), ["player"]), players
    )
    id_lookup = players.select("player_id", col("player").alias("matched_name"))
    matches = lookup_join(
        similar_names(unmatched, players, "player", threshold),
        id_lookup,
        ["matched_name"],
        "inner",
    )
    return matches.select("player", "player_id", "matched_name", "score")


def player_name_clusters(
    spark: SparkSession, source_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Cluster the spellings from both sources into connected components of similar names within each country."""
    sources = Sources.at(spark, source_dir)
    market_players = named_players(sources["players"]).select(
        "player", "country_of_citizenship"
    )
    spellings = (
        sources["player_standard_stats"]
        .select("player", "country")
        .union(market_players)
        .toDF("node", "country")
    )
    nodes = materialize(
        distinct_values(spellings, ["node", "country"]).filter("node <> ''")
    )

    edges = similar_names(nodes, None, "node", threshold, ["country"])
    components = connected_components(edges, "node", "matched_name", ["country"])
    cluster_sizes = components.groupBy("country", "root").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_nodes = nodes.join(components, ["node", "country"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    return lookup_join(clustered_nodes, cluster_sizes, ["country", "root"]).selectExpr(
        "node AS player_name",
        "country",
        "root AS cluster_name",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
