"""Streaming jobs for the valuation feed. Each takes the feed as a streaming DataFrame and starts its queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, max_by, min_by, struct, trunc

from touchline.football import (
    CLUB_ALIASES,
    FIRST_SEASON,
    MAJOR_LEAGUES,
    PLAYER_SEASON_KEY,
)
from touchline.functions.arithmetic import to_millions
from touchline.operators.columns import recode_allowlist
from touchline.operators.joins import join_group_summary
from touchline.plans.load.valuations import (
    CONFORMED_COLUMNS,
    CONFORMED_TABLE,
    build_club_lookup,
    get_valuation_season_squads,
)
from touchline.plans.market import (
    parse_valuation_dates,
    league_valuations,
    player_dimension,
)
from touchline.plans.mart.build import build_mart_from_sources
from touchline.plans.mart.views import role_metrics
from touchline.plans.studies.mispricing import fit_and_predict_values
from touchline.runtime import run_concurrently, prepare_lookup_table, measure
from touchline.sources.catalog import Sources
from touchline.sources.stored import ParquetTable
from touchline.streaming.feeds import FeedJob, StreamOutput
from touchline.streaming.hot_keys import SpreadFeed


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed on `row_order`, which a redelivered record keeps no matter when it arrives."""
    return feed.dropDuplicates(["row_order"])


def with_player_names(feed: SpreadFeed, sources: Sources, how: str) -> SpreadFeed:
    """Join the player dimension to add the `player` name column."""
    players = player_dimension(sources["players"].filter("last_name IS NOT NULL"))
    return feed.look_up(
        measure(players.table.select(players.key, players.label)), [players.key], how
    )


def _filter_major_leagues(
    feed: DataFrame, sources: Sources, output: StreamOutput
) -> SpreadFeed:
    """Filter the feed as `league_valuations` does, using the static valuations in `sources` to detect hot keys."""
    join_key = "player_club_domestic_competition_id"
    leagues = recode_allowlist(sources["competitions"], "name", MAJOR_LEAGUES)
    leagues = measure(
        leagues.selectExpr(f"competition_id AS {join_key}", "name AS competition_name")
    )
    spread_feed = SpreadFeed(
        feed, sources["player_valuations"], output.tasks(sources.spark)
    )
    return spread_feed.transform(
        lambda df: parse_valuation_dates(df, FIRST_SEASON)
    ).look_up(leagues, [join_key], "inner")


def start_conforming(
    feed: DataFrame,
    sources: Sources,
    output: StreamOutput,
    aliases: Mapping[str, str] = CLUB_ALIASES,
) -> FeedJob:
    """Conform valuations as they arrive. Club names and squads are resolved once, before the first batch."""
    clubs, squads = run_concurrently(
        sources.spark,
        lambda: build_club_lookup(sources, aliases),
        lambda: measure(get_valuation_season_squads(sources)),
    )
    # Filter before deduplicating to avoid keeping state for records that conforming would drop.
    filtered_feed = _filter_major_leagues(feed, sources, output)
    feed_with_names = with_player_names(
        filtered_feed._replace(lines=deduplicate_feed(filtered_feed.lines)),
        sources,
        "left",
    )
    enriched_feed = feed_with_names.look_up(clubs, ["current_club_id"]).look_up(
        squads, PLAYER_SEASON_KEY
    )
    return output.append(
        enriched_feed.lines.selectExpr(*CONFORMED_COLUMNS), CONFORMED_TABLE
    )


def start_first_valuations(feed: DataFrame, output: StreamOutput) -> FeedJob:
    """Upsert the first delivered value and the latest value for each player and season.

    The latest value is chosen by date, with ties broken by `row_order` so that corrections take precedence.
    Both use min/max aggregates, which duplicates cannot change, so no deduplication state is needed.
    """
    keys = ["player_id", "season"]
    player_seasons = parse_valuation_dates(feed, FIRST_SEASON).groupBy(*keys)
    values = player_seasons.agg(
        F.min("row_order").alias("first_row_order"),
        min_by("market_value_in_eur", "row_order").alias("first_value"),
        F.max("day").alias("latest_date"),
        max_by("market_value_in_eur", struct("day", "row_order")).alias("latest_value"),
    )
    return output.upsert(values, "first_valuations", keys)


def start_value_trend(
    feed: DataFrame, competitions: DataFrame, output: StreamOutput
) -> FeedJob:
    """Maintain monthly valuation aggregates per major league. Late records count toward their event-time month."""
    valuations = league_valuations(feed, competitions).select(
        "row_order",
        "competition_name",
        trunc("day", "month").alias("month_start"),
        "market_value_in_eur",
    )
    league_months = deduplicate_feed(valuations).groupBy(
        "competition_name", "month_start"
    )
    trend = league_months.agg(
        count("*").alias("valuations"),
        count("market_value_in_eur").alias("valued"),
        F.sum("market_value_in_eur").alias("total_eur"),
        F.max("market_value_in_eur").alias("max_eur"),
        to_millions(avg("market_value_in_eur")).alias("mean_value_m"),
    )
    return output.replace(trend, "value_trend")


def start_mispricing_alerts(
    feed: DataFrame,
    sources: Sources,
    output: StreamOutput,
    rmse_multiplier: float = 3.0,
) -> FeedJob:
    """Flag valuations whose absolute residual exceeds `rmse_multiplier` times the RMSE for the player's role.

    Predictions are computed and persisted before the stream first starts, then reused on restart.
    """
    predictions_table = ParquetTable(sources.spark, output.folder, "value_predictions")
    if not predictions_table.exists():
        predictions, _ = fit_and_predict_values(
            role_metrics(build_mart_from_sources(sources))
        )
        rmse_by_role = predictions.groupBy("role").agg(
            expr("sqrt(avg(residual * residual)) AS spread")
        )
        predictions_table.write(
            join_group_summary(
                predictions, prepare_lookup_table(rmse_by_role), ["role"]
            )
        )
    prediction_lookup = measure(
        predictions_table.read().select(
            *PLAYER_SEASON_KEY, "role", "predicted", "spread"
        )
    )

    feed_with_names = with_player_names(
        _filter_major_leagues(feed, sources, output), sources, "inner"
    )
    alerts = (
        feed_with_names.look_up(prediction_lookup, PLAYER_SEASON_KEY, "inner")
        .lines.withColumn("market_value_m", to_millions("market_value_in_eur"))
        .withColumn("residual", expr("market_value_m - predicted"))
        .filter(F.abs("residual") > rmse_multiplier * col("spread"))
        .withColumn("verdict", expr("IF(residual > 0, 'Over-valued', 'Under-valued')"))
        .select(
            "row_order",
            *PLAYER_SEASON_KEY,
            "role",
            "market_value_m",
            "predicted",
            "residual",
            "verdict",
        )
    )
    return output.append(deduplicate_feed(alerts), "mispricing_alerts")
