"""Streaming jobs for the statistics feeds. Each takes streaming DataFrames and starts its queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, expr, get, posexplode

from touchline.football import PLAYER_SEASON_KEY
from touchline.functions.arithmetic import percent
from touchline.functions.casts import nan_to_null_sql
from touchline.functions.text import text_array
from touchline.operators.family import TableFamily, stack_tables
from touchline.plans.load.cleaning import fill_details, build_player_profiles
from touchline.plans.market import parse_valuation_dates
from touchline.runtime import materialize_iteration_state
from touchline.sources.catalog import Sources
from touchline.sources.stored import ParquetTable
from touchline.streaming.feeds import FeedJob, StreamOutput
from touchline.streaming.hot_keys import (
    LINE_COUNT_COLUMN,
    SpreadFeed,
    find_hot_keys,
    replicate_per_salt,
    add_salt,
)
from touchline.streaming.packs import compute_bucket_count, packed_join
from touchline.streaming.valuations import deduplicate_feed, with_player_names

NON_NULL_COLUMNS = ("row_order", *PLAYER_SEASON_KEY)


def start_null_profile(feeds: TableFamily, output: StreamOutput) -> FeedJob:
    """Maintain running null counts per table, season and column, using one state row per table and season."""
    profiled_cols = [
        [name for name in feed_df.columns if name not in NON_NULL_COLUMNS]
        for feed_df in feeds.values()
    ]
    max_cols = max(map(len, profiled_cols))

    def build_null_flag_exprs(feed_df: DataFrame) -> list[str]:
        null_flags = [
            f"{nan_to_null_sql(field)} IS NULL"
            for field in feed_df.schema
            if field.name not in NON_NULL_COLUMNS
        ]
        null_flags += ["false"] * (max_cols - len(null_flags))
        return [
            "season",
            *[f"{flag} AS gap_{index}" for index, flag in enumerate(null_flags)],
        ]

    null_counts_sql = ", ".join(f"count_if(gap_{index})" for index in range(max_cols))
    profile_df = (
        stack_tables(feeds, build_null_flag_exprs)
        .groupBy("table_name", "table_no", "season")
        .agg(count("*").alias("total_rows"), expr(f"array({null_counts_sql}) AS gaps"))
        .select(
            "*",
            posexplode(get(array(*map(text_array, profiled_cols)), "table_no")).alias(
                "place", "column_name"
            ),
        )
        .selectExpr(
            "table_name",
            "season",
            "column_name",
            "total_rows",
            "gaps[place] AS missing",
        )
        .withColumn("missing_pct", percent("missing", "total_rows"))
    )
    return output.replace(profile_df, "null_profile")


def start_imputation(
    feed_df: DataFrame, players_df: DataFrame, output: StreamOutput
) -> FeedJob:
    """Impute missing values in incoming statistics rows and quarantine rows that still have no birth year.

    The continent is not imputed because it depends on future rows. Reading the job returns the union
    of both output tables, with a `status` of 'cleaned' or 'quarantined'.
    """
    imputed_df = fill_details(feed_df, build_player_profiles(players_df))
    jobs = {
        "cleaned": output.append(
            imputed_df.filter("born IS NOT NULL"), "cleaned_statistics"
        ),
        "quarantined": output.append(
            imputed_df.filter("born IS NULL"), "quarantined_statistics"
        ),
    }

    def read_results() -> DataFrame:
        combined_df = stack_tables(
            {status: job.read() for status, job in jobs.items()}, ["*"]
        )
        return combined_df.select(
            *imputed_df.columns, col("table_name").alias("status")
        )

    return FeedJob(
        [query for job in jobs.values() for query in job.queries], read_results
    )


def start_statistics_valuations_join(
    statistics_df: DataFrame,
    valuations_df: DataFrame,
    sources: Sources,
    output: StreamOutput,
) -> FeedJob:
    """Join the statistics and valuations streams on player name and season, regardless of arrival order.

    The historical valuations in `sources` determine which player names are salted as hot keys (in all seasons), and
    their row count determines the bucket count. The join state depends on both, so they are persisted before the
    first start and reused on restart.
    """
    history_df = sources["player_valuations"]
    hot_names_table = ParquetTable(sources.spark, output.folder, "hot_names")
    is_first_start = not hot_names_table.exists()
    player_counts_df = (
        parse_valuation_dates(history_df)
        .groupBy("player_id")
        .agg(count("*").alias(LINE_COUNT_COLUMN))
    )
    deduplicated_df = deduplicate_feed(
        parse_valuation_dates(valuations_df).select(
            "row_order", "player_id", "season", "day", "market_value_in_eur"
        )
    )
    valuation_feed = SpreadFeed(
        deduplicated_df,
        (
            materialize_iteration_state(player_counts_df)
            if is_first_start
            else player_counts_df
        ),
        output.tasks(sources.spark),
    )
    enriched_feed = with_player_names(valuation_feed, sources, "inner")
    if is_first_start:
        hot_names_table.write(
            find_hot_keys(enriched_feed.traffic, ["player"], enriched_feed.tasks),
            label=str(compute_bucket_count(history_df.count())),
        )
    hot_keys_df = broadcast(hot_names_table.read())
    num_buckets = int(hot_names_table.current().label or 0)

    salted_valuations_df = add_salt(
        enriched_feed.lines, hot_keys_df, ["player"]
    ).withColumnRenamed("row_order", "valuation_row")
    replicated_stats_df = replicate_per_salt(
        statistics_df.selectExpr("row_order AS stats_row", *PLAYER_SEASON_KEY, "squad"),
        hot_keys_df,
        ["player"],
    )
    joined_df = packed_join(
        replicated_stats_df,
        salted_valuations_df,
        [*PLAYER_SEASON_KEY, "_salt"],
        "season",
        num_buckets,
        enriched_feed.tasks,
    ).selectExpr(
        "stats_row",
        "valuation_row",
        *PLAYER_SEASON_KEY,
        "squad",
        "day AS valuation_date",
        "market_value_in_eur",
    )
    return output.append(joined_df, "linked_valuations")
