"""Descriptive reports of market value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    floor,
    percentile_approx,
)

from touchline.football import ROLE_METRICS
from touchline.functions.arithmetic import to_millions
from touchline.operators.columns import drop_null_rows, filter_values
from touchline.operators.joins import join_group_summary
from touchline.operators.quantiles import (
    MEDIAN,
    SKETCH_ACCURACY,
    exact_quantiles,
    value_counts,
)
from touchline.plans.market import parse_valuation_dates
from touchline.plans.mart.build import build_mart_from_sources
from touchline.runtime import materialize
from touchline.sources.catalog import Sources

VALUE_EUR_COLUMN = "market_value_in_eur"


def value_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize market value by role, league and season, with every subtotal.

    `rolled_up` is a bitmask of the rolled-up dimensions (4 = role, 2 = league, 1 = season) that distinguishes
    subtotals from null keys. Subtotals are aggregated from value frequencies rather than individual rows.
    """
    dimensions = ["role", "competition", "season"]
    group_keys = ["rolled_up", *dimensions]
    grouping_id = expr(
        "int(4 * grouping(role) + 2 * grouping(competition) + grouping(season)) AS rolled_up"
    )
    mart = build_mart_from_sources(Sources.at(spark, source_dir))
    market_values = materialize(
        drop_null_rows(mart, [VALUE_EUR_COLUMN]).select(
            *dimensions, "player", VALUE_EUR_COLUMN
        )
    )

    subsets = [
        [column for i, column in enumerate(dimensions) if mask >> i & 1]
        for mask in range(2 ** len(dimensions))
    ]
    counts = materialize(
        value_counts(market_values, VALUE_EUR_COLUMN, dimensions)
        .groupingSets([[*subset, "value"] for subset in subsets], *dimensions, "value")
        .agg(grouping_id, F.sum("frequency").alias("frequency"))
    )
    totals = counts.groupBy(*group_keys).agg(
        expr("sum(value * frequency) AS total_eur"), F.max("value").alias("max_eur")
    )
    player_counts = market_values.cube(*dimensions).agg(
        grouping_id, count_distinct("player").alias("player_count")
    )
    cube = join_group_summary(
        join_group_summary(player_counts, totals, group_keys),
        exact_quantiles(counts, {"median": MEDIAN}, group_keys),
        group_keys,
    )
    return cube.select(
        *group_keys,
        "n",
        "player_count",
        "total_eur",
        "max_eur",
        to_millions(col("total_eur") / col("n")).alias("mean_value_m"),
        to_millions("median").alias("median_value_m"),
    )


def with_next_season(mart: DataFrame) -> DataFrame:
    """Drop rows without a market value, then add the `change` in euros and `next_competition` for season + 1."""
    # The mart has one row per player and season, so window partitions stay small even for common names.
    next_season_window = (
        Window.partitionBy("player").orderBy("season").rangeBetween(1, 1)
    )
    return drop_null_rows(mart, [VALUE_EUR_COLUMN]).select(
        "*",
        (
            F.max(VALUE_EUR_COLUMN).over(next_season_window) - col(VALUE_EUR_COLUMN)
        ).alias("change"),
        F.max("competition").over(next_season_window).alias("next_competition"),
    )


def age_value_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize market value and its change to the next consecutive season, by role and age."""
    value_changes = with_next_season(
        build_mart_from_sources(Sources.at(spark, source_dir))
    )
    return (
        drop_null_rows(filter_values(value_changes, "role", ROLE_METRICS), ["age"])
        .groupBy("role", floor("age").alias("age_years"))
        .agg(
            count("*").alias("n"),
            to_millions(avg(VALUE_EUR_COLUMN)).alias("mean_value_m"),
            count("change").alias("followed"),
            expr("count_if(change > 0) AS risers"),
            to_millions(avg("change")).alias("mean_change_m"),
        )
    )


def league_move_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate league premiums from each player's season-over-season value change, by origin and destination league.

    `excess_change_m` is the mean change minus that of players who stayed in the origin league.
    """
    value_changes = with_next_season(
        build_mart_from_sources(Sources.at(spark, source_dir))
    )
    transitions = (
        drop_null_rows(value_changes, ["competition", "next_competition"])
        .groupBy(
            col("competition").alias("from_league"),
            col("next_competition").alias("to_league"),
        )
        .agg(
            count("*").alias("n"),
            expr("count_if(change > 0) AS risers"),
            to_millions(avg("change")).alias("mean_change_m"),
        )
    )
    baseline_change = expr(
        "max(IF(from_league = to_league, mean_change_m, NULL))"
    ).over(Window.partitionBy("from_league"))
    return transitions.withColumn(
        "excess_change_m", col("mean_change_m") - baseline_change
    )


def approx_value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of all valuations per competition and year, in one pass."""
    quantiles = {"q1_eur": 0.25, "median_eur": 0.5, "q3_eur": 0.75, "p99_eur": 0.99}
    valuations = parse_valuation_dates(
        drop_null_rows(
            Sources.at(spark, source_dir)["player_valuations"], [VALUE_EUR_COLUMN]
        )
    )
    summary = valuations.groupBy(
        col("player_club_domestic_competition_id").alias("competition_id"),
        col("season").alias("year"),
    ).agg(
        count("*").alias("n"),
        F.min(VALUE_EUR_COLUMN).alias("min_eur"),
        percentile_approx(
            VALUE_EUR_COLUMN, list(quantiles.values()), SKETCH_ACCURACY
        ).alias("estimates"),
        F.max(VALUE_EUR_COLUMN).alias("max_eur"),
    )
    estimates = [col("estimates")[i].alias(name) for i, name in enumerate(quantiles)]
    return summary.select(
        "competition_id", "year", "n", "min_eur", *estimates, "max_eur"
    )
