"""Audits of duplicate, missing and conflicting keys in the raw tables, which merging or deduplication would hide."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    collect_list,
    count,
    count_if,
    expr,
    inline,
)
from pyspark.sql.types import StructField

from touchline.football import PLAYER_SEASON_KEY, SPELL_KEY
from touchline.functions.arithmetic import to_millions
from touchline.functions.casts import is_float, nan_to_null_sql
from touchline.functions.text import text_array
from touchline.operators.family import stack_tables
from touchline.operators.joins import join_group_summary
from touchline.operators.ranking import dedup_keep_first
from touchline.plans.market import get_eligible_valuations
from touchline.runtime import materialize
from touchline.sources.catalog import Sources

SHARED_COLUMNS = (
    "nation",
    "country",
    "continent",
    "born",
    "age",
    "assists",
    "passes_attempted",
    "xg",
)


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate, conflicting and missing keys, and mid-season transfers, in each statistics table.

    The tables are aggregated to one row per key, with bitmasks (one bit per table) recording where the key
    is present, duplicated or conflicting. Downstream steps therefore process an eighth of the rows.
    """
    statistics = Sources.at(spark, source_dir).statistics(full_width=True)
    table_indices = range(len(statistics))

    def build_table_bitmask(condition: str) -> Column:
        return expr(
            " + ".join(
                f"IF({condition.format(n=n)}, {1 << n}, 0)" for n in table_indices
            )
        )

    def sum_per_table(template: str) -> Column:
        return expr(
            f"array({', '.join(f'coalesce(sum({template.format(n=n)}), 0)' for n in table_indices)})"
        )

    # Union before grouping: otherwise each table's partitions are sized independently, and a task would read one of each.
    count_template = "count_if(table_no = {n})"
    hash_template = "IF(table_no = {n}, content, NULL)"
    key_stats = materialize(
        stack_tables(
            statistics, lambda df: [*SPELL_KEY, f"{_content_hash(df)} AS content"]
        )
        .groupBy(*SPELL_KEY)
        .agg(
            array(*[expr(count_template.format(n=n)) for n in table_indices]).alias(
                "copies"
            ),
            build_table_bitmask(f"{count_template} > 0").alias("held"),
            build_table_bitmask(f"{count_template} > 1").alias("repeated"),
            build_table_bitmask(f"min({hash_template}) < max({hash_template})").alias(
                "conflicting"
            ),
        )
    )
    key_totals = key_stats.agg(
        count("*").alias("all_keys"),
        sum_per_table("copies[{n}]").alias("row_count"),
        sum_per_table("getbit(held, {n})").alias("key_count"),
        sum_per_table("getbit(repeated, {n})").alias("repeated_keys"),
        sum_per_table("getbit(conflicting, {n})").alias("conflicting_keys"),
    )
    pair_totals = (
        key_stats.groupBy(*PLAYER_SEASON_KEY, "squad")
        .agg(bit_or("held").alias("held"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            bit_or("held").alias("held"),
            sum_per_table("IF(squad IS NULL, 0, getbit(held, {n}))").alias("squads"),
        )
        .agg(
            sum_per_table("getbit(held, {n})").alias("pair_count"),
            sum_per_table("int(squads[{n}] > 1)").alias("transfers"),
        )
    )
    count_cols = ["row_count", "key_count", "repeated_keys", "conflicting_keys"]
    return (
        join_group_summary(key_totals, pair_totals, [])
        .withColumn("table_name", text_array(statistics))
        .select(
            "all_keys",
            inline(arrays_zip("table_name", *count_cols, "pair_count", "transfers")),
        )
        .selectExpr(
            "table_name",
            *count_cols,
            "all_keys - key_count AS absent_keys",
            "pair_count",
            "transfers AS multi_squad_pairs",
        )
    )


def cross_table_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys whose shared columns conflict across statistics tables, using each table's first row per key."""
    statistics = Sources.at(spark, source_dir).statistics()

    def build_select_exprs(df: DataFrame) -> list[str]:
        values = {
            name: nan_to_null_sql(df.schema[name]) if name in df.columns else "NULL"
            for name in SHARED_COLUMNS
        }
        return [
            *SPELL_KEY,
            f"struct({', '.join(f'{value} AS {name}' for name, value in values.items())}) AS opinion",
        ]

    # Each table is deduplicated by key first, so a collected list holds at most eight structs.
    conflicts = (
        stack_tables(
            {
                name: dedup_keep_first(df, SPELL_KEY, ["row_order"])
                for name, df in statistics.items()
            },
            build_select_exprs,
        )
        .groupBy(*SPELL_KEY)
        .agg(collect_list("opinion").alias("opinions"))
        .filter(
            " OR ".join(
                f"array_min(opinions.{name}) < array_max(opinions.{name})"
                for name in SHARED_COLUMNS
            )
        )
        .selectExpr(
            *SPELL_KEY,
            *[f"array_compact(opinions.{name}) AS {name}" for name in SHARED_COLUMNS],
        )
    )
    column_stats_sql = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            size(array_distinct({name})) AS distinct_values,
            size({name}) AS tables_with_value,
            array_max(transform({name}, one -> size(filter({name}, other -> other = one)))) AS majority_tables)"""
        for name in SHARED_COLUMNS
    )
    return conflicts.selectExpr(
        *SPELL_KEY, f"inline(array({column_stats_sql}))"
    ).filter("majority_tables < tables_with_value")


def valuation_choice_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure, per season, the impact of keeping only each player-season's first valuation in source order.

    Counts player-seasons whose first valuation is not the earliest by date, is null while another is not,
    or collides with that of another player of the same name. Gaps are the year's last value minus the kept one.
    """
    value_col = "market_value_in_eur"
    player_seasons = (
        get_eligible_valuations(Sources.at(spark, source_dir))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            expr("min(row_order) < max(row_order) AS several"),
            expr("min_by(day, row_order) > min(day) AS not_earliest"),
            expr("min(player_id) < max(player_id) AS namesakes"),
            expr(f"min_by({value_col}, row_order) AS chosen"),
            expr(
                f"max_by({value_col}, IF({value_col} IS NULL, NULL, struct(day, row_order))) AS closing"
            ),
        )
    )
    return player_seasons.groupBy("season").agg(
        count("*").alias("player_seasons"),
        count_if("several").alias("with_several"),
        count_if("not_earliest").alias("first_not_earliest"),
        expr("count_if(chosen IS NULL AND closing IS NOT NULL) AS value_lost"),
        count_if("namesakes").alias("with_namesakes"),
        to_millions(expr("avg(closing - chosen)")).alias("mean_gap_m"),
        to_millions(expr("avg(abs(closing - chosen))")).alias("mean_abs_gap_m"),
    )


def _content_hash(df: DataFrame) -> str:
    """Return SQL for a 64-bit hash of the non-key data columns, to compare duplicates without shuffling wide rows.

    Spark's hash skips nulls, so each value is preceded by a null indicator.
    """

    def build_hash_args(field: StructField) -> str:
        value = (
            f"{nan_to_null_sql(field)} + 0"
            if is_float(field)
            else nan_to_null_sql(field)
        )
        return f"{value} IS NULL, {value}"

    hash_args = [
        build_hash_args(field)
        for field in df.schema
        if field.name not in ("row_order", *SPELL_KEY)
    ]
    return f"xxhash64({', '.join(hash_args)})"
