"""Impute missing player details in the statistics from the market source and from other statistics rows."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from touchline.football import SPELL_KEY
from touchline.functions.casts import parse_date_year
from touchline.operators.columns import coerce_numeric, drop_null_rows
from touchline.operators.family import stack_tables, create_table_names_df
from touchline.operators.imputation import (
    fill_audit_metrics,
    fill_incomplete_rows,
    impute_age,
    impute_from_learned_map,
    impute_from_reference,
    build_last_value_map,
    mark_missing,
)
from touchline.operators.ranking import dedup_keep_first, dedup_keep_last
from touchline.plans.market import named_players
from touchline.runtime import (
    MaterializedTable,
    run_concurrently,
    run_per_table,
    materialize,
    measure,
    resolve_output_folder,
)
from touchline.sources.catalog import Sources
from touchline.sources.stored import GzipCsvTable, StoredTable, drop_stale_tables

log = logging.getLogger(__name__)

CLEANED_PREFIX = "cleaned_"
DETAIL_COLUMNS = ("nation", "country", "continent", "born", "age")
REQUIRED_COLUMNS = ("born",)

# Maps each statistics column to the player profile columns used to impute it, in priority order.
PROFILE_RULES = {
    "nation": ("country_of_citizenship", "country_of_birth"),
    "country": ("country_of_birth",),
    "born": ("year_of_birth",),
}


def build_player_profiles(players: DataFrame) -> MaterializedTable:
    """Build the profile lookup, keeping the lowest id per player name so that joins do not duplicate rows."""
    profiles = named_players(players).select(
        "player",
        "player_id",
        "country_of_citizenship",
        "country_of_birth",
        parse_date_year("date_of_birth").alias("year_of_birth"),
    )
    return measure(
        dedup_keep_first(profiles, ["player"], ["player_id"]).drop("player_id")
    )


def fill_details(
    rows: DataFrame,
    profiles: MaterializedTable,
    continents: MaterializedTable | None = None,
) -> DataFrame:
    """Impute player details and cast the birth year to a number. `rows` may be a streaming DataFrame."""

    def impute_from_lookups(incomplete_df: DataFrame) -> DataFrame:
        filled = impute_from_reference(
            incomplete_df, profiles, ["player"], PROFILE_RULES
        )
        return (
            impute_from_learned_map(filled, continents, "country", "continent")
            if continents
            else filled
        )

    filled = fill_incomplete_rows(
        rows,
        [*PROFILE_RULES, "continent"],
        [profiles, continents or profiles],
        impute_from_lookups,
    )
    return impute_age(coerce_numeric(filled, ["born"]))


class Cleaner(NamedTuple):
    """Profile and continent lookups for cleaning, computed once and shared by all eight tables."""

    profiles: MaterializedTable
    continents: MaterializedTable

    @classmethod
    def learn(cls, sources: Sources) -> "Cleaner":
        """Build the lookups. After imputing countries, map each to the continent of the last row that has both."""

        def get_latest_locations() -> DataFrame:
            rows = stack_tables(
                sources.statistics(), ["player", "country", "continent", "row_order"]
            )
            # Only rows with a null country need the player join key, so the rest aggregate to a few before the join.
            return materialize(
                drop_null_rows(rows, ["continent"])
                .groupBy(
                    "table_no",
                    "country",
                    "continent",
                    expr("IF(country IS NULL, player, NULL) AS player"),
                )
                .agg(F.max("row_order").alias("row_order"))
            )

        profiles, locations = run_concurrently(
            sources.spark,
            lambda: build_player_profiles(sources["players"]),
            get_latest_locations,
        )
        imputed = impute_from_reference(
            locations, profiles, ["player"], {"country": PROFILE_RULES["country"]}
        )
        continents = dedup_keep_last(imputed, ["country"], ["table_no", "row_order"])
        return cls(profiles, measure(continents.select("country", "continent")))

    def fill(self, rows: DataFrame) -> DataFrame:
        """Impute all five player detail columns without dropping any rows."""
        return fill_details(rows, self.profiles, self.continents)

    def clean(self, rows: DataFrame) -> DataFrame:
        """Impute player details and drop rows whose birth year is still null."""
        return drop_null_rows(self.fill(rows), REQUIRED_COLUMNS)

    def write(self, rows: DataFrame, table: StoredTable, label: str = "") -> None:
        """Clean and write `rows`, logging the number of imputed values and dropped rows.

        Observing a row costs about as much as writing it, so metrics are not collected for a large table's complete rows.
        """
        observation = Observation()

        def fill_with_metrics(incomplete_df: DataFrame) -> DataFrame:
            filled = self.fill(mark_missing(incomplete_df, DETAIL_COLUMNS))
            return filled.observe(
                observation, *fill_audit_metrics(DETAIL_COLUMNS, REQUIRED_COLUMNS)
            ).drop("was_missing")

        lookups = [self.profiles, self.continents]
        filled = fill_incomplete_rows(
            rows,
            DETAIL_COLUMNS,
            lookups,
            fill_with_metrics,
            lambda complete_df: coerce_numeric(complete_df, ["born"]),
        )
        rows_written = table.write(drop_null_rows(filled, REQUIRED_COLUMNS), label).rows
        column_metrics = observation.get["cells"]
        rows_read = rows.count()
        fill_summary = ", ".join(
            f"{column_metrics[name].filled} {name}" for name in DETAIL_COLUMNS
        )
        log.info(
            "%s: filled %s; dropped %d of %d rows",
            table.name,
            fill_summary,
            rows_read - rows_written,
            rows_read,
        )


def clean_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each available statistics table and write it as gzipped CSV. Return the key and detail columns of all rows."""
    sources = Sources.at(spark, source_dir)
    folder = resolve_output_folder(spark, "clean_stats", output_dir)
    tables, cleaner = run_concurrently(
        spark,
        lambda: sources.statistics(full_width=True),
        lambda: Cleaner.learn(sources),
    )
    drop_stale_tables(
        spark, folder, CLEANED_PREFIX, [CLEANED_PREFIX + name for name in tables]
    )

    def write_cleaned_table(name: str) -> DataFrame:
        table = GzipCsvTable(spark, folder, CLEANED_PREFIX + name)
        cleaner.write(tables[name], table)
        return table.read()

    return stack_tables(
        run_per_table(spark, tables, write_cleaned_table),
        ["row_order", *SPELL_KEY, *DETAIL_COLUMNS],
    ).drop("table_no")


def imputation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count imputed, unparseable and still-missing values, and dropped rows, per table and column."""
    sources = Sources.at(spark, source_dir)
    tables = sources.statistics()
    rows = mark_missing(
        stack_tables(tables, ["player", "season", *DETAIL_COLUMNS]), DETAIL_COLUMNS
    )
    filled = Cleaner.learn(sources).fill(rows)
    return (
        create_table_names_df(spark, tables)
        .join(
            filled.groupBy("table_name").agg(
                *fill_audit_metrics(DETAIL_COLUMNS, REQUIRED_COLUMNS)
            ),
            "table_name",
            "left",
        )
        .withColumn("column_name", explode(lit(list(DETAIL_COLUMNS))))
        .withColumn("counts", expr("cells[column_name]"))
        .select("table_name", "column_name", "rows_in", "counts.*", "rows_dropped")
        .fillna(0)
    )


def country_continent_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map countries to continents from the raw statistics, with a continent count that exposes conflicts."""
    rows = stack_tables(
        Sources.at(spark, source_dir).statistics(),
        ["country", "continent", "row_order"],
    )
    continent_map = build_last_value_map(
        rows, "country", "continent", ["table_no", "row_order"]
    )
    return continent_map.withColumnRenamed("value_count", "continent_count")
