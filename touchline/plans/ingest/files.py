"""Ingestion and inspection of raw CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from touchline.football import PLAYER_SEASON_KEY
from touchline.operators.columns import project_columns
from touchline.operators.family import (
    fill_missing_tables,
    stack_tables,
    create_table_names_df,
)
from touchline.runtime import run_per_table, resolve_output_folder
from touchline.sources.catalog import find_tables, open_expected_tables
from touchline.sources.csv_files import (
    MISSING_TOKENS,
    scan_csv,
    scan_csv_columns,
    scan_csv_with_row_numbers,
    read_csv_as_strings,
)
from touchline.sources.csv_types import infer_column_types, infer_schema
from touchline.sources.schemas import SCHEMAS, STATISTICS_TABLES, project_schema

PLAYER_COLUMNS = (
    "player_id",
    "first_name",
    "last_name",
    "country_of_birth",
    "country_of_citizenship",
    "date_of_birth",
    "agent_name",
    "current_club_id",
    "current_club_name",
    "market_value_in_eur",
)

# The statistics source provides three additional tables that the load does not use.
AVAILABLE_STATISTICS = (
    *STATISTICS_TABLES,
    "player_keeper",
    "player_keeper_adv",
    "player_playing_time",
)

# In key columns, tokens such as 'None' or 'NA' may be real names, so only empty strings are null.
EMPTY_ONLY_NULL_TOKENS = ("",)


def import_csv_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert CSV exports of the raw tables to the Parquet folder that the other jobs read.

    Columns may be in any order. Undeclared columns keep their position and have their types
    inferred. A missing `row_order` is derived from record position. Returns each table's output path
    and counts. Fails rather than overwriting a table that already exists in `output_dir`.
    """
    paths = find_tables(spark, source_dir, suffix=".csv")
    output_folder = resolve_output_folder(spark, "sources", output_dir)

    def convert_to_parquet(name: str) -> DataFrame:
        declared_schema = SCHEMAS[name]
        raw_df = read_csv_as_strings(spark, paths[name])
        extra_columns = [
            column for column in raw_df.columns if column not in declared_schema.names
        ]
        inferred_schema = (
            infer_schema(project_columns(raw_df, extra_columns), MISSING_TOKENS)
            if extra_columns
            else {}
        )
        schema = StructType(
            [
                (inferred_schema if column in extra_columns else declared_schema)[
                    column
                ]
                for column in raw_df.columns
            ]
        )
        if "row_order" in declared_schema.names and "row_order" not in raw_df.columns:
            df = scan_csv_with_row_numbers(
                spark, paths[name], schema, number="row_order"
            )
        else:
            df = scan_csv(spark, paths[name], schema)
        path = f"{output_folder}/{name}.parquet"
        df.write.parquet(path)
        return spark.read.parquet(path).agg(
            count("*").alias("row_count"),
            lit(len(extra_columns)).alias("undeclared_columns"),
            lit(path).alias("path"),
        )

    return stack_tables(
        open_expected_tables(spark, SCHEMAS, paths, convert_to_parquet), ["*"]
    ).drop("table_no")


def read_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the players CSV with its declared schema, parsing missing-value tokens as null."""
    return scan_csv(spark, source_dir, SCHEMAS["players"]).select(*PLAYER_COLUMNS)


def number_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the players CSV and add `record_no`. The read is parallel even with multiline agent names."""
    return scan_csv_with_row_numbers(
        spark,
        source_dir,
        project_schema("players", *PLAYER_COLUMNS),
        number="record_no",
    )


def infer_folder_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column types of every CSV table in a folder from its raw string values."""
    paths = find_tables(spark, source_dir, suffix=".csv")
    if not paths:
        raise FileNotFoundError(f"{source_dir} holds no tables")
    return infer_column_types(
        run_per_table(
            spark, paths, lambda name: read_csv_as_strings(spark, paths[name])
        ),
        MISSING_TOKENS,
    )


def first_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate standard statistics CSVs with no ordering column, keeping each player-season's first row in file order."""
    schema = project_schema("player_standard_stats", *PLAYER_SEASON_KEY, "squad", "min")
    stats = scan_csv_with_row_numbers(spark, source_dir, schema, EMPTY_ONLY_NULL_TOKENS)
    first_row = expr("min_by(struct(squad, min AS minutes, line_no), line_no) AS first")
    deduplicated = stats.groupBy(*PLAYER_SEASON_KEY).agg(
        first_row, count("*").alias("line_count")
    )
    return deduplicated.select(*PLAYER_SEASON_KEY, "first.*", "line_count")


def scan_family(
    spark: SparkSession,
    source_dir: str,
    prefix: str = "player_",
    expected: Sequence[str] = AVAILABLE_STATISTICS,
) -> DataFrame:
    """Summarize the keys of the CSV statistics tables in a folder, and list any expected tables that are missing."""
    paths = find_tables(spark, source_dir, suffix=".csv")
    table_names = sorted(
        {*expected, *[name for name in paths if name.startswith(prefix)]}
    )
    key_schema = project_schema("player_standard_stats", *PLAYER_SEASON_KEY, "squad")
    tables = open_expected_tables(
        spark,
        table_names,
        paths,
        lambda name: scan_csv_columns(
            spark, paths[name], key_schema, EMPTY_ONLY_NULL_TOKENS
        ),
    )
    summary = (
        stack_tables(
            tables or {"": spark.createDataFrame([], key_schema)}, key_schema.names
        )
        .groupBy("table_name", *key_schema.names)
        .count()
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("key_count"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    loaded = fill_missing_tables(summary, tables, ["row_count", "key_count"])
    absent = create_table_names_df(
        spark, [name for name in table_names if name not in tables]
    )
    return absent.withColumn("status", lit("absent")).unionByName(
        loaded.withColumn("status", lit("loaded")), allowMissingColumns=True
    )
