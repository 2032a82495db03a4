"""Audit a completed load from its output files, without rerunning it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StringType, StructType

from touchline.football import COHORT_SIZE, PLAYER_SEASON_KEY
from touchline.operators.family import TableFamily, union_all
from touchline.operators.joins import key_overlap_join
from touchline.operators.profiling import missing_counts
from touchline.operators.sets import BOTH, compare_keysets, value_differences
from touchline.plans.load.cleaning import CLEANED_PREFIX
from touchline.plans.load.cohort import SELECTED_VALUATIONS
from touchline.plans.load.publishing import (
    PUBLISHED_STATISTICS,
    SELECTED_PLAYERS,
    read_stored_tables,
)
from touchline.plans.load.valuations import CONFORMED_TABLE, STAGE_COLUMNS
from touchline.plans.load.warehouse import NEEDED_COLUMNS
from touchline.plans.market import league_valuations, join_player_names
from touchline.plans.quality.missing import write_missing_report
from touchline.plans.quality.published import write_column_catalog
from touchline.runtime import run_concurrently, run_per_table, materialize
from touchline.sources.catalog import find_tables, open_expected_tables
from touchline.sources.csv_files import (
    MISSING_TOKENS,
    scan_csv_columns,
    build_cast_exprs,
)
from touchline.sources.schemas import STATISTICS_TABLES, project_schema
from touchline.sources.stored import CsvTable, ParquetTable, StoredTable

log = logging.getLogger(__name__)

UNMATCHED_SIDES = ("valuations_only", "stats_only")
MAX_LOGGED_NAMES = 100


def audit_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str, size: int = COHORT_SIZE
) -> DataFrame:
    """Audit the load of `source_dir` into `output_dir`: source overlap, missing values, keys and column names.

    Returns an `amount` for each `table_name` and `measure`. Reports are written to the `audit` folder under
    `output_dir`. Failed checks are reported without raising, and the audited files are not modified.
    """
    prepared_dir, published_dir, report_dir = (
        f"{output_dir.rstrip('/')}/{subdir}"
        for subdir in ("prepared", "published", "audit")
    )
    cleaned_tables = [
        ParquetTable(spark, prepared_dir, CLEANED_PREFIX + name)
        for name in STATISTICS_TABLES
    ]
    cleaned_tables = {table.name: table for table in cleaned_tables}
    stored_tables = {
        **open_expected_tables(
            spark,
            cleaned_tables,
            [name for name in cleaned_tables if cleaned_tables[name].exists()],
            cleaned_tables.get,
        ),
        CONFORMED_TABLE: ParquetTable(spark, prepared_dir, CONFORMED_TABLE),
        **read_stored_tables(spark, published_dir, PUBLISHED_STATISTICS),
        **{
            name: CsvTable(spark, published_dir, name)
            for name in (SELECTED_VALUATIONS, SELECTED_PLAYERS)
        },
    }
    tables = run_per_table(
        spark, stored_tables, lambda name: _read_with_load_parsing(stored_tables[name])
    )
    statistics = {
        name: df for name, df in tables.items() if name in PUBLISHED_STATISTICS
    }

    audit_results = run_concurrently(
        spark,
        lambda: _audit_source_overlap(
            spark, source_dir, tables[CONFORMED_TABLE], report_dir
        ),
        lambda: [
            _summarize_missing_cells(
                missing_counts(
                    {n: df for n, df in tables.items() if n not in statistics}
                )
            )
        ],
        lambda: (
            _audit_published_statistics(
                statistics, tables[SELECTED_VALUATIONS], size, report_dir
            )
            if statistics
            else []
        ),
        lambda: [
            _unpivot_counts(
                write_column_catalog(spark, published_dir, report_dir).selectExpr(
                    "count(1) AS column_names"
                )
            )
        ],
    )
    return ParquetTable(spark, report_dir, "measures").store(
        union_all(df for dfs in audit_results for df in dfs)
    )


def _read_with_load_parsing(table: StoredTable) -> DataFrame:
    df = table.read().drop(
        "first_seen", *(STAGE_COLUMNS if table.name == CONFORMED_TABLE else ())
    )
    string_schema = StructType(
        [field for field in df.schema if isinstance(field.dataType, StringType)]
    )
    return df.withColumns(
        dict(
            zip(
                string_schema.names,
                map(expr, build_cast_exprs(string_schema, MISSING_TOKENS)),
            )
        )
    )


def _unpivot_counts(counts: DataFrame) -> DataFrame:
    """Unpivot counts to one row per table and measure. `table_name` defaults to 'all' if the column is absent."""
    table_counts = (
        counts
        if "table_name" in counts.columns
        else counts.withColumn("table_name", lit("all"))
    )
    return table_counts.unpivot("table_name", None, "measure", "amount")


def _summarize_missing_cells(counts: DataFrame) -> DataFrame:
    totals = F.sum("missing").alias("missing_cells"), expr(
        "count_if(missing > 0) AS affected_columns"
    )
    return _unpivot_counts(counts.groupBy("table_name", "total_rows").agg(*totals))


def _audit_published_statistics(
    statistics: TableFamily, valuations: DataFrame, size: int, report_dir: str
) -> list[DataFrame]:
    # Published rows are unordered, so take each example from the first player-season with a non-null value.
    keyed_tables = {
        name: df.withColumn("_pair", struct(*PLAYER_SEASON_KEY))
        for name, df in statistics.items()
    }
    counts = materialize(
        missing_counts(keyed_tables, example_order="_pair").filter(
            "column_name <> '_pair'"
        )
    )
    write_missing_report(
        counts, CsvTable(valuations.sparkSession, report_dir, "missing_value_report")
    )

    keyset_checks = materialize(
        compare_keysets(valuations, statistics, PLAYER_SEASON_KEY, size)
    )
    mismatched_tables = [
        check.table_name
        for check in keyset_checks.filter("NOT table_ok").take(len(statistics))
    ]
    if mismatched_tables:
        log.warning(
            "The published player-seasons do not agree in %s",
            ", ".join(mismatched_tables),
        )
    else:
        log.info("The published player-seasons agree")
    pair_counts = keyset_checks.select(
        "table_name", "missing_pairs", "extra_pairs"
    ), keyset_checks.select("reference_pairs").limit(1)
    return [_summarize_missing_cells(counts), *map(_unpivot_counts, pair_counts)]


def _audit_source_overlap(
    spark: SparkSession, source_dir: str, conformed_df: DataFrame, report_dir: str
) -> list[DataFrame]:
    paths = find_tables(spark, source_dir, suffix=".csv")
    valuations, competitions, players, possession = run_per_table(
        spark,
        ["player_valuations", "competitions", "players", "player_possession"],
        lambda name: scan_csv_columns(
            spark, paths[name], project_schema(name, *NEEDED_COLUMNS[name])
        ),
    ).values()
    possession = materialize(possession.select(*PLAYER_SEASON_KEY, "squad"))

    clubs = materialize(
        value_differences(
            conformed_df, "club_name", possession, "squad", UNMATCHED_SIDES
        )
    )
    unmatched_clubs = CsvTable(spark, report_dir, "one_sided_clubs").store(
        clubs.filter(col("side") != BOTH)
    )
    for side in UNMATCHED_SIDES:
        club_rows = (
            unmatched_clubs.filter(col("side") == side)
            .orderBy("club_name")
            .take(MAX_LOGGED_NAMES)
        )
        log.info(
            "Clubs that are %s, all listed in one_sided_clubs: %s",
            side,
            [row.club_name for row in club_rows],
        )

    named_valuations = join_player_names(
        league_valuations(valuations, competitions), players
    )
    common_keys = key_overlap_join(
        named_valuations, possession, PLAYER_SEASON_KEY, PLAYER_SEASON_KEY
    )
    return [
        _unpivot_counts(
            clubs.selectExpr(
                *[
                    f"count_if(side = '{side}') AS clubs_{side}"
                    for side in (BOTH, *UNMATCHED_SIDES)
                ]
            )
        ),
        _unpivot_counts(
            common_keys.selectExpr(
                "coalesce(sum(joined_rows), 0) AS joined_rows",
                "count(1) AS common_pairs",
            )
        ),
    ]
