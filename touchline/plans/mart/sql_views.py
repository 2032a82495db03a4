"""Expose the study inputs as sixteen named views for analysts who prefer SQL.

The views are simple SELECTs over three tables. Published tables have stable catalog names, so republishing
only updates the three table locations and leaves the view definitions unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import StringType

from touchline.football import COMPARISON_METRICS, ROLE_METRICS, SCHEMA
from touchline.functions.text import literal, quoted
from touchline.operators.family import TableFamily, stack_tables
from touchline.plans.mart.build import MART_TABLE, build_mart_from_sources
from touchline.plans.mart.views import (
    VALUE_MILLIONS_COLUMN,
    age_pairs,
    role_metrics,
    scored,
)
from touchline.runtime import run_per_table, resolve_output_folder
from touchline.sources.catalog import Sources
from touchline.sources.named import NamedTable, define_view
from touchline.sources.stored import ParquetTable, write_tables

METRICS_TABLE = "role_metrics"
PAIRS_TABLE = "age_pairs"
VIEW_TABLES = (MART_TABLE, METRICS_TABLE, PAIRS_TABLE)


def build_view_queries(schema: str | None = None) -> dict[str, str]:
    """Return the SQL for each view: market value by role and season, plus five study inputs per outfield role."""
    mart, metrics, pairs = (
        f"{quoted(schema)}.{name}" if schema else name for name in VIEW_TABLES
    )
    common_columns = f"player AS player_name, string(season) AS season_text, club_name, competition, {VALUE_MILLIONS_COLUMN}"
    queries = {
        "vw_market_value_evolution": f"SELECT role, season AS season_year, {VALUE_MILLIONS_COLUMN} FROM {mart}"
    }
    for role, metric_names in ROLE_METRICS.items():
        name, where_clause = role.lower(), f"WHERE role = {literal(role)}"
        queries[f"vw_age_value_comparison_{name}"] = (
            f"SELECT * FROM {pairs} {where_clause}"
        )
        metrics_by_study = dict.fromkeys(
            ["metric_importance", "perf_league_bias", "multivar"], metric_names
        )
        for study, columns in {
            **metrics_by_study,
            "position_model": COMPARISON_METRICS[role],
        }.items():
            queries[f"vw_{name}_{study}"] = (
                f"SELECT {common_columns}, {', '.join(columns)} FROM {metrics} {where_clause}"
            )
    return queries


def create_temp_views(mart: DataFrame) -> list[str]:
    """Create temporary views in the mart's Spark session, without writing data, and return their names."""
    for name, table in {MART_TABLE: mart, **_build_derived_tables(mart)}.items():
        table.createOrReplaceTempView(name)
    for name, query in build_view_queries().items():
        mart.sparkSession.sql(query).createOrReplaceTempView(name)
    return list(build_view_queries())


def publish_views(mart: DataFrame, folder: str, schema: str = SCHEMA) -> list[str]:
    """Write the base tables to `folder`, register persistent views in `schema`, and return the view names.

    The catalog is updated only after all three tables are written, so a failed write leaves the previous version live.
    """
    spark = mart.sparkSession
    tables_dir = f"{folder.rstrip('/')}/views"
    write_tables(
        spark,
        tables_dir,
        _build_derived_tables(ParquetTable(spark, tables_dir, MART_TABLE).store(mart)),
    )
    return register_views(spark, folder, schema)


def register_views(spark: SparkSession, folder: str, schema: str = SCHEMA) -> list[str]:
    """Register the views published in `folder` in the session catalog, without reading any rows.

    A metastore persists them. Spark's in-memory catalog does not, so each new process using it must call this once.
    """
    for name in VIEW_TABLES:
        NamedTable(spark, f"{folder.rstrip('/')}/views", name, schema).register()
    queries = build_view_queries(schema)
    return list(
        run_per_table(
            spark, queries, lambda name: define_view(spark, schema, name, queries[name])
        )
    )


def warehouse_views(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    schema: str = SCHEMA,
) -> DataFrame:
    """Publish the sixteen persistent views and profile their columns from a separate Spark session."""
    folder = resolve_output_folder(spark, "warehouse_views", output_dir)
    view_names = publish_views(
        build_mart_from_sources(Sources.at(spark, source_dir)), folder, schema
    )
    reader_session = spark.newSession()
    views = run_per_table(
        reader_session,
        view_names,
        lambda name: reader_session.table(f"{quoted(schema)}.{name}"),
    )
    ParquetTable(reader_session, folder, "view_columns").write(profile_views(views))
    return ParquetTable(spark, folder, "view_columns").read()


def profile_views(views: TableFamily) -> DataFrame:
    """Profile each view column: row count, non-null count, and distinct count (strings) or sum (numbers)."""

    def build_unpivot_exprs(view: DataFrame) -> list[str]:
        structs = []
        for field in view.schema:
            name = quoted(field.name)
            is_text = isinstance(field.dataType, StringType)
            text_expr, number_expr = (name, "NULL") if is_text else ("NULL", name)
            struct_fields = f"{is_text} AS is_text, string({text_expr}) AS text, double({number_expr}) AS number"
            structs.append(
                f"struct({literal(field.name)} AS column_name, {struct_fields})"
            )
        return [f"inline(array({', '.join(structs)}))"]

    # Add an all-null placeholder row, excluded from the counts, so that empty views still appear in the profile.
    single_row = next(iter(views.values())).sparkSession.range(0, 1, 1, 1).select()
    placeholders = {
        name: single_row.to(view.schema.toNullable()) for name, view in views.items()
    }
    unpivoted = (
        stack_tables(views, build_unpivot_exprs)
        .withColumn("rows", lit(1))
        .union(
            stack_tables(placeholders, build_unpivot_exprs).withColumn("rows", lit(0))
        )
    )
    summary = unpivoted.groupBy(
        col("table_name").alias("view_name"), "column_name", "is_text"
    ).agg(
        F.sum("rows").alias("row_count"),
        (count("text") + count("number")).alias("present"),
        when(col("is_text"), count_distinct("text")).alias("distinct_texts"),
        F.sum("number").alias("total"),
    )
    return summary.drop("is_text")


def _build_derived_tables(mart: DataFrame) -> TableFamily:
    metrics = role_metrics(mart)
    return {METRICS_TABLE: metrics, PAIRS_TABLE: age_pairs(scored(metrics))}
