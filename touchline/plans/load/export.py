"""Export the published tables as plain CSV files with fixed names, so external tools can find the current version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from touchline.football import COHORT_SIZE
from touchline.operators.family import stack_tables
from touchline.operators.profiling import row_null_count_sql
from touchline.plans.load.cohort import select_tables
from touchline.plans.load.publishing import SELECTED_PLAYERS, build_published_tables
from touchline.runtime import run_per_table, resolve_output_folder
from touchline.sources.catalog import Sources
from touchline.sources.csv_files import write_single_csv_file, scan_csv_with_row_numbers

KEY_TYPES = {"player_id": "bigint", "player": "string", "season": "int"}


def published_csv_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    size: int = COHORT_SIZE,
) -> DataFrame:
    """Export each published table as NAME.csv in source order, and return a summary of each record read back.

    Each file is limited to the cohort's rows and atomically replaces the previous export.
    """
    sources = Sources.at(spark, source_dir)
    folder = resolve_output_folder(spark, "published_csv_export", output_dir)
    cohort, selected = select_tables(sources, size)
    tables = build_published_tables(
        selected, sources["players"], cohort.pairs.for_join(), dropped=["rk"]
    )
    tables[SELECTED_PLAYERS] = tables[SELECTED_PLAYERS].selectExpr(
        "*", "player_id AS row_order"
    )
    tables_by_file = {f"{name}.csv": table for name, table in tables.items()}

    def export_file(file_name: str) -> DataFrame:
        write_single_csv_file(tables_by_file[file_name], "row_order", folder, file_name)
        header = tables_by_file[file_name].drop("row_order").columns
        schema = StructType([StructField(column, StringType()) for column in header])
        return scan_csv_with_row_numbers(
            spark, f"{folder}/{file_name}", schema, [""], "record_no"
        )

    def build_summary_exprs(records: DataFrame) -> list[str]:
        key_exprs = [
            f"{data_type}({name if name in records.columns else 'NULL'}) AS {name}"
            for name, data_type in KEY_TYPES.items()
        ]
        return [
            "record_no",
            *key_exprs,
            f"{len(records.columns) - 1} AS field_count",
            row_null_count_sql(records),
        ]

    records = stack_tables(
        run_per_table(spark, tables_by_file, export_file), build_summary_exprs
    ).drop("table_no")
    return records.withColumnsRenamed(
        {"table_name": "file_name", "null_count": "empty_fields"}
    )
