"""Missing-value profiling. Null and NaN count as missing, empty strings do not, and each table is scanned once."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructField

from touchline.functions.arithmetic import percent
from touchline.functions.casts import nan_to_null_sql
from touchline.functions.text import display_sql, literal, quoted
from touchline.operators.family import (
    TableFamily,
    fill_missing_tables,
    repartition_by_key,
    stack_tables,
)
from touchline.operators.ranking import top_rows, with_rank


def row_null_count_sql(df: DataFrame, exclude: Collection[str] = ()) -> str:
    """Return SQL for `null_count`, the number of missing values in a row of `df`."""
    null_flags = [
        f"int({nan_to_null_sql(field)} IS NULL)"
        for field in df.schema
        if field.name not in exclude
    ]
    return f"{' + '.join(null_flags) or '0'} AS null_count"


def key_null_score(stacked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the `null_count` of a stacked table family by key. Tables without the key contribute nothing.

    Also returns each key's maximum `null_count` as `worst_row`, along with its `row_count` and `table_count`.
    """
    grouped = repartition_by_key(stacked_df, keys[0]).groupBy(*keys)
    return grouped.agg(
        F.sum("null_count").alias("null_score"),
        F.max("null_count").alias("worst_row"),
        count("*").alias("row_count"),
        expr("bit_count(bit_or(shiftleft(1L, table_no))) AS table_count"),
    )


def first_non_null_sql(field: StructField, order_by: str) -> str:
    """Return aggregate SQL for the column's first non-missing value as a string, or an empty string if there is none."""
    value_sql = nan_to_null_sql(field)
    first_value_sql = (
        f"min_by({value_sql}, IF({value_sql} IS NULL, NULL, {quoted(order_by)}))"
    )
    return f"coalesce({display_sql(first_value_sql, field.dataType)}, '')"


def missing_counts(tables: TableFamily, example_order: str | None = None) -> DataFrame:
    """Count `total_rows` and `missing` values for each `table_name` and `column_name`.

    With `example_order`, also return `example_non_null`, the first non-missing value when ordered by that column.
    """

    def column_stats_sql(field: StructField) -> str:
        stats = [
            f"{literal(field.name)} AS column_name",
            f"count(1) - count({nan_to_null_sql(field)}) AS missing",
        ]
        if example_order:
            stats.append(
                f"{first_non_null_sql(field, example_order)} AS example_non_null"
            )
        return f"struct({', '.join(stats)})"

    def table_stats_sql(df: DataFrame) -> list[str]:
        return [
            "count(1) AS total_rows",
            f"array({', '.join(map(column_stats_sql, df.schema))}) AS columns",
        ]

    return stack_tables(tables, table_stats_sql).selectExpr(
        "table_name", "total_rows", "inline(columns)"
    )


def incomplete_columns(counts_df: DataFrame) -> DataFrame:
    """Filter `missing_counts` output to columns with missing values and add `missing_pct`, rounded to two decimals."""
    return counts_df.filter("missing > 0").withColumn(
        "missing_pct", percent("missing", "total_rows", scale=2)
    )


def most_incomplete_columns(counts_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each table's `top_n` incomplete columns by `missing_rank`, with its count of `affected_columns`."""
    affected_count = count("*").over(Window.partitionBy("table_name")).cast("int")
    incomplete_df = incomplete_columns(counts_df).withColumn(
        "affected_columns", affected_count
    )
    return top_rows(
        incomplete_df,
        top_n,
        "missing_rank",
        ["table_name"],
        ["missing", "column_name"],
        ["missing"],
    )


def column_completeness(counts_df: DataFrame) -> DataFrame:
    """Rank one table's `missing_counts` rows by missing count, excluding columns that are entirely missing."""
    populated_df = counts_df.filter("missing < total_rows").withColumns(
        {
            "missing_pct": percent("missing", "total_rows"),
            "is_complete": col("missing") == 0,
        }
    )
    return with_rank(
        populated_df, "missing_rank", [], ["missing", "column_name"], ["missing"]
    )


def missing_cell_totals(stacked_df: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Aggregate a stacked family's `null_count` into each table's `total_rows`, `missing_cells` and `complete_rows`."""
    totals_df = stacked_df.groupBy("table_name").agg(
        count("*").alias("total_rows"),
        F.sum("null_count").alias("missing_cells"),
        expr("count_if(null_count = 0) AS complete_rows"),
    )
    return fill_missing_tables(totals_df, table_names)
