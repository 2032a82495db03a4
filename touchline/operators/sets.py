"""Set comparisons of values, keys and column names across tables.

Inputs are tagged, unioned and grouped once, which gives the intersection and both differences from
a single pre-aggregated shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    try_divide,
)

from touchline.functions.text import text_array
from touchline.operators.columns import drop_null_rows
from touchline.operators.family import TableFamily, stack_tables
from touchline.operators.ranking import with_rank

BOTH = "both"


def distinct_values(
    df: DataFrame, columns: Sequence[str], drop_nulls: bool = True
) -> DataFrame:
    """Return the distinct combinations of `columns`, by default excluding any that contain a null."""
    return (
        (drop_null_rows(df, columns) if drop_nulls else df).select(*columns).distinct()
    )


def value_differences(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    side_labels: Sequence[str] = ("left", "right"),
) -> DataFrame:
    """Return each distinct non-null value of either column with its `side`: 'both' or one of `side_labels`."""
    tagged = left.select(left_column, lit(1).alias("_side")).union(
        right.select(right_column, lit(2))
    )
    side = element_at(lit([*side_labels, BOTH]), bit_or("_side"))
    return (
        tagged.filter(isnotnull(left_column))
        .groupBy(left_column)
        .agg(side.alias("side"))
    )


def value_overlap(differences: DataFrame, left_only_label: str = "left") -> DataFrame:
    """Aggregate `value_differences` to one row: `common_pct`, the percentage of left values also on the right, or 0."""
    shared_count = count_if(col("side") == BOTH)
    left_count = count_if(col("side").isin(BOTH, left_only_label))
    return differences.agg(
        coalesce(try_divide(shared_count * 100.0, left_count), lit(0.0)).alias(
            "common_pct"
        )
    )


def compare_keysets(
    expected: DataFrame, tables: TableFamily, keys: Sequence[str], size: int
) -> DataFrame:
    """Check that each table has exactly the distinct keys of `expected`, and that there are `size` such keys."""
    table_indices = range(1, len(tables) + 1)
    key_membership = (
        stack_tables({"": expected, **tables}, keys)
        .groupBy(*keys)
        .agg(
            *[expr(f"bool_or(table_no = {n}) AS _in_{n}") for n in (0, *table_indices)]
        )
    )
    counts_sql = ", ".join(
        f"struct(count_if(_in_{n}) AS held, count_if(_in_{n} AND _in_0) AS common)"
        for n in table_indices
    )
    counts_by_table = map_from_arrays(text_array(tables), "_tallies")
    return (
        key_membership.agg(
            expr("count_if(_in_0) AS reference_pairs"),
            expr(f"array({counts_sql}) AS _tallies"),
        )
        .select(
            "reference_pairs", explode(counts_by_table).alias("table_name", "tally")
        )
        .selectExpr(
            "table_name",
            "reference_pairs",
            f"reference_pairs = {size} AS size_ok",
            "tally.held AS table_pairs",
            "reference_pairs - tally.common AS missing_pairs",
            "tally.held - tally.common AS extra_pairs",
            "tally.held = reference_pairs AND tally.common = reference_pairs AS table_ok",
        )
        .withColumn(
            "all_ok", bool_and("table_ok").over(Window.partitionBy("reference_pairs"))
        )
    )


def catalog_columns(
    spark: SparkSession, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """List each distinct `column_name` in `headers` with its sort position (`line_no`) and `table_count`."""
    column_names = text_array(
        name for header in headers.values() for name in set(header)
    )
    occurrences = spark.range(0, 1, 1, 1).select(
        explode(column_names).alias("column_name")
    )
    column_counts = occurrences.groupBy("column_name").agg(
        count("*").cast("int").alias("table_count")
    )
    return with_rank(column_counts, "line_no", [], ["column_name"]).select(
        "column_name", "line_no", "table_count"
    )
