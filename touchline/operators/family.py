"""Operators on table families: mappings from names to DataFrames that share a key, in order of precedence."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull
from pyspark.sql.types import StructType

from touchline.functions.text import literal, quoted, text_array
from touchline.runtime import materialize

TableFamily = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(
    tables: TableFamily, columns: Sequence[str] | Callable[[DataFrame], Sequence[str]]
) -> DataFrame:
    """Union the same `columns` from every table, prepending `table_name` and `table_no`.

    Aggregating the result takes a single shuffle regardless of the number of tables. `columns` is a
    sequence of SQL expressions, or a function that returns them for a given table.
    """
    if not tables:
        raise ValueError("There is no table to stack")
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{table_no} AS table_no",
            *(columns(df) if callable(columns) else columns),
        )
        for table_no, (name, df) in enumerate(tables.items())
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition stacked rows by `key` before grouping on keys that repeat across tables but rarely within one.

    Each task scans one table, so map-side aggregation would buffer or spill all its rows while combining almost
    none. Partitioning on a column outside the grouping keys lets adaptive execution still split a hot key.
    """
    return (
        df.withColumn("_deal", F.hash(quoted(key)))
        .hint("rebalance", "_deal")
        .drop("_deal")
    )


def transform_stacked(
    tables: TableFamily,
    shared_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> TableFamily:
    """Apply `transform` to the stacked tables and materialize the result, so its joins and shuffles run only once.

    The transform can use `table_no` and `shared_columns`. Table-specific columns pass through as structs,
    and any columns the transform adds are prepended to every table.
    """
    payload_columns = {name: f"_own_{table_no}" for table_no, name in enumerate(tables)}
    payload_schemas = {
        name: StructType([f for f in df.schema if f.name not in shared_columns])
        for name, df in tables.items()
    }

    def pack_table(name: str) -> DataFrame:
        structs = [
            (
                f"struct({', '.join(map(quoted, schema.names))})"
                if table_name == name
                else f"CAST(NULL AS {_struct_sql(schema)})"
            )
            for table_name, schema in payload_schemas.items()
        ]
        return tables[name].selectExpr(
            *map(quoted, shared_columns),
            *[
                f"{expr} AS {alias}"
                for expr, alias in zip(structs, payload_columns.values())
            ],
        )

    stacked_df = stack_tables({name: pack_table(name) for name in tables}, ["*"]).drop(
        "table_name"
    )
    transformed_df = materialize(transform(stacked_df))
    added_columns = [
        quoted(name)
        for name in transformed_df.columns
        if name not in stacked_df.columns
    ]

    def unpack_table(table_no: int, name: str) -> DataFrame:
        columns = [
            quoted(c) if c in shared_columns else f"{payload_columns[name]}.{quoted(c)}"
            for c in tables[name].columns
        ]
        return transformed_df.filter(f"table_no = {table_no}").selectExpr(
            *added_columns, *columns
        )

    return {name: unpack_table(table_no, name) for table_no, name in enumerate(tables)}


def create_table_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create one row per `table_name`, as the base for a report that must include every table."""
    return spark.range(0, 1, 1, 1).select(
        explode(text_array(names)).alias("table_name")
    )


def fill_missing_tables(
    report_df: DataFrame, names: Iterable[str], count_columns: list[str] | None = None
) -> DataFrame:
    """Add a report row for each missing `table_name`, zero-filling `count_columns` (default: all numeric columns)."""
    return (
        create_table_names_df(report_df.sparkSession, names)
        .join(report_df, "table_name", "left")
        .fillna(0, count_columns)
    )


def union_distinct_lookup(
    tables: TableFamily, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate `columns` across all tables, adding each distinct row's `table_count` and `first_seen` position.

    `first_seen` sorts by table and then by `order_by`. It is built from one minimum per table, which
    allows a hash aggregation; taking the minimum of a struct would force a sort aggregation.
    """
    table_numbers = range(len(tables))
    min_exprs = [
        F.expr(f"min(IF(table_no = {n}, {quoted(order_by)}, NULL)) AS _first_{n}")
        for n in table_numbers
    ]
    table_count_sql = " + ".join(f"int(_first_{n} IS NOT NULL)" for n in table_numbers)
    when_clauses = " ".join(
        f"WHEN _first_{n} IS NOT NULL THEN struct({n} AS table_no, _first_{n} AS place)"
        for n in table_numbers
    )
    return (
        repartition_by_key(stack_tables(tables, [*columns, order_by]), columns[0])
        .groupBy(*columns)
        .agg(*min_exprs)
        .select(
            *columns,
            F.expr(f"{table_count_sql} AS table_count"),
            F.expr(f"CASE {when_clauses} END AS first_seen"),
        )
    )


def union_entities(tables: TableFamily, name_columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null names across all tables, using the first of `name_columns` present in each."""
    output_column = name_columns[0]
    names_df = stack_tables(
        tables,
        lambda df: [
            f"{next(c for c in name_columns if c in df.columns)} AS {output_column}"
        ],
    )
    return names_df.select(output_column).filter(isnotnull(output_column)).distinct()


def _struct_sql(schema: StructType) -> str:
    return f"STRUCT<{', '.join(f'{quoted(field.name)}: {field.dataType.simpleString()}' for field in schema)}>"
