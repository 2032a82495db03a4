"""Projections and filters. All are shuffle-free and support streaming DataFrames."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType

from touchline.functions.casts import parse_date_year, parse_number, nan_to_null_sql
from touchline.functions.text import literal, quoted


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Select the `keep` columns (all by default), excluding `drop`. Unknown names in `drop` are ignored."""
    return df.selectExpr(
        *[quoted(name) for name in keep or df.columns if name not in drop]
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring any that do not exist. Raise ValueError if the result has duplicate names."""
    names = [mapping.get(name, name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Renaming would repeat a column name: {names}")
    return df.toDF(*names)


def key_column_first(df: DataFrame, key: str) -> DataFrame:
    """Move the `key` column to the front, if it exists."""
    return project_columns(df, keep=sorted(df.columns, key=lambda name: name != key))


def drop_overlapping_columns(
    df: DataFrame, base_df: DataFrame, keys: Collection[str]
) -> DataFrame:
    """Drop the columns that also exist in `base_df`, except for `keys`."""
    return project_columns(df, drop=set(base_df.columns) - set(keys))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *[f"{nan_to_null_sql(field)} AS {quoted(field.name)}" for field in df.schema]
    )


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any `subset` column. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(
        " AND ".join(
            f"{nan_to_null_sql(df.schema[name])} IS NOT NULL" for name in subset
        )
    )


def filter_values(df: DataFrame, column: str, values: Collection | None) -> DataFrame:
    """Keep rows whose `column` is one of `values`. If `values` is None, no filter is applied."""
    return df if values is None else df.filter(col(column).isin(list(values)))


def filter_min_year(df: DataFrame, date_column: str, year: int) -> DataFrame:
    """Keep rows dated `year` or later, dropping unparseable dates.

    ISO dates sort lexicographically, so the first predicate is a plain comparison that enables file skipping.
    """
    recent_df = df.filter(col(date_column) >= f"{year:04d}-01-01")
    is_string = isinstance(df.schema[date_column].dataType, StringType)
    return (
        recent_df.filter(parse_date_year(date_column) >= year)
        if is_string
        else recent_df
    )


def recode(column: str, mapping: Mapping[str, str]) -> Column:
    """Look up a string column in a small static mapping, returning null for unmapped values."""
    entries = ", ".join(literal(text) for pair in mapping.items() for text in pair)
    return expr(
        f"try_element_at(CAST(map({entries}) AS MAP<STRING, STRING>), {quoted(column)})"
    )


def recode_allowlist(
    df: DataFrame, column: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Recode `column` using `mapping` and drop rows with unmapped values."""
    return filter_values(df, column, mapping).withColumn(
        column, recode(column, mapping)
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to double. NaN and strings that are not plain numbers become null."""

    def to_double(name: str) -> Column:
        if isinstance(df.schema[name].dataType, StringType):
            return parse_number(name)
        return expr(f"nanvl(double({quoted(name)}), NULL)")

    return df.withColumns({name: to_double(name) for name in columns})


def unpivot_values(
    df: DataFrame,
    ids: Sequence[str],
    labels: Mapping[str, str],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot the columns in `labels` into one labelled row each, preserving null values."""
    return df.unpivot(
        list(ids),
        [col(name).alias(label) for name, label in labels.items()],
        label_column,
        value_column,
    )
