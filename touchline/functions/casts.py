"""Casts that return null for malformed input, with or without Spark's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    to_date,
    try_to_timestamp,
    year,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from touchline.functions.text import literal, quoted

# Spark's built-in casts are too lenient: they accept '2021-06' as a date and '1995d' as a number.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_date(column: str, fmt: str | None = None) -> Column:
    """Parse a date using `fmt`, or strict yyyy-MM-dd by default. Invalid dates become null."""
    if fmt:
        return to_date(try_to_timestamp(column, lit(fmt)))
    return _cast_if_matches(column, ISO_DATE_PATTERN, "DATE")


def parse_date_year(column: str, fmt: str | None = None) -> Column:
    """Return the calendar year of a date string, or null if it cannot be parsed."""
    return year(parse_date(column, fmt))


def parse_number(column: str) -> Column:
    """Parse digits with an optional sign, fraction and surrounding spaces as a double. Other input becomes null."""
    return _cast_if_matches(column, NUMBER_PATTERN, "DOUBLE")


def season_label(column: str) -> Column:
    """Format a season as a string, such as '2021' for 2021.0. A null season raises an error."""
    label = col(column).cast("int").cast("string")
    return coalesce(label, raise_error(lit(f"{column} is missing")))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({quoted(column)}) < double('inf'), {quoted(column)}, NULL)")


def is_float(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null_sql(field: StructField) -> str:
    """Return a SQL expression that replaces NaN with null.

    SQL strings are much cheaper to build than Column objects when profiling wide tables.
    """
    name = quoted(field.name)
    return f"nanvl({name}, NULL)" if is_float(field) else name


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> Column:
    return expr(
        f"IF({quoted(column)} RLIKE {literal(pattern)}, try_cast({quoted(column)} AS {sql_type}), NULL)"
    )
