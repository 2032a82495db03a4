"""Helpers for order-insensitive row comparison and for running the reference SQL in DuckDB."""

import math
from functools import cache

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from touchline.plans.statements import build_statement
from touchline.sources.schemas import SCHEMAS


@cache
def database(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


def run_reference_sql(folder, name, outer_query="SELECT * FROM result"):
    """Run `outer_query` over the named SQL statement, exposed as the CTE `result`, and return the rows."""
    return (
        database(folder)
        .execute(f"WITH result AS ({build_statement(name)}) {outer_query}")
        .fetchall()
    )


@cache
def stated_frame(folder, name):
    result = database(folder).execute(build_statement(name))
    columns = [column[0] for column in result.description]
    return pd.DataFrame(result.fetchall(), columns=columns)


def collect_rows(df):
    if isinstance(df, pd.DataFrame):
        df = df.astype(object).where(df.notna(), None).to_numpy().tolist()
    return [tuple(row) for row in (df.collect() if isinstance(df, DataFrame) else df)]


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that the rows are equal, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            _values_equal(a, b, tolerance) for a, b in zip(got, want)
        ), (got, want)
    assert len(actual) == len(expected), (len(actual), len(expected))


def get_executed_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _row_sort_key(row):
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact,
        [round(value, 5) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
