"""Tests for column functions on dirty input. All malformed values are synthetic."""

from datetime import date
from fractions import Fraction
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, transform
from pyspark.sql.types import DoubleType

from touchline.football import CLUB_STOP_WORDS
from touchline.functions.arithmetic import composite_score, percent, value_bucket
from touchline.functions.casts import (
    finite_or_null,
    parse_date,
    parse_date_year,
    parse_number,
    season_label,
)
from touchline.functions.text import (
    display_sql,
    normalize_name,
    full_name,
    literal,
    row_label,
    strip_terms,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configured):
    """Yield a helper that asserts a column expression's result for each case, with and without ANSI mode."""

    def assert_column_values(schema, column, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = (
            spark.createDataFrame(rows, schema).coalesce(1).select(column).collect()
        )
        assert [row[0] for row in results] == list(cases.values())

    with configured({"spark.sql.ansi.enabled": request.param}):
        yield assert_column_values


def test_full_name(check):
    common = {(None, "Lee"): "Lee", ("\tAna ", "Lee\xa0"): "Ana  Lee"}
    check(
        "a string, b string",
        full_name("a", "b"),
        {**common, ("Ana", None): "Ana", (None, None): ""},
    )
    check(
        "a string, b string",
        full_name("a", "b", strict=True),
        {**common, ("Ana", None): None, (None, None): None},
    )


def test_strip_terms_removes_only_whole_words(check):
    cases = {
        "FC  de Vale": "Vale",
        "Deé fc_1": "Deé fc_1",
        "sc-Vale\xa0CLUB": "-Vale",
        "Royal": "",
        None: None,
    }
    check("a string", strip_terms("a", CLUB_STOP_WORDS), cases)
    check(
        "a string",
        strip_terms("a", ["A.C."]),
        {"a.c. Vale": "Vale", "AxCx Vale": "AxCx Vale"},
    )


def test_normalize_name(check):
    spellings = dict.fromkeys(["O'Néil-Ward  Zoë", "ZOE ward ONeil"], "oneil ward zoe")
    check("a string", normalize_name("a"), {**spellings, None: None})


def test_labels(check):
    check(
        "a string, b int",
        row_label("a", "b"),
        {("Lee", 2020): "Lee (2020)", ("Lee", None): None},
    )
    check("a double", season_label("a"), {2021.0: "2021"})
    with pytest.raises(PySparkException, match="a is missing"):
        check("a double", season_label("a"), {None: None})


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid = [
        "2021-02-30",
        "2021-06",
        "2021-6-01",
        " 2021-06-01",
        "2021-06-01\n",
        "14/06/2021",
        "0000-01-01",
        "",
    ]
    check(
        "a string",
        parse_date("a"),
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )
    check(
        "a string",
        parse_date_year("a", "dd/MM/yyyy"),
        {"14/06/2021": 2021, "unknown": None},
    )


def test_non_decimal_strings_and_non_finite_values_become_null(check):
    invalid = ["1,995", "1995d", "199?", "1e3", "NaN", "\t7", "", None]
    check(
        "a string",
        parse_number("a"),
        {"1995.0": 1995.0, " -7 ": -7.0, **dict.fromkeys(invalid)},
    )
    check("a double", finite_or_null("a"), {1.5: 1.5, nan: None, inf: None, -inf: None})


def test_percent_rounds_exact_quotient_half_to_even(check):
    pairs = [
        (10, 8000),
        (30, 8000),
        (29, 20000),
        (201, 20000),
        (1, 3),
        (10**13 + 1, 8 * 10**15),
    ]
    cases = {pair: float(round(100 * Fraction(*pair), 2)) for pair in pairs}
    check("a long, b long", percent("a", "b", scale=2), {**cases, (0, 0): None})


def test_composite_score_ignores_null_components(check):
    check(
        "a double, b double",
        composite_score(["a", "b"]),
        {(1.0, None): 1.0, (None, None): 0.0},
    )


@pytest.mark.parametrize("level", [0, 1, 2])
def test_value_bucket_is_monotonic(spark, level):
    values = [
        -1e300,
        -1e9,
        -2.5,
        -1e-9,
        0.0,
        1e-300,
        0.001,
        0.002,
        1.0,
        1e9,
        1e9 + 1,
        1e300,
    ]
    buckets = (
        spark.range(1)
        .select(transform(lit(values), lambda value: value_bucket(value, level)))
        .first()[0]
    )
    assert buckets == sorted(buckets)


def test_display_formatting_and_literal_escaping(check):
    cases = {24.0: "24.0", 1e-5: "0.00001", 1.5e10: "15000000000.0", -inf: "-inf"}
    check("a double", expr(display_sql("a", DoubleType())), cases)
    check("a int", expr(literal("d'Or \\n 100%")), {1: "d'Or \\n 100%"})
