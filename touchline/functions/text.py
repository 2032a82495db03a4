"""Helpers for building, cleaning and formatting strings."""

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    sort_array,
    split,
    trim,
)
from pyspark.sql.types import DataType, DoubleType, StringType

# Every character with the Unicode White_Space property. Spark's `trim` removes only the ASCII space.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# The smallest double has 324 decimal places, so this pattern avoids both rounding and scientific notation.
DECIMAL_FORMAT = "0.0" + "#" * 324


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array(texts: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return expr(f"CAST(array({', '.join(map(literal, texts))}) AS ARRAY<STRING>)")


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def full_name(
    first: Column | str = "first_name",
    last: Column | str = "last_name",
    strict: bool = False,
) -> Column:
    """Concatenate first and last names, treating nulls as empty. If `strict`, a null last name returns null."""
    if strict:
        return strip_whitespace(concat(coalesce(first, lit("")), lit(" "), last))
    return strip_whitespace(concat_ws(" ", first, last))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def strip_terms(text: Column | str, terms: Sequence[str]) -> Column:
    """Remove case-insensitive, whole-word matches of `terms`, then collapse whitespace."""
    if terms:
        alternatives = "|".join(rf"\Q{term}\E" for term in terms)
        text = regexp_replace(
            text,
            rf"(?iu)(?<!{WORD_CHARACTER})(?:{alternatives})(?!{WORD_CHARACTER})",
            "",
        )
    return collapse_whitespace(text)


def sort_words(text: Column | str, distinct: bool = False) -> Column:
    """Sort space-separated words by code point so that comparisons ignore word order."""
    words = split(text, " ")
    return array_join(sort_array(array_distinct(words) if distinct else words), " ")


def normalize_name(name: Column | str) -> Column:
    """Normalize a name so that matching ignores case, accents, Unicode form, punctuation, spacing and word order."""
    cleaned = regexp_replace(lower(_normalize_nfkd(name)), r"\p{M}|['’.]", "")
    return sort_words(trim(regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " ")))


def row_label(name: Column | str, season: Column | str) -> Column:
    """Return the label `name (season)`, or null if either value is null."""
    return concat(name, lit(" ("), season, lit(")"))


def display_sql(value: str, data_type: DataType) -> str:
    """Return SQL that formats a value for reports. Doubles use their shortest decimal form, such as 24.0 or 0.00001."""
    if isinstance(data_type, DoubleType):
        return f"replace(format_number({value}, '{DECIMAL_FORMAT}'), '∞', 'inf')"
    return f"string({value})"


@pandas_udf(StringType())
def _normalize_nfkd(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFKD")
