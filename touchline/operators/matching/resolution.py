"""Entity resolution from long official names, such as club names, to another source's short names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from touchline.functions.similarity import weighted_score
from touchline.functions.text import strip_terms
from touchline.operators.columns import recode
from touchline.operators.joins import lookup_join
from touchline.operators.matching.weighted_candidates import (
    Sides,
    generate_weighted_candidates,
)
from touchline.operators.ranking import top_rows


def prepare_choices(
    choices_df: DataFrame, name_column: str, order_by: str, terms: Sequence[str]
) -> DataFrame:
    """Return each distinct `spelling` with its `first_seen` position and its cleaned form, `choice`.

    Spellings are deduplicated first, so the regex runs once per spelling.
    """
    spellings_df = choices_df.groupBy(col(name_column).alias("spelling")).agg(
        F.min(order_by).alias("first_seen")
    )
    return spellings_df.withColumn("choice", strip_terms("spelling", terms))


def find_weighted_matches(
    names_df: DataFrame, name_column: str, choices_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct pairs of cleaned name and `choice` whose `weighted_score` is strictly above `threshold`."""
    return _score_candidates(
        names_df.select(name_column), choices_df, threshold, False
    ).select(col("name").alias(name_column), "choice", "score")


def fuzzy_best_match(
    names_df: DataFrame, name_column: str, choices_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each distinct name's best `prepare_choices` row above `threshold`. The earliest `first_seen` wins ties."""
    matches_df = _score_candidates(
        names_df.select(name_column), choices_df, threshold, True
    )
    best_matches_df = top_rows(
        matches_df, 1, "rank", ["name"], ["score", "first_seen"], descending=["score"]
    )
    return best_matches_df.select(
        col("name").alias(name_column), "choice", "spelling", "score"
    )


def resolve_names(
    df: DataFrame,
    name_column: str,
    choices_df: DataFrame,
    aliases: Mapping[str, str],
    terms: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Strip `terms` from each name and resolve it by alias, then by fuzzy match, falling back to the cleaned name.

    Adds `cleaned_name`, `resolved_name` and `method` ('alias', 'fuzzy' or 'none'). Fuzzy matches also
    include their `score` and the choice's original `spelling`, so that false positives can be audited.
    """
    cleaned_df = df.withColumn("cleaned_name", strip_terms(name_column, terms))
    cleaned_df = cleaned_df.withColumn("_alias", recode("cleaned_name", aliases))
    best_matches_df = fuzzy_best_match(
        cleaned_df.filter("_alias IS NULL"), "cleaned_name", choices_df, threshold
    )
    method_sql = "CASE WHEN _alias IS NOT NULL THEN 'alias' WHEN choice IS NOT NULL THEN 'fuzzy' ELSE 'none' END"
    return (
        lookup_join(cleaned_df, best_matches_df, ["cleaned_name"])
        .withColumns(
            {
                "resolved_name": coalesce("_alias", "choice", "cleaned_name"),
                "method": expr(method_sql),
            }
        )
        .drop("_alias", "choice")
    )


def _score_candidates(
    names_df: DataFrame, choices_df: DataFrame, threshold: float, best_only: bool
) -> DataFrame:
    candidates_df = generate_weighted_candidates(
        Sides.of(names_df, choices_df), threshold, best_only
    )
    return candidates_df.withColumn(
        "score", weighted_score("name", "choice", threshold)
    ).filter("score IS NOT NULL")
