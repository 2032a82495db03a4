"""Generate candidate name pairs that can exceed a `weighted_score` threshold, without a cross join.

The score is the maximum of several plain comparisons, each between one form of the first name and one of the second:
the original name, its sorted words, its shared words first, or a substring of the longer name. Each name generates
the forms that the other side's `Vocabulary` does not rule out, and the segment index joins them. A pair can also pass
on just a shared word and dissimilar lengths; `find_shared_word_pairs` finds those pairs.
"""

from collections.abc import Collection, Container, Iterator
from itertools import combinations, islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, expr

from touchline.functions.similarity import (
    LONG_PARTIAL_LENGTH_RATIO,
    LONG_PARTIAL_WEIGHT,
    PARTIAL_LENGTH_RATIO,
    PARTIAL_WEIGHT,
    WORD_WEIGHT,
    validate_threshold,
)
from touchline.operators.matching.blocks import signature_join
from touchline.operators.matching.segment_index import measure_lengths, segment_join
from touchline.operators.matching.vocabulary import Vocabulary
from touchline.runtime import MaterializedTable

# A name with more words has too many subsets to enumerate, so it is paired with every name that shares a word.
MAX_WORDS = 8
TYPICAL_FORMS = 100
FORM_BATCH_SIZE = 20_000

FORM_COLUMNS = {
    "way": "string",
    "text": "string",
    "threshold": "double",
    "same_length": "boolean",
}
Form = tuple[str, str, float, bool]


class Sides(NamedTuple):
    """The distinct names of both join sides in one table, with the name `lengths` that occur on each side.

    Each `name` has an `id`. Rows flagged `is_right` also have the `first_seen` position and `spelling` of their first
    choice. A name present on both sides has one row per side and is flagged `is_twin`.
    """

    names: MaterializedTable
    lengths: list[list[int]]

    @classmethod
    def of(cls, names: DataFrame, choices: DataFrame) -> "Sides":
        """Build both sides from a single-column table of names and rows of `choice`, `first_seen` and `spelling`."""
        left_df = names.toDF("name").selectExpr(
            "name", "false AS is_right", "NULL AS first"
        )
        combined_df = left_df.union(
            choices.selectExpr("choice", "true", "struct(first_seen, spelling)")
        ).where("name <> ''")
        sides = array_distinct(array(F.min("is_right"), F.max("is_right"))).alias(
            "sides"
        )
        distinct_df = combined_df.groupBy("name").agg(
            F.min("first").alias("first"), sides
        )
        exploded_df = distinct_df.selectExpr(
            "*", "size(sides) = 2 AS is_twin", "explode(sides) AS is_right"
        )
        indexed_df = exploded_df.selectExpr(
            "name",
            "is_right",
            "monotonically_increasing_id() AS id",
            "is_twin",
            "first.*",
        )
        return cls(*measure_lengths(indexed_df, "name"))

    def twins(self) -> DataFrame:
        """Return the exact matches as `left_id` and `right_id`, pairing each name present on both sides with itself."""
        return self.names.table.where("is_twin AND is_right").selectExpr(
            "id AS left_id", "id AS right_id"
        )

    def without_twins(self) -> "Sides":
        """Drop the left names that exactly match a choice, keeping all choices."""
        return self._replace(
            names=self.names._replace(
                table=self.names.table.where("is_right OR NOT is_twin")
            )
        )

    def named(self, pairs: DataFrame) -> DataFrame:
        """Resolve `left_id` and `right_id` to `name` and `choice`, with the choice's `first_seen` and `spelling`."""
        names_df = self.names.for_join()
        left_df = names_df.selectExpr("id AS left_id", "name")
        right_df = names_df.selectExpr(
            "id AS right_id", "name AS choice", "first_seen", "spelling"
        )
        return (
            pairs.join(left_df, "left_id")
            .join(right_df, "right_id")
            .drop("left_id", "right_id")
        )


def generate_weighted_candidates(
    sides: Sides, threshold: float, best_only: bool = False
) -> DataFrame:
    """Return the distinct `named` pairs that must be scored to find all matches, or each name's best match.

    Only identical names score 100, so a name with an exact match needs no search for its best choice.
    """
    search_sides = sides.without_twins() if best_only else sides
    form_pairs_df = (
        join_name_forms(search_sides, threshold).where("may_match").drop("may_match")
    )
    candidates_df = form_pairs_df.union(
        find_shared_word_pairs(search_sides, threshold, best_only)
    )
    return sides.named(
        (candidates_df.union(sides.twins()) if best_only else candidates_df).distinct()
    )


def join_name_forms(sides: Sides, threshold: float) -> DataFrame:
    """Join the name forms of both sides through the segment index, returning every index hit."""
    return segment_join(build_name_forms(sides, threshold))


def build_name_forms(sides: Sides, threshold: float) -> DataFrame:
    """Apply `generate_forms` to every name, returning rows in the schema that `segment_join` expects."""
    threshold, lengths, vocabularies = (
        validate_threshold(threshold),
        sides.lengths,
        Vocabulary.by_side(sides.names),
    )

    def generate_form_batches(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        rows = (
            (name_id, is_right, *form)
            for batch in batches
            for name, is_right, name_id, *_ in batch.itertuples(index=False)
            for form in generate_forms(
                name,
                is_right,
                lengths[not is_right],
                vocabularies[not is_right],
                threshold,
            )
        )
        while chunk := list(islice(rows, FORM_BATCH_SIZE)):
            yield pd.DataFrame(chunk, columns=["id", "is_right", *FORM_COLUMNS])

    schema = ", ".join(
        ["id long", "is_right boolean", *map(" ".join, FORM_COLUMNS.items())]
    )
    forms_df = sides.names.spread(TYPICAL_FORMS).mapInPandas(
        generate_form_batches, schema
    )
    return forms_df.selectExpr("* EXCEPT (way)", "xxhash64(way, threshold) AS block")


def generate_forms(
    name: str,
    is_right: bool,
    other_lengths: Collection[int],
    other_vocabulary: Container[str],
    threshold: float,
) -> Iterator[Form]:
    """Yield the forms of a name, each with its comparison method and the unweighted score it must exceed.

    An asymmetric method is tagged with the side that takes the first role. `other_vocabulary` must contain
    at least the other side's names, token-sorted names and words.
    """
    words = sorted(name.split())
    yield "whole", name, threshold, False
    if (cutoff := _unweighted_threshold(threshold, WORD_WEIGHT)) < 100:
        yield "sorted", " ".join(words), cutoff, False
        yield from (
            (method, text, cutoff, False)
            for method, text in _token_set_forms(
                sorted(set(words)), is_right, other_vocabulary
            )
        )

    partial_widths = [
        length
        for length in other_lengths
        if PARTIAL_LENGTH_RATIO * length
        <= len(name)
        <= LONG_PARTIAL_LENGTH_RATIO * length
    ]
    long_partial_widths = [
        length
        for length in other_lengths
        if LONG_PARTIAL_LENGTH_RATIO * length < len(name)
    ]
    for method, text, word_weight in (
        ("plain", name, 100),
        ("sorted", " ".join(words), WORD_WEIGHT),
    ):
        for weight, widths in (
            (PARTIAL_WEIGHT, partial_widths),
            (LONG_PARTIAL_WEIGHT, long_partial_widths),
        ):
            if (
                cutoff := _unweighted_threshold(threshold, weight * word_weight / 100)
            ) < 100:
                yield from _partial_match_forms(
                    method, text, cutoff, widths, is_right, other_vocabulary
                )


def _token_set_forms(
    words: list[str], is_right: bool, other_vocabulary: Container[str]
) -> Iterator[tuple[str, str]]:
    """Yield each subset of words that a match might share, both alone and followed by the remaining words."""
    candidate_words = [word for word in words if word in other_vocabulary]
    for subset_size in range(
        len(candidate_words) + 1 if len(words) <= MAX_WORDS else 2
    ):
        for shared_words in combinations(candidate_words, subset_size):
            shared_text = " ".join(shared_words)
            reordered_text = " ".join(
                [*shared_words, *(word for word in words if word not in shared_words)]
            )
            if not shared_words or len(words) <= MAX_WORDS:
                yield f"led by {shared_text}", reordered_text
            if shared_words:
                yield f"{is_right} core {shared_text}", shared_text
                yield f"{not is_right} core {shared_text}", (
                    reordered_text if len(words) <= MAX_WORDS else shared_text
                )


def _partial_match_forms(
    method: str,
    text: str,
    cutoff: float,
    widths: Collection[int],
    is_right: bool,
    other_vocabulary: Container[str],
) -> Iterator[Form]:
    """Yield the full text as the shorter name, then its sliding windows, prefixes and suffixes as the longer name."""
    yield f"{is_right} inside {method}", text, cutoff, True
    yield f"{is_right} at an end {method}", text, cutoff, False
    for width in widths:
        allows_mismatch = 100 * (width - 1) > cutoff * width
        for window in {
            text[start : start + width] for start in range(len(text) - width + 1)
        }:
            if allows_mismatch or window in other_vocabulary:
                yield f"{not is_right} inside {method}", window, cutoff, True
    for size in {
        size
        for width in widths
        for size in range(int(width * cutoff / (200 - cutoff)) + 1, width)
    }:
        for affix in {text[:size], text[-size:]}:
            yield f"{not is_right} at an end {method}", affix, cutoff, False


def _unweighted_threshold(threshold: float, weight: float) -> float:
    """Return the unweighted score a comparison of this weight must exceed, lowered to absorb rounding error."""
    return threshold * 100 / weight - 1e-9


def find_shared_word_pairs(
    sides: Sides, threshold: float, best_only: bool
) -> DataFrame:
    """Return the `left_id` and `right_id` pairs that pass because the names share a word and have dissimilar lengths.

    Such pairs tie on score. So when only each name's best choice is needed, only the earliest choice by
    `first_seen` is kept per word and length, and each name keeps the earliest of those per score.
    """
    words_df = sides.names.table.selectExpr(
        "*", "explode(array_distinct(split(name, ' '))) AS signature"
    )
    left_df = words_df.where("NOT is_right").selectExpr(
        "signature", "id AS left_id", "length(name) AS own"
    )
    right_df = words_df.where("is_right").selectExpr(
        "signature", "id AS right_id", "length(name) AS other", "first_seen"
    )
    first_right_id = expr("min_by(right_id, first_seen) AS right_id")
    if best_only:
        right_df = right_df.groupBy("signature", "other").agg(
            first_right_id, expr("min(first_seen) AS first_seen")
        )
    score_sql = f"{_partial_weight_sql('least(own, other)', 'greatest(own, other)')} * {WORD_WEIGHT} / 100"
    # A word has at most one choice per length with `best_only`, and at most one per name otherwise.
    max_block_size = len(sides.lengths[1]) if best_only else sides.names.rows
    pairs_df = signature_join(left_df, right_df, "right_id", max_block_size).where(
        f"{score_sql} > {threshold}D"
    )
    return (
        pairs_df.groupBy("left_id", expr(score_sql)).agg(first_right_id)
        if best_only
        else pairs_df
    ).select("left_id", "right_id")


def _partial_weight_sql(shorter: str, longer: str) -> str:
    """Return SQL for the partial-match weight of two lengths, which is zero when they are similar."""
    return f"""CASE WHEN {longer} > {LONG_PARTIAL_LENGTH_RATIO} * {shorter} THEN {LONG_PARTIAL_WEIGHT}
        WHEN {longer} >= {PARTIAL_LENGTH_RATIO} * {shorter} THEN {PARTIAL_WEIGHT} ELSE 0 END"""
