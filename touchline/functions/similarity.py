"""Name similarity scores (0 to 100) for the candidate pairs produced by similarity joins.

Both scores use the longest common subsequence (LCS), which Spark's `levenshtein` cannot compute. Each score is a
single division of two integers, so equal scores tie exactly and no rounding error accumulates near a threshold.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf
from pyspark.sql.types import DoubleType

# Weights, in percent, for word-based matches, partial matches with a length ratio of at least
# PARTIAL_LENGTH_RATIO, and partial matches with a length ratio above LONG_PARTIAL_LENGTH_RATIO.
WORD_WEIGHT = 95
PARTIAL_WEIGHT = 90
LONG_PARTIAL_WEIGHT = 60
PARTIAL_LENGTH_RATIO = 1.5
LONG_PARTIAL_LENGTH_RATIO = 8


def name_score(left: Column | str, right: Column | str) -> Column:
    """Return 200 * LCS length / combined name length, or null if either name is null."""
    return _name_score_udf(left, right)


def weighted_score(left: Column | str, right: Column | str, above: float = 0) -> Column:
    """Return the best of the full-string, word-based and partial scores if it exceeds `above`, otherwise null."""
    return _weighted_score_udf(left, right, lit(above))


def validate_threshold(threshold: float) -> float:
    """Check that a similarity threshold is strictly between 0 and 100, and return it as a float."""
    if not 0 < threshold < 100:
        raise ValueError(f"The threshold must lie between 0 and 100, not {threshold}")
    return float(threshold)


def lcs_length(left: str, right: str) -> int:
    """Compute the longest common subsequence length using the bit-vector method of Crochemore et al. (2001)."""
    char_masks: dict[str, int] = {}
    for index, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return len(left) - (unmatched & full_mask).bit_count()


def ratio(
    left: str, right: str, partial_weight: int = 100, word_weight: int = 100
) -> float:
    """Return the normalized LCS similarity of two strings, scaled by two percentage weights."""
    return (
        2
        * partial_weight
        * word_weight
        * lcs_length(left, right)
        / (100 * max(len(left) + len(right), 1))
    )


def weighted_ratio(left: str, right: str, above: float = 0) -> float | None:
    """Return the best weighted similarity score if it exceeds `above`, otherwise None.

    In addition to the full-string ratio, names of similar length use token sort and token set ratios.
    Other pairs use the best partial match within the longer name.
    """
    shorter, longer = sorted((left, right), key=len)
    words = [sorted(name.split()) for name in (shorter, longer)]
    token_sorted = [" ".join(side) for side in words]
    common = sorted(set(words[0]) & set(words[1]))
    scores = [ratio(shorter, longer)]
    if len(longer) < PARTIAL_LENGTH_RATIO * len(shorter):
        common_text = " ".join(common)
        first, second = (
            " ".join(common + sorted(set(side) - set(common))) for side in words
        )
        pairs = (
            token_sorted,
            (common_text, first),
            (common_text, second),
            (first, second),
        )
        scores += [ratio(*pair, word_weight=WORD_WEIGHT) for pair in pairs]
    else:
        weight = (
            LONG_PARTIAL_WEIGHT
            if len(longer) > LONG_PARTIAL_LENGTH_RATIO * len(shorter)
            else PARTIAL_WEIGHT
        )
        scores.append(_best_partial_ratio(shorter, longer, weight, 100, above))
        scores.append(
            weight * WORD_WEIGHT / 100
            if common
            else _best_partial_ratio(*token_sorted, weight, WORD_WEIGHT, above)
        )
    return max(scores) if max(scores) > above else None


def _best_partial_ratio(
    shorter: str, longer: str, partial_weight: int, word_weight: int, above: float
) -> float:
    """Return the best score of `shorter` against a sliding window over `longer`, including partial windows at the ends.

    Returns 0 early if the upper bound from the full-string LCS does not exceed `above`.
    """
    max_lcs = lcs_length(shorter, longer)
    if 2 * partial_weight * word_weight * max_lcs <= above * 100 * (
        len(shorter) + max_lcs
    ):
        return 0.0
    substrings = {
        longer[max(start, 0) : start + len(shorter)]
        for start in range(1 - len(shorter), len(longer))
    }
    return max(
        ratio(shorter, substring, partial_weight, word_weight)
        for substring in substrings
    )


def _ratios(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(
        [None if None in pair else ratio(*pair) for pair in zip(left, right)],
        dtype=float,
    )


def _weighted_ratios(left: pd.Series, right: pd.Series, above: pd.Series) -> pd.Series:
    rows = zip(left, right, above)
    return pd.Series(
        [None if None in row else weighted_ratio(*row) for row in rows], dtype=float
    )


# Marked non-deterministic only to prevent Spark from evaluating the UDF twice when filtering on the score.
_name_score_udf = pandas_udf(_ratios, DoubleType()).asNondeterministic()
_weighted_score_udf = pandas_udf(_weighted_ratios, DoubleType()).asNondeterministic()
