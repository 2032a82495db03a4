"""Column arithmetic for monetary amounts, percentages and scores."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
)

MILLION = 1_000_000
BUCKETS_PER_LOG_UNIT = 512
FINEST_LEVEL = 2
# The natural logarithm of a finite double never exceeds 710.
MAX_BUCKETS = 2 * 710 * BUCKETS_PER_LOG_UNIT


def to_millions(euros: Column | str) -> Column:
    """Convert euros to millions of euros."""
    return try_divide(euros, lit(float(MILLION)))


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, columns)


def composite_score(z_scores: Iterable[Column | str]) -> Column:
    """Sum the z-scores, treating nulls as zero."""
    return total(coalesce(score, lit(0.0)) for score in z_scores)


def percent(numerator: str, denominator: str, scale: int | None = None) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0.

    If `scale` is set, the exact quotient of the two counts is rounded half to even. This uses decimal
    division, because floating-point error can round a tie in the wrong direction.
    """
    if scale is None:
        return try_divide(col(numerator) * 100.0, denominator)
    exact = try_divide(
        (col(numerator) * 100).cast("decimal(19,0)"),
        col(denominator).cast("decimal(18,0)"),
    )
    return bround(exact, scale).cast("double")


def value_bucket(value: Column | str, level: int = 0) -> Column:
    """Map a value to a monotonically non-decreasing, log-scale bucket id.

    Bucket width is about 0.2% of the value, so the bucket count is bounded regardless of row count and the
    boundaries need no sampling pass. Buckets range-partition ordered operations on very large groups. Each
    additional `level` splits a bucket into 65,536, and FINEST_LEVEL is close to the limit of double precision.
    """
    return floor(
        signum(value) * log1p(F.abs(value)) * (BUCKETS_PER_LOG_UNIT << 16 * level)
    )
