"""Tail probabilities of the t and F distributions, which Spark lacks. Used on model results, never on fact tables."""

import math
from functools import cache
from itertools import count
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pandas_udf
from pyspark.sql.types import DoubleType

MIN_P_VALUE = 1e-12

# Above this limit the tail probabilities have converged, and the continued fraction starts to lose precision.
MAX_DEGREES_OF_FREEDOM = 1e9


def zero_small_p_value(p_value: Column) -> Column:
    """Replace p-values below MIN_P_VALUE with 0."""
    return p_value * (p_value >= MIN_P_VALUE).cast("double")


def f_p_value(
    f_value: Column | str, df_model: Column | str, df_resid: Column | str
) -> Column:
    """Return the upper-tail p-value of an F statistic, or null if it is missing or has no degrees of freedom."""
    return zero_small_p_value(_f_tails(f_value, df_model, df_resid))


def t_p_value(t_value: Column | str, df_resid: Column | str) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_p_value(F.pow(t_value, 2), lit(1), df_resid)


def t_critical(df_resid: Column | str, confidence: float = 0.95) -> Column:
    """Return the critical t value for a two-sided confidence interval."""
    return _t_quantiles(df_resid, lit(1 - confidence))


@pandas_udf(DoubleType())
def _f_tails(
    values: pd.Series, numerators: pd.Series, denominators: pd.Series
) -> pd.Series:
    rows = zip(values, numerators, denominators)
    return pd.Series(
        [f_tail(f, m, n) if f >= 0 and m > 0 and n > 0 else None for f, m, n in rows],
        dtype=float,
    )


@pandas_udf(DoubleType())
def _t_quantiles(degrees: pd.Series, tails: pd.Series) -> pd.Series:
    quantile = cache(t_quantile)
    return pd.Series(
        [quantile(n, tail) if n > 0 else None for n, tail in zip(degrees, tails)],
        dtype=float,
    )


def f_tail(value: float, df_numerator: float, df_denominator: float) -> float:
    """Return P(F > value) for the given degrees of freedom."""
    df_denominator = min(df_denominator, MAX_DEGREES_OF_FREEDOM)
    odds = df_numerator * value / df_denominator
    if odds == 0 or math.isinf(odds):
        return float(odds == 0)
    a, b = df_denominator / 2, df_numerator / 2
    prefactor = math.exp(
        b * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    if odds > (b + 1) / (a + 1):
        return prefactor / a / _beta_continued_fraction(a, b, 1 / (1 + odds))
    return 1 - prefactor / b / _beta_continued_fraction(b, a, odds / (1 + odds))


def t_quantile(degrees: float, two_sided_tail: float) -> float:
    """Return the t value with the given two-sided tail probability.

    Uses Newton's method, starting from the normal quantile as a lower bound.
    """
    degrees = min(degrees, MAX_DEGREES_OF_FREEDOM)
    t = NormalDist().inv_cdf(1 - two_sided_tail / 2)
    for _ in range(100):
        log_density = -(degrees + 1) / 2 * math.log1p(t * t / degrees) - _log_beta(
            degrees / 2, 0.5
        )
        step = (
            (f_tail(t * t, 1, degrees) - two_sided_tail)
            * math.sqrt(degrees)
            / (2 * math.exp(log_density))
        )
        t += step
        if step < 1e-13 * t:
            break
    return t


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation when subtracting two large log-gamma values.
    diff = (
        small * (math.log(large) - 1)
        + (a + b - 0.5) * math.log1p(small / large)
        - small / (12 * large * (a + b))
    )
    return math.lgamma(small) - diff


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) using Lentz's method."""
    value, c, d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        term = (
            (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            * x
            / ((a + step - 1) * (a + step))
        )
        d = 1 / (1 + term * d or 1e-300)
        c = 1 + term / c or 1e-300
        value *= c * d
        if step % 2 and abs(c * d - 1) < 1e-15 * max(1.0, a):
            return value
