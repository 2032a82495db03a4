"""Sufficient statistics for least squares, and linear algebra helpers to fit a model from them."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from touchline.functions.text import quoted
from touchline.operators.columns import drop_null_rows

# A variable whose standard deviation is below this fraction of its magnitude is constant up to rounding error.
CONSTANT_TOLERANCE = 1e-13

# An eigenvalue or residual sum of squares below this fraction of the total variation is zero up to rounding error.
RANK_TOLERANCE = 1e-13


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `means` and `products` (upper triangle of centred cross-products) over each group's complete rows.

    Spark accumulates these around running means, which avoids the precision loss of raw sums of squares.
    """
    value_exprs = [f"double({quoted(name)})" for name in columns]
    pairs = combinations_with_replacement(value_exprs, 2)
    product_exprs = [
        f"count(1) * {f'var_pop({a})' if a == b else f'covar_pop({a}, {b})'}"
        for a, b in pairs
    ]
    return (
        drop_null_rows(df, columns)
        .groupBy(*by)
        .agg(
            expr("count(1) AS n"),
            expr(
                f"array({', '.join(f'avg({value})' for value in value_exprs)}) AS means"
            ),
            expr(f"array({', '.join(product_exprs)}) AS products"),
        )
        .filter("n > 0")
    )


def linear_prediction(coefficients_col: str, xs: Sequence[str]) -> Column:
    """Return the fitted value, given an array column holding the intercept followed by one coefficient per predictor."""
    terms = [f"{coefficients_col}[{i}] * {quoted(x)}" for i, x in enumerate(xs, 1)]
    return expr(" + ".join([f"{coefficients_col}[0]", *terms]))


def symmetric(triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    size = int(np.sqrt(2 * len(triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = triangle
    return matrix + np.triu(matrix, 1).T


class Slopes(NamedTuple):
    """A least-squares solution on centred data. The columns of `free` span the null space of the design matrix."""

    values: np.ndarray
    inverse: np.ndarray
    free: np.ndarray
    sse: float
    sst: float


def solve_centred(n: int, sizes: np.ndarray, products: np.ndarray) -> Slopes:
    """Regress the last variable on the others. `sizes` are their typical magnitudes, such as their means.

    Rank is determined from the correlation matrix, so it does not depend on the variables' units.
    """
    has_variance = np.diag(products) > n * (CONSTANT_TOLERANCE * sizes) ** 2
    products = products * np.outer(has_variance, has_variance)
    scale = np.sqrt(np.where(has_variance, np.diag(products), 1.0))[:-1]
    eigvals, eigvecs = np.linalg.eigh(products[:-1, :-1] / np.outer(scale, scale))
    eigvecs = eigvecs / scale[:, None]
    is_nonzero = eigvals > RANK_TOLERANCE * len(scale)
    inverse = eigvecs[:, is_nonzero] / eigvals[is_nonzero] @ eigvecs[:, is_nonzero].T
    slopes = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ products[:-1, -1] / eigvals[is_nonzero]
    )
    sst = products[-1, -1]
    sse = sst - slopes @ products[:-1, -1]
    is_perfect_fit = n <= is_nonzero.sum() + 1 or sse <= RANK_TOLERANCE * (
        sst + np.sum((slopes * scale) ** 2)
    )
    return Slopes(
        slopes, inverse, eigvecs[:, ~is_nonzero], 0.0 if is_perfect_fit else sse, sst
    )
