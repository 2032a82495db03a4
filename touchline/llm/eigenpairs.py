"""Matrix-free computation of a covariance matrix's leading eigenpairs by Chebyshev-filtered subspace iteration.

Each matrix product is a full pass over a distributed table, so the goal is to minimize passes. Plain subspace
iteration converges at the ratio of two adjacent eigenvalues, which is close to 1 for embeddings. A Chebyshev
polynomial stays within [-1, 1] on the unwanted part of the spectrum and grows faster outside it than any other such
polynomial (Zhou and Saad, 2007). Only small blocks of vectors are kept in memory.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

MAX_DEGREE = 8
# Maximum amplification of the dominant direction. Beyond this, the weakest direction is lost to rounding error.
MAX_GROWTH = 1e9
LANCZOS_STEPS = 16
# Minimum per-pass reduction factor of the largest residual. Less indicates an eigenvalue cluster wider than the block.
MIN_PROGRESS = 1.15


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, residual norms and the number of passes used."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    passes: int


class SpectrumEstimator:
    """Computes block products, adding a Lanczos step to each pass to estimate the lower end of the spectrum."""

    def __init__(self, multiply: Multiply, start: np.ndarray):
        self.passes = 0
        self._multiply = multiply
        self._basis = np.linalg.qr(start)[0]
        self._images = np.empty((len(start), 0))

    def times(self, block: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by `block`."""
        self.passes += 1
        if self._images.shape[1] == min(LANCZOS_STEPS, len(block)):
            return self._multiply(block)
        product = self._multiply(np.hstack([block, self._basis[:, -1:]]))
        self._images = np.hstack([self._images, product[:, -1:]])
        extended_basis = np.linalg.qr(np.hstack([self._basis, product[:, -1:]]))[0]
        self._basis = np.hstack(
            [self._basis, extended_basis[:, self._basis.shape[1] :]]
        )
        return product[:, :-1]

    def floor(self) -> float:
        """Estimate a lower bound on the smallest eigenvalue. Overestimating adds passes but never reduces accuracy."""
        values, _, _, residuals = _rayleigh_ritz(
            self._basis[:, : self._images.shape[1]], self._images
        )
        return max(values[-1] - residuals[-1], 0.0) if len(values) > 2 else 0.0


def compute_leading_eigenpairs(
    multiply: Multiply, dimension: int, k: int, tolerance: float = 1e-13
) -> Eigenpairs:
    """Compute the top `k` eigenpairs, each with a residual of at most `tolerance` times the largest eigenvalue.

    Repeats filtering, QR orthonormalization and Rayleigh-Ritz on a block of about 2k vectors until convergence. If
    progress stalls, the block is expanded, at worst to the full space, where one Rayleigh-Ritz step is exact.
    """
    rng = np.random.default_rng(0)
    k = min(k, dimension)
    spectrum = SpectrumEstimator(multiply, rng.standard_normal((dimension, 1)))
    block = rng.standard_normal((dimension, min(dimension, k + max(k, 8))))
    target = math.inf
    while True:
        basis = np.linalg.qr(block)[0]
        values, vectors, products, residuals = _rayleigh_ritz(
            basis, spectrum.times(basis)
        )
        unconverged = np.flatnonzero(residuals[:k] > tolerance * values[0])
        if not len(unconverged) or len(values) == dimension:
            signs = np.sign(
                vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
            )
            return Eigenpairs(
                values[:k], (vectors * signs)[:, :k], residuals[:k], spectrum.passes
            )

        block, degree = _apply_spectral_filter(
            spectrum, values, vectors, products, unconverged[0], k
        )
        max_residual = residuals[:k].max()
        if max_residual > target:
            block = np.hstack(
                [
                    block,
                    rng.standard_normal((dimension, min(k, dimension - len(values)))),
                ]
            )
        # Residuals of a random or newly expanded block do not reflect the convergence rate.
        target = (
            math.inf
            if max_residual > target or spectrum.passes == degree
            else max_residual / MIN_PROGRESS**degree
        )


def _apply_spectral_filter(
    spectrum: SpectrumEstimator,
    values: np.ndarray,
    vectors: np.ndarray,
    products: np.ndarray,
    n_locked: int,
    k: int,
) -> tuple[np.ndarray, int]:
    """Damp the spectrum below the block with a Chebyshev filter, leaving the first `n_locked` vectors unchanged.

    Returns the filtered block and the polynomial degree.
    """
    locked = vectors[:, :n_locked]
    lower = min(spectrum.floor(), values[-1])
    # The damped interval ends at the block's smallest Ritz value, capped to leave a gap below the kth value.
    cutoff = min(values[-1], lower + 0.98 * (values[k - 1] - lower))
    centre = (cutoff + lower) / 2
    radius = max((cutoff - lower) / 2, values[0] / MAX_GROWTH)
    growth = math.acosh(max((values[n_locked] - centre) / radius, 1.01))
    degree = int(
        np.clip(math.log(MAX_GROWTH) / growth, 1, min(MAX_DEGREE, spectrum.passes + 2))
    )

    def shift_and_deflate(block: np.ndarray, product: np.ndarray) -> np.ndarray:
        shifted = (product - centre * block) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = vectors[:, n_locked:]
    current = shift_and_deflate(previous, products[:, n_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, spectrum.times(current)) - previous,
        )
    return np.hstack([locked, current]), degree


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return descending Ritz values, Ritz vectors, their matrix products and residual norms in an orthonormal basis."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values, rotation = values[::-1], rotation[:, ::-1]
    vectors = basis @ rotation
    products = products @ rotation
    return (
        values,
        vectors,
        products,
        np.linalg.norm(products - vectors * values, axis=0),
    )
