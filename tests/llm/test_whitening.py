"""Tests that compare whitening with a dense eigendecomposition."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from touchline.llm.eigenpairs import compute_leading_eigenpairs
from touchline.llm.jobs import whitened_embeddings
from touchline.llm.whitening import (
    distinct_vectors,
    whiten_embeddings,
    whitening_report,
)

SPECTRA = {
    "nearly flat": np.linspace(68, 58, 64),
    "two dominant directions": np.r_[1e6, 4e3, np.linspace(68, 48, 198)],
    "decaying": 0.5 ** np.arange(100),
    "a tie wider than the block": np.r_[np.full(40, 10.0), np.ones(60)],
    "a tight cluster wider than the block": np.r_[
        10 + 1e-7 * np.arange(40)[::-1], np.linspace(5, 1, 60)
    ],
    "isotropic": np.ones(64),
    "rank three": np.r_[3.0, 2.0, 1.0, np.zeros(61)],
    "narrow": np.array([2.0, 1.0]),
}


def table(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def assert_matches_numpy(report, vectors, components):
    """Assert that a whitening report matches NumPy. `vectors` maps IDs to valid vectors of equal length."""
    quantized = {
        vec_id: np.floor(64 * np.array(vector)).astype(int) + 1_000_000
        for vec_id, vector in vectors.items()
    }
    distinct = np.unique(list(quantized.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    eigvals, eigvecs = np.linalg.eigh(np.cov(((n * distinct - sums) / n).T, bias=True))
    rows = report.collect()
    assert sorted(row[:2] for row in rows) == [
        (vec_id, k + 1) for vec_id in sorted(quantized) for k in range(components)
    ]
    for row in rows:
        scaled_diff = n * quantized[row.vec_id] - sums
        eigval = eigvals[-row.component]
        eigvec = eigvecs[:, -row.component]
        eigvec = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
        assert (row.n, row.deviation) == (
            n,
            scaled_diff @ scaled_diff,
        ) and row.identity_error < 1e-11
        assert row.whitened == pytest.approx(
            scaled_diff / n @ eigvec / np.sqrt(eigval), abs=1e-9
        )
        assert row.explained == pytest.approx(eigval / eigvals.sum(), rel=1e-12)


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_for_each_spectrum(name):
    eigvals = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigvals), len(eigvals)))
    )[0]
    matrix = rotation * eigvals @ rotation.T
    result = compute_leading_eigenpairs(lambda block: matrix @ block, len(eigvals), 16)
    assert np.abs(result.values - eigvals[:16]).max() < 1e-12 * eigvals[0]
    assert (
        np.abs(matrix @ result.vectors - result.vectors * result.values).max()
        < 1e-12 * eigvals[0]
    )
    assert (
        np.abs(result.vectors.T @ result.vectors - np.eye(len(result.values))).max()
        < 1e-13
    )
    assert result.passes < 80


def test_sample_embeddings_match_dense_whitening(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(medium_dir, "embeddings")
    }
    assert_matches_numpy(whitened_embeddings(spark, medium_dir), vectors, 16)


def test_fit_drops_invalid_pads_short_and_deduplicates_vectors(spark):
    vectors = np.random.default_rng(2).standard_normal((4, 40)).tolist()
    invalid = [None, [1.0, None], [nan] * 40, [1.0] * 50 + [-inf]]
    df = with_conflicting_columns(
        table(spark, [*vectors, *[vectors[0]] * 3, [0.5], [], *invalid]).selectExpr(
            "*", "1 AS n"
        )
    )
    valid = [*vectors, *[vectors[0]] * 3, [0.5] + [0.0] * 39, [0.0] * 40]
    assert_matches_numpy(whitening_report(df), dict(enumerate(valid)), 5)


@pytest.mark.parametrize("vectors", [[], [None], [[], []], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    assert whitening_report(table(spark, vectors)).count() == 0


def test_deviation_is_null_on_int64_overflow(spark):
    rows = whitening_report(table(spark, [[1e300, 0.0], [-1e300, 0.0]])).collect()
    assert sorted((row.deviation, round(row.whitened, 9)) for row in rows) == [
        (None, -1),
        (None, 1),
    ]


def test_integer_vectors_are_deduplicated_and_summed_without_precision_loss(spark):
    vectors = [
        [2**63 - 1, -(2**63), -1],
        [2**63 - 2, -(2**63), -1],
        [2**63 - 2, -(2**63), -1],
        [5],
    ]
    distinct = distinct_vectors(
        spark.createDataFrame(
            [(vector,) for vector in vectors], "embedding array<long>"
        )
    )
    assert (distinct.n, distinct.exact_sums()) == (3, [2**64 + 2, -(2**64), -2])


def test_deduplication_treats_signed_zeros_and_padding_as_equal(spark):
    assert distinct_vectors(table(spark, [[1.0, 0.0], [1.0, -0.0], [1.0]])).n == 1


def test_whitened_vectors_have_identity_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = 1e9 + rng.standard_normal((300, 50)) @ rng.standard_normal((50, 50))
    df = with_conflicting_columns(
        table(spark, [*vectors.tolist(), None, [nan]]).selectExpr("*", "1 AS vector")
    )
    result = whiten_embeddings(df, components=6)
    *whitened, null_result, nan_result = (
        row.embedding for row in result.orderBy("vec_id").collect()
    )
    assert result.columns == df.columns and null_result is None and nan_result is None
    assert np.abs(np.cov(np.array(whitened).T, bias=True) - np.eye(6)).max() < 1e-12
