"""Forward selection among many regressors in a single pass over the data.

The models at every step are derived from the centred cross-products of all candidates. Dozens of candidates require
over a thousand aggregates, too many for Spark's code generation, so each task uses matrix multiplication instead.
Partial results are merged with the pairwise update of Chan, Golub and LeVeque (1979).
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType, StructType

from touchline.functions.text import quoted
from touchline.operators.regression.moments import CONSTANT_TOLERANCE, solve_centred

# Candidates within TIE_TOLERANCE of the best R-squared are tied. A candidate is treated as collinear
# when the unexplained fraction of its variance is below COLLINEARITY_TOLERANCE.
TIE_TOLERANCE = 1e-9
COLLINEARITY_TOLERANCE = 1e-11
TASKS_PER_MERGE = 256


class Moments(NamedTuple):
    """The count, means and centred cross-products of a set of rows."""

    n: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        # Subtract the first row so that constant columns become exactly zero.
        shifted = rows - rows[0]
        centred = shifted - shifted.mean(axis=0)
        return cls(
            len(rows), rows[0] + shifted.mean(axis=0), (centred.T @ centred).ravel()
        )

    def merge(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.means - self.means
        correction = np.outer(delta, delta).ravel() * (self.n / n * other.n)
        return Moments(
            n,
            self.means + delta * (other.n / n),
            self.products + other.products + correction,
        )


def compute_wide_moments(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute `n`, `means` and the full `products` matrix per non-null `by`, over rows where all `columns` are finite."""
    value_cols = [
        col(quoted(name)).cast("double").alias(f"_{i}")
        for i, name in enumerate(columns)
    ]
    values_df = df.select(by, *value_cols)
    array_type = ArrayType(DoubleType())
    schema = (
        StructType([values_df.schema[0]])
        .add("n", "long")
        .add("means", array_type)
        .add("products", array_type)
    )

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[object, Moments] = {}
        for batch in batches:
            for group_key, group_pdf in batch[
                np.isfinite(batch.iloc[:, 1:]).all(axis=1)
            ].groupby(by):
                batch_moments = Moments.of(group_pdf.iloc[:, 1:].to_numpy())
                totals[group_key] = (
                    totals[group_key].merge(batch_moments)
                    if group_key in totals
                    else batch_moments
                )
        if totals:
            yield pd.DataFrame(
                [(group_key, *total) for group_key, total in totals.items()],
                columns=schema.names,
            )

    def merge_partials(partials_pdf: pd.DataFrame) -> pd.DataFrame:
        total = reduce(
            Moments.merge,
            map(
                Moments,
                partials_pdf["n"],
                partials_pdf["means"],
                partials_pdf["products"],
            ),
        )
        return pd.DataFrame([(partials_pdf[by].iloc[0], *total)], columns=schema.names)

    partials_df = values_df.mapInPandas(aggregate_partition, schema).selectExpr(
        "*", f"spark_partition_id() DIV {TASKS_PER_MERGE} AS _merge"
    )
    return (
        partials_df.groupBy(by, "_merge")
        .applyInPandas(merge_partials, schema)
        .groupBy(by)
        .applyInPandas(merge_partials, schema)
    )


def forward_selection(
    df: DataFrame,
    y: str,
    candidates: Sequence[str],
    by: str,
    max_steps: int,
    baseline: Sequence[str] = (),
    min_gain: float = 1e-6,
) -> DataFrame:
    """Return the `term` that increases `r_squared` most for each group and `step`.

    Also returns `baseline_r_squared`, computed on the same `n` rows. Ties are broken by name, in ascending order.
    Selection stops when no candidate gains more than `min_gain`. A group is skipped if `y` is constant, or if a
    model with `max_steps` predictors would have no residual degrees of freedom.
    """
    names = sorted(candidates)
    moments_df = compute_wide_moments(df, [*names, *baseline, y], by).where(
        col("n") >= max_steps + 2
    )
    schema = (
        StructType([moments_df.schema[0]])
        .add("step", "integer")
        .add("term", "string")
        .add("n", "long")
    )
    schema = schema.add("r_squared", "double").add("baseline_r_squared", "double")

    def select_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for group_key, n, means, products in batch.itertuples(index=False):
                gram = products.reshape(len(means), -1)
                baseline_fit = solve_centred(
                    n, means[len(names) :], gram[len(names) :, len(names) :]
                )
                selection_path = (
                    _path(n, means, gram, len(names), min_gain)
                    if baseline_fit.sst
                    else ()
                )
                for step, (term_index, r_squared) in zip(
                    range(1, max_steps + 1), selection_path
                ):
                    rows.append(
                        (
                            group_key,
                            step,
                            names[term_index],
                            n,
                            r_squared,
                            1 - baseline_fit.sse / baseline_fit.sst,
                        )
                    )
            yield pd.DataFrame(rows, columns=schema.names)

    return moments_df.mapInPandas(select_terms, schema)


def _path(
    n: int, means: np.ndarray, gram: np.ndarray, num_candidates: int, min_gain: float
) -> Iterator[tuple[int, float]]:
    """Yield the best candidate's index and the resulting R-squared at each selection step.

    The first `num_candidates` variables are candidates and the last is the target. Each selected candidate is
    partialled out of the remaining variables.
    """
    total_ss, residual_gram = np.diag(gram), gram
    noise_floor = np.maximum(
        COLLINEARITY_TOLERANCE * total_ss, n * (CONSTANT_TOLERANCE * means) ** 2
    )[:num_candidates]
    while True:
        residual_ss = np.diag(residual_gram)[:num_candidates]
        gains = np.divide(
            residual_gram[:num_candidates, -1] ** 2,
            residual_ss * total_ss[-1],
            out=np.zeros(num_candidates),
            where=residual_ss > noise_floor,
        )
        if gains.max() <= min_gain:
            return
        best_index = int(
            np.argmax((gains >= gains.max() - TIE_TOLERANCE) & (gains > 0))
        )
        residual_gram = (
            residual_gram
            - np.outer(residual_gram[best_index], residual_gram[best_index])
            / residual_gram[best_index, best_index]
        )
        yield best_index, min(1 - residual_gram[-1, -1] / total_ss[-1], 1.0)
