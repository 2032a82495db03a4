"""DataFrame helpers shared across operators."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from touchline.runtime import prepare_lookup_table


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform value in the open interval (0, 1), deterministic across reruns and task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def sum_by_slot(counts: DataFrame, num_slots: int) -> np.ndarray:
    """Sum `count` by `slot` and collect the totals into a dense array of length `num_slots`."""
    totals = counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    dense = np.zeros(num_slots, np.int64)
    dense[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return dense


def text_digest() -> Column:
    """Return the SHA-256 of `text`, treating null as empty. Distinguishes rows that share a `doc_id`."""
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


def filter_by_document_keys(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Keep ("left_semi") or drop ("left_anti") the documents that match `keys` on `doc_id` and `digest`.

    The texts are shuffled only if the measured size of `keys` is too large to broadcast.
    """
    prefix = "listed" + "_" * max(map(len, documents.columns))
    lookup = prepare_lookup_table(
        keys.select(
            col("doc_id").alias(f"{prefix}id"), col("digest").alias(f"{prefix}digest")
        )
    )
    join_condition = col("doc_id").eqNullSafe(col(f"{prefix}id")) & (
        text_digest() == col(f"{prefix}digest")
    )
    return documents.join(lookup, join_condition, how)


def is_finite_vector(vector_col: str = "embedding") -> Column:
    """Return whether the vector is non-null and all its elements are finite numbers."""
    return forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )
