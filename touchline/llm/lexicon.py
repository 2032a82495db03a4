"""Compute values once per distinct text unit, such as a word, and sum them per document.

Word frequencies are heavily skewed, so a bounded number of frequent units is joined map-side.
Only the remaining rare units are shuffled, pre-aggregated into counts per document.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.types import StructField, StructType

from touchline.llm.batches import Batches, slice_batches, text_or_empty
from touchline.operators.joins import lookup_join
from touchline.runtime import materialize_iteration_state

# Splits texts and returns their units along with the source row index of each unit.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_FREQUENT_UNITS = 400_000
MAX_FREQUENT_UNIT_BYTES = 48
_SLICE_BYTES = 4 << 20


def count_units(
    documents: DataFrame, splitter: Splitter, condition: Column | None = None
) -> DataFrame:
    """Count each distinct `unit` in all documents (`occurrences`) and in those matching `condition` (`counted`)."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            units, rows = splitter(batch["text"])
            encoded = units.dictionary_encode()
            unit_ids = encoded.indices.to_numpy()
            num_distinct = len(encoded.dictionary)
            mask = batch["counted"].to_numpy(zero_copy_only=False)[rows]
            counts = np.bincount(unit_ids, minlength=num_distinct), np.bincount(
                unit_ids[mask], minlength=num_distinct
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], names=["unit", "occurrences", "counted"]
            )

    is_counted = lit(True) if condition is None else condition.eqNullSafe(True)
    df = documents.select(text_or_empty(), is_counted.alias("counted"))
    df = df.mapInArrow(count_per_batch, "unit string, occurrences long, counted long")
    return df.groupBy("unit").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("counted").alias("counted")
    )


def select_frequent_units(lexicon: DataFrame, limit: int) -> DataFrame:
    """Select at most `limit` short units from a materialized lexicon, using a frequency threshold to avoid a sort."""
    short_units = lexicon.filter(octet_length("unit") <= MAX_FREQUENT_UNIT_BYTES)
    frequency_bucket = floor(4 * log2("occurrences"))
    cumulative_count = 0
    for row in sorted(
        short_units.groupBy(frequency_bucket.alias("level")).count().collect(),
        reverse=True,
    ):
        cumulative_count += row["count"]
        if cumulative_count > limit:
            return short_units.filter(frequency_bucket > row["level"])
    return short_units


def sum_over_units(
    documents: DataFrame,
    keep_cols: Sequence[Column | str],
    splitter: Splitter,
    lexicon: DataFrame,
    sum_cols: Sequence[str],
    max_frequent_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """For each row of `documents`, return its `keep_cols` and the sum of each of `sum_cols` over its units.

    `lexicon` must be materialized and have a row for every unit in the texts. `max_frequent_units` limits how
    much of it is sent to each executor and does not affect the result.
    """
    frequent_lookup = (
        select_frequent_units(lexicon, max_frequent_units)
        .select("unit", *sum_cols)
        .toArrow()
    )
    frequent_units = frequent_lookup["unit"].combine_chunks()
    frequent_values = [
        np.append(frequent_lookup[name].to_numpy(), 0) for name in sum_cols
    ]

    def join_frequent_units(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            units, rows = splitter(batch["text"])
            unit_ids = (
                pc.index_in(units, frequent_units)
                .fill_null(len(frequent_units))
                .to_numpy()
            )
            sums = [
                np.bincount(rows, values[unit_ids], len(batch)).astype(values.dtype)
                for values in frequent_values
            ]
            null_unit_cols = [
                pa.nulls(len(batch), units.type),
                pa.nulls(len(batch), pa.int64()),
            ]
            names = ["row", "unit", "frequency", "carried", *sum_cols]
            document_sums = pa.record_batch(
                [batch["row"], *null_unit_cols, batch["carried"], *sums], names=names
            )
            yield document_sums

            rare_indices = np.flatnonzero(unit_ids == len(frequent_units))
            rare_units = pa.table(
                {
                    "row": batch["row"].take(rows[rare_indices]),
                    "unit": units.take(rare_indices),
                }
            )
            for counts in (
                rare_units.group_by(["row", "unit"], use_threads=False)
                .aggregate([([], "count_all")])
                .to_batches()
            ):
                null_cols = [
                    pa.nulls(len(counts), column.type)
                    for column in document_sums.columns[3:]
                ]
                yield pa.record_batch(
                    [counts["row"], counts["unit"], counts["count_all"], *null_cols],
                    names=names,
                )

    # Row IDs only need to be consistent within one task's output file, so task retries are safe.
    indexed_df = documents.select(
        monotonically_increasing_id().alias("row"),
        struct(*keep_cols).alias("carried"),
        text_or_empty(),
    )
    keep_schema = StructType(
        [StructField(f.name, f.dataType) for f in indexed_df.schema["carried"].dataType]
    )
    indexed_df = indexed_df.withColumn("carried", col("carried").cast(keep_schema))
    schema = StructType.fromDDL("row long, unit string, frequency long").add(
        "carried", keep_schema
    )
    for name in sum_cols:
        schema.add(name, lexicon.schema[name].dataType)
    partial_df = materialize_iteration_state(
        indexed_df.mapInArrow(join_frequent_units, schema)
    )

    rare_df = partial_df.filter("unit IS NOT NULL").select("row", "unit", "frequency")
    rare_df = lookup_join(rare_df, lexicon.select("unit", *sum_cols), ["unit"], "inner")
    rare_df = rare_df.groupBy("row").agg(
        *[F.sum(col("frequency") * col(c)).alias(f"rare_{c}") for c in sum_cols]
    )
    totals = [expr(f"{name} + coalesce(rare_{name}, 0) AS {name}") for name in sum_cols]
    return (
        partial_df.filter("unit IS NULL")
        .join(rare_df, "row", "left")
        .select("carried.*", *totals)
    )
