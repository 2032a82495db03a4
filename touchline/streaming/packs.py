"""A stream-stream join that keeps packs (arrays of rows) in the state store instead of individual rows.

Spark's join performs several state lookups and writes per row and per match. To reduce this overhead, each
micro-batch is packed by a hash bucket of the join key, the packs are joined on that bucket, and their rows are
exploded and matched by key. The bucket count affects only performance, never the result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from touchline.functions.text import quoted
from touchline.operators.columns import drop_null_rows

ROWS_PER_BUCKET = 1000
MIN_BUCKETS = 1024
BUCKETS_PER_TASK = 500
MAX_ROWS_PER_PACK = 256
HELD_BYTES = 32 << 20


def compute_bucket_count(num_history_rows: int) -> int:
    """Compute the bucket count from a feed's historical row count. Return 0 if there is no history."""
    return (
        max(MIN_BUCKETS, num_history_rows // ROWS_PER_BUCKET) if num_history_rows else 0
    )


def pack_rows_by_bucket(
    rows: DataFrame, bucket_expr: Column, num_partitions: int
) -> DataFrame:
    """Pack rows by `_bucket` into arrays of up to MAX_ROWS_PER_PACK. Each task flushes its buffer at HELD_BYTES."""

    def pack_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_batch = pa.concat_batches(batches).sort_by("_bucket")
        bucket_ids = sorted_batch["_bucket"].to_numpy()
        index_in_bucket = np.arange(len(bucket_ids)) - np.searchsorted(
            bucket_ids, bucket_ids
        )
        pack_starts = np.flatnonzero(index_in_bucket % MAX_ROWS_PER_PACK == 0)
        offsets = np.append(pack_starts, len(bucket_ids)).astype(np.int32)
        packed_rows = pa.ListArray.from_arrays(
            offsets, sorted_batch.drop_columns("_bucket").to_struct_array()
        )
        return pa.record_batch(
            [pa.array(bucket_ids[pack_starts]), packed_rows], names=["_bucket", "_rows"]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= HELD_BYTES:
                yield pack_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pack_batches(buffer)

    schema = (
        StructType()
        .add("_bucket", "long")
        .add("_rows", ArrayType(rows.schema.toNullable()))
    )
    return (
        rows.withColumn("_bucket", bucket_expr)
        .repartition(num_partitions, "_bucket")
        .mapInArrow(pack_partition, schema)
    )


def packed_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    period_col: str,
    buckets: int,
    num_partitions: int,
) -> DataFrame:
    """Inner join two streams using packed rows, falling back to a regular join if `buckets` is 0.

    The join keys in `on` must have the same types on both sides. Each value of the key `period_col` gets its own
    buckets, so they do not keep growing over time. The bucket count must not change across restarts.
    """
    output_cols = [*left.columns, *[name for name in right.columns if name not in on]]
    if not buckets:
        return left.join(right, on).selectExpr(*map(quoted, output_cols))
    bucket_expr = xxhash64(period_col, pmod(xxhash64(*on), lit(buckets)))
    num_partitions = max(num_partitions, buckets // BUCKETS_PER_TASK)
    packed_left_df, packed_right_df = (
        pack_rows_by_bucket(drop_null_rows(df, on), bucket_expr, num_partitions)
        for df in (left, right)
    )
    return (
        packed_left_df.toDF("_bucket", "_lefts")
        .join(packed_right_df, "_bucket")
        .selectExpr("explode(_lefts) AS _left", "_rows")
        .selectExpr("_left", "explode(_rows) AS _right")
        .filter(
            " AND ".join(f"_left.{quoted(name)} = _right.{quoted(name)}" for name in on)
        )
        .selectExpr(
            *[
                f"{'_left' if name in left.columns else '_right'}.{quoted(name)}"
                for name in output_cols
            ]
        )
    )
