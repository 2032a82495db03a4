"""Running totals and row numbers within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from touchline.functions.text import quoted
from touchline.operators.joins import join_group_summary
from touchline.runtime import prepare_lookup_table, materialize


def with_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add `NAME_before` (the sum over the group's preceding rows) and `NAME_total` for each amount.

    Rows are ordered by `bucket`, nulls last, and then by `order_by`. They are sorted only within their bucket, and
    only the bucket totals are combined in one task, so skewed groups are safe. `df` is read twice.
    """
    df = df.withColumn("_bucket", bucket)
    bucket_keys = [*by, "_bucket"]
    group_window = Window.partitionBy(*by)
    preceding_buckets = group_window.orderBy(asc_nulls_last("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    offsets_df = df.groupBy(*bucket_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets_df = offsets_df.select(
        *bucket_keys,
        *[
            zeroifnull(F.sum(name).over(preceding_buckets)).alias(f"{name}_before")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    return (
        join_group_summary(df, offsets_df, bucket_keys)
        .withColumns(prefix_sums)
        .drop("_bucket")
    )


def with_ordinals(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_by`, distributing large groups across tasks.

    Rows are range-partitioned, sorted and numbered within each partition. One summary row per group and partition
    then supplies the offset for those numbers. Tied rows must be interchangeable. `df` is read twice, once to sample
    the range boundaries.
    """
    # Sorting by source partition as well lets a range boundary fall inside a run of equal rows.
    sort_keys = [*by, *order_by, "_origin"]
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    id_exprs = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.drop("_origin").withColumns(id_exprs))

    range_keys = [*by, "_range"]
    range_stats_df = indexed_df.groupBy(*range_keys).agg(
        count("*").alias("_rows"), F.max("_id").alias("_last")
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range"))
    offsets_df = range_stats_df.select(
        *range_keys, (cumulative_rows - col("_last")).alias("_shift")
    )
    joined_df = join_group_summary(
        indexed_df, prepare_lookup_table(offsets_df), range_keys
    )
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"_id + _shift AS {quoted(output_col)}"
    )
