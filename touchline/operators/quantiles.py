"""Exact quantiles for groups of any size, and the binning and box plot summaries built on them.

Spark's `percentile` holds an entire group in the memory of one task. Here rows are reduced to counts
of distinct values, which are ranked bucket by bucket, so a task holds either one narrow bucket
or one row per bucket. Buckets that are still too large are split again.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
)

from touchline.functions.arithmetic import FINEST_LEVEL, value_bucket
from touchline.operators.columns import drop_null_rows
from touchline.operators.joins import join_group_summary
from touchline.runtime import (
    MaterializedTable,
    prepare_lookup_table,
    measure,
    get_max_rows_per_task,
)

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median": MEDIAN, "q3": Fraction(3, 4)}
WHISKER_IQR_FACTOR = 1.5

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the `frequency` of each distinct non-missing `value` in each group."""
    non_null_df = drop_null_rows(df, [value_col])
    return non_null_df.groupBy(*by, col(value_col).alias("value")).agg(
        count("*").alias("frequency")
    )


def exact_quantiles(
    counts_df: DataFrame, quantiles: Mapping[str, Fraction], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's `n` and named quantiles from `value_counts`, interpolating at position p * (n - 1)."""
    return _interpolate_quantiles(measure(counts_df), quantiles, by)


def quantile_bins(
    df: DataFrame,
    value_col: str,
    bin_col: str,
    q: int = 5,
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Assign each row a bin from 0 to q - 1, equal to the number of its group's quantile edges strictly below its value.

    Unlike `ntile`, equal values share a bin, and duplicate edges leave a bin empty. No value lies
    between an interpolated edge and the value just below it, so that value is used as the edge to avoid
    rounding error. With `exact=False` the edges come from a single-pass sketch. `df` is read twice.
    """
    probabilities = [Fraction(i, q) for i in range(1, q)]
    if exact:
        ranked_df = _with_ranks(
            measure(value_counts(df, value_col, by)), by, probabilities
        )
        edges_df = ranked_df.groupBy(*by).agg(
            array(*[_value_at_rank(_rank(p)) for p in probabilities]).alias("_edges")
        )
    else:
        approx_edges = percentile_approx(
            value_col, [float(p) for p in probabilities], SKETCH_ACCURACY
        )
        edges_df = df.groupBy(*by).agg(approx_edges.alias("_edges"))
    bin_index = sum(
        (col(value_col) > col("_edges")[i]).cast("int") for i in range(q - 1)
    )
    return (
        join_group_summary(df, prepare_lookup_table(edges_df), by, "left")
        .withColumn(bin_col, bin_index)
        .drop("_edges")
    )


def box_summary(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute box plot statistics: `n`, the quartiles, the whiskers and the count of `outliers`.

    The whiskers are the most extreme values within 1.5 * IQR of the quartiles, bounds included. For
    whole-number values, such as euros, the bounds are exact.
    """
    counts = measure(value_counts(df, value_col, by))
    whisker_range_sql = f"{WHISKER_IQR_FACTOR}D * (q3 - q1)"
    in_bounds_sql = (
        f"value BETWEEN q1 - {whisker_range_sql} AND q3 + {whisker_range_sql}"
    )
    return (
        join_group_summary(
            counts.table,
            prepare_lookup_table(_interpolate_quantiles(counts, QUARTILES, by)),
            by,
        )
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            expr(f"min(IF({in_bounds_sql}, value, NULL)) AS whisker_low"),
            expr(f"max(IF({in_bounds_sql}, value, NULL)) AS whisker_high"),
            expr(f"sum(IF({in_bounds_sql}, 0, frequency)) AS outliers"),
        )
    )


def _interpolate_quantiles(
    counts: MaterializedTable, quantiles: Mapping[str, Fraction], by: Sequence[str]
) -> DataFrame:
    def interpolate(probability: Fraction) -> Column:
        lower = _value_at_rank(_rank(probability)).cast("double")
        upper = coalesce(
            _value_at_rank(f"{_rank(probability)} + 1").cast("double"), lower
        )
        weight = expr(
            f"(max(_n) - 1) * {probability.numerator} % {probability.denominator} / {probability.denominator}"
        )
        return lower + weight * (upper - lower)

    ranked_df = _with_ranks(counts, by, list(quantiles.values()))
    return ranked_df.groupBy(*by).agg(
        F.max("_n").alias("n"),
        *[interpolate(p).alias(name) for name, p in quantiles.items()],
    )


def _rank(probability: Fraction) -> str:
    """Return SQL for the zero-based rank at or just below a quantile, using integer arithmetic."""
    return f"(_n - 1) * {probability.numerator} DIV {probability.denominator}"


def _value_at_rank(rank_sql: str) -> Column:
    return expr(f"min(IF(_up_to > {rank_sql}, value, NULL))")


def _with_ranks(
    counts: MaterializedTable, by: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Add the group size `_n` and cumulative count `_up_to`. Values away from the requested quantiles may be pruned."""
    values_df = counts.table.withColumn("_before", lit(0))
    needs_split = not counts.fits_one_task()
    partition_keys, group_size = list(by), F.sum("frequency").over(
        Window.partitionBy(*by)
    )

    def with_cumulative_counts(df: DataFrame, order_col: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                "_up_to": col("_before") + F.sum("frequency").over(window),
                "_n": group_size,
            }
        )

    for level in range(FINEST_LEVEL + 1):
        if not needs_split:
            break
        bucket_col = f"_bucket_{level}"
        values_df = values_df.withColumn(bucket_col, value_bucket("value", level))
        buckets = values_df.groupBy(*values_df.drop("value", "frequency").columns)
        buckets = with_cumulative_counts(
            buckets.agg(
                F.sum("frequency").alias("frequency"), count("*").alias("_values")
            ),
            bucket_col,
        )
        target_buckets = buckets.filter(
            " OR ".join(
                f"{_rank(p)} BETWEEN _up_to - frequency - 1 AND _up_to - 1"
                for p in probabilities
            )
        )
        partition_keys, group_size = [*partition_keys, bucket_col], col("_n")
        target_buckets = measure(
            target_buckets.selectExpr(
                *partition_keys, "_n", "_values", "_up_to - frequency AS _before"
            )
        )
        values_df = join_group_summary(
            values_df.drop("_before", "_n"),
            target_buckets.for_join().drop("_values"),
            partition_keys,
        )
        needs_split = not target_buckets.table.filter(
            col("_values") > get_max_rows_per_task(values_df.sparkSession)
        ).isEmpty()
    return with_cumulative_counts(values_df, "value")
