"""Key salting for skewed streaming joins, which adaptive query execution cannot optimize in a stateful query.

Hot keys are detected from historical data, and each gets a salt count proportional to its share of the rows.
Each stream row is assigned one of its key's salts, and the other side of the join is replicated for hot keys only.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr

from touchline.operators.joins import lookup_join
from touchline.runtime import MaterializedTable, materialize

# Multiple salts per task smooth out random imbalance in hash partitioning.
SALTS_PER_TASK = 4
# In pre-aggregated history, this column holds the number of input rows that each row represents.
LINE_COUNT_COLUMN = "_lines"


def find_hot_keys(
    history_df: DataFrame, join_keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the hot keys and their salt counts (`_salts`). There are fewer than SALTS_PER_TASK * `num_partitions`."""
    counts_df = history_df.groupBy(*join_keys).agg(
        (
            F.sum(LINE_COUNT_COLUMN)
            if LINE_COUNT_COLUMN in history_df.columns
            else count("*")
        ).alias("count")
    )
    num_salts = ceil(
        SALTS_PER_TASK
        * num_partitions
        * col("count")
        / counts_df.agg(F.sum("count")).scalar()
    )
    return counts_df.select(*join_keys, num_salts.cast("int").alias("_salts")).filter(
        "_salts > 1"
    )


def add_salt(
    df: DataFrame, hot_keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add a deterministic `_salt` based on `row_order`. Null keys never match, so they can go to any partition."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    salt = expr(
        f"IF({has_null_key}, hash(row_order), pmod(hash(row_order), coalesce(_salts, 1)))"
    )
    return (
        lookup_join(df, hot_keys_df, join_keys).withColumn("_salt", salt).drop("_salts")
    )


def replicate_per_salt(
    df: DataFrame, hot_keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per `_salt` value of its join key."""
    salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    return (
        lookup_join(df, hot_keys_df, join_keys)
        .withColumn("_salt", salts)
        .drop("_salts")
    )


class SpreadFeed(NamedTuple):
    """A stream (`lines`), historical data with the same keys (`traffic`) and the shuffle partition count (`tasks`)."""

    lines: DataFrame
    traffic: DataFrame
    tasks: int

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "SpreadFeed":
        """Apply `func` to both the stream and its historical data."""
        return self._replace(lines=func(self.lines), traffic=func(self.traffic))

    def look_up(
        self, lookup: MaterializedTable, join_keys: Sequence[str], how: str = "left"
    ) -> "SpreadFeed":
        """Join a static table, using a broadcast join if it is small and a salted sort-merge join otherwise."""
        joined_feed = self.transform(
            lambda df: lookup_join(df, lookup.for_join(), join_keys, how)
        )
        if lookup.fits_broadcast():
            return joined_feed
        hot_keys_df = broadcast(
            materialize(find_hot_keys(self.traffic, join_keys, self.tasks))
        )
        replicated_df = replicate_per_salt(lookup.table, hot_keys_df, join_keys).hint(
            "merge"
        )
        joined_df = lookup_join(
            add_salt(self.lines, hot_keys_df, join_keys),
            replicated_df,
            [*join_keys, "_salt"],
            how,
        )
        return joined_feed._replace(lines=joined_df.drop("_salt"))
