"""Equi-joins for enrichment, filtering and counting.

Broadcasts are always based on size. Spark broadcasts a side whose files or shuffle output are small,
and a `MaterializedTable` is broadcast if its measured size is small. All other joins are shuffle joins,
structured so that adaptive execution can split a hot key across many tasks.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct

from touchline.functions.text import quoted
from touchline.operators.bloom import BloomFilter
from touchline.operators.columns import drop_null_rows
from touchline.operators.family import TableFamily, union_all
from touchline.runtime import (
    MaterializedTable,
    prepare_lookup_table,
    measure,
    get_max_rows_per_task,
)

# Any key outside the N most frequent accounts for at most 1/N of the rows.
MAX_HOT_KEYS = 10_000


class Dimension(NamedTuple):
    """A dimension table with a unique `key`, the fact table's `foreign_key`, and the `label` to add to the facts."""

    table: DataFrame
    key: str
    foreign_key: str
    label: Column


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, group_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's row in `summary_df` using null-safe equality.

    If `group_keys` is empty, the single summary row is attached as a scalar subquery.
    """
    if not group_keys:
        summary_subquery = summary_df.select(struct("*")).scalar()
        return (
            df.withColumn("_summary", summary_subquery)
            .select("*", "_summary.*")
            .drop("_summary")
        )
    key_aliases = {name: f"_key_{name}" for name in group_keys}
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in key_aliases.items()
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table, preserving the column order of `df`. Null join keys never match.

    Spark splits a hot key only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A lookup that was just grouped by its key breaks the first condition.
    The null-safe comparison forces dedicated shuffles for the join, which satisfies both.
    """
    return join_group_summary(df, drop_null_rows(lookup_df, on), on, how)


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, but handle skew in `df` regardless of downstream operators. Lookup keys must be unique.

    A small lookup is broadcast. Otherwise the keys of `df` are counted: rows with hot keys are joined to their
    subset of the lookup without a shuffle, and the remaining rows use a shuffle join.
    """
    full_lookup = measure(lookup_df)
    if full_lookup.fits_broadcast():
        return lookup_join(df, full_lookup.for_join(), on, how)
    key_counts_df = (
        df.groupBy(*on)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > get_max_rows_per_task(df.sparkSession))
    )
    hot_keys_df = key_counts_df.orderBy(desc("_rows")).limit(MAX_HOT_KEYS)
    hot_lookup_df = prepare_lookup_table(
        lookup_join(hot_keys_df, full_lookup.table.withColumn("_found", lit(True)), on)
    )
    hot_joined_df = join_group_summary(
        df, hot_lookup_df if how == "left" else hot_lookup_df.filter("_found"), on
    ).drop("_rows", "_found")
    return hot_joined_df.unionByName(
        lookup_join(
            join_group_summary(df, hot_lookup_df, on, "left_anti"),
            full_lookup.for_join(),
            on,
            how,
        )
    )


def semi_join_keys(
    df: DataFrame, keys: DataFrame | MaterializedTable, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is in `keys`. Materialized keys use a `KeySet` to filter `df` before any shuffle."""
    if isinstance(keys, MaterializedTable):
        return KeySet(keys, on).keep(df)
    return df.join(keys, list(on), "left_semi").selectExpr(*map(quoted, df.columns))


def anti_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is not in `keys`."""
    return df.join(keys, list(on), "left_anti").selectExpr(*map(quoted, df.columns))


class KeySet:
    """A materialized set of `keys`, of any size, used to filter tables at scan time.

    The keys are broadcast if they fit. Otherwise a Bloom filter of bounded size is broadcast instead, and only
    the rows that pass it are shuffled. Each action broadcasts its own copy, so the size limits are shared among
    `readers`, the number of actions that use the set concurrently.
    """

    def __init__(self, keys: MaterializedTable, on: Sequence[str], readers: int = 1):
        self.keys = keys
        self.on = on
        self._readers = readers
        self._sent_whole = keys.fits_broadcasts(readers)

    @cached_property
    def _bloom(self) -> BloomFilter | None:
        keys_df = self.keys.table.select(*self.on)
        return (
            None
            if self._sent_whole
            else BloomFilter.of(keys_df, self.keys.rows, self._readers)
        )

    def keep(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return exactly the rows whose key is in the set. Pass `on` if `df` names its key columns differently."""
        on = on or self.on
        prefiltered_df = self._bloom.thin(df, on) if self._bloom else df
        keys_df = self.keys.table.hint("broadcast" if self._sent_whole else "merge")
        return semi_join_keys(prefiltered_df, keys_df.select(*self.on).toDF(*on), on)

    def keep_each(self, tables: TableFamily) -> TableFamily:
        """Filter several wide tables like `keep`, without shuffling full rows even when most of them match.

        Only the key columns are shuffled, to find the unmatched keys. A row rejected by a Bloom filter of those
        keys is guaranteed to match, so `keep` only needs the few keys in the set that are false positives.
        """
        if not self._sent_whole:
            table_keys_df = union_all(
                df.select(*self.on) for df in tables.values()
            ).distinct()
            unmatched_keys = measure(
                anti_join_keys(table_keys_df, self.keys.table.hint("merge"), self.on)
            )
            if bloom := BloomFilter.of(
                unmatched_keys.table, unmatched_keys.rows, self._readers
            ):
                false_positives = KeySet(
                    measure(bloom.thin(self.keys.table, self.on)),
                    self.on,
                    self._readers,
                )
                return {
                    name: bloom.ruled_out(df, self.on).union(false_positives.keep(df))
                    for name, df in tables.items()
                }
        return {name: self.keep(df) for name, df in tables.items()}

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop most non-matching rows before a shuffle join with the keys, using only a broadcast."""
        if self._bloom:
            return self._bloom.thin(df, self.on)
        return self.keep(df) if self._sent_whole else df


def enrich_dimensions(
    facts_df: DataFrame, dimensions: Iterable[Dimension], how: str = "left"
) -> DataFrame:
    """Add each dimension's label to the facts. Unmatched rows get a null label, or are dropped if `how` is "inner"."""
    for dimension_df, key, foreign_key, label in dimensions:
        labels_df = dimension_df.select(col(key).alias("_id"), label)
        facts_df = facts_df.join(labels_df, col(foreign_key) == col("_id"), how).drop(
            "_id"
        )
    return facts_df


def build_entity_id_lookup(
    entities_df: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    """Return one row per name, with its highest id and the number of `candidates` sharing that name."""
    return entities_df.groupBy(name_column).agg(
        F.max(id_column).alias(id_column), count("*").alias("candidates")
    )


def attach_entity_id(
    df: DataFrame, entities_df: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    """Prepend the entity id for each row's name. Ambiguous matches are counted in `candidates` and never add rows."""
    joined_df = lookup_join(
        df, build_entity_id_lookup(entities_df, name_column, id_column), [name_column]
    )
    return joined_df.selectExpr(
        *map(quoted, [id_column, *df.columns]), "coalesce(candidates, 0) AS candidates"
    )


def key_overlap_join(
    left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]
) -> DataFrame:
    """Return each key present on both sides, with the number of `joined_rows` an inner join would produce for it.

    Both sides are pre-aggregated, so duplicate keys never cause a many-to-many fan-out.
    """
    left_counts = left.groupBy(*left_on).agg(count("*").alias("_left"))
    right_counts = (
        right.select(*right_on)
        .toDF(*left_on)
        .groupBy(*left_on)
        .agg(count("*").alias("_right"))
    )
    return left_counts.join(right_counts, list(left_on)).select(
        *left_on, expr("_left * _right AS joined_rows")
    )
