"""Missing-value imputation. Existing values are never overwritten, and no rows are added or dropped."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, create_map, expr, lit, max_by, struct

from touchline.functions.casts import nan_to_null_sql
from touchline.functions.text import quoted
from touchline.operators.columns import drop_null_rows
from touchline.operators.joins import lookup_join
from touchline.runtime import MaterializedTable

FillRules = Mapping[str, Sequence[str]]


def coalesce_fill(df: DataFrame, rules: FillRules) -> DataFrame:
    """Fill each target column in `rules` from its first fallback column that is neither null nor NaN."""

    def build_fill_expr(target: str) -> Column:
        target_type = df.schema[target].dataType.simpleString()
        source_exprs = [
            f"CAST({nan_to_null_sql(df.schema[name])} AS {target_type})"
            for name in (target, *rules[target])
        ]
        return expr(f"coalesce({', '.join(source_exprs)})")

    return df.withColumns({target: build_fill_expr(target) for target in rules})


def impute_age(
    df: DataFrame,
    age_column: str = "age",
    season_column: str = "season",
    birth_year_column: str = "born",
) -> DataFrame:
    """Fill a missing age with the season minus the year of birth."""
    return df.withColumn(
        age_column,
        expr(
            f"coalesce({nan_to_null_sql(df.schema[age_column])}, {quoted(season_column)} - {quoted(birth_year_column)})"
        ),
    )


def impute_from_reference(
    df: DataFrame, lookup: MaterializedTable, on: Sequence[str], rules: FillRules
) -> DataFrame:
    """Fill columns according to `rules` from the matching row of `lookup`, which must have one row per join key."""
    lookup_columns = [name for name in lookup.table.columns if name not in on]
    return coalesce_fill(lookup_join(df, lookup.for_join(), on), rules).drop(
        *lookup_columns
    )


def impute_from_learned_map(
    df: DataFrame, mapping: MaterializedTable, key: str, target: str
) -> DataFrame:
    """Fill `target` from a table mapping `key` to `target`. Missing values stay null for unmatched keys."""
    lookup = mapping._replace(
        table=mapping.table.select(key, target).toDF(key, "_mapped")
    )
    return impute_from_reference(df, lookup, [key], {target: ["_mapped"]})


def fill_incomplete_rows(
    df: DataFrame,
    targets: Sequence[str],
    lookups: Sequence[MaterializedTable],
    fill: Callable[[DataFrame], DataFrame],
    convert: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Impute `targets` from `lookups` using `fill`, which must be equivalent to `convert` on complete rows.

    Few rows have missing values, so when a lookup is too large to broadcast, only those rows are
    shuffled. Complete rows are read in a second scan and bypass the joins.
    """
    if all(lookup.fits_broadcast() for lookup in lookups):
        return fill(df)
    incomplete_df = df.filter(
        " OR ".join(
            f"{nan_to_null_sql(df.schema[target])} IS NULL" for target in targets
        )
    )
    return fill(incomplete_df).unionByName(convert(drop_null_rows(df, targets)))


def build_last_value_map(
    df: DataFrame, key: str, value: str, order_by: Sequence[str]
) -> DataFrame:
    """Map each non-missing key to its last non-missing value by `order_by`, even if another value is more frequent.

    Also returns per-key counts: `evidence_rows` (rows considered), `agreeing_rows` (rows with the
    selected value) and `value_count` (distinct values).
    """
    *leading_sort_keys, last_sort_key = order_by
    partial_agg = drop_null_rows(df, [key, value]).groupBy(
        key, value, *leading_sort_keys
    )
    partial_agg = partial_agg.agg(
        F.max(last_sort_key).alias(last_sort_key), count("*").alias("_rows")
    )
    value_stats_df = partial_agg.groupBy(key, value).agg(
        F.max(struct(*order_by)).alias("_last"), F.sum("_rows").alias("_rows")
    )
    return value_stats_df.groupBy(key).agg(
        max_by(value, "_last").alias(value),
        F.sum("_rows").alias("evidence_rows"),
        max_by("_rows", "_last").alias("agreeing_rows"),
        count("*").cast("int").alias("value_count"),
    )


def mark_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `was_missing` struct flagging null or NaN values, for later use by `fill_audit_metrics`."""
    flags_sql = ", ".join(
        f"{nan_to_null_sql(df.schema[name])} IS NULL AS {quoted(name)}"
        for name in columns
    )
    return df.withColumn("was_missing", expr(f"struct({flags_sql})"))


def fill_audit_metrics(
    columns: Sequence[str], required_columns: Sequence[str]
) -> list[Column]:
    """Build audit aggregates for a table imputed after `mark_missing`. Use with `agg`, or `observe` to avoid a scan.

    The metrics are `rows_in`, `rows_dropped` (rows with a null in `required_columns`) and `cells`:
    per-column counts of values that were missing, were filled, failed to parse and are still missing.
    """
    map_entries = []
    for name in columns:
        was_missing = f"was_missing.{quoted(name)}"
        is_missing = f"({quoted(name)} IS NULL)"
        counts_sql = f"""struct(
            count_if({was_missing}) AS missing_before,
            count_if({was_missing} AND NOT {is_missing}) AS filled,
            count_if(NOT {was_missing} AND {is_missing}) AS unreadable,
            count_if({is_missing}) AS missing_after)"""
        map_entries += [lit(name), expr(counts_sql)]
    missing_required_sql = " OR ".join(
        f"{quoted(name)} IS NULL" for name in required_columns
    )
    return [
        expr("count(1) AS rows_in"),
        expr(f"count_if({missing_required_sql}) AS rows_dropped"),
        create_map(*map_entries).alias("cells"),
    ]
