"""Row-level change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    nanvl,
    nullif,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from touchline.functions.casts import is_float
from touchline.functions.text import quoted

INSERT, DELETE, UPDATE, UNCHANGED = CHANGE_TYPES = (
    "insert",
    "delete",
    "update",
    "unchanged",
)


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `change_type`, `changed_columns` and full `old` and `new` rows for each key in either snapshot.

    Keys must be unique and are matched exactly. In values, null, NaN and the empty string are treated as equal, and
    a column missing from a snapshot is treated as null. A column whose type changed to or from string is compared as
    a string. `changed_columns` is sorted, and is null except for updates.
    """
    snapshots = {"old": old, "new": new}
    left, right = (
        df.select(struct(*map(quoted, df.columns)).alias(side))
        for side, df in snapshots.items()
    )
    joined = left.join(
        right, [col("old")[key].eqNullSafe(col("new")[key]) for key in keys], "full"
    )

    def get_name_if_changed(name: str) -> Column:
        fields = {
            side: df.schema[name]
            for side, df in snapshots.items()
            if name in df.columns
        }
        as_string = any(
            isinstance(field.dataType, StringType) for field in fields.values()
        )
        before, after = (
            (
                _comparable_value(side, fields[side], as_string)
                if side in fields
                else lit(None)
            )
            for side in snapshots
        )
        return when(~before.eqNullSafe(after), lit(name))

    column_names = sorted({*old.columns, *new.columns})
    compared = joined.withColumn(
        "differing", array_compact(array(*map(get_name_if_changed, column_names)))
    )
    change_type = when(isnull("old"), INSERT).when(isnull("new"), DELETE)
    change_type = change_type.when(size("differing") > 0, UPDATE).otherwise(UNCHANGED)
    return compared.select(
        *[coalesce(col("new")[key], col("old")[key]).alias(key) for key in keys],
        change_type.alias("change_type"),
        when(change_type == UPDATE, col("differing")).alias("changed_columns"),
        "old",
        "new",
    )


def _comparable_value(side: str, field: StructField, as_string: bool) -> Column:
    value = col(side)[field.name]
    value = nanvl(value, lit(None)) if is_float(field) else value
    return nullif(value.cast("string"), lit("")) if as_string else value
