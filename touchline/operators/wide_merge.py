"""Multi-way full outer join of a table family."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from touchline.functions.casts import nan_to_null_sql
from touchline.functions.text import quoted, text_array
from touchline.operators.columns import drop_overlapping_columns, rename_columns
from touchline.operators.family import TableFamily, stack_tables
from touchline.operators.joins import join_group_summary
from touchline.operators.prefix_sums import with_prefix_sums
from touchline.runtime import (
    discarding_shuffles,
    materialize,
    measure,
    get_max_rows_per_task,
)


def deduplicate_columns(tables: TableFamily, keys: Sequence[str]) -> TableFamily:
    """Make the non-key column names unique across a table family.

    Columns of the first table are kept there and dropped from the others. A column shared only by
    later tables is kept in each, suffixed with the table name.
    """
    (base_name, base), *rest = tables.items()
    other_tables = {name: drop_overlapping_columns(df, base, keys) for name, df in rest}
    column_counts = Counter(
        column
        for df in other_tables.values()
        for column in df.columns
        if column not in keys
    )
    shared_columns = [column for column, count in column_counts.items() if count > 1]
    renamed = {
        name: rename_columns(df, {c: f"{c}_{name}" for c in shared_columns})
        for name, df in other_tables.items()
    }
    return {base_name: base, **renamed}


def wide_outer_merge(tables: TableFamily, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the null-safe full outer join of all tables on `keys`, and its row count.

    A chain of full outer joins would shuffle the growing result once per table. Instead, each table
    is left-joined to the distinct keys, so each is shuffled once and the wide rows are never shuffled.
    A skewed key whose output exceeds the per-task row limit is split into slices. No table is
    broadcast, even if its compressed files give it a small size estimate.
    """
    tables = deduplicate_columns(tables, keys)
    table_indices = range(len(tables))
    all_keys = stack_tables(tables, keys)
    row_limit = get_max_rows_per_task(all_keys.sparkSession)
    with discarding_shuffles(all_keys.sparkSession):
        spine = materialize(
            all_keys.groupBy(*keys)
            .agg(
                *[expr(f"count_if(table_no = {n}) AS _rows_{n}") for n in table_indices]
            )
            .withColumns(
                {
                    "_rows": expr(_combination_count_sql(table_indices)),
                    "_each": array([f"_rows_{n}" for n in table_indices]),
                }
            )
            .select(
                *keys, "_rows", expr(f"IF(_rows > {row_limit}, _each, NULL) AS _each")
            )
        )
    total_rows, max_key_rows = spine.agg(F.sum("_rows"), F.max("_rows")).first()
    if (max_key_rows or 0) > row_limit:
        return _merge_in_slices(spine, tables, keys, row_limit), total_rows
    merged = spine.select(*keys)
    for table in tables.values():
        merged = join_group_summary(merged, table.hint("merge"), keys, "left")
    return merged, total_rows or 0


def merged_missing_counts(tables: TableFamily, keys: Sequence[str]) -> DataFrame:
    """Count `total_rows` and `missing` values for each `column_name` of the merged table, without running the join.

    For a given key, a non-null value appears once per combination of the other tables' rows.
    """
    tables = deduplicate_columns(tables, keys)
    table_indices = range(len(tables))
    value_fields = [
        [field for field in df.schema if field.name not in keys]
        for df in tables.values()
    ]
    max_fields = max(map(len, value_fields))

    def build_non_null_flags(df: DataFrame) -> list[str]:
        flags = [
            f"{nan_to_null_sql(field)} IS NOT NULL"
            for field in df.schema
            if field.name not in keys
        ]
        flags += ["false"] * (max_fields - len(flags))
        return [*keys, *[f"{flag} AS _has_{i}" for i, flag in enumerate(flags)]]

    indexed_columns = [
        (n, i, field.name)
        for n in table_indices
        for i, field in enumerate(value_fields[n])
    ]
    counts_by_key = (
        stack_tables(tables, build_non_null_flags)
        .groupBy(*keys)
        .agg(
            *[expr(f"count_if(table_no = {n}) AS _rows_{n}") for n in table_indices],
            *[
                expr(f"count_if(table_no = {n} AND _has_{i}) AS _present_{n}_{i}")
                for n, i, _ in indexed_columns
            ],
        )
        .withColumn("_rows", expr(_combination_count_sql(table_indices)))
    )
    non_null_counts = [f"sum(IF({quoted(key)} IS NULL, 0, _rows))" for key in keys]
    non_null_counts += [
        f"sum(_rows DIV greatest(_rows_{n}, 1) * _present_{n}_{i})"
        for n, i, _ in indexed_columns
    ]
    column_names = text_array([*keys, *[name for _, _, name in indexed_columns]])
    return (
        counts_by_key.agg(
            expr("sum(_rows) AS total_rows"),
            expr(f"array({', '.join(non_null_counts)}) AS _present"),
        )
        .select(
            "total_rows",
            explode(map_from_arrays(column_names, "_present")).alias(
                "column_name", "present"
            ),
        )
        .selectExpr("column_name", "total_rows", "total_rows - present AS missing")
        .fillna(0)
    )


def _combination_count_sql(table_indices: range) -> str:
    return " * ".join(f"greatest(_rows_{n}, 1)" for n in table_indices)


def _merge_in_slices(
    spine: DataFrame, tables: TableFamily, keys: Sequence[str], row_limit: int
) -> DataFrame:
    """Join the tables, salting skewed keys with a slice id.

    Each table's rows for a skewed key are split into chunks. A slice combines one chunk from every
    table, so no slice is empty.
    """
    skewed_keys = measure(
        _plan_slice_grid(spine.filter("_each IS NOT NULL"), len(tables), row_limit)
    )
    merged = spine.filter("_each IS NULL").selectExpr(*keys, "0L AS _slice")
    merged = merged.union(
        skewed_keys.table.selectExpr(*keys, "explode(sequence(0, _slices - 1))")
    )
    for index, table in enumerate(tables.values()):
        columns = list(map(quoted, table.columns))
        tagged = join_group_summary(table, skewed_keys.for_join(), keys, "left")
        bucket = pmod(xxhash64(*columns), ceil(col("_each")[index] / row_limit))
        numbered = with_prefix_sums(
            tagged.filter("_each IS NOT NULL"),
            keys,
            bucket,
            columns,
            {"_lines": lit(1)},
        )
        # Slice ids are mixed-radix numbers with one digit per table. Replicate each row to every slice
        # whose digit for this table equals the row's chunk index.
        num_chunks = f"_parts_{index}"
        stride = f"_stride_{index}"
        replicated = numbered.selectExpr(
            "*", f"explode(sequence(0, _slices DIV {num_chunks} - 1)) AS _copy"
        )
        slice_id_sql = f"((_copy DIV {stride}) * {num_chunks} + _lines_before % {num_chunks}) * {stride} + _copy % {stride}"
        salted = tagged.filter("_each IS NULL").selectExpr(*columns, "0L AS _slice")
        salted = salted.union(replicated.selectExpr(*columns, slice_id_sql))
        merged = join_group_summary(
            merged, salted.hint("merge"), [*keys, "_slice"], "left"
        )
    return merged.drop("_slice")


def _plan_slice_grid(
    skewed_keys: DataFrame, table_count: int, row_limit: int
) -> DataFrame:
    """Add each table's chunk count and stride, such that a slice produces at most `row_limit` rows.

    The tables joined last are left unsplit where possible, to delay the join fan-out.
    """
    grid = skewed_keys.selectExpr("*", f"{row_limit}L AS _room", "1L AS _slices")
    for index in reversed(range(table_count)):
        num_rows = f"greatest(_each[{index}], 1)"
        num_chunks = f"_parts_{index}"
        grid = grid.selectExpr(
            "*",
            f"ceil({num_rows} / _room) AS {num_chunks}",
            f"_slices AS _stride_{index}",
        )
        remaining_capacity = expr(f"_room DIV ceil({num_rows} / {num_chunks})")
        grid = grid.withColumns(
            {"_room": remaining_capacity, "_slices": expr(f"_slices * {num_chunks}")}
        )
    return grid.drop("_room")
