"""Candidate generation for a string similarity join, using length filtering and a positional segment index.

Strings are first bucketed into cells by block, their own length and each length they could match. A cell that is too
large for one task is either tiled or split on shared segments in the JVM, whichever replicates fewer rows. Each task
then recursively splits its cells until the groups are small. The index depth therefore adapts to skew: a common first
name or suffix costs one extra split, and the number of candidates per string barely grows with the input size.
Every similar pair is returned, with few false positives.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pandas_udf,
    posexplode,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from touchline.operators.family import union_all
from touchline.operators.joins import anti_join_keys
from touchline.operators.matching.segments import (
    Entries,
    Gap,
    HashedNames,
    cuts,
    generate_candidate_pairs,
    within_indel_distance,
)
from touchline.runtime import (
    MaterializedTable,
    materialize_iteration_state,
    measure,
    get_max_rows_per_task,
)

Batches = Iterator[pa.RecordBatch]

CANDIDATE_SCHEMA = "left_id long, right_id long, may_match boolean"
# Fall back to tiling an oversized cell after MAX_SHUFFLE_SPLITS splits, or if a split's fan-out would exceed MAX_CASES.
MAX_SHUFFLE_SPLITS = 4
MAX_CASES = 32
# Typical number of lengths a string can match, used to estimate the total row count across cells.
TYPICAL_LENGTHS = 10

_GAPS_TYPE = ArrayType(ArrayType(IntegerType()))
_SPLIT_SCHEMA = (
    StructType()
    .add("left", "integer")
    .add("right", "integer")
    .add("width", "integer")
    .add("gaps", _GAPS_TYPE)
)


def segment_join(texts_df: DataFrame, self_join: bool = False) -> DataFrame:
    """Return a superset of the (`left_id`, `right_id`) pairs in each `block` whose `name_score` exceeds its `threshold`.

    `texts_df` must have a non-empty `text`, a numeric `id` and `block`, `is_right` and `threshold`. Rows where
    `same_length` is true are only paired with strings of equal length. Set `self_join` if both sides hold the same
    strings, so that each pair is emitted in one direction only. The result may contain duplicate pairs. `may_match`
    is false for pairs that fail the indel distance filter.
    """
    (materialized, lengths), max_rows = measure_lengths(
        texts_df, "text"
    ), get_max_rows_per_task(texts_df.sparkSession)
    entries_df = _assign_length_cells(materialized.table, *lengths, self_join)
    entries_df, replicated_rows = (
        _limit_cell_size(entries_df, max_rows)
        if materialized.rows > max_rows
        else (entries_df, 0)
    )

    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    estimated_rows = TYPICAL_LENGTHS * materialized.rows + replicated_rows
    num_partitions = max(
        min(parallelism, math.ceil(2 * estimated_rows / max_rows)),
        estimated_rows // 2_000_000,
        1,
    )
    is_square = f"{self_join} AND left_length = right_length AS is_square"
    keyed_df = entries_df.selectExpr(
        "*", "xxhash64(left_length, right_length, drops, gaps) AS shape", is_square
    )
    return (
        keyed_df.repartition(num_partitions, "cell")
        .sortWithinPartitions("shape", "cell")
        .mapInArrow(_join_within_cells, CANDIDATE_SCHEMA)
    )


def measure_lengths(
    texts_df: DataFrame, column: str
) -> tuple[MaterializedTable, list[list[int]]]:
    """Materialize `texts_df` and, in the same pass, collect the distinct lengths of `column` per side (`is_right`)."""
    length_aggs = ", ".join(
        f"collect_set(IF(is_right = {side}, length({column}), NULL))"
        for side in ("false", "true")
    )
    observation = Observation()
    return (
        measure(
            texts_df.observe(observation, expr(f"array({length_aggs}) AS lengths"))
        ),
        observation.get["lengths"],
    )


def _assign_length_cells(
    texts_df: DataFrame,
    left_lengths: list[int],
    right_lengths: list[int],
    self_join: bool,
) -> DataFrame:
    """Explode each string into one row per compatible length on the other side, with that pair's `cell` and `gaps`."""
    length_range = "sequence(int(size * threshold / (200 - threshold)), int(ceil(size * (200 - threshold) / threshold)))"
    in_left_lengths, in_right_lengths = (
        f"other IN ({', '.join(map(str, [0, *lengths]))})"
        for lengths in (left_lengths, right_lengths)
    )
    length_exprs = (
        "IF(is_right, other, size) AS left_length",
        "IF(is_right, size, other) AS right_length",
    )
    length_pairs_df = (
        texts_df.selectExpr("*", "length(text) AS size")
        .selectExpr(
            "*", f"explode(IF(same_length, array(size), {length_range})) AS other"
        )
        .where(f"IF(is_right, {in_left_lengths}, {in_right_lengths})")
        .selectExpr(
            "*", *length_exprs, "int(threshold * (size + other) / 200) + 1 AS common"
        )
        .where(
            "common <= least(size, other)"
            + (" AND right_length <= left_length" if self_join else "")
        )
    )
    return length_pairs_df.selectExpr(
        "xxhash64(block, left_length, right_length) AS cell",
        *("id", "is_right", "text", "left_length", "right_length"),
        "size + other - 2 * common AS drops",
        "array(array(0, 0, left_length - common, right_length - common, common)) AS gaps",
    )


def _limit_cell_size(entries_df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Split or tile cells to roughly `max_rows` rows at most. Return the entries and the number of replicated rows."""
    finalized_dfs, replicated_rows = [], 0
    for remaining_splits in range(MAX_SHUFFLE_SPLITS, -1, -1):
        cell_sizes_df = entries_df.groupBy("cell", "gaps").agg(
            count("*").alias("rows"), count_if("is_right").alias("rights")
        )
        split_plans_df = (
            cell_sizes_df.where(col("rows") > max_rows)
            .withColumn("cuts", _plan_splits("gaps"))
            .drop("gaps")
        )
        tile_cost = expr(
            f"rights * ceil((rows - rights) / {max_rows}) + (rows - rights) * ceil(rights / {max_rows})"
        )
        split_cost = size("cuts") * col("rows")
        observation = Observation()
        should_split = split_cost.between(1, tile_cost) & lit(remaining_splits > 0)
        metrics = F.sum(when(should_split, split_cost).otherwise(tile_cost)).alias(
            "copies"
        ), F.max(should_split).alias("cut")
        oversized_cells = measure(split_plans_df.observe(observation, *metrics))
        if not oversized_cells.rows:
            return union_all([*finalized_dfs, entries_df]), replicated_rows
        # Drop cells with rows from only one side, since they produce no pairs.
        planned_df = entries_df.join(oversized_cells.for_join(), "cell").where(
            "rights BETWEEN 1 AND rows - 1"
        )
        finalized_dfs += [
            anti_join_keys(entries_df, oversized_cells.for_join(), ["cell"]),
            _tile_cells(planned_df.where(~should_split), max_rows),
        ]
        replicated_rows += observation.get["copies"]
        if not observation.get["cut"]:
            break
        entries_df = materialize_iteration_state(
            _split_cells(planned_df.where(should_split))
        )
    return union_all(finalized_dfs), replicated_rows


def _split_cells(planned_df: DataFrame) -> DataFrame:
    exploded_df = planned_df.select("*", posexplode("cuts").alias("case", "cut"))
    segment = expr("substring(text, 1 + IF(is_right, cut.right, cut.left), cut.width)")
    split_df = exploded_df.withColumns(
        {"cell": xxhash64("cell", "case", segment), "gaps": col("cut.gaps")}
    )
    return split_df.drop("rows", "rights", "cuts", "case", "cut")


def _tile_cells(planned_df: DataFrame, max_rows: int) -> DataFrame:
    """Salt each cell into a grid of tiles, replicating left strings across a grid row and right strings down a column."""
    num_buckets, num_other_buckets = (
        f"ceil(IF({side}, rights, rows - rights) / {max_rows})"
        for side in ("is_right", "NOT is_right")
    )
    salted_df = planned_df.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_buckets}) AS own",
        f"explode(sequence(0, {num_other_buckets} - 1)) AS theirs",
    )
    tile_key = expr(
        "xxhash64(cell, IF(is_right, theirs, own), IF(is_right, own, theirs))"
    )
    return salted_df.withColumn("cell", tile_key).drop(
        "rows", "rights", "cuts", "own", "theirs"
    )


@pandas_udf(ArrayType(_SPLIT_SCHEMA))
def _plan_splits(cells: pd.Series) -> pd.Series:
    def plan_cell_splits(gaps: tuple[Gap, ...]) -> list[dict]:
        return (
            [split._asdict() for split in cuts(gaps)]
            if gaps and gaps[0].fan_out() <= MAX_CASES
            else []
        )

    return pd.Series(
        [
            plan_cell_splits(tuple(Gap(*map(int, gap)) for gap in gaps))
            for gaps in cells
        ],
        dtype=object,
    )


def _join_within_cells(batches: Batches) -> Batches:
    """Yield candidate pairs per cell of a partition sorted by shape and cell, processing same-shape cells together."""
    for table in _align_batches_to_cells(batches):
        cell_ids, ids, is_right, shapes = (
            table[name].to_numpy() for name in ("cell", "id", "is_right", "shape")
        )
        texts = table["text"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(shapes)) + 1, len(table)]
        ):
            side_indices = [
                start + np.flatnonzero(is_right[start:stop] == side)
                for side in (False, True)
            ]
            side_indices = [
                indices[np.isin(cell_ids[indices], cell_ids[other_indices])]
                for indices, other_indices in (side_indices, side_indices[::-1])
            ]
            if not len(side_indices[0]):
                continue
            left, right = (
                Entries(
                    HashedNames(texts[indices]),
                    np.arange(len(indices)),
                    cell_ids[indices],
                )
                for indices in side_indices
            )
            for left_indices, right_indices in generate_candidate_pairs(
                left, right, tuple(Gap(*gap) for gap in table["gaps"][start].as_py())
            ):
                may_match = within_indel_distance(
                    left.names,
                    right.names,
                    left_indices,
                    right_indices,
                    table["drops"][start].as_py(),
                )
                columns = [
                    ids[side_indices[0][left_indices]],
                    ids[side_indices[1][right_indices]],
                    may_match,
                ]
                candidates = pa.record_batch(
                    columns, names=["left_id", "right_id", "may_match"]
                )
                yield (
                    candidates.filter(columns[0] > columns[1])
                    if table["is_square"][start].as_py()
                    else candidates
                )


def _align_batches_to_cells(batches: Batches) -> Iterator[pa.Table]:
    """Regroup record batches into tables that end on cell boundaries."""
    buffered = []
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1
        if len(boundaries):
            yield pa.Table.from_batches([*buffered, batch.slice(0, boundaries[-1])])
            buffered, batch = [], batch.slice(boundaries[-1])
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)
