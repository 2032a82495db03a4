"""Build a trie of conversation prefixes to measure the savings from prefix caching or shared training samples.

Building a trie level by level takes one shuffle per turn of the longest conversation. The van Emde Boas
recursion halves the height instead: every sequence is split at half depth, and the prefix is identified by a digest.
The upper halves form one trie, and the lower halves form a forest rooted at those ids. The halves are independent,
so they share one DataFrame, which is split recursively until only single turns remain. Each forest's totals are
then added to its root and the root's ancestors in the corresponding upper half. Any two nodes on a path are
separated by exactly one cut, so every node counts each of its descendants once.

Row size is bounded regardless of conversation length. Turns are packed into runs of bounded length, runs are
packed into higher-level runs, and a run is expanded only when the recursion reaches its level.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    left,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from touchline.llm.batches import Batches
from touchline.llm.words import word_count
from touchline.operators.joins import join_group_summary, skewed_lookup_join
from touchline.operators.prefix_sums import with_ordinals
from touchline.runtime import materialize_iteration_state, prepare_lookup_table

NODE_ID_BYTES = 16
IDS_PER_CHUNK = 1024
TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """`nodes` has one row per distinct prefix. `paths` maps each `conv_id` and `depth` to its `node`."""

    nodes: DataFrame
    paths: DataFrame


def build_turn_sequences(conversations: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` to each turn's `depth`, `symbol` and number of `words`.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, and duplicate rows count as separate turns. The symbol is a digest of the role and the full text. Every
    conversation also gets a root row at depth 0. Rows with a null `conv_id` and extra columns are ignored.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    rows = conversations.select(
        col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")
    )
    rows = rows.filter(isnotnull("conv_id"))
    # Only shuffle the text when it is needed as a tiebreaker.
    tied_turns = prepare_lookup_table(
        rows.groupBy("conv_id", "turn").agg(count("*").alias("rows")).filter("rows > 1")
    )
    turns = join_group_summary(rows, tied_turns, ["conv_id", "turn"], "left").select(
        "conv_id",
        "turn",
        when(isnotnull("rows"), struct("role", "text")).alias("tie"),
        _truncated_digest(concat(octet_length("role"), lit(":"), "role", "text")).alias(
            "symbol"
        ),
        word_count().alias("words"),
    )
    numbered_turns = with_ordinals(
        materialize_iteration_state(turns), "depth", ["turn", "tie"], ["conv_id"]
    )
    root = struct(
        lit(0).cast("long").alias("depth"),
        _truncated_digest(lit("")).alias("symbol"),
        lit(0).alias("words"),
    )
    entries = array_compact(
        array(when(col("depth") == 1, root), struct("depth", "symbol", "words"))
    )
    return numbered_turns.select("conv_id", inline(entries))


def build_trie(sequences: DataFrame, run_length: int = 512) -> PrefixTrie:
    """Build a trie from `build_turn_sequences` output, or rows with the same schema and contiguous depths from 0.

    Each node has its id (`node`), `parent`, `depth`, the minimum `conv_id` passing through it and the same for its
    parent (`parent_conv_id`). It also has `n_convs`, `n_children`, and the subtree totals `n_leaves` and
    `saved_tokens` (words saved by reading each turn once instead of once per conversation). `ends_sha256` hashes the
    sorted, comma-separated ids of the conversations that end at the node. Identical conversations share all nodes,
    a conversation with no turns ends at the root, and empty input produces no nodes. `run_length`, a power of two,
    limits the turns per row and affects only the node ids in the result.
    """
    if run_length < 2 or run_length & (run_length - 1):
        raise ValueError(f"The run length must be a power of two, not {run_length}")
    levels, height = _pack_sequences(sequences, run_length)
    empty_cuts_expr = "CAST(array() AS ARRAY<STRUCT<node: BINARY, depth: BIGINT, height: BIGINT>>) AS cuts"
    segments = levels[-1].selectExpr(
        "*", "binary('') AS top", "binary(NULL) AS bottom", empty_cuts_expr
    )
    edges = materialize_iteration_state(
        _build_edges_by_bisection(
            segments, height, run_length ** (len(levels) - 1), levels[:-1], run_length
        )
    )

    nodes = materialize_iteration_state(_merge_edges_into_nodes(edges))
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    # A parent whose conversations all continue to one child shares its conv_id, so only look up the other parents.
    enriched_nodes = (
        nodes.drop("cuts").join(child_counts, "node", "left").fillna({"n_children": 0})
    )
    branch_nodes = enriched_nodes.filter(
        "n_children > 1 OR n_children = 1 AND n_ends > 0"
    )
    branch_nodes = branch_nodes.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )

    paths = edges.select("conv_id", "depth", "node")
    for node_summary in (
        _sum_detached_subtrees(nodes, paths, run_length),
        _end_digests(edges),
    ):
        enriched_nodes = enriched_nodes.join(node_summary, "node", "left")
    enriched_nodes = skewed_lookup_join(
        enriched_nodes, branch_nodes, ["parent"]
    ).select(
        "conv_id",
        "depth",
        when(col("depth") > 0, coalesce("parent_conv_id", "conv_id")).alias(
            "parent_conv_id"
        ),
        "n_convs",
        "n_children",
        *[
            (col(name) + zeroifnull(f"{name}_below")).alias(name)
            for name in TOTAL_COLUMNS
        ],
        coalesce("ends_sha256", lit(sha256().hexdigest())).alias("ends_sha256"),
        "node",
        when(col("depth") > 0, col("parent")).alias("parent"),
    )
    return PrefixTrie(enriched_nodes, paths)


def _pack_sequences(
    sequences: DataFrame, run_length: int
) -> tuple[list[DataFrame], int]:
    """Pack turns into a hierarchy of runs, up to one row per conversation. Return the levels and the trie height."""

    def pack_runs(rows: DataFrame, span: int) -> DataFrame:
        start = expr(f"depth - depth % {span * run_length}").alias("start")
        sorted_symbols = sort_array(collect_list(struct("depth", "symbol", "words")))
        return rows.groupBy("conv_id", start).agg(
            sorted_symbols.alias("symbols"), F.max("last").alias("last")
        )

    observation = Observation()
    base_level = pack_runs(
        sequences.selectExpr("conv_id", "depth", "symbol", "words", "depth AS last"), 1
    )
    levels = [
        materialize_iteration_state(
            base_level.observe(observation, F.max("last").alias("deepest"))
        )
    ]
    # The height must exceed the longest sequence so that every node falls on a cut, where it is assigned its id.
    height = 1 << ((observation.get["deepest"] or 0) + 1).bit_length()
    while run_length ** len(levels) < height:
        digest = _truncated_digest(_concat_symbols(col("symbols"))).alias("symbol")
        rows = levels[-1].select(
            "conv_id",
            col("start").alias("depth"),
            digest,
            lit(0).alias("words"),
            "last",
        )
        levels.append(pack_runs(rows, run_length ** len(levels)))
    return levels, height


def _build_edges_by_bisection(
    segments: DataFrame,
    height: int,
    span: int,
    levels: Sequence[DataFrame],
    run_length: int,
) -> DataFrame:
    """Recursively bisect segments of the given `height` into trie edges. Each entry in `symbols` covers `span` turns.

    `top` is a segment's parent node, and `bottom` is its last node if it spans the full height. `cuts` lists the
    roots of the forests that contain the segment.
    """
    if height == span > 1:
        expanded = segments.drop("symbols").join(
            levels[-1].drop("last"), ["conv_id", "start"]
        )
        return _build_edges_by_bisection(
            expanded, height, span // run_length, levels[:-1], run_length
        )
    if height == 1:
        edge_exprs = [
            "start AS depth",
            "bottom AS node",
            "top AS parent",
            "symbols[0].words AS words",
        ]
        return segments.selectExpr(
            "conv_id", *edge_exprs, "start = last AS is_end", "cuts"
        )

    half = height // 2
    symbols_per_half = height // 2 // span
    head = F.slice("symbols", 1, symbols_per_half)
    tail = F.slice("symbols", symbols_per_half + 1, symbols_per_half)
    reaches_cut = col("last") >= col("start") + (half - 1)
    with_cut_ids = segments.withColumn(
        "cut",
        when(reaches_cut, _truncated_digest(concat("top", _concat_symbols(head)))),
    )
    root = expr(f"struct(cut AS node, start + {half - 1} AS depth, {half}L AS height)")

    def build_segment(
        start: Column, symbols: Column, top_col: str, bottom_col: str, cuts: Column
    ) -> Column:
        fields = {
            "start": start,
            "symbols": symbols,
            "top": col(top_col),
            "bottom": col(bottom_col),
            "cuts": cuts,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    upper = build_segment(col("start"), head, "top", "cut", col("cuts"))
    lower = build_segment(
        col("start") + half, tail, "cut", "bottom", array_append("cuts", root)
    )
    halves = with_cut_ids.select("conv_id", "last", inline(array(upper, lower))).filter(
        "start <= last"
    )
    return _build_edges_by_bisection(halves, half, span, levels, run_length)


def _merge_edges_into_nodes(edges: DataFrame) -> DataFrame:
    """Aggregate edges into one row per node, including the node's own contribution to the subtree totals."""
    nodes = edges.groupBy("node", "parent", "depth", "words", "cuts").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if("is_end").alias("n_ends"),
    )
    node_metrics = {
        "n_leaves": expr("bigint(n_ends = n_convs)"),
        "saved_tokens": expr("(n_convs - 1) * words"),
    }
    return nodes.withColumns(node_metrics).drop("words")


def _sum_detached_subtrees(
    nodes: DataFrame, paths: DataFrame, run_length: int
) -> DataFrame:
    """Compute descendant totals for each internal `node` by summing the forests split off below it.

    Any conversation through a forest's root contains its ancestors, so a join on depth replaces a tree traversal.
    """
    sum_exprs = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    forest_members = nodes.select("conv_id", *TOTAL_COLUMNS, inline("cuts"))
    forest_totals = forest_members.groupBy("node", "depth", "height").agg(
        F.min("conv_id").alias("conv_id"), *sum_exprs
    )
    depth_ranges = forest_totals.withColumn(
        "first", expr(f"explode(sequence(depth - height + 1, depth, {run_length}))")
    )
    ancestor_depth = expr(
        f"explode(sequence(first, least(first + {run_length - 1}, depth))) AS depth"
    )
    contributions = depth_ranges.repartition("conv_id", "first").select(
        "conv_id", ancestor_depth, *TOTAL_COLUMNS
    )
    ancestor_totals = (
        contributions.groupBy("conv_id", "depth")
        .agg(*sum_exprs)
        .join(paths, ["conv_id", "depth"])
    )
    return ancestor_totals.groupBy("node").agg(
        *[F.sum(name).alias(f"{name}_below") for name in TOTAL_COLUMNS]
    )


def _end_digests(edges: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for each `node` where a conversation ends.

    The ids are sorted and serialized into chunks in parallel. SHA-256 is sequential, so each node's chunks are then
    streamed through a single hasher, one batch at a time.
    """
    terminal_edges = edges.filter("is_end").select("node", "conv_id")
    sorted_edges = terminal_edges.repartitionByRange(
        "node", "conv_id"
    ).sortWithinPartitions("node", "conv_id")
    chunked = sorted_edges.withColumn(
        "chunk", expr(f"monotonically_increasing_id() DIV {IDS_PER_CHUNK}")
    )
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = chunked.groupBy("node", "chunk").agg(
        F.min("conv_id").alias("first"), ids.alias("ids")
    )

    def hash_node_chunks(
        node: bytes, node_chunks: Iterable[tuple[bytes, bytes]]
    ) -> dict:
        hasher = sha256()
        for index, (_, chunk) in enumerate(node_chunks):
            hasher.update(b"," + chunk if index else chunk)
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    def hash_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (
            hash_node_chunks(node, node_chunks)
            for node, node_chunks in groupby(rows, itemgetter(0))
        )
        while digest_batch := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(digest_batch)

    chunks_by_node = (
        chunks.repartition("node")
        .sortWithinPartitions("node", "first")
        .select("node", "ids")
    )
    return chunks_by_node.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def _concat_symbols(symbols: Column) -> Column:
    return array_join(symbols["symbol"].cast("array<string>"), "").cast("binary")


def _truncated_digest(content: Column) -> Column:
    return unhex(left(sha2(content, 256), lit(2 * NODE_ID_BYTES)))
