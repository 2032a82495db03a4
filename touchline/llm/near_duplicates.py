"""Near-duplicate detection using SuperMinHash LSH buckets, verified by exact Jaccard similarity of shingle sets.

Only the connected components (groups) are needed, so texts that are already connected need no comparison. This
keeps a bucket of thousands of near-duplicates from producing millions of pairs, without capping bucket size:

1. Deduplicate exact copies.
2. Assign each text that shares a bucket to a `family`, keyed by the lowest id in any of its buckets. Split each
   family into blocks of bounded size, and link all texts of a block in one task. This resolves most buckets.
3. If the buckets that still span multiple blocks and groups would need many probes, first count the shingles
   unique to each group. Prune texts with too many to reach the threshold, so pages that only share a template
   are never shuffled to other blocks. This cost check runs before each of the next two steps.
4. Probe a block of the bucket's leading group with one representative text from each group. This connects the
   blocks of a large family at linear cost.
5. Probe the bucket's other blocks with every text still outside its leading group. After this, any two texts
   in a bucket are either connected or have been compared.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from touchline.llm.batches import (
    Batches,
    slice_batches,
    lengths_to_offsets,
    text_or_empty,
)
from touchline.llm.frames import filter_by_document_keys, text_digest
from touchline.llm.superminhash import (
    compute_band_keys,
    hashed_shingle_sets,
    shingle_set,
    compute_signatures,
)
from touchline.llm.union_find import UnionFind, find_component_roots
from touchline.llm.words import mix64
from touchline.operators.joins import join_group_summary, skewed_lookup_join
from touchline.runtime import (
    MaterializedTable,
    materialize_iteration_state,
    prepare_lookup_table,
    measure,
)

# Fixed weight added to each text's shingle count, which limits the number of very short texts in a block.
_TEXT_WEIGHT = 64
# Up to this many comparisons per text, probing is cheaper than counting shingles to prune candidates.
_COMPARISON_BUDGET = 8


class SimilarityConfig(NamedTuple):
    """Settings for similarity matching and LSH candidate generation.

    With 40 bands of 6 rows, a pair with a similarity of 0.8 has about a 1 in 200,000 chance of sharing no bucket.
    `block_shingles` limits how much data one task compares at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    block_shingles: int = 1 << 17


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components, linking pairs whose Jaccard similarity is at least the threshold.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle size
    forms a single shingle. A text that is null or has no words has an empty shingle set and is never linked.

    Returns one row per id with `doc_id`, `n_shingles`, `component_id` (the lowest id in its component) and `kept`
    (whether `doc_id` equals `component_id`). Rows with the same id count as one document, using the text with the
    lowest SHA-256. Rows with a null id are excluded, empty input returns no rows, and other columns are ignored.
    """
    return _compute_groups(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. All columns and null-id rows are preserved."""
    groups = materialize_iteration_state(
        _compute_groups(documents, similarity).filter("NOT kept OR n_rows > 1")
    )
    unique_docs = documents.join(
        prepare_lookup_table(groups.select("doc_id")), "doc_id", "left_anti"
    ).to(documents.schema)
    repeated_ids = groups.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        filter_by_document_keys(documents, repeated_ids, "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def _compute_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    if not 0 < similarity.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rows = documents.filter("doc_id IS NOT NULL")
    rows = rows.select(
        col("doc_id").cast("long"), text_digest().alias("digest"), text_or_empty()
    )
    signatures = materialize_iteration_state(_compute_signatures(rows, similarity))

    canonical_ids = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("root"), count("*"))
    )
    canonical_ids = prepare_lookup_table(
        canonical_ids.filter("`count(1)` > 1").select("digest", "root")
    )
    exact_duplicates = prepare_lookup_table(
        signatures.join(canonical_ids, "digest")
        .filter("doc_id <> root")
        .selectExpr("doc_id AS node", "root")
    )
    deduplicated = signatures.join(
        exact_duplicates, col("doc_id") == col("node"), "left_anti"
    )

    texts = materialize_iteration_state(
        _link_within_blocks(
            rows.join(_place(deduplicated, similarity), ["doc_id", "digest"]),
            similarity,
        )
    )
    members = texts.select("doc_id", "block", "weight", "buckets", "component_id")
    candidates = members.withColumn("is_anchor", lit(True))
    for plan_probes in (_plan_bridging_probes, _plan_remaining_probes):
        cells = measure(_get_unresolved_cells(candidates))
        if (
            cells.rows
            and _count_comparisons(cells.table)
            > _COMPARISON_BUDGET * candidates.count()
        ):
            candidates = _filter_link_candidates(
                texts, measure(_get_unresolved_members(candidates)), similarity
            ).table
            cells = measure(_get_unresolved_cells(candidates))
        if not cells.rows:
            break
        links = measure(
            _visit(
                texts, candidates, plan_probes(candidates, cells.table), similarity
            ).distinct()
        )
        if links.rows:
            roots = prepare_lookup_table(find_component_roots(links))
            members = _remap_components(members, roots)
            candidates = _remap_components(candidates, roots)

    near_duplicates = prepare_lookup_table(
        members.filter("doc_id <> component_id").selectExpr(
            "doc_id AS node", "component_id AS root"
        )
    )
    all_docs = signatures.select(
        "doc_id", "digest", "n_rows", "n_shingles", col("doc_id").alias("component_id")
    )
    return _remap_components(
        _remap_components(all_docs, exact_duplicates), near_duplicates
    ).withColumn("kept", expr("doc_id = component_id"))


def _compute_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute `n_rows`, `digest`, `n_shingles` and the LSH bucket keys (`buckets`) for each document id."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=1 << 19):
            shingles, sizes = hashed_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            band_keys = compute_band_keys(
                compute_signatures(
                    shingles, sizes, similarity.bands * similarity.band_rows
                ),
                similarity.bands,
            )
            offsets = (
                np.append(0, np.cumsum(sizes > 0)).astype(np.int32) * similarity.bands
            )
            buckets = pa.ListArray.from_arrays(offsets, band_keys[sizes > 0].ravel())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_shingles": sizes,
                    "buckets": buckets,
                }
            )

    signatures = rows.mapInArrow(
        hash_batches, "doc_id long, digest binary, n_shingles long, buckets array<long>"
    )
    min_by_digest = F.min(struct("digest", "n_shingles", "buckets")).alias("least")
    return (
        signatures.groupBy("doc_id")
        .agg(count("*").alias("n_rows"), min_by_digest)
        .select("doc_id", "n_rows", "least.*")
    )


def _place(signatures: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a `block` to each text that shares a bucket, and include its `weight` and shared `buckets`."""
    entries = signatures.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    )
    shared_buckets = prepare_lookup_table(
        shared_buckets.filter("lowest < highest").select("bucket", "lowest")
    )
    candidates = entries.join(shared_buckets, "bucket").groupBy("doc_id")
    candidates = candidates.agg(
        F.min("lowest").alias("family"), collect_list("bucket").alias("buckets")
    )
    weights = signatures.select(
        "doc_id", "digest", (col("n_shingles") + _TEXT_WEIGHT).alias("weight")
    )
    candidates = materialize_iteration_state(candidates.join(weights, "doc_id"))

    candidates = _split_groups_by_weight(candidates, "family", similarity)
    block = xxhash64("family", "part").alias("block")
    return prepare_lookup_table(
        candidates.select("doc_id", "digest", block, "weight", "buckets")
    )


def _split_groups_by_weight(
    texts: DataFrame, group_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group, adding a partition count (`parts`) based on its total weight and an index (`part`)."""
    part_counts = texts.groupBy(group_col).agg(
        ceil(F.sum("weight") / similarity.block_shingles).alias("parts")
    )
    return skewed_lookup_join(texts, part_counts, [group_col]).withColumn(
        "part", pmod(xxhash64(group_col, "doc_id"), "parts")
    )


def _link_within_blocks(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components within each block and add each text's `component_id`."""

    def link_block(block: pa.Table) -> pa.Table:
        doc_ids = block["doc_id"].to_pylist()
        index = _BlockIndex(block["text"], doc_ids, similarity)
        index.link_each_other()
        return block.append_column(
            "component_id", pa.array(map(index.groups.find, doc_ids), pa.int64())
        )

    candidates = candidates.select(
        "doc_id", "block", "weight", "buckets", "text"
    ).dropDuplicates(["block", "doc_id"])
    schema = "doc_id long, block long, weight long, buckets array<long>, text string, component_id long"
    return candidates.groupBy("block").applyInArrow(link_block, schema)


def _count_comparisons(cells: DataFrame) -> float:
    """Count the group-to-block comparisons needed across all buckets."""
    blocks = cells.groupBy("bucket", "block").count()
    buckets = blocks.groupBy("bucket").agg(
        expr("double(sum(count)) * (count(1) - 1) AS encounters")
    )
    return buckets.agg(F.sum("encounters")).first()[0]


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and groups, with `buckets` restricted to those."""
    member_cols = ["doc_id", "block", "weight", "component_id"]
    entries = members.select(*member_cols, explode("buckets").alias("bucket"))
    bucket_status = entries.groupBy("bucket").agg(
        (_has_multiple_values("block") & _has_multiple_values("component_id")).alias(
            "unsettled"
        )
    )
    unresolved = skewed_lookup_join(
        entries, bucket_status.filter("unsettled").select("bucket"), ["bucket"], "inner"
    )
    return unresolved.groupBy(*member_cols).agg(collect_list("bucket").alias("buckets"))


def _filter_link_candidates(
    texts: DataFrame, candidates: MaterializedTable, similarity: SimilarityConfig
) -> MaterializedTable:
    """Keep the `candidates` that share enough shingles with other groups to possibly link to one.

    The smaller text of a linked pair must meet a stricter bound, sharing 2t / (1 + t) of its shingles at threshold t.
    Texts that do are flagged `is_anchor`, so every link has at least one anchor. Pruning a text can reduce the
    overlap of the rest, so the filter repeats as long as a pass removes at least a quarter of the candidates.
    """
    if not candidates.rows:
        return candidates

    def emit_component_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingles, sizes = hashed_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            component_ids = np.repeat(batch["component_id"].to_numpy(), sizes)
            _, unique_idx = np.unique(
                shingles ^ mix64(component_ids.view(np.uint64)), return_index=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64)[unique_idx],
                    "holder": component_ids[unique_idx],
                }
            )

    candidate_texts = texts.select("doc_id", "text").join(
        candidates.for_join().select("doc_id", "component_id"), "doc_id"
    )
    component_shingles = materialize_iteration_state(
        candidate_texts.mapInArrow(
            emit_component_shingles, "shingle long, holder long"
        ).distinct()
    )
    exclusive_shingles = (
        component_shingles.groupBy("shingle")
        .agg(F.min("holder").alias("holder"), count("*"))
        .filter("`count(1)` = 1")
    )
    count_deltas = component_shingles.select("holder", lit(1).alias("shared")).union(
        exclusive_shingles.select("holder", lit(-1))
    )
    shared_counts = count_deltas.groupBy(col("holder").alias("component_id")).agg(
        F.sum("shared").alias("shared")
    )

    overlap_ratio = col("shared") / (col("weight") - _TEXT_WEIGHT) + 1e-12
    threshold = similarity.threshold
    eligible = skewed_lookup_join(
        candidates.table, shared_counts, ["component_id"]
    ).filter(overlap_ratio >= threshold)
    flagged = eligible.withColumn(
        "is_anchor", overlap_ratio >= 2 * threshold / (1 + threshold)
    ).drop("shared")
    remaining = measure(materialize_iteration_state(flagged))
    return (
        _filter_link_candidates(texts, remaining, similarity)
        if remaining.rows <= 0.75 * candidates.rows
        else remaining
    )


def _get_unresolved_cells(members: DataFrame) -> DataFrame:
    """Return the (bucket, block, group) cells of buckets that have an anchor and span multiple blocks and groups.

    Each row includes its bucket's `leading` cell, which is the largest one that contains an anchor.
    """
    entries = members.withColumn("bucket", explode("buckets"))
    # Vary the representative by bucket so that a single dissimilar text cannot keep two blocks from being linked.
    representative = min_by("doc_id", xxhash64("bucket", "doc_id")).alias("envoy")
    cell_aggs = F.max("is_anchor").alias("has_anchor"), count("*").alias("texts")
    cells = entries.groupBy("bucket", "block", "component_id").agg(
        *cell_aggs, representative
    )
    buckets = cells.groupBy("bucket").agg(
        F.max(struct("has_anchor", "texts", "component_id", "block", "envoy")).alias(
            "leading"
        ),
        (
            _has_multiple_values("block")
            & _has_multiple_values("component_id")
            & F.max("has_anchor")
        ).alias("unsettled"),
    )
    return skewed_lookup_join(
        cells, buckets.filter("unsettled").drop("unsettled"), ["bucket"], "inner"
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) < F.max(column)


def _plan_bridging_probes(_: DataFrame, cells: DataFrame) -> DataFrame:
    disconnected = cells.filter(
        "has_anchor AND component_id <> leading.component_id AND block <> leading.block"
    )
    return disconnected.selectExpr("envoy AS doc_id", "leading.block AS host")


def _plan_remaining_probes(members: DataFrame, cells: DataFrame) -> DataFrame:
    leaders = cells.selectExpr("bucket", "leading.component_id AS leader").distinct()
    entries = members.withColumn("bucket", explode("buckets")).drop("buckets")
    disconnected = skewed_lookup_join(entries, leaders, ["bucket"], "inner").filter(
        "component_id <> leader"
    )
    has_leader = expr("bool_or(component_id = leading.component_id) AS has_leader")
    target_blocks = cells.groupBy("bucket", col("block").alias("host")).agg(
        has_leader, F.max("has_anchor").alias("anchored")
    )
    probes = join_group_summary(
        disconnected,
        prepare_lookup_table(target_blocks.filter("anchored OR has_leader")),
        ["bucket"],
    )
    # Anchors in two blocks only need comparing in one direction. The leading group sends no probes, though,
    # so anchors must always probe its blocks.
    needs_probe = "IF(is_anchor, has_leader OR anchored AND host < block, anchored)"
    return probes.filter(f"host <> block AND {needs_probe}").select("doc_id", "host")


def _visit(
    texts: DataFrame,
    members: DataFrame,
    visits: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each probe in `visits` with all texts in its target block (`host`), and return links between groups.

    A block with many probes is replicated so that no task receives more than one block's worth of probes.
    """

    def probe_block(block: pa.Table, probes: pa.Table) -> pa.Table:
        index = _BlockIndex(
            block["text"], block["component_id"].to_pylist(), similarity
        )
        for text, component_id in zip(
            probes["text"], probes["component_id"].to_pylist()
        ):
            index.link_visitor(text, component_id)
        return pa.Table.from_batches([index.groups.stars()])

    visits = join_group_summary(
        visits.distinct(), members.select("doc_id", "weight"), ["doc_id"]
    )
    visits = measure(
        _split_groups_by_weight(visits, "host", similarity).select(
            "doc_id", "host", "part"
        )
    )
    replicas = (
        visits.table.select("host", "part").distinct().hint(visits.join_strategy())
    )
    cogroup_inputs = texts.join(replicas, col("block") == col("host")), texts.join(
        visits.for_join(), "doc_id"
    )
    columns = ["host", "part", "component_id", "text"]
    grouped_blocks, grouped_probes = (
        df.select(*columns).toDF(*columns).groupBy("host", "part")
        for df in cogroup_inputs
    )
    return grouped_blocks.cogroup(grouped_probes).applyInArrow(
        probe_block, "node long, root long"
    )


def _remap_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each `component_id` that matches a `node` in `roots` with that node's `root`."""
    joined = df.join(roots, col("component_id") == col("node"), "left")
    return joined.withColumn("component_id", coalesce("root", "component_id")).drop(
        "node", "root"
    )


class _BlockIndex:
    """Index of one block's exact shingle sets, with a union-find of the groups merged by verified links."""

    def __init__(
        self,
        texts: Iterable[pa.Scalar],
        groups: list[int],
        similarity: SimilarityConfig,
    ):
        self.groups = UnionFind()
        self._similarity = similarity
        self._labels = np.array(groups)
        self._numbers: dict[tuple[bytes, ...], int] = {}
        get_or_assign_id = self._numbers.setdefault
        self._sets = [
            np.array(
                [get_or_assign_id(s, len(self._numbers)) for s in self._shingles(text)]
            )
            for text in texts
        ]
        self._sizes = np.array([len(shingle_ids) for shingle_ids in self._sets])
        self._starts, self._all = lengths_to_offsets(self._sizes), np.concatenate(
            self._sets
        )

    def link_each_other(self) -> None:
        """Compare each text with all earlier texts in the block and merge the groups of matching pairs."""
        for i in range(1, len(self._sets)):
            self._link(self._sets[i], self._sizes[i], int(self._labels[i]), i)

    def link_visitor(self, text: pa.Scalar, component_id: int) -> None:
        """Compare a probe text from another block with all texts in this one and merge the groups of matching pairs."""
        shingles = self._shingles(text)
        known_ids = [
            self._numbers[shingle] for shingle in shingles if shingle in self._numbers
        ]
        self._link(
            np.array(known_ids, np.int64), len(shingles), component_id, len(self._sets)
        )

    def _shingles(self, text: pa.Scalar) -> set[tuple[bytes, ...]]:
        return shingle_set(
            text.as_buffer().to_pybytes(), self._similarity.shingle_words
        )

    def _link(
        self, shingle_ids: np.ndarray, size: int, component_id: int, n_targets: int
    ) -> None:
        shingle_mask = np.zeros(len(self._numbers), np.int32)
        shingle_mask[shingle_ids] = 1
        target_sizes = self._sizes[:n_targets]
        intersection_sizes = np.add.reduceat(
            shingle_mask.take(self._all[: target_sizes.sum()]),
            self._starts[:n_targets],
            dtype=np.int32,
        )
        is_match = (
            intersection_sizes / (size + target_sizes - intersection_sizes)
            >= self._similarity.threshold
        )
        for other_id in set(self._labels[:n_targets][is_match].tolist()):
            self.groups.union(component_id, other_id)
        self._labels[:n_targets][is_match] = self.groups.find(component_id)
