"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval and alignment."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.llm.batches import (
    Batches,
    concat_ranges,
    slice_batches,
    lengths_to_offsets,
    text_or_empty,
)
from touchline.llm.frames import filter_by_document_keys, text_digest
from touchline.llm.latent_space import (
    PADDING_SLOT,
    PASSAGE_WORDS,
    CorpusTerms,
    LatentSpace,
    Words,
    fit_latent_space,
    sample_item_passages,
    sample_passages,
)
from touchline.llm.words import mix64
from touchline.runtime import measure

# Number of trailing words used as the answer when an item has none.
SUFFIX_WORDS = 4
# Alignment is quadratic in length, so items are aligned in sections and the matched weights are summed.
SECTION_WORDS = 512

_STRIDE = PASSAGE_WORDS // 2
_SCORES_PER_BATCH = 1 << 18
_EVIDENCE_SCHEMA = "item_id long, overlap double, lcs_words int, run_words int, answer_found boolean, cosine double, position long"


class MatchCriteria(NamedTuple):
    """Thresholds for retrieving candidate passages and confirming them as matches.

    A candidate needs a latent cosine similarity of at least `min_cosine` with an item passage. Its projection onto
    that passage must also reach `min_reach` of the passage's norm, which rules out hits on a single rare word.
    `overlap` is the fraction of the item's total IDF weight in its longest common subsequence with the surrounding
    text. A candidate is confirmed if it reaches `min_overlap` (`min_overlap_with_answer` when the answer is present),
    has an overlap equivalent to `stretch_words` item words, or matches `excerpt_words` consecutive words. Items
    shorter than `min_item_words` are not counted because they can match by chance.
    """

    min_cosine: float = 0.25
    min_reach: float = 0.3
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.4
    stretch_words: int = 256
    excerpt_words: int = 13
    min_item_words: int = 5


class IndexConfig(NamedTuple):
    """Latent space dimensions and sample size limits for the corpus and item passages used to fit it.

    `block_bytes` is the amount of benchmark data searched per corpus scan. It does not affect the results.
    """

    rank: int = 128
    corpus_terms: int = 4096
    sample_passages: int = 16_000
    item_passages: int = 4_000
    block_bytes: int = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    criteria: MatchCriteria = MatchCriteria(),
    index: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Check each document's full `text` against a benchmark of `item_id`, `text` and an optional `answer_col`.

    IDF weights are computed over all corpus passages, and the latent space is fitted on bounded samples of the corpus
    and the benchmark. Each 32-word window, at a stride of 16, is projected and compared with the items within its
    partition, so no text is shuffled. Large benchmarks are searched in blocks. Case and punctuation are ignored.

    Returns one row per distinct (id, text) pair with `doc_id`, `contaminated` and `n_items` (the number of matched
    items). `item_id`, `overlap`, `lcs_words`, `run_words`, `answer_found`, `cosine` and the word `position` describe
    the item with the highest overlap, with ties broken by lowest id. Items shorter than `min_item_words` are matched
    exactly and their ids listed in `short_items`, but they do not mark a document as contaminated.

    Null and empty texts are clean, null ids are kept, texts and items are never truncated, and duplicate items count
    once. An empty benchmark leaves all documents clean, an empty corpus returns no rows, and other columns are ignored.
    """
    return _check_contamination(documents, benchmark, answer_col, criteria, index).drop(
        "digest"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    criteria: MatchCriteria = MatchCriteria(),
    index: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    contaminated = _check_contamination(
        documents, benchmark, answer_col, criteria, index
    ).where("contaminated")
    return filter_by_document_keys(documents, contaminated, "left_anti")


def _check_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None,
    criteria: MatchCriteria,
    index: IndexConfig,
) -> DataFrame:
    texts = documents.select("doc_id", text_digest().alias("digest"), text_or_empty())
    terms = CorpusTerms.of(texts)
    corpus_sample = sample_passages(texts, terms, index.sample_passages)

    answers = (text_or_empty(answer_col) if answer_col else lit("")).alias("answer")
    items = measure(
        benchmark.select(
            col("item_id").cast("long"), text_or_empty(), answers
        ).distinct()
    )
    item_sample = sample_item_passages(items.table, index.item_passages)
    item_terms = (
        CorpusTerms.of(items.table) if len(item_sample) == index.item_passages else None
    )
    space = (
        fit_latent_space(
            corpus_sample,
            item_sample,
            terms,
            index.rank,
            index.corpus_terms,
            item_terms,
        )
        if len(item_sample)
        else None
    )
    num_blocks = max(1, math.ceil(items.size / index.block_bytes))
    block_results = []
    for block in range(num_blocks):
        block_items = items.table.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        block_items = Items(
            block_items.sort_by([("item_id", "ascending"), ("text", "ascending")]),
            terms.idf,
            criteria,
        )
        block_results.append(_search_item_block(texts, block_items, space))

    best = min_by(
        "evidence",
        when(col("n_items") > 0, struct(-col("evidence.overlap"), "evidence.item_id")),
    )
    short_items = sort_array(flatten(collect_list("short_items"))).alias("short_items")
    per_block = reduce(
        DataFrame.unionByName, [block_df.distinct() for block_df in block_results]
    )
    merged = per_block.groupBy("doc_id", "digest").agg(
        F.sum("n_items").alias("n_items"), best.alias("evidence"), short_items
    )
    return merged.selectExpr(
        "doc_id",
        "digest",
        "n_items > 0 AS contaminated",
        "n_items",
        "evidence.*",
        "short_items",
    )


def _search_item_block(
    texts: DataFrame, items: "Items", space: LatentSpace | None
) -> DataFrame:
    """Search one item block, returning each row's `doc_id`, `digest`, `n_items`, best `evidence` and `short_items`."""
    schema = (
        StructType([texts.schema["doc_id"]])
        .add("digest", "binary")
        .add("n_items", "long")
    )
    schema.add("evidence", StructType.fromDDL(_EVIDENCE_SCHEMA)).add(
        "short_items", ArrayType(LongType())
    )
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Batches) -> Batches:
        item_vectors = space.project(items.passages) if items else None
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            n_items = np.zeros(len(batch), np.int64)
            best = [None] * len(batch)
            for row, evidence in (
                items.find(words, space, item_vectors) if items else ()
            ):
                n_items[row] += 1
                if best[row] is None or evidence["overlap"] > best[row]["overlap"]:
                    best[row] = evidence
            columns = [
                batch["doc_id"],
                batch["digest"],
                n_items,
                best,
                items.short_ones(words),
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return texts.mapInArrow(search_partition, schema)


class Alignment(NamedTuple):
    """The alignment of one item section at one text position. `overlap` is a fraction of the whole item's weight."""

    overlap: float
    lcs_words: int
    run_words: int
    answer_found: bool
    cosine: float
    position: int

    def or_better(self, other: "Alignment") -> "Alignment":
        """Return the alignment with the higher overlap, with `run_words` set to the maximum of the two."""
        better = other if other.overlap > self.overlap else self
        return better._replace(run_words=max(self.run_words, other.run_words))


class Items:
    """A block of benchmark items, split into passages of roughly equal length."""

    def __init__(self, table: pa.Table, idf: np.ndarray, criteria: MatchCriteria):
        self._ids = table["item_id"].to_pylist()
        self._criteria = criteria
        self._words, self._answers = (
            Words.of(table[name].combine_chunks()) for name in ("text", "answer")
        )
        self._weights, counts = idf[self._words.slots], self._words.counts
        n_passages = np.where(
            counts >= max(criteria.min_item_words, 1), -(-counts // PASSAGE_WORDS), 0
        )
        self._item_of = np.repeat(np.arange(len(counts)), n_passages)
        self.passages = np.full(
            (len(self._item_of), PASSAGE_WORDS), PADDING_SLOT, np.int32
        )
        chunks = (
            chunk
            for item in np.flatnonzero(n_passages)
            for chunk in np.array_split(
                self._words.slots[self._words.span(item)], n_passages[item]
            )
        )
        for passage, chunk in zip(self.passages, chunks):
            passage[: len(chunk)] = chunk
        self._passage_weights = idf[self.passages]

        centres = (
            (concat_ranges(0 * n_passages, n_passages) + 0.5)
            * counts[self._item_of]
            / n_passages[self._item_of]
        )
        self._section_of = SECTION_WORDS * (centres // SECTION_WORDS).astype(np.int64)
        self._short: dict[int, dict[int, list[int]]] = {}
        for item in np.flatnonzero((n_passages == 0) & (counts > 0)):
            (key,) = _ngram_hashes(
                self._words.hashes[self._words.span(item)], counts[item]
            ).tolist()
            self._short.setdefault(counts[item], {}).setdefault(key, []).append(
                self._ids[item]
            )

    def __len__(self) -> int:
        return len(self.passages)

    def find(
        self, words: Words, space: LatentSpace, item_vectors: np.ndarray
    ) -> Iterator[tuple[int, dict[str, Any]]]:
        """Yield (text index, evidence) for each confirmed match, ordered by text and then item.

        The evidence combines the best alignment of each of the item's sections.
        """
        criteria = self._criteria
        for (text_idx, item), candidates in groupby(
            self._candidates(words, space, item_vectors), itemgetter(0, 1)
        ):
            best: dict[int, Alignment] = {}
            for *_, start, section, cosine in candidates:
                if section not in best or best[section].overlap < 1:
                    alignment = self._align(
                        words.hashes[words.span(text_idx)], item, start, section, cosine
                    )
                    if alignment:
                        best[section] = best.get(section, alignment).or_better(
                            alignment
                        )
            if not best:
                continue
            overlaps, lengths, runs, answers, *_ = zip(*best.values())
            merged = Alignment(
                round(sum(overlaps), 6),
                sum(lengths),
                max(runs),
                any(answers),
                *max(best.values())[4:],
            )
            min_overlap = (
                criteria.min_overlap_with_answer
                if merged.answer_found
                else criteria.min_overlap
            )
            is_paraphrase = merged.overlap >= min(
                min_overlap, criteria.stretch_words / self._words.counts[item]
            )
            if (
                is_paraphrase
                and merged.lcs_words >= criteria.min_item_words
                or merged.run_words >= criteria.excerpt_words
            ):
                yield text_idx, {"item_id": self._ids[item], **merged._asdict()}

    def short_ones(self, words: Words) -> list[list[int]]:
        """Return, for each text, the ids of exactly matching items that are too short to align."""
        matches = [[] for _ in words.counts]
        text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
        for length, ids_by_hash in self._short.items():
            keys = _ngram_hashes(words.hashes, length)
            starts = np.flatnonzero(
                np.isin(keys, np.array(list(ids_by_hash), np.uint64))
            )
            starts = starts[text_indices[starts] == text_indices[starts + length - 1]]
            for text_idx, key in sorted(
                set(zip(text_indices[starts].tolist(), keys[starts].tolist()))
            ):
                matches[text_idx] += ids_by_hash[key]
        return matches

    def _candidates(
        self, words: Words, space: LatentSpace, item_vectors: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text index, item index, word offset, section, cosine) for each window similar to an item passage."""
        # Pad each text with an empty half-window so that no window spans two texts.
        halves_per_text = -(-words.counts // _STRIDE) + 1
        grid = words.grid(_STRIDE, halves_per_text)
        half_windows = space.project(grid)
        text_indices = np.repeat(np.arange(len(words.counts)), halves_per_text)
        word_offsets = (
            np.arange(len(half_windows))
            - lengths_to_offsets(halves_per_text)[text_indices]
        ) * _STRIDE
        item_norms = np.maximum(np.linalg.norm(item_vectors, axis=1), 1e-6)
        unit_vectors = np.ascontiguousarray((item_vectors / item_norms[:, None]).T)

        hits = []
        batch_size = max(1, _SCORES_PER_BATCH // len(item_vectors))
        for start in range(0, len(half_windows) - 1, batch_size):
            windows = (
                half_windows[:-1][start : start + batch_size]
                + half_windows[1:][start : start + batch_size]
            )
            projections = windows @ unit_vectors
            above_threshold = np.flatnonzero(
                projections >= self._criteria.min_reach * item_norms
            )
            window, passage = np.divmod(above_threshold, len(item_vectors))
            cosines = projections[window, passage] / np.maximum(
                np.linalg.norm(windows[window], axis=1), 1e-6
            )
            window += start
            mask = (cosines >= self._criteria.min_cosine) & (
                word_offsets[window] < words.counts[text_indices[window]]
            )
            mask[mask] = self._share_enough(grid, window[mask], passage[mask])
            locations = (
                text_indices[window],
                self._item_of[passage],
                word_offsets[window],
                self._section_of[passage],
            )
            hits.extend(
                zip(
                    *[
                        column[mask].tolist()
                        for column in (*locations, np.minimum(cosines, 1))
                    ]
                )
            )
        for location, cosine in {hit[:-1]: hit[-1] for hit in sorted(hits)}.items():
            yield *location, round(cosine, 4)

    def _share_enough(
        self, grid: np.ndarray, windows: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Return a mask of windows with enough weighted word overlap to align, filtering out spurious neighbours."""
        weights = self._passage_weights[passages]
        matched = (
            self.passages[passages, :, None]
            == np.hstack([grid[windows], grid[windows + 1]])[:, None]
        ).any(2)
        return (weights * matched).sum(
            axis=1
        ) >= self._criteria.min_overlap_with_answer / 2 * weights.sum(axis=1)

    def _align(
        self, text: np.ndarray, item: int, start: int, section: int, cosine: float
    ) -> Alignment | None:
        """Align the item section at word offset `section` with the text around `start`. Return None on a weak match."""
        criteria = self._criteria
        span = self._words.span(item)
        weights = self._weights[span][
            section : section + SECTION_WORDS
        ] / self._weights[span].sum(dtype=np.float64)
        # An excerpt may cross a section boundary, so extend the search for consecutive matches on both sides.
        margin = min(section, criteria.excerpt_words)
        min_overlap = criteria.min_overlap_with_answer * weights.sum()
        item_hashes = self._words.hashes[span][
            section - margin : section + SECTION_WORDS + criteria.excerpt_words
        ]
        offset = max(0, start - len(weights))
        extended_matches = (
            item_hashes[:, None] == text[offset : start + PASSAGE_WORDS + len(weights)]
        )
        matches = extended_matches[margin : margin + len(weights)]
        run_words = _longest_run(extended_matches)
        if (
            weights @ matches.any(axis=1) < min_overlap
            and run_words < criteria.excerpt_words
        ):
            return None

        # Allow a paraphrase up to twice the section's length. Matches spread more widely are treated as coincidental.
        width = 2 * len(weights)
        window_weights = np.convolve(
            (weights[:, None] * matches).max(axis=0), np.ones(width)
        )
        end = int(window_weights.argmax()) + 1
        overlap, lcs_words = weighted_lcs(
            matches[:, max(0, end - width) : end], weights
        )
        if overlap < min_overlap and run_words < criteria.excerpt_words:
            return None

        answer = self._answers.hashes[self._answers.span(item)]
        answer = answer if len(answer) else self._words.hashes[span][-SUFFIX_WORDS:]
        answer_found = (
            answer.tobytes()
            in text[offset : offset + end + len(answer) + PASSAGE_WORDS].tobytes()
        )
        return Alignment(
            round(overlap, 12), lcs_words, run_words, answer_found, cosine, start
        )


def weighted_lcs(matches: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """Return the weight and length of the weighted longest common subsequence, where row i has weight `weights[i]`.

    `matches` is the pairwise word equality matrix of the two sequences. It is sparse, so only true cells are visited.
    A Fenwick tree tracks the best subsequence ending before each column (Jacobson and Vo, 1992).
    """
    size = matches.shape[1]
    tree, best = [(0.0, 0)] * (size + 1), (0.0, 0)
    rows, reversed_columns = np.nonzero(matches[:, ::-1])
    for weight, column in zip(
        weights[rows].tolist(), (size - reversed_columns).tolist()
    ):
        score, tree_idx = (0.0, 0), column - 1
        while tree_idx:
            score = max(score, tree[tree_idx])
            tree_idx = tree_idx & (tree_idx - 1)
        score = score[0] + weight, score[1] + 1
        best = max(best, score)
        while column <= size:
            tree[column], column = max(tree[column], score), column + (column & -column)
    return best


def _longest_run(matches: np.ndarray) -> int:
    """Return the length of the longest consecutive match, i.e. the longest diagonal run of true cells."""
    runs: dict[tuple[int, int], int] = {}
    for row, column in np.argwhere(matches).tolist():
        runs[row, column] = runs.get((row - 1, column - 1), 0) + 1
    return max(runs.values(), default=0)


def _ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of `length` words."""
    keys = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for shift in range(length):
        keys = mix64(keys + hashes[shift : shift + len(keys)])
    return keys
