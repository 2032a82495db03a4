"""Hashed TF-IDF passage vectors and their latent space, fitted by distributed randomised SVD (Halko et al., 2011)."""

from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from touchline.llm.batches import (
    Batches,
    concat_ranges,
    slice_batches,
    lengths_to_offsets,
)
from touchline.llm.frames import sum_by_slot, uniform
from touchline.llm.words import NOT_SPACE_OR_PUNCTUATION, hash_words
from touchline.runtime import materialize

PASSAGE_WORDS = 32
SLOT_BITS = 20
# Slot used to pad short passages. Its weight is 0.
PADDING_SLOT = 1 << SLOT_BITS

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_PASSAGES_PER_TASK = 4096
# A component shared by only about this many passages is duplicate text, not a language, and is barely downweighted.
_FEW_PASSAGES = 12
_LOADING_ROWS = 512
_RANDOM_ROWS = 8192
# In scripts without spaces, each character is a word. Non-ASCII punctuation also separates words.
_UNICODE_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"


class Words(NamedTuple):
    """Word hashes and term slots for a batch of texts, ignoring case and punctuation."""

    hashes: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize full texts and hash their words."""
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_BREAK_PATTERN, r" \1 ")
        )
        hashes, counts = hash_words(normalized, NOT_SPACE_OR_PUNCTUATION)
        return cls(
            hashes,
            (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32),
            lengths_to_offsets(counts),
            counts,
        )

    def span(self, text_index: int) -> slice:
        """Return the slice of `hashes` and `slots` that belongs to one text."""
        return slice(
            self.starts[text_index], self.starts[text_index] + self.counts[text_index]
        )

    def grid(self, width: int, rows_per_text: np.ndarray) -> np.ndarray:
        """Arrange the slots in rows of `width`, padding each text to its `rows_per_text` rows with PADDING_SLOT."""
        grid = np.full(width * rows_per_text.sum(), PADDING_SLOT, np.int32)
        grid[concat_ranges(width * lengths_to_offsets(rows_per_text), self.counts)] = (
            self.slots
        )
        return grid.reshape(-1, width)

    def passages(self) -> np.ndarray:
        """Split the texts into consecutive passages, one row of slots per passage."""
        return self.grid(PASSAGE_WORDS, -(-self.counts // PASSAGE_WORDS))


class CorpusTerms(NamedTuple):
    """A corpus's passage count, with the passage-level document frequency and IDF of each slot."""

    passages: int
    frequencies: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> "CorpusTerms":
        """Compute term statistics over all passages in the `text` column."""

        def count_terms(batches: Batches) -> Batches:
            frequencies = np.zeros(PADDING_SLOT + 1, np.int64)
            num_passages = 0
            for batch in slice_batches(batches):
                grid = np.sort(Words.of(batch["text"]).passages(), axis=1)
                grid[:, 1:][grid[:, 1:] == grid[:, :-1]] = PADDING_SLOT
                np.add.at(frequencies, grid.ravel(), 1)
                num_passages += len(grid)
            frequencies[PADDING_SLOT] = num_passages
            slots = np.flatnonzero(frequencies)
            yield pa.record_batch({"slot": slots, "count": frequencies[slots]})

        totals = sum_by_slot(
            texts.select("text").mapInArrow(count_terms, "slot long, count long"),
            PADDING_SLOT + 1,
        )
        idf = (1 + np.log((1 + totals[PADDING_SLOT]) / (1 + totals))).astype(np.float32)
        idf[PADDING_SLOT] = 0
        return cls(int(totals[PADDING_SLOT]), totals[:PADDING_SLOT], idf)


def sample_passages(texts: DataFrame, terms: CorpusTerms, size: int) -> DataFrame:
    """Sample texts by hash and return at most `size` of their distinct passages in a `slots` column."""
    return materialize(
        _sample_passages_by_hash(
            texts.filter(uniform("text") < 1.25 * size / max(terms.passages, 1)), size
        )
    )


def sample_item_passages(items: DataFrame, size: int) -> np.ndarray:
    """Sample at most `size` distinct passages of the items' texts by hash and return them as a grid of slots."""
    return _deserialize_grid(
        _sample_passages_by_hash(items, size).toArrow()["slots"].to_pylist(), np.int32
    )


def _sample_passages_by_hash(texts: DataFrame, size: int) -> DataFrame:
    def chunk(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"slots": _serialize_grid(Words.of(batch["text"]).passages())}
            )

    return (
        texts.select("text")
        .mapInArrow(chunk, "slots binary")
        .distinct()
        .orderBy(xxhash64("slots"))
        .limit(size)
    )


class LatentSpace:
    """The `loadings` (IDF times the latent components) of `slots`. The first slot is PADDING_SLOT, with zero loadings.

    Each `unseen` slot maps to a vector from a random pool scaled to the median norm, so that a query passage
    left out of the fit keeps the signal from its rare words.
    """

    def __init__(self, slots: np.ndarray, loadings: np.ndarray, unseen: np.ndarray):
        random_vectors = np.random.default_rng(0).standard_normal(
            (min(len(unseen), _RANDOM_ROWS), loadings.shape[1])
        )
        scale = np.median(np.linalg.norm(loadings, axis=1)) / np.sqrt(loadings.shape[1])
        self.slots, self.unseen = slots, unseen
        self.loadings = np.vstack([loadings, scale * random_vectors], dtype=np.float32)

    @cached_property
    def row_of_slot(self) -> np.ndarray:
        """Lookup table from slot to row of `loadings`. It is large, so tasks build it lazily."""
        slot_to_row = _build_slot_index(self.slots)
        slot_to_row[self.unseen] = (
            len(self.slots) + np.arange(len(self.unseen)) % _RANDOM_ROWS
        )
        return slot_to_row

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Project each row of slots into the latent space."""
        vectors = np.zeros((len(grid), self.loadings.shape[1]), np.float32)
        for start in range(0, len(grid), _LOADING_ROWS):
            block = vectors[start : start + _LOADING_ROWS]
            for rows in self.row_of_slot.take(grid[start : start + _LOADING_ROWS].T):
                block += self.loadings.take(rows, axis=0)
        return vectors


def fit_latent_space(
    sample: DataFrame,
    queries: np.ndarray,
    terms: CorpusTerms,
    rank: int,
    corpus_terms: int,
    query_terms: CorpusTerms | None = None,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top `rank` right singular vectors of the TF-IDF matrix of the passages in `sample` and `queries`.

    The matrix's columns are the terms of the query passages plus the `corpus_terms` most frequent corpus terms.
    The queries together are weighted as heavily as the sample, so that the space can distinguish them. The matrix
    stays distributed: each step sends a terms-by-rank basis to the tasks and sums their products of the same size.

    The components along which the sample varies most are then downweighted. They capture a language's function
    words, which would otherwise make any two passages in that language look similar. If `queries` is only a
    sample, pass the term statistics of the full query set as `query_terms`.
    """
    top_slots = np.argsort(-terms.frequencies, kind="stable")[:corpus_terms]
    slots = np.append(
        PADDING_SLOT,
        np.setdiff1d(
            np.union1d(queries, top_slots[terms.frequencies[top_slots] > 0]),
            PADDING_SLOT,
        ),
    )
    sample_size = sample.count()
    passages = sample.sparkSession.createDataFrame(
        pa.table({"slots": _serialize_grid(queries)})
    ).select("slots", lit(True))
    passages = sample.withColumn("is_sought", lit(False)).union(passages)
    num_partitions = 1 + (sample_size + len(queries)) // _PASSAGES_PER_TASK
    matrix = materialize(
        _tfidf_rows(passages.repartition(num_partitions), slots, terms.idf)
    )
    apply_gram = partial(
        _multiply_by_gram, matrix, sought_weight=max(1.0, sample_size / len(queries))
    )

    basis = np.random.default_rng(seed).standard_normal(
        (min(rank + _OVERSAMPLING, len(slots)), len(slots)), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.ascontiguousarray(np.linalg.qr(apply_gram(basis).T).Q.T)
    _, rotation = np.linalg.eigh(apply_gram(basis) @ basis.T)
    components = rotation[:, -rank:].T @ basis

    eigenvalues, eigenvectors = np.linalg.eigh(
        apply_gram(components, sought_weight=0) @ components.T
    )
    whitened = components.T @ (
        eigenvectors / np.sqrt(eigenvalues + np.median(eigenvalues).clip(_FEW_PASSAGES))
    )
    unseen = np.setdiff1d(
        np.flatnonzero(query_terms.frequencies) if query_terms else slots, slots
    )
    return LatentSpace(slots, terms.idf[slots, None] * whitened, unseen)


def _multiply_by_gram(
    matrix: DataFrame, basis: np.ndarray, sought_weight: float
) -> np.ndarray:
    """Multiply each `basis` vector by the Gram matrix of the `_tfidf_rows`, summing partial products per vector."""
    # Half precision is enough for a randomised method and halves the data sent to each executor.
    basis_fp16 = basis.astype(np.float16)

    def multiply(batches: Batches) -> Batches:
        for batch in batches:
            columns = _deserialize_grid(batch["columns"].to_pylist(), np.int32).astype(
                np.intp
            )
            weights = np.where(
                batch["is_sought"].to_numpy(zero_copy_only=False), sought_weight, 1.0
            )
            values = (
                _deserialize_grid(batch["cells"].to_pylist(), np.float32)
                * np.sqrt(weights)[:, None]
            )
            for index, vector in enumerate(basis_fp16):
                projections = (values * vector.astype(np.float32)[columns]).sum(
                    axis=1, keepdims=True
                )
                partial_product = np.bincount(
                    columns.ravel(), (values * projections).ravel(), len(vector)
                )
                yield pa.record_batch(
                    {
                        "number": [index],
                        "product": [partial_product.astype(np.float32).tobytes()],
                    }
                )

    def sum_partial_products(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(product, np.float32).astype(np.float64)
            for product in group["product"].to_pylist()
        )
        return pa.table(
            {
                "number": group["number"][:1],
                "product": [total.astype(np.float32).tobytes()],
            }
        )

    partial_products = matrix.mapInArrow(multiply, "number long, product binary")
    products = (
        partial_products.groupBy("number")
        .applyInArrow(sum_partial_products, partial_products.schema)
        .collect()
    )
    return np.stack(
        [np.frombuffer(product, np.float32) for _, product in sorted(products)]
    )


def _tfidf_rows(passages: DataFrame, slots: np.ndarray, idf: np.ndarray) -> DataFrame:
    """Encode each passage as an L2-normalized sparse row with a column index (0 if unmapped) and value per word."""
    idf_fp16 = idf.astype(np.float16)

    def vectorize(batches: Batches) -> Batches:
        slot_to_column = _build_slot_index(slots)
        for batch in slice_batches(batches, "slots"):
            grid = _deserialize_grid(batch["slots"].to_pylist(), np.int32)
            weights = idf_fp16[grid].astype(np.float32)
            term_counts = (grid[:, :, None] == grid[:, None, :]).sum(axis=2)
            weights /= np.sqrt((term_counts * weights**2).sum(axis=1, keepdims=True))
            columns = slot_to_column[grid]
            sparse_rows = {
                "columns": _serialize_grid(columns),
                "cells": _serialize_grid(weights * (columns > 0)),
            }
            yield pa.record_batch({"is_sought": batch["is_sought"], **sparse_rows})

    return passages.mapInArrow(
        vectorize, "is_sought boolean, columns binary, cells binary"
    )


def _build_slot_index(slots: np.ndarray) -> np.ndarray:
    index = np.zeros(PADDING_SLOT + 1, np.int32)
    index[slots] = np.arange(len(slots))
    return index


def _serialize_grid(grid: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in grid], pa.binary())


def _deserialize_grid(rows: list[bytes], dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype).reshape(-1, PASSAGE_WORDS)
