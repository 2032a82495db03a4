"""Helpers for processing text in Python workers as size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

Batches = Iterator[pa.RecordBatch]


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character, keeping the column name."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = 1 << 20,
    row_bytes: int = 256,
) -> Batches:
    """Split batches into slices of about `max_bytes` of `column`, counting `row_bytes` of overhead per row.

    Individual values are never split, so an oversized value produces an oversized slice.
    """
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + row_bytes
        )
        boundaries = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)
        # Arrow's memory pool would otherwise retain freed memory, even while the worker is idle between tasks.
        pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the start offset of each string, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def wrap_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add a constant prefix and suffix to each string."""
    before, after, separator = (
        pa.scalar(text, texts.type) for text in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts, after, separator)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets using an exclusive prefix sum."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_matrix(vectors: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each row to `width`. Null vectors become all zeros."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(dtype, copy=False)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever a key changes, yielding (key values, slice) pairs. Key columns must be non-null."""
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in key_columns], axis=0)
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(column[start] for column in key_columns), batch.slice(
                start, stop - start
            )
