"""Vectorized word splitting for arrays of texts, without allocating a Python object per word."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from touchline.llm.batches import get_bytes_and_offsets, wrap_texts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables for `hash_words` that flag which byte values belong to a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
NOT_SPACE_OR_PUNCTUATION = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the ASCII-lowercased words with their source row indices."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with pseudorandom output."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(
    texts: pa.Array, word_byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text.

    A word is a run of bytes flagged in `word_byte_table`.
    """
    data, offsets = get_bytes_and_offsets(wrap_texts(texts, after=" "))
    padded = b" " + data.tobytes() + b" " * 8
    is_word_byte = np.frombuffer(padded.translate(word_byte_table), np.bool_)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]

    uint64_view = np.ndarray(len(data), "<u8", padded, offset=1, strides=(1,))
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.view(np.uint64) * GOLDEN_RATIO)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        next_block = (
            uint64_view[starts[pending] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        word_bytes = data[starts[index] : starts[index] + lengths[index]]
        hashes[index] = int.from_bytes(
            blake2b(word_bytes, digest_size=8).digest(), "little"
        )
    return hashes, np.diff(np.searchsorted(starts, offsets))
