"""Vectorized SuperMinHash signatures (Ertl, 2017) over the word shingles of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.batches import concat_ranges, lengths_to_offsets
from touchline.llm.words import GOLDEN_RATIO, NOT_SPACE, hash_words, mix64

_EMPTY = np.iinfo(np.int64).max
_FRACTION_BITS = 40


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of `shingle_size` words.

    A shorter text yields a single shingle, and a text with no words yields an empty set.
    """
    words = text.lower().split()
    return set(zip(*[words[shift:] for shift in range(min(shingle_size, len(words)))]))


def hashed_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's `shingle_set`, and the size of each set."""
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts), NOT_SPACE)
    # Zero-pad each text so that short texts still fill one shingle.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(len(word_hashes) + shingle_size * len(texts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    shingles = padded
    for shift in range(1, shingle_size):
        shingles = mix64(shingles[:-1] * GOLDEN_RATIO + padded[shift:])

    lengths = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = shingles[concat_ranges(starts, lengths)]
    starts = lengths_to_offsets(lengths)
    for start, length in zip(starts.tolist(), lengths.tolist()):
        shingles[start : start + length].sort()
    is_first = np.ones(len(shingles), np.bool_)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[starts[lengths > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices], np.diff(
        np.searchsorted(unique_indices, starts), append=len(unique_indices)
    )


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, n_slots: int, chunk: int = 1 << 17
) -> np.ndarray:
    """Compute a signature of `n_slots` values per set. Slots match with probability equal to the Jaccard index.

    Each element generates its own permutation of the slots and assigns the slot at rank j the value j plus a random
    fraction. Each slot keeps its minimum. An element that minimizes one slot is less likely to minimize another,
    so the estimate has lower variance than with independent hashes. The Fisher-Yates shuffles advance one rank at
    a time, and a set stops early once all its slots are filled, since later ranks cannot lower a minimum.

    A permutation takes one byte per slot, so elements are processed in chunks to bound memory, and partial
    signatures are merged by element-wise minimum.
    """
    signatures = np.full((len(set_sizes), n_slots), _EMPTY)
    ends = np.cumsum(set_sizes)
    for start in range(0, len(elements), chunk):
        counts = np.diff(ends.clip(start, start + chunk), prepend=start)
        set_ids = np.flatnonzero(counts)
        signatures[set_ids] = np.minimum(
            signatures[set_ids],
            _compute_slot_minimums(
                elements[start : start + chunk], counts[set_ids], n_slots
            ),
        )
    return signatures


def _compute_slot_minimums(
    elements: np.ndarray, set_sizes: np.ndarray, n_slots: int
) -> np.ndarray:
    minimums = np.full(len(set_sizes) * n_slots, _EMPTY)
    active_sets = np.flatnonzero(set_sizes)
    set_offsets = np.repeat(active_sets * n_slots, set_sizes[active_sets])
    # Entries are stored XORed with their index, so all zeros represents the identity permutation.
    permutations = np.zeros(len(elements) * n_slots, np.min_scalar_type(n_slots - 1))
    perm_offsets = np.arange(len(elements)) * n_slots
    rng_states = elements.copy()
    for rank in range(n_slots):
        if not len(active_sets):
            break
        rng_states += GOLDEN_RATIO
        random = (mix64(rng_states) >> np.uint64(1)).view(np.int64)
        swap_ranks = rank + (
            (random >> _FRACTION_BITS) * (n_slots - rank) >> (63 - _FRACTION_BITS)
        )
        swap_offsets = perm_offsets + swap_ranks
        swap_ranks = swap_ranks.astype(permutations.dtype)
        slot = permutations.take(swap_offsets) ^ swap_ranks
        permutations[swap_offsets] = (
            permutations[rank:].take(perm_offsets) ^ rank ^ swap_ranks
        )
        np.minimum.at(
            minimums,
            set_offsets + slot,
            (random & ((1 << _FRACTION_BITS) - 1)) | (rank << _FRACTION_BITS),
        )

        has_empty_slot = (
            minimums.reshape(-1, n_slots)[active_sets].max(axis=1) == _EMPTY
        )
        if not has_empty_slot.all():
            is_active = np.repeat(has_empty_slot, set_sizes[active_sets])
            active_sets = active_sets[has_empty_slot]
            set_offsets = set_offsets[is_active]
            perm_offsets = perm_offsets[is_active]
            rng_states = rng_states[is_active]
    return minimums.reshape(-1, n_slots)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal bands and hash each band, with its index, to an LSH bucket key."""
    bands = signatures.view(np.uint64).reshape(len(signatures), -1, n_bands)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[1]):
        keys = mix64(keys + bands[:, row])
    return keys.view(np.int64)
