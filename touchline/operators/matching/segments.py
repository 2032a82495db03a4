"""Segment filtering for names of two given lengths: any matching pair shares a segment at a known offset.

A matching pair becomes equal after a bounded number of deletions on each side. With k deletions in total, split the
longer name into k + 1 segments. By the pigeonhole principle, some segment is unchanged and is preceded by exactly as
many deletions as segments, so it occurs in the other name at one of a few offsets (after Li, Deng, Wang and Feng,
2011). The prefix and suffix around it are subproblems of the same kind. A large group of names that share a segment
can therefore be split recursively until it is small or contains only matches.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

# A group is split once it exceeds WORK_BUDGET pairs per entry the split would create. The budget is divided among the
# split's cases, typically four, which keeps the candidate pairs per name stable. Very small groups are never split.
WORK_BUDGET = 1.0
TYPICAL_CASES = 4
MIN_PAIRS_PER_NAME = 0.8
# Near-duplicate names share a group in many cases of a split. This caps the average number of times a pair is emitted.
MAX_REPEATS = 8
PAIR_BATCH_SIZE = 1 << 20
MIN_PAIR_BATCH_SIZE = 1 << 16

# The standard odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Gap(NamedTuple):
    """A span of both names not yet compared: its start offsets, deletions per side and common subsequence length."""

    left: int
    right: int
    left_drops: int
    right_drops: int
    common: int

    def segment_width(self) -> float:
        return (self.common + max(self.left_drops, self.right_drops)) / (
            self.left_drops + self.right_drops + 1
        )

    def fan_out(self) -> int:
        return (self.left_drops + 1) * (self.right_drops + 1)


class SegmentSplit(NamedTuple):
    """One case of a split: the names share `width` characters at these offsets, leaving `gaps` to compare."""

    left: int
    right: int
    width: int
    gaps: tuple[Gap, ...]


def cuts(gaps: tuple[Gap, ...]) -> list[SegmentSplit]:
    """Enumerate the split cases for the first gap. Every matching pair satisfies at least one of them."""
    (gap, *other_gaps), splits = gaps, []
    segment_count = gap.left_drops + gap.right_drops + 1
    is_wide_enough = gap.segment_width() >= 1
    length = gap.common + max(gap.left_drops, gap.right_drops)
    for left_deletions, right_deletions in product(
        range(gap.left_drops + 1), range(gap.right_drops + 1)
    ):
        start, stop = (
            length * (left_deletions + right_deletions + end) // segment_count
            for end in (0, 1)
        )
        common_before = start - (
            left_deletions if gap.left_drops > gap.right_drops else right_deletions
        )
        # If there are more segments than characters, use the first common character as the segment.
        common_before, width = (
            (common_before, stop - start) if is_wide_enough else (0, 1)
        )
        left_offset = gap.left + left_deletions + common_before
        right_offset = gap.right + right_deletions + common_before
        prefix_gap = Gap(
            gap.left, gap.right, left_deletions, right_deletions, common_before
        )
        remaining_deletions = (
            gap.left_drops - left_deletions,
            gap.right_drops - right_deletions,
        )
        suffix_gap = Gap(
            left_offset + width,
            right_offset + width,
            *remaining_deletions,
            gap.common - common_before - width
        )
        remaining_gaps = sorted(
            (g for g in (prefix_gap, suffix_gap, *other_gaps) if g.common),
            key=_estimate_pruning_gain,
            reverse=True,
        )
        splits.append(
            SegmentSplit(left_offset, right_offset, width, tuple(remaining_gaps))
        )
    return splits


def _estimate_pruning_gain(gap: Gap) -> float:
    """Estimate the log10 reduction in pairs from splitting this gap, assuming 10% of characters match by chance."""
    return gap.segment_width() - np.log10(gap.fan_out())


class HashedNames:
    """Equal-length names with precomputed rolling prefix hashes, so any segment can be hashed in constant time."""

    def __init__(self, texts: list[str]):
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(
            len(texts), -1
        )
        codes = self.codes.T
        char_hashes = (codes + np.uint64(1)) * HASH_MULTIPLIER
        char_hashes = (char_hashes ^ (char_hashes >> np.uint64(29))) * HASH_MULTIPLIER
        # Deleting a character flips exactly one bit of this sketch.
        self.sketches = np.bitwise_xor.reduce(
            np.uint64(1) << (char_hashes >> np.uint64(58))
        )
        self._prefixes = np.zeros((len(codes) + 1, len(texts)), np.uint64)
        for position, column in enumerate(char_hashes):
            self._prefixes[position + 1] = (
                self._prefixes[position] * HASH_MULTIPLIER + column
            )

    def segment(self, rows: np.ndarray, start: int, width: int) -> np.ndarray:
        shift = np.uint64(pow(int(HASH_MULTIPLIER), width, 1 << 64))
        return self._prefixes[start + width][rows] - self._prefixes[start][rows] * shift


class Entries(NamedTuple):
    """Row indices into one side's `names`, each with its group id."""

    names: HashedNames
    rows: np.ndarray
    groups: np.ndarray

    def within(self, group_mask: np.ndarray) -> "Entries":
        row_mask = group_mask[self.groups]
        return Entries(self.names, self.rows[row_mask], self.groups[row_mask])

    def keys(self, start: int, width: int) -> np.ndarray:
        return self.names.segment(self.rows, start, width).view(np.int64) + self.groups


class Groups(NamedTuple):
    """Groups with names on both sides, along with each group's pair count (`pairs`) and parent group id (`parents`)."""

    left: Entries
    right: Entries
    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def after(cls, split: SegmentSplit, left: Entries, right: Entries) -> "Groups":
        keys = np.concatenate(
            [left.keys(split.left, split.width), right.keys(split.right, split.width)]
        )
        unique_keys, group_ids = np.unique(keys, return_inverse=True)
        parents = np.empty(len(unique_keys), np.int64)
        parents[group_ids] = np.concatenate([left.groups, right.groups])
        left, right = left._replace(groups=group_ids[: len(left.rows)]), right._replace(
            groups=group_ids[len(left.rows) :]
        )
        pair_counts = np.bincount(
            left.groups, minlength=len(unique_keys)
        ) * np.bincount(right.groups, minlength=len(unique_keys))
        return cls(
            left.within(pair_counts > 0),
            right.within(pair_counts > 0),
            pair_counts,
            parents,
        )


def generate_candidate_pairs(
    left: Entries, right: Entries, gaps: tuple[Gap, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the left and right row indices that still share a group after recursive splitting."""
    groups = Groups.after(SegmentSplit(0, 0, 0, gaps), left, right)
    buffer, pair_count = [], 0
    for pairs in _split_recursively(
        groups, gaps, WORK_BUDGET, np.ones(len(groups.pairs))
    ):
        buffer.append(pairs)
        pair_count += len(pairs[0])
        if pair_count >= MIN_PAIR_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, pair_count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def within_indel_distance(
    left: HashedNames,
    right: HashedNames,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a mask of the row pairs whose indel (insertion/deletion) distance is at most `max_distance`."""
    is_match = (
        np.bitwise_count(left.sketches[left_rows] ^ right.sketches[right_rows])
        <= max_distance
    )
    total_length = left.codes.shape[1] + right.codes.shape[1]
    candidates = np.flatnonzero(is_match)
    min_lcs = (total_length - max_distance) // 2
    for batch in filter(
        len,
        np.array_split(
            candidates, len(candidates) * total_length // PAIR_BATCH_SIZE + 1
        ),
    ):
        left_codes = left.codes[left_rows[batch]].T.copy()
        right_codes = right.codes[right_rows[batch]].T.copy()
        # Fill the longest common subsequence (LCS) table row by row, only in the diagonal band `max_distance` allows.
        lcs = np.zeros((len(right_codes) + 1, len(batch)), np.int32)
        for position, characters in enumerate(left_codes):
            start = max(position - len(left_codes) + min_lcs, 0)
            stop = min(position + len(right_codes) - min_lcs + 1, len(right_codes))
            band = np.maximum(
                lcs[start + 1 : stop + 1],
                lcs[start:stop] + (right_codes[start:stop] == characters),
            )
            lcs[start + 1 : stop + 1] = np.maximum.accumulate(band)
        is_match[batch] = lcs[-1] >= min_lcs
    return is_match


def _split_recursively(
    groups: Groups,
    gaps: tuple[Gap, ...],
    budget: float,
    duplication_factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    group_sizes = np.bincount(
        np.concatenate([groups.left.groups, groups.right.groups]),
        minlength=len(duplication_factors),
    )
    should_split = (
        groups.pairs > max(budget * gaps[0].fan_out(), MIN_PAIRS_PER_NAME) * group_sizes
        if gaps
        else group_sizes < 0
    )
    if should_split.any():
        left = groups.left.within(should_split)
        right = groups.right.within(should_split)
        children = [
            (Groups.after(split, left, right), split.gaps) for split in cuts(gaps)
        ]
        pairs_after_split = sum(
            np.bincount(child.parents, child.pairs, len(duplication_factors))
            for child, _ in children
        )
        duplication_factors = duplication_factors * np.maximum(
            pairs_after_split / np.maximum(groups.pairs, 1), 1
        )
        should_split &= duplication_factors <= MAX_REPEATS
        for child, remaining_gaps in children:
            group_mask = should_split[child.parents]
            child = child._replace(
                left=child.left.within(group_mask),
                right=child.right.within(group_mask),
                pairs=child.pairs * group_mask,
            )
            yield from _split_recursively(
                child,
                remaining_gaps,
                budget / TYPICAL_CASES,
                duplication_factors[child.parents],
            )
    yield from _enumerate_pairs(
        groups.left.within(~should_split),
        groups.right.within(~should_split),
        len(duplication_factors),
    )


def _enumerate_pairs(
    left: Entries, right: Entries, group_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    group_sizes = np.bincount(right.groups, minlength=group_count)
    sorted_right_rows = right.rows[np.argsort(right.groups)]
    group_offsets = (np.cumsum(group_sizes) - group_sizes)[left.groups]
    pair_counts = group_sizes[left.groups]
    boundaries = np.flatnonzero(np.diff(np.cumsum(pair_counts) // PAIR_BATCH_SIZE)) + 1
    for rows, starts, counts in zip(
        *(
            np.split(values, boundaries)
            for values in (left.rows, group_offsets, pair_counts)
        )
    ):
        if len(rows):
            right_indices = np.repeat(
                starts - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            yield np.repeat(rows, counts), sorted_right_rows[right_indices]
