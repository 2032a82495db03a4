"""A bounded-size bitset of the names and words on one side of a name join, shipped in the task closure.

A name has hundreds of substrings and word subsets, nearly all of which could only match a name or word that is
absent from the other side. Checking the bitset first prunes them from the index, and therefore from its shuffle.
"""

from zlib import crc32

import numpy as np
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    explode,
    expr,
    sort_array,
    split,
)

from touchline.runtime import MaterializedTable

# A name's measured size is at least ten bytes per term, so fewer than one bit in 160 is set.
BITS_PER_BYTE = 16
MAX_BITS = 1 << 24

# The delimiters used by `str.split`: Unicode whitespace and the four information separators.
SEPARATOR_PATTERN = r"(?U)[\s\x1c-\x1f]+"


class Vocabulary:
    """A single-hash Bloom filter of names, token-sorted names and words. Allows false positives, never false negatives."""

    def __init__(self, bits: bytes):
        self._bits, self._size = bits, 8 * len(bits)

    def __contains__(self, text: str) -> bool:
        bit_index = crc32(text.encode()) % self._size
        return bool(self._bits[bit_index >> 3] >> (bit_index & 7) & 1)

    @classmethod
    def by_side(
        cls, names: MaterializedTable, max_bits: int = MAX_BITS
    ) -> list["Vocabulary"]:
        """Build the left and right vocabularies from rows of `name` and `is_right`.

        Each task merges its bits before the shuffle. Once a side is capped at `max_bits`, additional terms only
        raise the false positive rate.
        """
        num_slots = min(names.size * BITS_PER_BYTE, max_bits) // 64 + 1
        words = array_remove(split("name", SEPARATOR_PATTERN), "")
        terms = concat(array("name", array_join(sort_array(words), " ")), words)
        terms_df = names.table.select("is_right", explode(terms).alias("text"))
        positions_df = terms_df.selectExpr(
            f"IF(is_right, {64 * num_slots}, 0) + crc32(text) % {64 * num_slots} AS place"
        )
        slot_masks = (
            positions_df.groupBy(expr("place DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
            .toArrow()
        )
        bits = np.zeros(2 * num_slots, "<i8")
        bits[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return [cls(side_bits.tobytes()) for side_bits in np.split(bits, 2)]
