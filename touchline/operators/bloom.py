"""A Bloom filter of bounded size, built and probed using only DataFrame operations.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, 2007). Building is then one aggregation by word,
with partial aggregation before the shuffle, and probing is one lookup in a broadcast table.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.functions.text import quoted
from touchline.runtime import materialize

BLOOM_BYTES = "spark.touchline.bloomBytes"

# Gives a false positive rate of about 1 in 250. Below one bit per key, most absent keys would be false positives.
BITS_PER_KEY = 16
# Pack words into rows, since per-row overhead would make each word several times larger in a broadcast.
WORDS_PER_ROW = 64


class BloomFilter(NamedTuple):
    """A blocked Bloom filter of `size` words with `hashes` bits set per key. `words` stores only non-zero rows."""

    words: DataFrame
    size: int
    hashes: int
    key: StructType

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, copies: int = 1) -> "BloomFilter | None":
        """Build a filter over the `n_keys` rows of `keys`, sized so that all `copies` fit within BLOOM_BYTES.

        Returns None if the filter would be too small to be selective.
        """
        max_words = int(keys.sparkSession.conf.get(BLOOM_BYTES, str(16 << 20))) // (
            8 * copies
        )
        size = min(n_keys * BITS_PER_KEY // 64 + 1, max_words)
        if 64 * size <= n_keys:
            return None
        template = cls(
            keys, size, min(max(round(32 * size / max(n_keys, 1)), 1), 6), keys.schema
        )
        word_index, bitmask = template._seat(keys.columns)
        words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        word_map = expr(
            f"map_from_entries(collect_list(struct(int(_word % {WORDS_PER_ROW}), _bits))) AS _placed"
        )
        rows = words.groupBy(expr(f"_word DIV {WORDS_PER_ROW} AS _row")).agg(word_map)
        packed = f"transform(sequence(0, {WORDS_PER_ROW - 1}), place -> coalesce(_placed[place], 0L)) AS _words"
        return template._replace(words=materialize(rows.selectExpr("_row", packed)))

    def thin(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Keep rows whose key may be in the filter, without a shuffle. Allows false positives, never false negatives."""
        return df.join(broadcast(self.words), self._all_set(on), "left_semi")

    def ruled_out(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return rows whose key is definitely not in the filter, the complement of `thin`."""
        return df.join(broadcast(self.words), self._all_set(on), "left_anti")

    def _all_set(self, on: Sequence[str]) -> Column:
        word_index, bitmask = self._seat(on)
        unset_bits = bitwise_not(
            col("_words")[(word_index % WORDS_PER_ROW).cast("int")]
        )
        return (col("_row") == floor(word_index / WORDS_PER_ROW)) & (
            bitmask.bitwiseAND(unset_bits) == 0
        )

    def _seat(self, on: Sequence[str]) -> tuple[Column, Column]:
        """Return a key's word index and bitmask. Hashes are type-dependent, so columns are cast to the key schema."""
        key_hash = xxhash64(
            *[
                col(quoted(name)).try_cast(field.dataType)
                for name, field in zip(on, self.key)
            ]
        )
        bit_positions = [
            shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(self.hashes)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ]
        return pmod(key_hash.bitwiseAND((1 << 28) - 1), lit(self.size)), reduce(
            Column.bitwiseOR, bits
        )
