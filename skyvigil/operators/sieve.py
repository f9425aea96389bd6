"""Prefilter rows against a large key set during a scan, so that non-matching rows skip the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from skyvigil.operators.joins import broadcast_row_limit
from skyvigil.sources.scratch import materialize

_KEYS_PER_WORD = 4


class BloomFilter:
    """A Bloom filter over the `key` of about `expected_count` rows, broadcast as a table of 64-bit words.

    It has no false negatives. Its size is capped at the session's broadcast limit, and exceeding a few keys
    per word only raises the false positive rate. It is valid until the enclosing `scratch_scope` exits.
    """

    def __init__(self, df: DataFrame, key: Column, expected_count: int):
        self._size = min(
            expected_count // _KEYS_PER_WORD + 1,
            broadcast_row_limit(df.select(_word(key, 1), _bits(key))),
        )
        if self._size > 0:
            words = df.groupBy(_word(key, self._size).alias("_word")).agg(
                bit_or(_bits(key)).alias("_bits")
            )
            self._words = broadcast(materialize(words))

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose `key` might be in the filter and rows whose key definitely is not."""
        if self._size <= 0:
            return df, df.filter("false")
        probed = df.join(self._words, _word(key, self._size) == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
        return probed.filter(might_contain).select(*df.columns), probed.filter(
            ~might_contain
        ).select(*df.columns)


def _word(key: Column, num_words: int) -> Column:
    return pmod(shiftright(xxhash64(key), 18), lit(num_words))


def _bits(key: Column) -> Column:
    """Build a bitmask from three bit positions, using the hash bits not used for the word index."""
    bit_offsets = (
        shiftright(xxhash64(key), shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", expr("1L"), offset) for offset in bit_offsets
    )
    return first.bitwiseOR(second).bitwiseOR(third)
