"""A Bloom filter stored as a table, so that it can be built and probed without loading it onto a single node.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a key are in one 64-bit word. Building
it is therefore a `bit_or` aggregation per word, and probing it is an equi-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    lit,
    pmod,
    xxhash64,
)

from stratamart.operators.skew import lookup
from stratamart.schemas import LONG, schema
from stratamart.storage.folders import Folder

# Four keys per word and five bits per key give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
# Maximum row count of the `bloom_semi_join` prefilter, enough for about ten million keys.
_MAX_PREFILTER_WORDS = 2**21

_WORDS_SCHEMA = schema(word_number=LONG, word=LONG)
_SIZE_SCHEMA = schema(word_count=LONG)


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter stored in `folder`."""

    folder: Folder

    def build(self, df: DataFrame, key: str) -> None:
        """Build and write a filter of the non-null values of `key`, sized by their approximate distinct count."""
        keys = df.select(key).dropna()
        word_count = floor(approx_count_distinct(key) / KEYS_PER_WORD) + 1
        (self.folder / "size").write(keys.agg(word_count.alias("word_count")))
        words = keys.groupBy(self._word_number(key).alias("word_number")).agg(
            bit_or(_bit_mask(key)).alias("word")
        )
        (self.folder / "words").write(words.sortWithinPartitions("word_number"))

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Return the distinct non-null values of `key`, with `output_col` false if definitely not in the filter."""
        distinct_keys = df.select(key).dropna().distinct()
        hashed_keys = distinct_keys.withColumns(
            {"word_number": self._word_number(key), "bits": _bit_mask(key)}
        )
        probed = hashed_keys.join(
            (self.folder / "words").read(_WORDS_SCHEMA), "word_number", "left"
        )
        return probed.select(key, expr("(word & bits) <=> bits").alias(output_col))

    def _word_number(self, key: str) -> Column:
        return pmod(
            xxhash64(key),
            lit((self.folder / "size").read(_SIZE_SCHEMA).first().word_count),
        )


def bloom_semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` to `lookup_df` on `key`, prefiltering with a broadcast Bloom filter of bounded size.

    Only rows that pass the filter are shuffled for the exact join, even if `lookup_df` is too large to broadcast.
    """
    keys = lookup_df.select(col(key).cast(df.schema[key].dataType))
    word_number = pmod(xxhash64(key), lit(_MAX_PREFILTER_WORDS))
    words = keys.groupBy(word_number.alias("_word_number")).agg(
        bit_or(_bit_mask(key)).alias("_word")
    )
    may_match = (word_number == col("_word_number")) & (
        col("_word").bitwiseAND(_bit_mask(key)) == _bit_mask(key)
    )
    return lookup(df.join(broadcast(words), may_match, "semi"), keys, [key], "semi")


def _bit_mask(key: str) -> Column:
    """Return the key's 64-bit mask. Each bit position is taken from six bits of a second hash."""
    positions = (
        f"cast(shiftright(xxhash64(`{key}`, 1), {6 * bit}) & 63 AS int)"
        for bit in range(BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
