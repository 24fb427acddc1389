"""Bloom filtering of a large table by the keys of a smaller one, ahead of any shuffle."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key sets one bit in each word of a block. At this load the false positive rate is about 0.1%.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
# Caps the filter at 128 MB, which holds 67 million keys at that load. The false positive rate rises
# to about 1 in 6 at 200 million keys, and to nearly 100% at a billion.
MAX_BLOCKS = 2**21


def narrowed_to(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys``, plus false positives that a later join must remove."""
    return split_by_bloom_filter(rows, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``keys`` and those whose key is definitely not.

    Builds a split-block Bloom filter (Putze, Sanders and Singler, 2007) from the keys and
    broadcasts it as a table with one row per block.

    Args:
        keys: Only the key columns, named as in ``rows``.
    """
    num_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    schema = rows.schema.toNullable()
    key = [F.col(name).try_cast(schema[name].dataType) for name in keys.columns]
    block_id = F.pmod(F.xxhash64(*key), F.lit(num_blocks))
    bit_hash = F.xxhash64(F.lit(1), *key)
    masks = {
        f"_word{word}": F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int"),
        )
        for word in range(WORDS_PER_BLOCK)
    }
    bloom_filter = keys.groupBy(block_id.alias("_block")).agg(
        *(F.bit_or(mask).alias(name) for name, mask in masks.items())
    )
    bit_checks = (
        bloom_filter[name].bitwiseAND(mask) != 0 for name, mask in masks.items()
    )
    might_contain = reduce(and_, bit_checks, block_id == bloom_filter["_block"])
    return (
        rows.join(F.broadcast(bloom_filter), might_contain, "left_semi"),
        rows.join(F.broadcast(bloom_filter), might_contain, "left_anti"),
    )
