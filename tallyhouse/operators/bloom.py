"""A split-block Bloom filter stored as a DataFrame, for dropping non-matching rows before a shuffle.

The filter has one row per block of eight 64-bit words. A hash selects a block and one bit in each
of its words, so building the filter is an aggregation and probing it is a single broadcast lookup.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

WORDS_PER_BLOCK = 8
# This load gives a false positive rate of about 0.3%.
HASHES_PER_BLOCK = 40
# Caps the filter at 64 MB. Overfilling it adds false positives, but never false negatives.
MAX_BLOCKS = 1 << 20


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Keep ``probe_df`` rows whose ``key_hash`` is in ``build_df``, plus a few false positives."""
    num_blocks = min(build_df.count() // HASHES_PER_BLOCK + 1, MAX_BLOCKS)
    block = pmod("_hash", lit(num_blocks))
    # Rehash so that the bit positions are independent of the block index.
    bit_masks = {
        f"_word_{word}": expr(
            f"shiftleft(1L, int(shiftright(xxhash64(_hash), {6 * word}) & 63))"
        )
        for word in range(WORDS_PER_BLOCK)
    }
    # Shuffle the raw hashes, since they are smaller than each task's partially aggregated blocks.
    bloom_filter = (
        build_df.select(key_hash.alias("_hash"))
        .withColumn("_block", block)
        .repartition("_block")
        .groupBy("_block")
        .agg(*(bit_or(mask).alias(word) for word, mask in bit_masks.items()))
    )
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    might_contain = reduce(and_, bit_checks, col("_block") == block)
    filtered = probe_df.withColumn("_hash", key_hash).join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )
    return filtered.drop("_hash")
