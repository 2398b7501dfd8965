"""A split-block Bloom filter stored as a table, so it can scale beyond a single machine.

Each key hashes to one block of eight 64-bit words and sets one bit in each word. At 40 keys per
block, the filter uses under 13 bits per key and has a false positive rate of about 0.3%.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_BLOCK = 40
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def build_bloom_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the key columns, with one row per non-empty block."""
    num_blocks = df.count() // _KEYS_PER_BLOCK + 1
    word_exprs = (
        F.bit_or(mask).alias(word_col) for word_col, mask in _bit_masks(key).items()
    )
    return (
        df.groupBy(_block_index(key, num_blocks))
        .agg(*word_exprs)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(
    keys_df: DataFrame, filter_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` to distinct keys: false if the key is definitely not in the filter.

    The key columns must have the same order and types as those used to build the filter.
    """
    metadata = filter_df.select("blocks").first()
    bit_checks = (
        F.col(word_col).bitwiseAND(mask) != 0
        for word_col, mask in _bit_masks(keys_df.columns).items()
    )
    return (
        keys_df.select(
            "*", _block_index(keys_df.columns, metadata.blocks if metadata else 1)
        )
        .join(filter_df, "block", "left")
        .select(
            *keys_df.columns,
            F.coalesce(reduce(operator.and_, bit_checks), F.lit(False)).alias(
                output_col
            ),
        )
    )


def _block_index(key: Sequence[str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(num_blocks)).alias("block")


def _bit_masks(key: Sequence[str]) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, positioned by six bits of a second hash."""
    second_hash = F.xxhash64(F.xxhash64(*key))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    )
    return {
        word_col: F.call_function("shiftleft", one, position)
        for word_col, position in zip(_WORD_COLUMNS, bit_positions)
    }
