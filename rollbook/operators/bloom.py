"""A Bloom filter stored as a DataFrame, so it can be built and probed without fitting on one node.

This is a split block filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): each key hashes to one row and sets one bit in each of that row's words.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup

_WORDS = [f"word_{index}" for index in range(8)]
_WORD_BITS = 64


def build_bloom_filter(df: DataFrame, key: str, bits_per_key: int = 14) -> DataFrame:
    """Build a Bloom filter on a column. The false positive rate is about 0.2% at 14 bits per key."""
    num_blocks = max(
        1, math.ceil(df.count() * bits_per_key / (len(_WORDS) * _WORD_BITS))
    )
    words = [F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORDS]
    block = _block_index(key, num_blocks).alias("block")
    return df.groupBy(block).agg(F.lit(num_blocks).cast("long").alias("blocks"), *words)


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column that is false only if the row's key is definitely not in the filter."""
    metadata = bloom_filter.select("blocks").first()
    with_block = df.withColumn(
        "block", _block_index(key, metadata.blocks if metadata else 1)
    )
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORDS)
    )
    joined = lookup(with_block, bloom_filter.drop("blocks"), ["block"])
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_mask(key: str, word: str) -> Column:
    bit_index = F.pmod(F.xxhash64(key, F.lit(word)), F.lit(_WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
