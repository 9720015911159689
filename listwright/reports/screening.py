"""A shareable Bloom filter of the suppression lists that contains no plaintext addresses.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table. Each address
sets one bit in every word of one block, so building is an aggregation and probing is a join on the
block index. No single node has to hold the whole filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.functions.flags import any_of, is_true
from listwright.sources.scratch import materialize_and_count

# 512 bits per 32 addresses: two bytes each, for a false positive rate of about 0.1%.
WORDS_PER_BLOCK = 8
ADDRESSES_PER_BLOCK = 32
_BLOCKS_PER_FILE = 1_000_000


def build_bloom_filter(addresses: DataFrame) -> DataFrame:
    """Build the filter from distinct ``email`` values, as ``block``, ``n_blocks`` and ``words``."""
    hashes, n_addresses = materialize_and_count(addresses.select(*_hash_columns()))
    n_blocks = max(1, math.ceil(n_addresses / ADDRESSES_PER_BLOCK))
    n_blocks_col = F.lit(n_blocks).cast("bigint")
    words = F.array(
        *(F.bit_or(_bit_mask(word_index)) for word_index in range(WORDS_PER_BLOCK))
    )
    blocks = hashes.groupBy(_block_index(n_blocks_col)).agg(
        n_blocks_col.alias("n_blocks"), words.alias("words")
    )
    return blocks.repartition(math.ceil(n_blocks / _BLOCKS_PER_FILE), "block")


def probe_bloom_filter(addresses: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct ``email`` with a ``maybe_listed`` flag that has no false negatives."""
    n_blocks = F.coalesce(bloom_filter.agg(F.max("n_blocks")).scalar(), F.lit(1))
    probes = (
        addresses.distinct()
        .select("email", *_hash_columns())
        .select("*", _block_index(n_blocks))
    )
    unset_bits = (
        F.col("words")[word_index].bitwiseAND(_bit_mask(word_index)) == 0
        for word_index in range(WORDS_PER_BLOCK)
    )
    joined = probes.join(bloom_filter, "block", "left")
    return joined.select("email", is_true(~any_of(unset_bits)).alias("maybe_listed"))


def _hash_columns() -> list[Column]:
    return [
        F.xxhash64(F.lit(salt), "email").alias(salt)
        for salt in ("for_block", "for_bits")
    ]


def _block_index(n_blocks: Column) -> Column:
    return F.pmod("for_block", n_blocks).alias("block")


def _bit_mask(word_index: int) -> Column:
    position = F.shiftright("for_bits", 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
