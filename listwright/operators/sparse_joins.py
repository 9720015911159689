"""Joins that match few rows of a large table and avoid shuffling the rest.

The join keys of the smaller side populate a fixed-size Bloom filter, which is broadcast. Only rows
that pass the filter are joined. There are no false negatives; once the number of keys approaches
the number of bits, the filter passes most rows and the join degrades to a regular one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words (one per row) in the filter, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20


def apply_bloom_filter(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return all rows whose ``on`` value appears in ``keys``, plus possible false positives."""
    return _flag_possible_matches(df, keys, on).filter("_maybe").drop("_maybe")


def split_left_join(
    df: DataFrame, lookup: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Return the possible matches left-joined to ``lookup``, and the remaining rows unchanged."""
    flagged = _flag_possible_matches(df, lookup, on)
    joined = flagged.filter("_maybe").drop("_maybe").join(lookup, on, "left")
    return joined, flagged.filter(~F.col("_maybe")).drop("_maybe")


def sparse_left_join(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Return the same rows as ``df.join(lookup, on, "left")``. Both inputs are scanned twice."""
    joined, unmatched = split_left_join(df, lookup, on)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _flag_possible_matches(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    word_index = F.expr(f"shiftright(xxhash64({on}), 6) & {_BLOOM_FILTER_WORDS - 1}")
    bitmask = F.expr(f"shiftleft(1L, int(xxhash64({on}) & 63))")
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) != 0
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed.withColumn("_maybe", is_set).drop("_word", "_bits")
