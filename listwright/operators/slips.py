"""Fuzzy joins on keys that are at most one edit apart.

An edit is one substitution, deletion, insertion or transposition of adjacent characters. Both
joins find every such pair. ``explode_typo_signatures`` produces three rows per character of a key,
so it is used only as a last resort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.operators.joins import skew_lookup_join
from listwright.sources.scratch import materialize_and_count

# Groups with up to this many keys are compared pairwise. Larger ones are joined on typo signatures.
MAX_SMALL_GROUP_KEYS = 32


def explode_typo_signatures(df: DataFrame, key_col: str) -> DataFrame:
    """Emit one row per typo signature (``slip``): a hash of the key with one position masked.

    Two keys share a signature when they differ by at most one substituted or missing character,
    or by one adjacent transposition.
    """
    key = F.col(key_col)
    return (
        df.filter(key.isNotNull())
        .withColumn("place", F.explode(_edit_positions(key)))
        .select(
            *df.columns,
            F.explode(_typo_signatures_at(key, F.col("place"))).alias("slip"),
        )
    )


def fuzzy_join_within_group(
    df: DataFrame, lookup: DataFrame, group_col: str, key_col: str
) -> DataFrame:
    """Join each row to every ``known_key`` in its group that is within one edit of its key.

    Neither input may contain duplicate rows. Both are scanned several times.
    """
    df = df.dropna(subset=[group_col, key_col])
    lookup = lookup.select(group_col, "known_key").dropna()
    sizes = lookup.groupBy(group_col).count()
    large_groups, n_large = materialize_and_count(
        sizes.filter(F.col("count") > MAX_SMALL_GROUP_KEYS).select(group_col)
    )
    small_group_keys = (
        skew_lookup_join(lookup, large_groups, group_col, "left_anti")
        if n_large
        else lookup
    )
    pairwise_matches = skew_lookup_join(
        df, small_group_keys, group_col, "inner"
    ).filter(_is_within_one_edit(F.col(key_col), F.col("known_key")))
    if not n_large:
        return pairwise_matches

    probes = explode_typo_signatures(
        skew_lookup_join(df, large_groups, group_col, "left_semi"), key_col
    )
    index = explode_typo_signatures(
        skew_lookup_join(lookup, large_groups, group_col, "left_semi"), "known_key"
    )
    # Force a sort-merge join: Spark underestimates the exploded signatures and might broadcast them.
    signature_matches = (
        probes.join(index.hint("merge"), [group_col, "slip"]).drop("slip").distinct()
    )
    return pairwise_matches.unionByName(signature_matches)


def fuzzy_join(df: DataFrame, lookup: DataFrame, key_col: str) -> DataFrame:
    """Join each row to every lookup row whose ``known_key`` is within one edit of its key.

    Each lookup key is indexed once per two-character block, by the key with that block removed.
    Regardless of table size, a probe therefore hits at most one key per possible character pair.
    The result may contain duplicate matches.
    """
    key = F.col(key_col)
    known_key = F.col("known_key")
    pos = F.col("_at")
    known_pos = F.col("_known_at")
    width = F.abs("_gap")
    index = lookup.withColumn("_known_at", _explode_odd_positions(F.length(known_key)))
    # A block may have been typed as one, two or three characters. A negative gap encodes a
    # two-character block whose second character was transposed with the following one.
    probes = df.withColumn("_at", _explode_odd_positions(F.length(key) + 1))
    probes = probes.withColumn("_gap", F.explode(F.lit([1, 2, 3, -2])))
    is_transposed = F.col("_gap") < 0
    restored_key = F.overlay(key, F.reverse(F.substring(key, pos + 1, 2)), pos + 1, 2)
    probe_key = F.when(is_transposed, restored_key).otherwise(key)
    max_pos = F.when(is_transposed, F.length(key) - 2).otherwise(
        F.length(key) + 2 - width
    )
    probes = probes.filter(pos <= F.greatest(max_pos, F.lit(1)))

    gap = F.substring(probe_key, pos, width)
    known_gap = F.substring(known_key, known_pos, 2)
    within_one_edit = (F.levenshtein(gap, known_gap) <= 1) | (
        gap == F.reverse(known_gap)
    )
    # Join on expressions to keep the incompressible hashes out of the shuffle.
    join_condition = _hash_around_gap(probe_key, pos, width) == _hash_around_gap(
        known_key, known_pos, F.lit(2)
    )
    return (
        probes.join(index.hint("merge"), join_condition)
        .filter(F.when(is_transposed, gap == known_gap).otherwise(within_one_edit))
        .drop("_at", "_known_at", "_gap")
    )


def _edit_positions(key: Column) -> Column:
    return F.sequence(F.lit(1), F.length(key) + 1)


def _explode_odd_positions(length: Column) -> Column:
    max_pos = F.when(length == 0, 1).otherwise(length)
    return F.explode(F.sequence(F.lit(1), max_pos, F.lit(2)))


def _hash_around_gap(key: Column, pos: Column, width: Column) -> Column:
    """Hash the prefix and suffix around a gap in the key."""
    return F.xxhash64(F.left(key, pos - 1), F.substr(key, pos + width))


def _typo_signatures_at(key: Column, pos: Column) -> Column:
    first = key.substr(pos, F.lit(1))
    second = key.substr(pos + 1, F.lit(1))
    sorted_pair = F.concat(
        F.lit("~"), F.least(first, second), F.greatest(first, second)
    )
    patterns = (
        F.overlay(key, F.lit("?"), pos, 1),
        F.overlay(key, F.lit("?"), pos, 0),
        F.overlay(key, sorted_pair, pos, 2),
    )
    return F.array(*map(F.xxhash64, patterns))


def _is_within_one_edit(key: Column, other: Column) -> Column:
    def build_signatures(text: Column) -> Column:
        return F.flatten(
            F.transform(
                _edit_positions(text), lambda pos: _typo_signatures_at(text, pos)
            )
        )

    # Cheap prefilter that rejects most pairs: masking a position takes at most two edits per key.
    is_candidate = F.levenshtein(key, other, 4) >= 0
    return F.when(key == other, True).when(
        is_candidate, F.arrays_overlap(build_signatures(key), build_signatures(other))
    )
