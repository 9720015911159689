"""Tests for fuzzy joins on keys at most one edit apart. All keys are synthetic."""

from itertools import product

from listwright.operators.slips import (
    MAX_SMALL_GROUP_KEYS,
    fuzzy_join,
    fuzzy_join_within_group,
)
from listwright.sources.tables import literal_table
from tests.support import to_multiset, rows

ALPHABET = "01Ñ"
KEYS = ["".join(key) for length in range(7) for key in product(ALPHABET, repeat=length)]


def single_edit_variants(key):
    """Return the key and its variants with one insertion, deletion, substitution or transposition."""
    variants = set()
    for i in range(len(key) + 1):
        head, tail = key[:i], key[i:]
        variants.add(head + tail[:2][::-1] + tail[2:])
        variants.update(
            head + char + rest for char in ("", *ALPHABET) for rest in (tail, tail[1:])
        )
    return variants


def test_fuzzy_join_returns_exactly_the_pairs_within_one_edit(spark):
    keys_df = literal_table(spark, "key string", [(key,) for key in (*KEYS, None)])
    result = fuzzy_join(keys_df, keys_df.toDF("known_key"), "key")
    expected = {
        (key, other)
        for key in KEYS
        for other in single_edit_variants(key).intersection(KEYS)
    }
    assert set(rows(result, "key", "known_key")) == expected


def test_small_and_large_groups_return_each_pair_once(spark, as_if_large):
    groups = {
        size: KEYS[:size]
        for size in (1, MAX_SMALL_GROUP_KEYS, MAX_SMALL_GROUP_KEYS + 1, 200)
    }
    members = [
        (size, key)
        for size, group_keys in groups.items()
        for key in (*group_keys, None)
    ]
    keys_df = literal_table(spark, "size int, key string", [*members, (None, "0")])
    result = fuzzy_join_within_group(
        keys_df, keys_df.toDF("size", "known_key"), "size", "key"
    )
    expected = (
        (size, key, other)
        for size, group_keys in groups.items()
        for key in group_keys
        for other in single_edit_variants(key).intersection(group_keys)
    )
    assert rows(result, "size", "key", "known_key") == to_multiset(*expected)
