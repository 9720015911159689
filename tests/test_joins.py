"""Join operators match plain join results and distribute skewed keys across tasks."""

import pytest
from pyspark.sql import functions as F

from listwright.operators import joins
from listwright.operators.joins import (
    ROWS_PER_SLICE,
    SMALL_TABLE_BYTES,
    broadcast_if_small,
    many_to_many_join,
    has_no_null,
    skew_lookup_join,
    build_membership_flags,
    unseen,
    upsert,
)
from listwright.operators.sparse_joins import sparse_left_join, apply_bloom_filter
from listwright.sources.scratch import materialize
from listwright.sources.tables import literal_table
from tests.support import (
    LARGE_TABLE_CONF,
    make_addresses,
    to_multiset,
    get_executed_plan,
    rows,
    settings,
)

FIXED_PARTITIONS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.enabled": False,
}


def make_skewed_df(spark, n_rows, hot_key=0):
    """Build a 48-partition DataFrame where a third of the rows are duplicates with the hot key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, F.lit(hot_key)).otherwise(row_id).cast("bigint")
    return spark.range(n_rows, numPartitions=48).select(
        F.lit("row").alias("a.b"), key.alias("key")
    )


@pytest.mark.parametrize("how", ["left", "inner", "full", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [0, -5, None], ids=["matched", "unmatched", "null"])
def test_skew_lookup_join_matches_plain_join(spark, as_if_large, how, hot):
    skewed_df = make_skewed_df(spark, 900, hot)
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (7000, "d"), (None, "e")]
    lookup_df = literal_table(spark, "key bigint, fact string", lookup_rows)
    joined_df = skew_lookup_join(skewed_df, lookup_df, "key", how)
    assert "_salt" in get_executed_plan(joined_df)
    assert joined_df.columns[:2] == skewed_df.columns
    assert rows(joined_df) == rows(
        skewed_df.join(lookup_df, "key", how).to(joined_df.schema)
    )


def test_skew_lookup_join_distributes_hot_key_across_tasks(spark):
    def get_max_partition_share(joined_df):
        return max(rows(joined_df.select(F.spark_partition_id())).values()) / 60_000

    with settings(spark, {**LARGE_TABLE_CONF, **FIXED_PARTITIONS, ROWS_PER_SLICE: 400}):
        skewed_df = make_skewed_df(spark, 60_000)
        lookup_df = skewed_df.groupBy("key").count()
        assert get_max_partition_share(skewed_df.join(lookup_df, "key")) > 0.33
        assert (
            get_max_partition_share(
                skew_lookup_join(skewed_df, lookup_df, "key", "inner")
            )
            < 0.1
        )


@pytest.mark.parametrize("origin", ["identical rows of a file", "computed rows"])
def test_skew_lookup_join_distributes_hot_key_from_single_partition(spark, origin):
    key = F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=3).select(key, "id")
    df = (
        df
        if origin == "computed rows"
        else materialize(df.drop("id")).filter("key >= 0")
    )
    with settings(spark, {**LARGE_TABLE_CONF, **FIXED_PARTITIONS, ROWS_PER_SLICE: 400}):
        joined_df = skew_lookup_join(df, df.groupBy("key").count(), "key", "inner")
        partition_counts = rows(joined_df.select(F.spark_partition_id()))
    assert partition_counts.total() == 60_000 and max(partition_counts.values()) < 6_000


def test_many_to_many_join_splits_key_by_output_row_count(spark):
    mailboxes_df, dates_df = (
        spark.range(n).select(F.lit(1).alias("key"), "id") for n in (300, 200)
    )
    with settings(spark, {**LARGE_TABLE_CONF, **FIXED_PARTITIONS, ROWS_PER_SLICE: 400}):
        partition_counts = rows(
            many_to_many_join(mailboxes_df, dates_df, "key").select(
                F.spark_partition_id()
            )
        )
    assert partition_counts.total() == 60_000 and max(partition_counts.values()) < 6_000


def test_skew_is_profiled_once_per_table_and_join_key(spark, as_if_large, monkeypatch):
    skewed_df = make_skewed_df(spark, 900)
    original_heaviest = joins._heaviest
    calls = []
    monkeypatch.setattr(
        joins, "_heaviest", lambda rows: calls.append(rows) or original_heaviest(rows)
    )
    for limit in (10, 20):
        skew_lookup_join(
            skewed_df.filter(F.col("key") < limit),
            spark.range(5).toDF("key"),
            "key",
            profile=skewed_df,
        )
    assert len(calls) == 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    large_df = spark.range(20_000)
    lookup_df = spark.range(0, 40_000, 100).withColumn("fact", F.lit(1))
    candidate_ids = set(rows(apply_bloom_filter(large_df, lookup_df, "id")))
    assert candidate_ids >= set(range(0, 20_000, 100)) and len(candidate_ids) < 210
    assert rows(sparse_left_join(large_df, lookup_df, "id")) == rows(
        large_df.join(lookup_df, "id", "left")
    )


def test_skew_lookup_join_does_not_salt_uniform_keys(spark, as_if_large):
    uniform_df = spark.range(100).toDF("key")
    assert "_salt" not in get_executed_plan(
        skew_lookup_join(uniform_df, uniform_df, "key")
    )


def test_broadcasts_only_tables_within_size_limit(spark):
    with settings(spark, {**LARGE_TABLE_CONF, SMALL_TABLE_BYTES: 1000}):
        for n_rows, expected in [(10, True), (10_000, False)]:
            joined_df = spark.range(5).join(
                broadcast_if_small(spark.range(n_rows)), "id"
            )
            assert ("Broadcast" in get_executed_plan(joined_df)) is expected


@pytest.mark.parametrize("limit", [-1, 1000, 10**9])
def test_unseen_result_is_independent_of_broadcast_threshold(spark, limit):
    existing_df = make_addresses(spark, None, *(f"{i}@x" for i in range(500)))
    with settings(spark, {SMALL_TABLE_BYTES: limit}):
        assert rows(
            unseen(make_addresses(spark, "1@x", "new@x", "new@x"), existing_df)
        ) == to_multiset("new@x")


def test_upsert_replaces_matched_keys_and_preserves_unmatched_rows(spark):
    existing_df = literal_table(
        spark, "key int, a int", [(1, 1), (1, 2), (2, 3), (2, 3), (None, 4)]
    )
    updates_df = literal_table(spark, "key int, b int", [(1, 9), (1, 9), (3, 8)])
    assert rows(upsert(existing_df, updates_df, ["key"])) == to_multiset(
        (1, None, 9), (2, 3, None), (2, 3, None), (3, None, 8), (None, 4, None)
    )


def test_membership_flags_have_one_row_per_key(spark):
    address_sets = {
        "left": make_addresses(spark, "a", "a", "b"),
        "right": make_addresses(spark, "b", "c"),
    }
    assert rows(build_membership_flags(address_sets)) == to_multiset(
        ("a", True, False), ("b", True, True), ("c", False, True)
    )


@pytest.mark.parametrize(
    "entries, expected", [((), True), (("a",), True), (("a", None), False)]
)
def test_has_no_null(spark, entries, expected):
    condition = has_no_null(make_addresses(spark, *entries), "email")
    assert rows(spark.range(1).select(condition)) == to_multiset(expected)
