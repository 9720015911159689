"""Tests for exact deduplication and the heavy-hitter split it uses to handle skew."""

from collections import Counter

from pyspark.sql import functions as F

from listwright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from listwright.llm.heavy_hitters import find_heavy_hitters, with_group_totals
from listwright.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.support import (
    to_multiset,
    run_reference_sql,
    make_documents,
    ids,
    edge_case_rows,
)


def skewed(spark):
    """Build a DataFrame where key -1 has a third of the rows and every other key has two rows."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.expr("id DIV 3"))
    return spark.range(3000, numPartitions=4).withColumn("k", key)


def test_small_sketch_finds_hot_key_with_exact_totals(spark):
    hot_keys = find_heavy_hitters(
        skewed(spark), ["k"], counters=16, n=F.count("*"), last=F.max("id")
    ).collect()
    assert (-1, 1000, 2997) in map(tuple, hot_keys)
    assert len(hot_keys) <= 16


def test_group_totals_cover_hot_and_cold_keys(spark):
    totals = with_group_totals(skewed(spark), ["k"], counters=16, n=F.count("*"))
    assert to_multiset(totals.select("id", "n")) == to_multiset(
        (n, 2 if n % 3 else 1000) for n in range(3000)
    )


def test_duplicate_report_handles_edge_cases(spark):
    report = to_multiset(
        find_exact_duplicates(make_documents(spark, edge_case_rows())).drop("digest")
    )
    assert report.total() == len(edge_case_rows())
    assert report[9007, 9007, 2, True] == 2
    empty_text_rows = {
        (9001, 9002, 3, False),
        (9002, 9002, 3, True),
        (None, 9002, 3, False),
    }
    assert {*empty_text_rows, (None, 9012, 2, False), (None, None, 1, True)} <= set(
        report
    )


def test_keeps_one_row_per_distinct_text(spark):
    docs = make_documents(
        spark, [*((n, "Hot") for n in range(50)), (50, "hot"), *edge_case_rows()]
    )
    deduplicated = drop_exact_duplicates(docs, counters=4)
    assert deduplicated.columns == docs.columns
    assert ids(docs) - ids(deduplicated) == Counter(
        [*range(49), 9001, 9007, None, None]
    )


def test_deduplicates_on_normalized_text(spark):
    docs = make_documents(spark, [(1, "Same"), (2, "same"), (3, "other")])
    assert ids(drop_exact_duplicates(docs, normalize=F.lower)) == Counter([2, 3])


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, medium_folder):
    assert to_multiset(exact_copies(spark, medium_folder)) == run_reference_sql(
        EXACT_COPIES_SQL, medium_folder
    )
