"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listwright.llm.mixing import MixConfig, allocate_copies, mix
from listwright.llm.queries import assign_round_robin_weights, source_mix
from tests.llm.support import (
    to_multiset,
    make_documents,
    make_df,
    ids,
    edge_case_rows,
    read_sample_rows,
)


def weights(spark, *pairs):
    return make_df(spark, pairs, source=pa.string(), weight=pa.float64())


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            s for s, weight in uncapped_weights.items() if scale * weight > 3 * sizes[s]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(result, rows):
    expected_sizes = [
        (row[0], row[3], len((row[1] or "").encode().split())) for row in rows
    ]
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in result
    ) == to_multiset(expected_sizes)
    by_source = defaultdict(list)
    for row in result:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in group
        )
        assert (
            abs(sum(r.size * r.copies for r in group) - target)
            <= max(r.size for r in group) / 2
        )
        assert max(r.copies for r in group) <= min(min(r.copies for r in group) + 1, 3)


def test_allocation_meets_targets_with_cascading_caps_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(1)
    counts = {"hot": 300, "Z": 1, "é": 40, "😀": 90, "\uffff": 3, None: 25}
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [
        (n, "w " * rng.randint(0, 90), None, source) for n, source in enumerate(sources)
    ]
    rows += [(1000, "", None, "wordless"), *edge_case_rows()]
    docs = make_documents(spark, rows)
    assert_meets_targets(
        allocate_copies(docs, assign_round_robin_weights(docs)).collect(), rows
    )


def test_mix_matches_allocation_regardless_of_partitioning(spark):
    docs = make_documents(
        spark, [(n, "w " * (1 + n % 7), None, "abbbc"[n % 5]) for n in range(200)]
    )
    source_weights = weights(
        spark, ("a", 0.5), ("a", 0.5), ("b", 1), ("c", None), ("absent", 9)
    )
    allocated = allocate_copies(docs, source_weights).collect()
    mixed = mix(docs.repartition(5), source_weights)
    assert mixed.columns == docs.columns
    assert ids(mixed) == +Counter({row.doc_id: row.copies for row in allocated})
    source_copies = {(row.source, row.copies) for row in allocated}
    assert source_copies == {("a", 2), ("a", 3), ("b", 0), ("b", 1), ("c", 0)}


def test_inclusion_rate_is_proportional_to_importance(spark):
    docs = make_documents(spark, [(n, "word", None, "a") for n in range(6000)])
    config = MixConfig(share=0.4, importance=lambda size: F.col("doc_id") % 3 + 1)
    sampled_ids = ids(
        allocate_copies(docs, weights(spark, ("a", 1)), config).filter("copies = 1")
    )
    assert sampled_ids.total() == 2400
    inclusion_rates = [
        sum(n % 3 == remainder for n in sampled_ids) / 2000 for remainder in range(3)
    ]
    assert inclusion_rates == pytest.approx([0.2, 0.4, 0.6], abs=0.03)


def test_empty_input(spark):
    assert allocate_copies(make_documents(spark, []), weights(spark)).isEmpty()


def test_sample_corpus_meets_targets(spark, medium_folder):
    result = source_mix(spark, medium_folder).collect()
    assert_meets_targets(result, read_sample_rows(medium_folder))
    assert all(row.taken == row.size * row.copies for row in result)
