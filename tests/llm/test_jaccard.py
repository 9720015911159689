"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from listwright.llm.jaccard import drop_near_duplicates, find_near_duplicates
from listwright.llm.queries import near_copies
from listwright.llm.shingles import Segments, SimilarityConfig
from tests.llm.support import (
    to_multiset,
    make_documents,
    ids,
    edge_case_rows,
    random_text,
    read_sample_rows,
)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(a, b, threshold):
    if not a or min(len(a), len(b)) < threshold * max(len(a), len(b)) - 1:
        return False
    return len(a & b) >= Fraction(str(threshold)) * len(a | b)


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingle_set(row[1], similarity.width) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if clusters[a] is not clusters[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], similarity.threshold
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    for row, shingles, cluster in zip(rows, shingle_sets, clusters):
        non_null_ids = [rows[i][0] for i in cluster if rows[i][0] is not None]
        yield row[0], len(shingles), min(non_null_ids, default=None), len(cluster)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(10**6)}"]
    return " ".join(words[: len(words) - rng.randint(0, n_edits)])


def test_threshold_boundary_short_texts_and_edge_cases(spark):
    words = random_text(1, 200).split()
    rows = [
        # Docs 4 and 2 share 90 of 100 shingles, exactly the threshold. Doc 3 joins transitively
        # through doc 2 (81 of 90), and doc 1 falls below the threshold.
        *(
            (n, " ".join(words[:stop]))
            for n, stop in ((4, 102), (2, 92), (3, 83), (1, 74))
        ),
        (5, "Two  WORDS"),
        (6, "two\twords\n"),
        (7, "words two"),
        (8, "É"),
        (9, "é"),
        (10, "a a a a a a"),
        (11, "a a a"),
        (12, random_text(9006, 58_000)),
        *edge_case_rows(),
    ]
    similarity = SimilarityConfig(3, 0.9)
    result = to_multiset(find_near_duplicates(make_documents(spark, rows), similarity))
    assert result == to_multiset(brute_force_clusters(rows, similarity))
    assert {(4, 100, 2, 3), (1, 72, 1, 1), (6, 1, 5, 2), (9002, 0, 9002, 1)} <= set(
        result
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(2, 0.7)]
)
def test_large_clusters_near_threshold_with_small_blocks(spark, similarity):
    rng = random.Random(1)
    max_edits = round(40 * (1 - similarity.threshold))
    texts = [
        apply_random_edits(rng, random_text(0, 90), rng.randint(0, max_edits))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, random_text(1 + n % 25, 20 + 4 * (n % 25)), n % 4)
        for n in range(100)
    ]
    rows = list(enumerate(texts))
    result = find_near_duplicates(
        make_documents(spark, rows), similarity, block_shingles=4000
    )
    assert to_multiset(result) == to_multiset(brute_force_clusters(rows, similarity))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_probe_allocation_has_no_false_negatives(threshold):
    rng = random.Random(2)
    similarity = SimilarityConfig(2, threshold)
    n_similar_pairs = 0
    for seed in range(400):
        text = random_text(seed, rng.randint(8, 150))
        pair = [apply_random_edits(rng, text, rng.randint(0, 4)), text]
        pair.sort(key=lambda text: len(shingle_set(text, 2)))
        if not meets_jaccard_threshold(
            *(shingle_set(text, 2) for text in pair), threshold
        ):
            continue
        smaller, larger = (Segments.of(pa.array([text]), similarity) for text in pair)
        is_indexed = np.repeat(smaller.home, smaller.counts)
        indexed_signatures = smaller.signatures[is_indexed]
        indexed_deletions = smaller.deletions(is_indexed)[1]
        # Assign a high cost to matching segments so that the probe avoids them.
        allocation = larger.allocate(
            1000 * np.isin(larger.signatures, indexed_signatures)
        )
        assert (
            np.isin(larger.signatures[allocation > 0], indexed_signatures).any()
            or np.isin(larger.deletions(allocation == 2)[1], indexed_signatures).any()
            or np.isin(larger.signatures[allocation == 2], indexed_deletions).any()
        )
        n_similar_pairs += 1
    assert n_similar_pairs > 50


def test_probe_allocation_skips_long_posting_lists():
    segments = Segments.of(pa.array([random_text(1, 300)]), SimilarityConfig())
    costs = np.zeros(len(segments.signatures), np.int64)
    costs[:40] = 10**6
    assert not segments.allocate(costs)[:40].any()
    assert segments.allocate(costs).max() == 2
    assert segments.allocate(costs, near_costs=10**6).max() == 1


def test_keeps_one_row_per_cluster(spark, as_if_large):
    docs = make_documents(
        spark,
        [
            (2, random_text(1, 100)),
            (1, random_text(1, 99)),
            (3, random_text(1, 50)),
            *edge_case_rows(),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert ids(docs) - ids(deduplicated) == Counter([2, 9007, None])


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, medium_folder):
    expected = brute_force_clusters(
        read_sample_rows(medium_folder), SimilarityConfig(3, 0.9)
    )
    assert to_multiset(near_copies(spark, medium_folder)) == to_multiset(expected)
