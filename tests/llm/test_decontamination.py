"""Tests for phrase search and benchmark decontamination, checked against a brute-force scan."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from listwright.llm.decontamination import measure_contamination, drop_contaminated
from listwright.llm.phrase_index import PhraseIndex
from listwright.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm.support import (
    to_multiset,
    run_reference_sql,
    make_documents,
    make_df,
    ids,
    edge_case_rows,
    random_text,
)

ITEM = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (10, ITEM),
    (9, "Three four"),
    (9, "Three four"),
    (None, "ünï 😀"),
    (11, None),
    (12, " ... "),
    (13, " ".join(random_text(9006, 60_000).split()[-10:])),
    (14, random_text(9007, 11)),
]
DOCS = [
    (1, f"Start, {ITEM.upper().replace(' ', '-')}!"),
    (2, "one two three, four five six seven eight nine"),
    (3, "two three and four five six seven eight nine ten eleven"),
    (4, "ünï 😀"),
    *edge_case_rows(),
]


def make_benchmark(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.fixture(scope="module")
def index(spark):
    return PhraseIndex.build(make_documents(spark, DOCS))


def reference_phrase_matches(rows, phrases, slop):
    for doc_id, text in rows:
        words = text.split()
        for phrase in set(phrases) - {()}:
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                remaining = list(phrase)
                for stop, word in enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                ):
                    remaining = remaining[word == remaining[0] :]
                    if not remaining:
                        yield doc_id, phrase, start, stop
                        break


@pytest.mark.parametrize(("slop", "probe_terms"), [(0, 1), (0, 3), (2, 2)])
def test_search_matches_brute_force(spark, slop, probe_terms):
    rng = random.Random(slop)

    def random_words(max_words):
        return rng.choices("abcdef", [20, 10, 5, 3, 2, 1], k=rng.randint(0, max_words))

    rows = [(n, " ".join(random_words(60))) for n in range(30)]
    phrases = [*(tuple(random_words(5)) for _ in range(40)), ("a", "unseen")]
    queries = make_df(spark, zip(phrases), words=pa.list_(pa.string()))
    result = (
        PhraseIndex.build(make_documents(spark, rows))
        .search(queries, slop, probe_terms)
        .collect()
    )
    matches = to_multiset(
        (row.doc_id, tuple(row.words), row.start, row.stop) for row in result
    )
    assert matches == to_multiset(reference_phrase_matches(rows, phrases, slop))


def test_contamination_handles_windows_short_items_and_edge_cases(spark, index):
    rows = measure_contamination(index, make_benchmark(spark, ITEMS)).collect()
    assert len(rows) == len(DOCS)
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_hit, *r.item_ids) for r in rows if r.n_hit
    ) == to_multiset(
        [
            (1, 13, 12, "10", "9"),
            (2, 9, 2, "9"),
            (4, 2, 2, ""),
            (9006, 60_000, 10, "13"),
            *[(9007, 60, 11, "14")] * 2,
        ]
    )


def test_drops_contaminated_documents_despite_inserted_word(spark, index, as_if_large):
    clean_docs = drop_contaminated(index, make_benchmark(spark, ITEMS[:1]), slop=1)
    assert clean_docs.columns == index.docs.columns
    assert ids(index.docs) - ids(clean_docs) == Counter([1, 3])


def test_empty_inputs(spark, index):
    assert to_multiset(
        measure_contamination(index, make_benchmark(spark, [])).select("n_hit")
    ) == {(0,): len(DOCS)}
    assert measure_contamination(
        PhraseIndex.build(make_documents(spark, [])), make_benchmark(spark, ITEMS)
    ).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, medium_folder):
    result = to_multiset(benchmark_contamination(spark, medium_folder))
    assert result == run_reference_sql(BENCHMARK_CONTAMINATION_SQL, medium_folder)
    assert any(row[-1] for row in result)
