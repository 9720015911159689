"""Tests for language identification and toxicity scoring, based on held-out accuracy.

The languages and the placeholder toxic terms are synthetic.
"""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from listwright.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from listwright.llm.queries import document_languages, toxicity_scores
from listwright.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    to_multiset,
    make_documents,
    make_df,
    ids,
    edge_case_rows,
    random_text,
    read_sample_rows,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijklé", "cc": "абвгде"}


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, random_text(n, 80, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 10)
    ]
    return fit_language_model(
        make_documents(spark, [*rows, (99, "unlabelled", None), (98, None, "aa")])
    )


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_language_is_predicted_from_full_text(spark, languages):
    rows = [
        (1, random_text(1, 5, ALPHABETS["cc"]).upper()),
        (
            2,
            random_text(2, 30_000, ALPHABETS["aa"])
            + " "
            + random_text(3, 50_000, ALPHABETS["bb"]),
        ),
        (3, "1234 ... " * 500 + random_text(4, 5, ALPHABETS["aa"])),
        *edge_case_rows(),
    ]
    result = identify_languages(make_documents(spark, rows), languages).collect()
    assert [row.lang_pred for row in result[:3]] == ["cc", "bb", "aa"]
    undetermined = [(row.doc_id, row.score) for row in result if row.lang_pred == "und"]
    assert undetermined == [(doc_id, 0) for doc_id in (9001, 9002, 9003, 9004, None)]
    assert len(result) == len(rows)
    assert all(0 <= row.score <= 1 for row in result)


def test_language_score_is_independent_of_adjacent_rows(spark, languages):
    rows = [(1, "e"), (2, "абв"), (1, "e"), (3, ""), (1, "e")]
    result = identify_languages(make_documents(spark, rows).coalesce(1), languages)
    (score,) = {row.score for row in result.collect() if row.doc_id == 1}
    assert score < 0.99


def test_language_filter_drops_rejected_documents(spark, languages):
    docs = make_documents(
        spark, [(1, "abba dab"), (2, "где еда"), (3, "42"), (4, None)]
    )
    filtered = filter_by_language(docs, languages)
    assert (filtered.columns, ids(filtered)) == (docs.columns, Counter([1, 2]))
    assert ids(filter_by_language(docs, languages, wanted=["cc"])) == Counter([2])


def test_language_model_handles_empty_input_and_enforces_max_languages(
    spark, languages
):
    docs = make_documents(spark, [(1, "text", "a"), (2, "42", "b")])
    untrained = fit_language_model(make_documents(spark, []))
    assert to_multiset(identify_languages(docs, untrained)) == to_multiset(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert ids(filter_by_language(docs, untrained)) == Counter([1])
    assert identify_languages(make_documents(spark, []), languages).isEmpty()
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(docs, max_languages=1)


def test_held_out_language_accuracy_on_sample_corpus(spark, medium_folder):
    true_labels = {row[0]: row[2] for row in read_sample_rows(medium_folder)}
    result = document_languages(spark, medium_folder).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (n, crc32(b"%d" % n) % 3 == 1) for n in true_labels
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.97
    )


def test_toxicity_model_learns_nonlinear_interactions(spark):
    """Labels follow an XOR pattern: each adjective is toxic with one noun but not the other."""
    rng = random.Random(1)
    filler = random_text(1, 60).split()
    pair_labels = {"harsh folk": 1, "harsh tool": 0, "rude tool": 1, "rude folk": 0}
    cases = list(enumerate(rng.choices(list(pair_labels), k=800)))
    docs = make_documents(
        spark, [(n, " ".join([pair, *rng.sample(filler, 8)])) for n, pair in cases]
    )
    model = fit_toxicity_model(
        docs, labels(spark, [(n, pair_labels[pair]) for n, pair in cases[:600]])
    )
    scores = dict(score_toxicity(docs, model).collect())
    assert (
        np.mean([(scores[n] > 0.5) == pair_labels[pair] for n, pair in cases[600:]])
        > 0.97
    )


def test_toxicity_with_max_examples_handles_edge_cases_and_is_deterministic(spark):
    rows = [(n, random_text(n, 20) + " Harsh!" * (n % 4 == 0)) for n in range(400)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    label_rows += [(0, 0), (None, 1), (9001, 0), (9007, None)]
    docs = make_documents(
        spark, [*rows, (500, random_text(500, 60_000) + " ¡harsh!"), *edge_case_rows()]
    )
    config = TrainingConfig(max_examples=200)
    model = fit_toxicity_model(docs, labels(spark, label_rows), config)
    scores = score_toxicity(docs, model).collect()[400:]
    assert [row.score >= 0.3 for row in scores] == [True] + [False] * len(
        edge_case_rows()
    )
    retrained = fit_toxicity_model(
        docs.repartition(4), labels(spark, label_rows[::-1]), config
    )
    assert np.array_equal(model.weights, retrained.weights)


def test_toxicity_is_zero_without_training_examples(spark):
    docs = make_documents(spark, [(1, "text"), (2, None)])
    model = fit_toxicity_model(docs, labels(spark, []))
    assert to_multiset(score_toxicity(docs, model)) == to_multiset([(1, 0), (2, 0)])
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_held_out_toxicity_precision_and_recall_on_sample_corpus(spark, large_folder):
    true_labels = {row[0]: row[2] for row in read_sample_rows(large_folder, "labels")}
    result = toxicity_scores(spark, large_folder).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in result)
    confusion = to_multiset(
        (true_labels[r.doc_id], r.predicted)
        for r in result
        if r.held_out and r.doc_id in true_labels
    )
    assert confusion[1, 1] > 0.9 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )
