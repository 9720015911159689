"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from listwright.llm.boosting import fit_trees, build_margin_sql, predict_margins
from listwright.llm.pii import detect_pii, fit_detector, redact_pii
from listwright.llm.pii_candidates import PII_KINDS
from listwright.llm.pii_formats import generate_synthetic_examples
from listwright.llm.queries import personal_data
from tests.llm.support import (
    to_multiset,
    make_documents,
    edge_case_rows,
    read_sample_rows,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"0123456789...  --+@@()_a😀\n",
        "255",
        "256",
        "0000",
        "x.org",
        "4111 1111 ",
        "1.2.",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=200))) for n in range(300)]
    rows += [
        (301, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 0000255.0.0.1 256.1.1.1"),
        *edge_case_rows(),
    ]
    rows += [(302, "x@y.zz")] * 2 + [(None, "😀 +56 9 1234 5678")]
    result = detect_pii(make_documents(spark, rows), detector).collect()
    spans = to_multiset(
        (row.doc_id, tuple(s[:3] for s in row.spans if s.base)) for row in result
    )
    assert spans == to_multiset((row[0], reference_spans(row[1])) for row in rows)
    assert {span[0] for _, doc_spans in spans for span in doc_spans} == set(PII_KINDS)


def test_redacts_obfuscated_pii_and_preserves_similar_non_pii(spark, detector):
    long_runs = "7" * 200_000 + " " + "a" * 200_000 + "@ +1" + " 2" * 50_000
    cases = {
        "😀 write to ana [at] mail [dot] org.": "😀 write to [EMAIL].",
        "Call (415) 555-0134 or a@b.cc": "Call [PHONE] or [EMAIL]",
        "x +1 (269) 555-3296 4111111111111111 y": "x [PHONE] [CARD] y",
        "login from 2001:db8::8a2e:370 failed": "login from [IP] failed",
        "mobile: 9123456780": "mobile: [PHONE]",
        "u@10.0.0.1 ends": "[EMAIL] ends",
        **{
            text: text
            for text in (
                "order: 9123456780",
                "Version 2.0. of 2024-01-31, at 12:30:45",
                "have a look at example.com",
                "ref 4111111111111112",
                long_runs,
                "",
                None,
            )
        },
    }
    docs = make_documents(spark, enumerate(cases))
    redacted = redact_pii(docs, detector)
    assert redacted.columns == docs.columns
    assert [row.text for row in sorted(redacted.collect())] == list(cases.values())


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out = generate_synthetic_examples(spark, 7500).filter("doc_id >= 6000")
    expected, detected = (
        {(row.doc_id, *span[:3]) for row in df.collect() for span in row.spans}
        for df in (held_out, detect_pii(held_out, detector))
    )
    assert len(expected & detected) >= 0.95 * max(len(expected), len(detected))


def test_boosted_trees_learn_interaction_and_sql_matches_predictions(spark):
    features = np.array([(a, b) for a in range(4) for b in range(4)])
    positives = 20 * ((features[:, 0] > 0) != (features[:, 1] > 2))
    ensemble = fit_trees(
        features, positives, np.full(16, 20), trees=10, depth=2, rate=0.5
    )
    assert ((predict_margins(ensemble, features) > 0) == (positives > 0)).all()
    df = spark.range(16).selectExpr("id DIV 4 AS a", "id % 4 AS b")
    sql_margins = [
        row[0] for row in df.select(F.expr(build_margin_sql(ensemble, "ab"))).collect()
    ]
    assert sql_margins == pytest.approx(predict_margins(ensemble, features))


def test_empty_inputs(spark):
    untrained = fit_detector(generate_synthetic_examples(spark, 0))
    docs = make_documents(spark, [(1, "a@b.cc, call (415) 555-0134")])
    assert redact_pii(docs, untrained).first().text == "[EMAIL], call (415) 555-0134"
    assert detect_pii(make_documents(spark, []), untrained).isEmpty()


def test_sample_corpus_matches_reference_spans(spark, medium_folder):
    report = {row.doc_id: row for row in personal_data(spark, medium_folder).collect()}
    n_false_positives = 0
    for doc_id, text, *_ in read_sample_rows(medium_folder):
        spans, row = reference_spans(text), report.pop(doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert row[1:6] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        n_false_positives += bool(row.spans and not spans)
    assert not report
    assert n_false_positives <= 2
