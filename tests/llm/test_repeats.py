"""Tests for repeated substring removal, checked against a brute-force sliding-window count."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from listwright.llm.queries import repeated_passages
from listwright.llm.repeats import remove_repeated_substrings
from tests.llm.support import (
    to_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)


def reference_remove_repeats(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield row[0], len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def run_remove_repeats(spark, rows, length):
    result = remove_repeated_substrings(make_documents(spark, rows), length).collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


def test_length_threshold_boundary_and_edge_cases(spark):
    passage = random_text(1, 200)
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{passage[300:499]}>"),
        (4, f"[{passage[300:499]}]"),
        # Docs 5 and 6 would repeat doc 7 only if concatenated; matches must not span documents.
        (5, passage[600:750]),
        (6, passage[750:900]),
        (7, passage[600:900]),
        (8, "a" * 200),
        (9, "b" * 201),
        (10, "é" * 5000 + random_text(2, 40)),
        (
            13,
            "Go on. " * 90
            + "Go in. "
            + "Go on. " * 29
            + random_text(4, 40)
            + "Go on. " * 20,
        ),
        (11, random_text(3, 50) + "|" + random_text(3, 50)),
        (12, random_text(9006, 60_000)[65_300:65_900]),
        # Duplicates shorter than one window, then many duplicates of a text that doc 16 quotes.
        *((n, random_text(5, 60)[:199]) for n in (14, 15)),
        *((n, random_text(6, 120)) for n in (None, *range(100, 140))),
        (16, f"<{random_text(6, 120)[70:320]}>"),
        *edge_case_rows(),
    ]
    result = run_remove_repeats(spark, rows, 200)
    assert result == to_multiset(reference_remove_repeats(rows, 200))
    spans = {row[0]: row[2] for row in result}
    assert [spans[n] for n in (1, 3, 7, 8, 9)] == [((1, 201),), (), (), (), ((0, 201),)]


@pytest.mark.parametrize(
    ("length", "letters"), [(5, "abcdefg"), (23, "ab"), (200, "abcé ")]
)
def test_concatenated_fragments_match_brute_force(spark, length, letters):
    rng = random.Random(length)
    base_text = "".join(rng.choices(letters, k=length * 40))

    def random_fragment():
        start = rng.randrange(len(base_text))
        if rng.random() < 0.2:
            return (base_text[: rng.randint(1, 4)] * length)[
                : rng.randint(1, 2 * length)
            ]
        return base_text[start : start + rng.randint(length // 2, 2 * length)]

    rows = [
        (n, "".join(random_fragment() for _ in range(rng.randint(0, 3))))
        for n in range(60)
    ]
    assert run_remove_repeats(spark, rows, length) == to_multiset(
        reference_remove_repeats(rows, length)
    )


def test_empty_input(spark):
    assert not run_remove_repeats(spark, [], 200)


def test_sample_corpus_matches_brute_force(spark, medium_folder):
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in reference_remove_repeats(
            read_sample_rows(medium_folder), 200
        )
    )
    assert to_multiset(repeated_passages(spark, medium_folder)) == to_multiset(expected)
