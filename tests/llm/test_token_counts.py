"""Tests for incremental token counts after edits, checked against encoding the full text."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from listwright.llm.queries import CLEANING_RULES, token_counts
from listwright.llm.staging import store
from listwright.llm.token_counts import (
    PRETOKENIZER_PATTERN,
    Tokenizer,
    count_tokens,
    update_token_counts,
)
from tests.llm.support import (
    to_multiset,
    make_documents,
    make_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)

EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "replacement": pa.string()}
)
TEXT_FRAGMENTS = [
    *"  \n\n\t'.,!7é😀語。\u00a0\x1c",
    "the",
    "'ll",
    "'s",
    "re",
    "2024",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def count():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], Tokenizer().ranks_file)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def make_documents_with_edits(spark, rows):
    return make_df(
        spark, rows, doc_id=pa.int64(), text=pa.string(), edits=pa.list_(EDIT_TYPE)
    )


def test_edge_cases_and_empty_input(spark, count):
    result = count_tokens(make_documents(spark, edge_case_rows())).select(
        "key.doc_id", "n_tokens"
    )
    assert to_multiset(result) == to_multiset(
        (row[0], count(row[1])) for row in edge_case_rows()
    )
    assert update_token_counts(
        make_documents_with_edits(spark, []), count_tokens(make_documents(spark, []))
    ).isEmpty()


def test_segment_counts_sum_to_total_with_unicode_whitespace(spark, count):
    spaces = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    texts = [
        f"a{space} b {space}c {space} 's{space}{space}  d {space}" for space in spaces
    ]
    result = count_tokens(
        make_documents(spark, list(enumerate(texts))), Tokenizer(segment_chars=1)
    )
    assert to_multiset(result.select("key.doc_id", "n_tokens")) == to_multiset(
        enumerate(map(count, texts))
    )


def test_successive_random_edits_match_full_encoding(spark, count):
    rng = random.Random(1)
    tokenizer = Tokenizer(segment_chars=3)

    def random_string(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {n: random_string(80) for n in range(400)}
    trees = count_tokens(make_documents(spark, texts.items()), tokenizer)
    for _ in range(3):
        rows = []
        for doc_id, text in texts.items():
            bounds = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 6)))
            spans = zip(bounds[::2], bounds[1::2])
            edits = [(*span, random_string(rng.choice([0, 2, 30]))) for span in spans]
            rows.append((doc_id, text, edits))
            for start, end, replacement in reversed(edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        trees = store(
            update_token_counts(
                make_documents_with_edits(spark, rows), trees, tokenizer
            )
        )
        expected = to_multiset(
            (doc_id, text, count(text)) for doc_id, text in texts.items()
        )
        assert to_multiset(trees.select("doc_id", "text", "n_tokens")) == expected


def test_reencodes_only_edited_region_and_handles_invalid_edits(spark, count):
    long_text = random_text(1, 50_000)
    rows = [
        (1, long_text, [(100_000, 100_003, " new ")]),
        (2, "abcdef", [(4, 99, None), (-5, 1, "X"), (2, 5, "Y"), (None, 1, "Z"), None]),
        (3, None, [(0, 0, "from nothing")]),
        (4, "no edits", None),
        (5, "no tree", []),
    ]
    trees = count_tokens(make_documents(spark, [row[:2] for row in rows[:4]] * 2))
    result = update_token_counts(
        make_documents_with_edits(spark, rows), trees
    ).collect()
    result.sort(key=lambda row: row.doc_id)
    expected_texts = [
        f"{long_text[:100_000]} new {long_text[100_003:]}",
        "XbY",
        "from nothing",
        "no edits",
        "no tree",
    ]
    assert [(row.text, row.n_tokens) for row in result] == [
        (text, count(text)) for text in expected_texts
    ]
    assert result[0].n_chars_encoded < 600
    assert [row.n_chars_encoded for row in result[3:]] == [0, 7]


def test_sample_corpus_matches_full_encoding(spark, medium_folder, count):
    combined_pattern = regex.compile(
        "|".join(f"({pattern})" for pattern in CLEANING_RULES)
    )
    expected = []
    replacements = list(CLEANING_RULES.values())
    for doc_id, text, *_ in read_sample_rows(medium_folder):
        cleaned, n_edits = combined_pattern.subn(
            lambda match: replacements[match.lastindex - 1], text
        )
        expected.append((doc_id, count(text), n_edits, count(cleaned)))
    assert to_multiset(
        token_counts(spark, medium_folder).drop("n_chars_reencoded")
    ) == to_multiset(expected)
    assert any(row[2] for row in expected)
