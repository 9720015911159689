"""Incremental token counting that avoids re-encoding whole documents after edits.

A BPE tokenizer first splits text into pre-tokens and never merges across them. Text can therefore
be split at pre-token boundaries into segments whose token counts sum to the total. Each document
has a segment tree over these segments, with character and token sums in every node. An edit looks
up the affected segments, re-encodes only those, and propagates the new sums to the root.

The trees are stored in a separate table, a few percent of the size of the texts. Only edited
documents are joined to it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listwright.llm.batches import limit_arrow_batch_size, iter_chunks
from listwright.llm.expressions import row_key, text_or_empty

# Pre-tokenization pattern for byte-level BPE vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-token boundaries that depend only on the two adjacent characters, not on wider context.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})"
)

_EDITS_SCHEMA = "edits array<struct<start: int, end: int, replacement: string>>"
_TREE_SCHEMA = "n_tokens bigint, chars array<int>, tokens array<int>"


@dataclass(frozen=True)
class Tokenizer:
    """Tokenizer settings: the BPE ranks file and the minimum segment length in characters.

    A relative path is resolved against ``TOKENIZER_DIR`` if that environment variable is set.
    """

    ranks_file: str = "byte_bpe_50k.tiktoken"
    segment_chars: int = 256

    def shipped(
        self, spark: SparkSession
    ) -> Callable[[], Callable[[str], list[tuple[int, int]]]]:
        """Broadcast the vocabulary and return a loader to call on the executors.

        The loader returns a function that maps a text to its per-segment character and token counts.
        """
        limit_arrow_batch_size(spark)
        path = Path(os.environ.get("TOKENIZER_DIR", ""), self.ranks_file)
        vocabulary = spark.sparkContext.broadcast(path.read_bytes())
        segment_chars = self.segment_chars

        def load_tokenizer() -> Callable[[str], list[tuple[int, int]]]:
            lines = map(bytes.split, vocabulary.value.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            encode = tiktoken.Encoding(
                "ranks",
                pat_str=PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            ).encode_ordinary
            return lambda text: [
                (len(s), len(encode(s))) for s in _split_segments(text, segment_chars)
            ]

        return load_tokenizer


@dataclass
class SegmentTree:
    """Character and token sums in heap layout, with the root at 1 and leaves in the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, segments: list[tuple[int, int]]) -> SegmentTree:
        width = 1 << max(len(segments) - 1, 0).bit_length()

        def build_sums(leaves: list[int]) -> list[int]:
            heap = [0] * width + leaves + [0] * (width - len(leaves))
            for node in range(width - 1, 0, -1):
                heap[node] = heap[2 * node] + heap[2 * node + 1]
            return heap

        return cls(
            build_sums([size for size, _ in segments]),
            build_sums([count for _, count in segments]),
        )

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position``, clamped to the text."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, segments: list[tuple[int, int]]) -> None:
        """Replace an inclusive leaf range with ``segments``, rebuilding the tree if they do not fit."""
        free_slots = last + 1 - first - len(segments)
        if free_slots < 0:
            nodes = list(zip(self.chars, self.tokens))
            leaves = [*nodes[len(nodes) // 2 : first], *segments, *nodes[last + 1 :]]
            rebuilt = self.over([leaf for leaf in leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (size, count) in enumerate(
            [*segments, *[(0, 0)] * free_slots], first
        ):
            char_delta = size - self.chars[node]
            token_delta = count - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def count_tokens(docs: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """Return each document's ``key`` (``doc_id`` and text hash), ``n_tokens`` and segment tree.

    Persist the result to update the counts after edits. Empty text has zero tokens, and special
    token strings are encoded as ordinary text.
    """
    load_tokenizer = tokenizer.shipped(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure_segments = load_tokenizer()
        for chunk in iter_chunks(batches):
            trees = [
                SegmentTree.over(measure_segments(text))
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch({"key": chunk["key"], **_trees_to_columns(trees)})

    texts = docs.select(
        row_key().alias("key"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(count_partition, _schema(texts.select("key"), _TREE_SCHEMA))


def update_token_counts(
    edited_docs: DataFrame, trees: DataFrame, tokenizer: Tokenizer = Tokenizer()
) -> DataFrame:
    """Apply each document's ``edits`` and incrementally update its token count.

    An edit has ``start`` and ``end`` (code point offsets into the input text, end exclusive) and a
    ``replacement``; a null replacement deletes the span. Edits are clamped to the text bounds and
    to the start of the next edit, and edits with a null offset are ignored. Documents with no
    matching tree are encoded in full.

    The output has ``old_key``, the new ``text``, ``n_edits``, ``n_chars_encoded`` and the
    ``count_tokens`` columns for the new text, so it can be passed as ``trees`` to the next update.
    """
    load_tokenizer = tokenizer.shipped(edited_docs.sparkSession)
    segment_chars = tokenizer.segment_chars

    def recount_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        measure_segments = load_tokenizer()
        for chunk in iter_chunks(batches):
            rows = chunk.select(["text", "edits", "chars", "tokens"]).to_pylist()
            for row in rows:
                row["edits"] = _merge_nearby_edits(
                    row["text"], row["edits"], segment_chars
                )
            new_texts, new_trees, n_chars_encoded = zip(
                *(_apply_edits(measure_segments, **row) for row in rows)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "text": pa.array(new_texts, chunk["text"].type),
                    "n_edits": chunk["edits"].value_lengths(),
                    "n_chars_encoded": pa.array(n_chars_encoded, pa.int64()),
                    **_trees_to_columns(new_trees),
                }
            )

    valid_edits = F.filter(
        "edits", lambda edit: edit["start"].isNotNull() & edit["end"].isNotNull()
    )
    texts = edited_docs.select(
        row_key().alias("key"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.coalesce(valid_edits, F.array()).alias("edits"),
    )
    unique_trees = trees.select("key", "chars", "tokens").dropDuplicates(["key"])
    schema = _schema(
        texts.select("key", "text"),
        f"n_edits int, n_chars_encoded bigint, {_TREE_SCHEMA}",
    )
    recounted = texts.join(unique_trees, "key", "left").mapInArrow(
        recount_partition, schema
    )
    renamed = recounted.withColumnRenamed("key", "old_key")
    return renamed.withColumn("doc_id", F.col("old_key.doc_id")).withColumn(
        "key", row_key()
    )


def build_regex_edits(docs: DataFrame, replacements: dict[str, str]) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``edits`` for documents that match any of the patterns.

    Patterns use Python ``re`` syntax. Matches are leftmost and non-overlapping, and replacement
    strings are treated as literals.
    """
    replacement_by_group = {
        f"pattern_{index}": text for index, text in enumerate(replacements.values())
    }
    combined_pattern = re.compile(
        "|".join(f"(?P<{n}>{p})" for n, p in zip(replacement_by_group, replacements))
    )
    edit_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "replacement": pa.string()}
    )

    def find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            edits = [
                [
                    (*match.span(), replacement_by_group[match.lastgroup])
                    for match in combined_pattern.finditer(text)
                ]
                for text in chunk["text"].to_pylist()
            ]
            with_edits = chunk.append_column(
                "edits", pa.array(edits, pa.list_(edit_type))
            )
            yield with_edits.filter(list(map(bool, edits)))

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(find_edits, _schema(texts, _EDITS_SCHEMA))


def _split_segments(text: str, min_chars: int) -> Iterator[str]:
    """Split text at safe boundaries, keeping a short remainder with the preceding segment."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(
        text, start + min_chars, max(len(text) - min_chars, 0)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    if text:
        yield text[start:]


def _merge_nearby_edits(
    text: str, edits: list[dict], merge_distance: int
) -> Iterator[tuple[int, int, str]]:
    """Yield clamped, non-overlapping ``(start, end, replacement)`` edits from last to first.

    Edits fewer than ``merge_distance`` characters apart are merged so their leaf is encoded once.
    """
    cursor = len(text)
    merged_end = len(text)
    parts = []
    for edit in reversed(sorted(edits, key=lambda edit: (edit["start"], edit["end"]))):
        start = max(min(edit["start"], cursor), 0)
        end = max(min(edit["end"], cursor), start)
        if parts and cursor - end < merge_distance:
            parts.append(text[end:cursor])
        else:
            if parts:
                yield cursor, merged_end, "".join(reversed(parts))
            merged_end, parts = end, []
        parts.append(edit["replacement"] or "")
        cursor = start
    if parts:
        yield cursor, merged_end, "".join(reversed(parts))


def _apply_edits(
    measure_segments: Callable[[str], list[tuple[int, int]]],
    text: str,
    edits: Iterator[tuple[int, int, str]],
    chars: list[int] | None,
    tokens: list[int] | None,
) -> tuple[str, SegmentTree, int]:
    """Return the edited text, its segment tree and the number of characters encoded.

    Edits are applied from last to first so that offsets stay valid. Each re-encoded region includes
    the leaves containing the characters just before and after the edit, so its boundaries stay safe.
    """
    tree = (
        SegmentTree(chars, tokens)
        if chars
        else SegmentTree.over(measure_segments(text))
    )
    n_chars_encoded = 0 if chars else len(text)
    # Invariant: the current text is text[:cursor] + "".join(reversed(tail)).
    cursor, tail = len(text), []
    for start, end, replacement in edits:
        (first_leaf, first_start), (last_leaf, last_start) = tree.locate(
            start - 1
        ), tree.locate(end)
        tail += reversed(replacement + text[end:cursor])
        n_tail_chars = len(replacement) + last_start + tree.chars[last_leaf] - end
        region = text[first_start:start] + "".join(
            reversed(tail[len(tail) - n_tail_chars :])
        )
        tree.replace(first_leaf, last_leaf, measure_segments(region))
        cursor = start
        n_chars_encoded = n_chars_encoded + len(region)
    return text[:cursor] + "".join(reversed(tail)), tree, n_chars_encoded


def _trees_to_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "chars": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "tokens": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }


def _schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])
