"""Helpers for processing Arrow text columns as flat NumPy arrays in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Approximate amount of text a task processes at once. A longer text is still processed whole.
_CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which also bounds the number of rows per chunk.
_ROW_BYTES = 256

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a batch size.

    With Spark's default of 64 MB, each Python worker permanently retains hundreds of megabytes.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * _CHUNK_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks at row boundaries. ``column`` must not contain nulls."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        chunk_starts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES, prepend=-1))
        for start, stop in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> pa.LargeListArray:
    """Tokenize each text into maximal runs of the bytes in ``word_byte_mask``.

    The mask must include either all non-ASCII bytes or none of them.
    """
    data, offsets = get_bytes_and_offsets(texts)
    in_word = word_byte_mask[data]
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_start), offsets), words
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII symbols, whitespace and punctuation with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit hashes."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
