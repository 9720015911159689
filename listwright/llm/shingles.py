"""Task-local steps of the similarity join: shingling, set partitioning and exact verification.

A word is a run of bytes other than ASCII whitespace, with A-Z lowercased. A text's shingle set
holds its distinct runs of ``width`` words. A text with fewer words has a single shingle containing
all of them, and a text with no words has the empty set.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listwright.llm.batches import (
    build_byte_mask,
    hash_strings,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    mix_hashes,
    split_words,
)

_WORD_BYTES = ~build_byte_mask(b" \t\n\v\f\r")
# An odd number near 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Overlaps are summed over this many shingles at a time.
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle ``width`` in words and the minimum Jaccard similarity for two texts to match."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


@dataclass(frozen=True)
class Segments:
    """Shingle sets hash-partitioned into segments, once for each size band they take part in.

    A set is indexed in its ``home`` band and also probes the band below if it may have matches
    there. Each (set, band) pair is a *view* with ``counts`` segments, stored contiguously in the
    flat arrays.
    """

    sizes: np.ndarray
    # Per view: the row index of its text, and the maximum Hamming distance in shingles to any
    # match in the band and to a match of equal or smaller size.
    rows: np.ndarray
    home: np.ndarray
    counts: np.ndarray
    any_distance: np.ndarray
    probe_distance: np.ndarray
    # Per segment: a hash of its band, index and shingles, and its shingle count.
    signatures: np.ndarray
    lengths: np.ndarray
    # Per shingle of each view: its hash and its segment index.
    shingles: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, similarity: SimilarityConfig) -> Segments:
        shingles, sizes = _hash_shingle_sets(texts, similarity.width)
        numerator, denominator = similarity.ratio
        lower_bounds = _band_lower_bounds(numerator, denominator)
        nonempty_rows = np.flatnonzero(sizes)
        home_bands = np.searchsorted(lower_bounds, sizes[nonempty_rows], "right") - 1
        probes_below = (
            sizes[nonempty_rows] * numerator
            <= (lower_bounds[home_bands] - 1) * denominator
        )
        rows = np.append(nonempty_rows, nonempty_rows[probes_below])
        bands = np.append(home_bands, home_bands[probes_below] - 1)
        is_home = np.arange(len(rows)) < len(nonempty_rows)
        view_sizes = sizes[rows]
        max_sizes = lower_bounds[bands + 1] - 1

        probe_distance = (
            (view_sizes + np.minimum(view_sizes, max_sizes))
            * (denominator - numerator)
            // (denominator + numerator)
        )
        any_distance = np.where(
            is_home, view_sizes * (denominator - numerator) // numerator, probe_distance
        )
        # The band's maximum distance plus one would be enough segments. The extra ones let a text
        # skip segments that are empty or contain only boilerplate.
        band_distance = max_sizes * (denominator - numerator) // numerator
        counts = band_distance + band_distance // 8 + 2

        shingles = shingles[concat_ranges(counts_to_offsets(sizes)[rows], view_sizes)]
        segment_ids = (shingles >> 32).view(np.int64) * np.repeat(
            counts, view_sizes
        ) >> 32
        segment_ids += np.repeat(counts_to_offsets(counts)[:-1], view_sizes)
        segment_keys = np.repeat(bands + 1, counts) << 32 | concat_ranges(0, counts)
        signatures = mix_hashes(segment_keys.view(np.uint64))
        np.add.at(signatures, segment_ids, shingles)
        lengths = np.bincount(segment_ids, minlength=len(signatures))
        view_fields = rows, is_home, counts, any_distance, probe_distance
        signatures = signatures.view(np.int64)
        shingles = shingles.view(np.int64)
        return cls(sizes, *view_fields, signatures, lengths, shingles, segment_ids)

    def deletions(self, segment_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and signature of each one-shingle deletion in the selection."""
        shingle_mask = segment_mask[self.places]
        segment_ids = self.places[shingle_mask]
        return segment_ids, self.signatures[segment_ids] - self.shingles[shingle_mask]

    def worth_widening(self, costs: np.ndarray) -> np.ndarray:
        """Flag segments whose distance-1 probe could replace a more expensive exact probe.

        Assumes the best case, in which the distance-1 probe finds no additional candidates.
        """
        view_ids = counts_to_parent_indices(self.counts)
        sorted_costs = costs[np.lexsort([costs, view_ids])]
        max_probe_costs = sorted_costs[
            counts_to_offsets(self.counts)[:-1] + self.probe_distance
        ]
        return costs + self.lengths + 1 < max_probe_costs[view_ids]

    def allocate(
        self, costs: np.ndarray, near_costs: np.ndarray | int = 0
    ) -> np.ndarray:
        """Assign each segment a probe level: 0 (skip), 1 (exact match) or 2 (within one shingle).

        By the pigeonhole principle, if a view's levels sum to more than its distance to a match,
        the two differ by less than the level in some segment, so the match is found. Levels are
        raised greedily, cheapest step first. Level 1 costs the segment's posting list. Level 2 adds
        one key per shingle and twice the posting lists at distance 1, which have to be built as
        well as read.
        """
        widening_costs = costs + self.lengths + 1 + 2 * near_costs
        sorted_steps = np.lexsort(
            [
                np.append(costs, widening_costs),
                np.tile(counts_to_parent_indices(self.counts), 2),
            ]
        )
        selected_steps = sorted_steps[
            concat_ranges(
                2 * counts_to_offsets(self.counts)[:-1], self.probe_distance + 1
            )
        ]
        return (
            np.bincount(selected_steps, minlength=len(sorted_steps))
            .reshape(2, -1)
            .sum(axis=0)
        )


def build_adjacency_matrix(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Build a boolean matrix of matching text pairs, comparing exact shingles instead of hashes."""
    _, word_id_columns, counts = _build_shingles(texts, similarity.width)
    buffers = [None, pa.py_buffer(np.column_stack(word_id_columns))]
    packed_shingles = pa.Array.from_buffers(
        pa.binary(4 * similarity.width), counts.sum(), buffers
    )
    shingle_ids = (
        packed_shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    flat_indices = np.sort(shingle_ids * len(texts) + counts_to_parent_indices(counts))
    shingles, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    sizes = np.bincount(rows, minlength=len(texts))

    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    rows = rows[shared_mask]
    columns = np.cumsum(is_shared)[shingles[shared_mask]] - 1
    overlaps = np.zeros((len(texts), len(texts)), np.int64)
    for batch_start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(texts), columns[batch_slice][-1] - batch_start + 1), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - batch_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    numerator, denominator = similarity.ratio
    return (overlaps > 0) & (
        overlaps * denominator >= (sizes[:, None] + sizes - overlaps) * numerator
    )


def _band_lower_bounds(numerator: int, denominator: int) -> np.ndarray:
    """Return each band's minimum set size, spaced so that matches are at most one band apart."""
    lower_bounds = [1]
    while lower_bounds[-1] < 2**31:
        lower_bounds.append(
            max(lower_bounds[-1] * denominator // numerator, lower_bounds[-1] * 3 // 2)
            + 1
        )
    return np.array(lower_bounds)


def _build_shingles(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, the shingles as columns of word ids, and the shingle count per text.

    Texts shorter than ``width`` are padded with an id equal to the vocabulary size.
    """
    words = split_words(pc.ascii_lower(texts), _WORD_BYTES)
    encoded = words.values.dictionary_encode()
    n_words = words.value_lengths().to_numpy()
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    offsets = counts_to_offsets(np.maximum(n_words, width))
    padded_ids = np.full(offsets[-1], len(encoded.dictionary), np.int32)
    padded_ids[concat_ranges(offsets[:-1], n_words)] = encoded.indices.to_numpy()
    shingle_starts = concat_ranges(offsets[:-1], counts)
    return (
        encoded.dictionary,
        [padded_ids[shift:][shingle_starts] for shift in range(width)],
        counts,
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles and the size of each set."""
    vocabulary, word_id_columns, counts = _build_shingles(texts, width)
    word_hashes = np.append(hash_strings(vocabulary), np.uint64(0))
    shingles = np.zeros(counts.sum(), np.uint64)
    for word_ids in word_id_columns:
        shingles = shingles * _HASH_MULTIPLIER + word_hashes[word_ids]
    shingles = mix_hashes(shingles)
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], np.diff(
        np.searchsorted(np.flatnonzero(is_new), offsets)
    )
