"""Exact substring deduplication using prefix doubling over a sparse suffix array.

A *window* is a ``length``-byte substring of one document. A byte is removed if a window that
covers it also occurs at another position. Two windows are equal if their suffixes are still tied
when sorted to that depth, which is determined by prefix doubling (Manber and Myers, 1993): Spark
sorts the pairs (rank at a position, rank at an offset from it), re-ranks the positions by their
pairs, and doubles the offset. Positions with a unique rank are discarded (Dementiev et al., 2008).

One row per byte would be dozens of times the corpus size in each pass, so positions are pruned in
three ways, none of which can miss a repeat:

1. The *anchor* of a window is its minimizer: the half-length substring with the smallest hash.
   Equal windows therefore have equal anchors. Consecutive windows that share an anchor form a
   *region* (``stretch`` in column names). If the anchor occurs only once, none of them repeats.
2. Identical regions are counted and ranked only once. Consecutive identical regions, as in
   periodic text, are run-length encoded into one row up front, and only one text in each group of
   exact duplicates is split into regions.
3. Only every ``length / 8``-th suffix is ranked, on a grid aligned to the anchor, so equal windows
   have the same grid alignment. The final pass compares a window's rank together with the bytes
   before and after its full blocks.

Texts with equal SHA-256 digests are treated as identical. Other hashes are only used to select
candidates, and every other removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listwright.llm.batches import (
    get_bytes_and_offsets,
    limit_arrow_batch_size,
    iter_chunks,
)
from listwright.llm.expressions import row_key, text_or_empty
from listwright.llm.heavy_hitters import with_group_totals
from listwright.llm.staging import store, materialize_result
from listwright.operators.joins import skew_lookup_join
from listwright.operators.sparse_joins import (
    sparse_left_join,
    apply_bloom_filter,
    split_left_join,
)

# Positions are encoded as region id * _BLOCKS_PER_REGION + block index.
_BLOCKS_PER_REGION = 32
# Anchors are selected for this many windows at a time, so the arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 16
# The base of the rolling hash: an odd number near 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class _BlockGrid:
    length: int

    @property
    def block(self) -> int:
        """The block size in bytes, which is the stride between ranked positions."""
        return max(self.length // 8, 1)

    @property
    def depth(self) -> int:
        """The number of full blocks guaranteed to fit in a window, regardless of alignment."""
        return (self.length - self.block + 1) // self.block


def remove_repeated_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the bytes ``kept`` for each row.
    Texts are encoded as UTF-8, and spans (``start``, ``end`` exclusive) are the maximal runs of
    removed bytes. All occurrences are removed, including the first, and duplicate rows count as
    repeats. Windows may overlap, never cross documents, and are matched against the original
    input. A span may split a multi-byte character, so ``kept`` is binary.
    """
    if length < 1:
        raise ValueError("length must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    repeated_ranges = materialize_result(
        docs.sparkSession, lambda: _find_repeated_windows(texts, _BlockGrid(length))
    )

    texts_with_size = texts.withColumn("n_bytes", F.length("text").cast("bigint"))
    candidates, unmatched = split_left_join(texts_with_size, repeated_ranges, "key")
    unchanged = unmatched.select(
        "key.doc_id",
        "n_bytes",
        F.array().cast(_SPANS_TYPE).alias("spans"),
        F.col("text").alias("kept"),
    )
    ranges = F.coalesce("covers", F.array()).alias("covers")
    to_deduplicate = candidates.select("key.doc_id", "n_bytes", ranges, "text")
    return to_deduplicate.mapInArrow(
        _remove_spans, unchanged.schema.toNullable()
    ).unionByName(unchanged)


def _find_repeated_windows(texts: DataFrame, grid: _BlockGrid) -> DataFrame:
    """Return ``covers`` for each key: the sorted byte ranges that span its repeated windows."""
    spark = texts.sparkSession
    duplicate_texts = materialize_result(
        spark, lambda: _find_identical_texts(texts, grid)
    )
    redundant_keys = duplicate_texts.filter("spare").select("key", "spare")
    regions = materialize_result(
        spark, lambda: _count_candidate_regions(texts, redundant_keys, grid)
    )
    unresolved = materialize_result(spark, lambda: _filter_unresolved_regions(regions))
    tied_positions = materialize_result(
        spark, lambda: _rank_by_prefix_doubling(unresolved, grid)
    )

    def build_byte_range(first_window: Column, last_window: Column) -> Column:
        start = F.col("start") + first_window
        end = F.col("start") + last_window + grid.length
        return F.struct(start.alias("start"), end.alias("end")).alias("cover")

    last_window = F.col("windows") * F.col("laps") - 1
    duplicate_regions = regions.filter("copies > 1").unionByName(
        duplicate_texts, allowMissingColumns=True
    )
    full_matches = duplicate_regions.select(
        "key", build_byte_range(F.lit(0), last_window)
    )
    partial_matches = _find_tied_windows(unresolved, tied_positions, grid).join(
        unresolved, "stretch"
    )
    ranges = full_matches.union(
        partial_matches.select("key", build_byte_range(F.col("first"), F.col("last")))
    )
    return ranges.groupBy("key").agg(
        F.sort_array(F.collect_set("cover")).alias("covers")
    )


def _find_identical_texts(texts: DataFrame, grid: _BlockGrid) -> DataFrame:
    """Return each duplicated text that is at least one window long as a single region.

    All keys except the smallest in each duplicate group are flagged as ``spare``.
    """
    n_windows = (F.length("text") - grid.length + 1).alias("windows")
    digests = texts.select(
        "key", n_windows, F.unhex(F.sha2("text", 256)).alias("digest")
    )
    groups = with_group_totals(
        store(digests.filter("windows > 0")),
        ["digest"],
        lead=F.min("key"),
        n=F.count("*"),
    )
    return groups.filter("n > 1").selectExpr(
        "key", "0 AS start", "windows", "1 AS laps", "key != lead AS spare"
    )


def _count_candidate_regions(
    texts: DataFrame, redundant_keys: DataFrame, grid: _BlockGrid
) -> DataFrame:
    """Count the ``copies`` of each region whose anchor repeats. Only one copy keeps ``bytes``."""

    def find_candidate_regions() -> DataFrame:
        fields = StructType.fromDDL(
            "anchor bigint, start int, windows int, phase int, laps int"
        )
        schema = StructType([texts.schema["key"], *fields])
        distinct_texts = (
            sparse_left_join(texts, redundant_keys, "key")
            .filter("spare IS NULL")
            .drop("spare")
        )
        anchors = store(
            distinct_texts.mapInArrow(
                partial(_extract_anchored_regions, grid=grid), schema
            )
        )
        anchor_counts = anchors.groupBy("anchor").agg(F.sum("laps").alias("n"))
        repeated_anchors = store(anchor_counts.filter("n > 1").select("anchor"))
        prefiltered = apply_bloom_filter(anchors, repeated_anchors, "anchor")
        matched = skew_lookup_join(
            prefiltered, repeated_anchors, "anchor", "inner", profile=anchors
        )
        return matched.groupBy("key").agg(
            F.collect_set(F.struct(*fields.names)).alias("stretches")
        )

    candidates = materialize_result(texts.sparkSession, find_candidate_regions)
    region_bytes = F.substr(
        "text", F.col("start") + 1, F.col("windows") + grid.length - 1
    )
    regions = store(
        apply_bloom_filter(texts, candidates, "key")
        .join(candidates, "key")
        .select("key", "text", F.inline("stretches"))
        # The ids are materialized before they are read, so task retries cannot change them.
        .withColumns(
            {"bytes": region_bytes, "stretch": F.monotonically_increasing_id()}
        )
        .drop("text")
    )
    counted = with_group_totals(
        regions, ["bytes"], copies=F.sum("laps"), lead=F.min("stretch")
    )
    return counted.withColumn("bytes", F.expr("IF(stretch = lead, bytes, NULL)")).drop(
        "lead"
    )


def _filter_unresolved_regions(regions: DataFrame) -> DataFrame:
    """Keep distinct regions that share an anchor, unless all of them are known duplicates."""
    distinct_regions = regions.filter(F.col("bytes").isNotNull())
    with_anchor_stats = with_group_totals(
        distinct_regions, ["anchor"], n=F.count("*"), fewest=F.min("copies")
    )
    return with_anchor_stats.filter("n > 1 AND fewest = 1").drop(
        "anchor", "n", "fewest"
    )


def _rank_by_prefix_doubling(regions: DataFrame, grid: _BlockGrid) -> DataFrame:
    """Return the ``position`` and ``rank`` of suffixes still tied after ``depth`` blocks."""
    n_blocks = F.floor((F.length("bytes") - F.col("phase")) / grid.block).cast("int")
    blocks = regions.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    first_byte = F.col("phase") + F.col("block") * grid.block + 1
    ranks = _rank_tied_positions(
        blocks.select(
            (F.col("stretch") * _BLOCKS_PER_REGION + F.col("block")).alias("position"),
            F.substr("bytes", first_byte, F.lit(grid.block)).alias("prefix"),
        )
    )
    by_region = Window.partitionBy(_region_id_from_position()).orderBy("position")
    sorted_depth = 1
    while sorted_depth < grid.depth and not ranks.isEmpty():
        offset = min(sorted_depth, grid.depth - sorted_depth)
        # If any position up to the offset was discarded, the prefix starting here is also unique.
        is_contiguous = (
            F.lead("position", offset).over(by_region) == F.col("position") + offset
        )
        offset_rank = F.when(is_contiguous, F.lead("rank", offset).over(by_region))
        pairs = ranks.select(
            "position", F.col("rank").alias("near"), offset_rank.alias("far")
        )
        ranks = _rank_tied_positions(pairs.dropna())
        sorted_depth = sorted_depth + offset
    return ranks


def _rank_tied_positions(positions: DataFrame) -> DataFrame:
    """Group positions by their other columns, drop the unique ones, and rank the ties.

    Only equality matters, so a group's rank is its minimum position and needs no global numbering.
    To limit skew, each group is first salted into slices, and only one representative per slice
    (``lead``) takes part in the group-wide aggregation.
    """
    value = F.struct(*(name for name in positions.columns if name != "position")).alias(
        "value"
    )
    n_slices = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_slice = Window.partitionBy("value", "slice")
    by_value = Window.partitionBy("value")

    def compute_ranks() -> DataFrame:
        salted = store(
            positions.select(
                "position",
                value,
                F.pmod(F.xxhash64("position"), n_slices).alias("slice"),
            )
            .withColumn("lead", F.min("position").over(by_slice))
            .withColumn("n", F.count("*").over(by_slice))
            .selectExpr(
                "position", "lead", "n", "IF(position = lead, value, NULL) AS value"
            )
        )
        representatives = salted.filter("position = lead").select(
            "lead",
            F.min("lead").over(by_value).alias("rank"),
            F.sum("n").over(by_value).alias("tied"),
        )
        return salted.join(representatives.filter("tied > 1"), "lead").select(
            "position", "rank"
        )

    return materialize_result(positions.sparkSession, compute_ranks)


def _find_tied_windows(
    regions: DataFrame, tied_positions: DataFrame, grid: _BlockGrid
) -> DataFrame:
    """Return the ``first`` and ``last`` repeated window whose core starts at each tied position.

    A window's *core* is its run of full blocks, and its *lead* is the number of bytes before the
    core. Windows that share a core start less than a block apart, so they cover a contiguous range.
    """
    core_length = grid.depth * grid.block
    block_index = (F.col("position") % _BLOCKS_PER_REGION).cast("int")
    core_start = F.col("phase") + block_index * grid.block
    min_lead = F.greatest(core_start - F.col("windows") + 1, F.lit(0))
    max_lead = F.least(core_start, F.lit(grid.block - 1))
    cores = store(
        tied_positions.withColumn("stretch", _region_id_from_position())
        .join(regions, "stretch")
        .filter(min_lead <= max_lead)
        .withColumns({"core": core_start, "leads": F.sequence(min_lead, max_lead)})
        .select("position", "rank", "stretch", "bytes", "core", "leads")
    )
    core_start, lead = F.col("core"), F.col("lead")
    edge_bytes = F.concat(
        F.substr("bytes", core_start - lead + 1, lead),
        F.substr(
            "bytes", core_start + core_length + 1, grid.length - core_length - lead
        ),
    )
    # Finding the unique windows needs no join back, so frequent windows are reduced by partial
    # aggregation before the shuffle.
    unique_leads = (
        cores.withColumn("lead", F.explode("leads"))
        .groupBy("rank", "lead", edge_bytes)
        .agg(F.min("position").alias("position"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("position")
        .agg(F.collect_list("lead").alias("unique"))
    )
    repeated_leads = F.array_except("leads", F.coalesce("unique", F.array()))
    bounds = {
        "first": core_start - F.array_max(repeated_leads),
        "last": core_start - F.array_min(repeated_leads),
    }
    cores_with_bounds = cores.join(unique_leads, "position", "left").withColumns(bounds)
    return cores_with_bounds.select("stretch", *bounds).dropna()


def _region_id_from_position() -> Column:
    return F.expr(f"position DIV {_BLOCKS_PER_REGION}")


def _extract_anchored_regions(
    batches: Iterator[pa.RecordBatch], grid: _BlockGrid
) -> Iterator[pa.RecordBatch]:
    """Split texts into regions with an anchor, start, window count, grid offset and run length."""
    anchor_length = max(grid.length // 2, 1)
    max_batch_bytes = _WINDOW_BATCH_SIZE + grid.length
    powers, inverse_powers = (
        np.cumprod(np.full(max_batch_bytes, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    for chunk in iter_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        for batch_start, batch_stop in _iter_window_batches(offsets, grid.length):
            batch_data = data[batch_start : batch_stop + grid.length - 1]
            prefix_sums = np.zeros(len(batch_data) + 1, np.uint64)
            np.cumsum(batch_data * powers[1 : len(batch_data) + 1], out=prefix_sums[1:])
            hashes = (
                prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
            ) * inverse_powers[: len(prefix_sums) - anchor_length]
            anchor_positions = _sliding_argmin(hashes, grid.length - anchor_length + 1)

            # Also split regions where windows start or stop crossing a text boundary.
            is_region_start = np.diff(anchor_positions, prepend=-1) > 0
            boundaries = (
                np.concatenate([offsets, offsets - grid.length + 1]) - batch_start
            )
            is_region_start[
                boundaries[(boundaries >= 0) & (boundaries < len(is_region_start))]
            ] = True
            starts = np.flatnonzero(is_region_start)
            n_windows = np.diff(starts, append=len(anchor_positions))
            rows = np.searchsorted(offsets, batch_start + starts, "right") - 1
            within_text = batch_start + starts + grid.length <= offsets[rows + 1]
            starts = starts[within_text]
            n_windows = n_windows[within_text]
            rows = rows[within_text]
            anchors = hashes[anchor_positions[starts]].view(np.int64)
            run_lengths = _count_consecutive_repeats(
                batch_data,
                starts,
                np.column_stack([n_windows, rows, anchors]),
                grid.length,
            )
            regions = {
                "key": chunk["key"].take(rows),
                "anchor": anchors,
                "start": (batch_start + starts - offsets[rows]).astype(np.int32),
                "windows": n_windows.astype(np.int32),
                "phase": ((anchor_positions[starts] - starts) % grid.block).astype(
                    np.int32
                ),
                "laps": run_lengths,
            }
            yield pa.record_batch(regions).filter(run_lengths > 0)


def _count_consecutive_repeats(
    data: np.ndarray, starts: np.ndarray, region_keys: np.ndarray, length: int
) -> np.ndarray:
    """Return the run length at the start of each run of identical regions, and 0 elsewhere.

    Adjacent regions with the same window count, text and anchor are identical if their bytes are
    periodic.
    """
    run_lengths = np.ones(len(starts), np.int32)
    matches_next = (region_keys[1:] == region_keys[:-1]).all(axis=1)
    for first, last in np.flatnonzero(
        np.diff(matches_next, prepend=False, append=False)
    ).reshape(-1, 2):
        period = starts[first + 1] - starts[first]
        run = data[starts[first] : starts[last] + period + length - 1]
        if np.array_equal(run[:-period], run[period:]):
            run_lengths[first], run_lengths[first + 1 : last + 1] = last + 1 - first, 0
    return run_lengths


def _iter_window_batches(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Yield bounded ranges of window start positions.

    Ranges end on a text boundary where possible, to avoid splitting regions.
    """
    start, n_windows = 0, offsets[-1] - length + 1
    while start < n_windows:
        limit = start + _WINDOW_BATCH_SIZE
        boundary = offsets[np.searchsorted(offsets, limit, "right") - 1]
        stop = min(boundary if boundary > start else limit, n_windows)
        yield start, stop
        start = stop


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted byte ranges (``covers``) into spans and remove those bytes."""
    for chunk in iter_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        ranges = chunk["covers"].flatten()
        rows = np.repeat(
            np.arange(chunk.num_rows), chunk["covers"].value_lengths().to_numpy()
        )
        # Pad each text by one position so that ranges from different texts are never merged.
        padded_offsets = (offsets + np.arange(len(offsets)))[rows]
        starts = ranges.field("start").to_numpy() + padded_offsets
        max_ends = np.maximum.accumulate(
            ranges.field("end").to_numpy() + padded_offsets
        )
        is_start = starts > np.append(-1, max_ends)[:-1]
        is_end = np.roll(is_start, -1)
        starts, ends, rows = (
            starts[is_start] - rows[is_start],
            max_ends[is_end] - rows[is_start],
            rows[is_start],
        )

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        kept_offsets = offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
        buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
        texts = pa.Array.from_buffers(pa.large_binary(), chunk.num_rows, buffers)
        relative_bounds = [
            (bound - offsets[rows]).astype(np.int32) for bound in (starts, ends)
        ]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": chunk["n_bytes"],
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": texts.cast(chunk["text"].type),
            }
        )
