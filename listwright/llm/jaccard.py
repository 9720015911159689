"""An exact Jaccard self-join on word shingles, by partitioning the universe (Deng et al., 2015).

Similar sets differ in few shingles. When the shingles of a size band are hashed into more segments
than that, two similar sets must match, or nearly match, in some segment. The join has four steps:

1. Prune texts with more unique segments than their allowed distance, as they cannot have a match.
2. Index the segments of the remaining texts, with their one-deletion neighbourhoods. Each text
   probes the index using a cost-based allocation that skips the longest posting lists.
3. Group the texts under each probed key into a *bucket* and verify them exactly, in *tiles* of two
   size-bounded blocks. A tile emits only the edges needed to keep its components connected.
4. Compute connected components over the edges.

Buckets are never expanded into all pairs. Each block is first compared only with the bucket's
dominant block, which resolves a near-duplicate cluster of any size in linear time. Only texts still
outside the bucket's largest component are then compared with the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listwright.llm.batches import (
    limit_arrow_batch_size,
    counts_to_offsets,
    iter_chunks,
)
from listwright.llm.expressions import row_key, text_or_empty
from listwright.llm.heavy_hitters import with_group_totals
from listwright.llm.shingles import Segments, SimilarityConfig, build_adjacency_matrix
from listwright.llm.staging import store, materialize_result
from listwright.operators.graphs import connected_components
from listwright.operators.joins import skew_lookup_join
from listwright.operators.sparse_joins import apply_bloom_filter, split_left_join

# Approximate number of shingles per block. A single long text can exceed it.
BLOCK_SHINGLES = 100_000
# Fixed overhead added to each text's shingle count, which bounds the number of texts per block.
_TEXT_WEIGHT = 250

Batches = Iterator[pa.RecordBatch]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each row.

    A group is a connected component of the similarity graph, and ``component_id`` is its smallest
    non-null id. Identical texts, including duplicate rows, share a group. A text with no words
    forms a singleton group.
    """
    groups = _build_similarity_groups(docs, similarity, block_shingles)
    return groups.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group, choosing a row with the smallest id."""
    duplicates = _build_similarity_groups(docs, similarity, block_shingles).filter(
        "group_size > 1"
    )
    keep_flags = store(
        duplicates.select("key", F.expr("key = first").alias("stays")).distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    joined, unmatched = split_left_join(rows, keep_flags, "key")
    representatives = joined.filter("stays").dropDuplicates(["key"])
    parts = [
        part.select("row.*")
        for part in (unmatched, joined.filter("stays IS NULL"), representatives)
    ]
    return parts[0].union(parts[1]).union(parts[2])


def _build_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with its group's ``first`` key and size."""
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    texts = docs.select(
        row_key().alias("key"), digest.alias("digest"), text_or_empty().alias("text")
    )
    sets = materialize_result(spark, lambda: _prefilter_shingle_sets(texts, similarity))
    clusters = materialize_result(
        spark, lambda: _cluster_candidate_texts(texts, sets, similarity, block_shingles)
    )

    clustered = skew_lookup_join(sets.filter("suspect"), clusters, "digest", "inner")
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key"))
    grouped = with_group_totals(
        store(clustered.select("key", "n_shingles", "class")),
        ["class"],
        least=min_key,
        group_size=F.count("*"),
    ).select("key", "n_shingles", F.col("least.key").alias("first"), "group_size")
    return grouped.union(
        sets.filter("NOT suspect").select("key", "n_shingles", "key", F.lit(1))
    )


def _prefilter_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``digest`` and ``n_shingles``, and whether it may have a match.

    Each segment unique to a set adds at least one shingle to its distance from every other set.
    """
    added_fields = "n_shingles bigint, views array<struct<distance: bigint, signatures: array<bigint>>>"
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(added_fields)])
    with_signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity=similarity), schema
    )
    # Materialize the generated ids before they are read, so task retries cannot change them.
    sets = store(with_signatures.withColumn("number", F.monotonically_increasing_id()))

    views = sets.select(
        "number", F.posexplode("views.signatures").alias("place", "signatures")
    )
    view_id = (2 * F.col("number") + F.col("place")).alias("view")
    unique_counts = (
        views.select(view_id, F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("view").alias("view"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy(F.expr("view DIV 2").alias("number"))
        .agg(
            F.array(
                *(F.count_if(F.col("view") % 2 == view_index) for view_index in (0, 1))
            ).alias("own")
        )
    )
    n_unique = F.coalesce("own", F.array(F.lit(0), F.lit(0)))
    within_distance = F.zip_with(
        "views.distance", n_unique, lambda distance, n: n <= distance
    )
    is_candidate = F.coalesce(
        F.array_contains(within_distance, True), F.lit(False)
    ).alias("suspect")
    return sets.join(unique_counts, "number", "left").select(
        "key", "digest", "n_shingles", is_candidate
    )


def _cluster_candidate_texts(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Map each candidate ``digest`` to a cluster id, ``class``, processing identical texts once."""
    spark = texts.sparkSession
    by_digest = sets.filter("suspect").groupBy("digest", "n_shingles")
    representatives = store(by_digest.agg(F.min("key").alias("key")))
    prefiltered = apply_bloom_filter(
        texts.drop("digest"), representatives, "key"
    ).dropDuplicates(["key"])
    distinct_texts = prefiltered.join(representatives, "key").drop("key")
    nodes = store(distinct_texts.withColumn("node", F.monotonically_increasing_id()))
    members = materialize_result(
        spark, lambda: _build_candidate_buckets(nodes, similarity)
    )

    def compute_edges(assignments: DataFrame, block_pairs: DataFrame) -> DataFrame:
        return store(_verify_block_pairs(nodes, assignments, block_pairs, similarity))

    assignments = _assign_blocks(members, F.col("hub"), block_shingles)
    dominant = store(_find_dominant_blocks(assignments))
    pairs = skew_lookup_join(
        assignments.select("bucket", "block").distinct(),
        dominant,
        "bucket",
        profile=assignments,
    )
    edges = compute_edges(assignments, pairs.filter("block != other OR n_blocks = 1"))
    components = store(connected_components(edges))

    # Buckets with one or two blocks have already been fully compared.
    open_buckets = store(dominant.filter("n_blocks > 2").select("bucket"))
    if not open_buckets.isEmpty():
        open_members = skew_lookup_join(members, open_buckets, "bucket", "left_semi")
        labelled = skew_lookup_join(
            open_members, components, "node", profile=members
        ).fillna(1, ["size"])
        labelled = store(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        is_large = F.col("size") * (F.col("n_shingles") + _TEXT_WEIGHT) > block_shingles
        label = F.when(is_large, -1 - F.col("component")).otherwise(F.col("hub"))
        assignments = _assign_blocks(labelled, label, block_shingles)
        extra_edges = compute_edges(
            assignments, _find_unresolved_block_pairs(assignments)
        )
        if not extra_edges.isEmpty():
            components = store(connected_components(edges.union(extra_edges)))

    clustered = nodes.select("digest", "node").join(components, "node", "left")
    return clustered.select("digest", F.coalesce("component", "node").alias("class"))


def _build_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the probing and indexed nodes of each ``bucket``, with its smallest node as ``hub``.

    Near duplicates share many keys, so buckets with identical members are deduplicated.
    """
    entries, probes = _build_index_and_probes(nodes.select("node", "text"), similarity)
    postings = entries.withColumn("probes", F.lit(False)).union(
        probes.select("*", F.lit(True))
    )
    summaries = postings.groupBy("bucket").agg(
        (F.bool_or("probes") & ~F.bool_and("probes")).alias("is_met"),
        F.min("node").alias("hub"),
        F.max("node").alias("last"),
        F.bit_xor(F.xxhash64("node", "probes")).alias("members"),
    )
    by_members = summaries.filter("is_met AND hub < last").groupBy(
        "hub", "last", "members"
    )
    buckets = store(
        by_members.agg(F.min("bucket").alias("bucket")).select("bucket", "hub")
    )
    members = skew_lookup_join(
        store(apply_bloom_filter(postings, buckets, "bucket")),
        buckets,
        "bucket",
        "inner",
    )
    return members.join(nodes.select("node", "n_shingles"), "node")


def _build_index_and_probes(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the index entries and the selected probes, both as (``node``, ``bucket``) rows.

    Probe selection uses exact posting list lengths. Deletion neighbourhoods have one key per
    shingle, so only keys that might be probed are kept and counted.
    """

    def generate_keys(
        df: DataFrame, emit: Callable[..., Batches], extra_fields: str = ""
    ) -> DataFrame:
        schema = f"node long, bucket long{extra_fields}"
        return df.mapInArrow(partial(emit, similarity=similarity), schema)

    def collect_costs(costs: DataFrame, output_col: str) -> DataFrame:
        return costs.groupBy("node").agg(
            F.collect_list(F.struct("segment", "cost")).alias(output_col)
        )

    index = store(generate_keys(texts, _build_index_entries, ", home boolean"))
    with_counts = with_group_totals(index, ["bucket"], n_listed=F.count_if("home"))
    exact_costs = with_counts.selectExpr(
        "node", "bucket AS segment", "n_listed - int(home) AS cost"
    )
    with_costs = store(
        texts.join(
            collect_costs(exact_costs.filter("cost > 0"), "costs"), "node", "left"
        )
    )

    expansions = store(
        generate_keys(with_costs, _build_expansion_candidates, ", segment long")
    )
    superset_probes = expansions.filter(F.col("bucket") == F.bitwise_not("segment"))
    neighbours = store(
        apply_bloom_filter(
            generate_keys(texts, _build_deletion_index_entries),
            superset_probes,
            "bucket",
        )
    )
    entries = index.filter("home").drop("home").union(neighbours)

    posting_counts = (
        apply_bloom_filter(entries, expansions, "bucket").groupBy("bucket").count()
    )
    matched = (
        expansions.select("segment", "bucket").distinct().join(posting_counts, "bucket")
    )
    expansion_costs = store(
        matched.groupBy("segment").agg(F.sum("count").alias("cost"))
    )
    near_costs = collect_costs(
        skew_lookup_join(superset_probes, expansion_costs, "segment", "inner"),
        "near_costs",
    )
    return entries, store(
        generate_keys(with_costs.join(near_costs, "node", "left"), _select_probe_keys)
    )


def _assign_blocks(members: DataFrame, label: Column, block_shingles: int) -> DataFrame:
    """Assign each node a ``block``, using as few blocks as needed for each minimum label."""
    weight = F.min("n_shingles") + _TEXT_WEIGHT
    nodes = store(
        members.groupBy("node").agg(F.min(label).alias("label"), weight.alias("weight"))
    )
    block_counts = nodes.groupBy("label").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("slices")
    )
    block = F.xxhash64("label", F.pmod(F.xxhash64("node"), F.col("slices"))).alias(
        "block"
    )
    blocks = skew_lookup_join(nodes, store(block_counts), "label", "inner").select(
        "node", block
    )
    return store(members.join(blocks, "node"))


def _find_dominant_blocks(assignments: DataFrame) -> DataFrame:
    """Return each bucket's ``n_blocks`` and, as ``other``, its block with the most probes."""
    probe_counts = assignments.groupBy("bucket", "block").agg(
        F.count_if("probes").alias("n_probes")
    )
    dominant_block = F.max(F.struct("n_probes", "block"))["block"]
    return probe_counts.groupBy("bucket").agg(
        dominant_block.alias("other"), F.count("*").alias("n_blocks")
    )


def _find_unresolved_block_pairs(assignments: DataFrame) -> DataFrame:
    """Return candidate pairs for blocks with texts outside their bucket's largest component."""
    component_sizes = assignments.groupBy("bucket", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"].alias("main")
    block_flags = store(
        skew_lookup_join(
            assignments,
            store(component_sizes.groupBy("bucket").agg(largest_component)),
            "bucket",
        )
        .groupBy("bucket", "block")
        .agg(
            F.bool_or(F.col("component") != F.col("main")).alias("unsettled"),
            F.bool_or("probes").alias("probes"),
            F.bool_or(~F.col("probes")).alias("listed"),
        )
    )
    other_flags = block_flags.toDF(
        "bucket", "other", "other_unsettled", "other_probes", "other_listed"
    )
    return (
        block_flags.filter("unsettled")
        .join(other_flags, "bucket")
        .filter("(probes AND other_listed) OR (listed AND other_probes)")
        .filter("block <= other OR NOT other_unsettled")
    )


def _verify_block_pairs(
    nodes: DataFrame,
    assignments: DataFrame,
    block_pairs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return spanning edges for each tile, which holds two blocks' texts from shared buckets."""

    def build_spanning_edges(tile: pa.Table) -> pa.Table:
        adjacency = build_adjacency_matrix(tile["text"].combine_chunks(), similarity)
        indices = labels = np.arange(tile.num_rows)
        while (
            (neighbour_min := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            < labels
        ).any():
            labels = np.minimum(neighbour_min, labels)
            labels = labels[labels]
        node_ids = tile["node"].to_numpy()
        return pa.table(
            {
                "source": node_ids[labels < indices],
                "target": node_ids[labels[labels < indices]],
            }
        )

    tile_id = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
        "tile"
    )
    block = F.explode(F.array_distinct(F.array("block", "other"))).alias("block")
    # Aggregate buckets first, so a text joins each tile once rather than once per bucket.
    buckets = F.collect_set("bucket")
    tile_blocks = block_pairs.select("bucket", tile_id, block).groupBy("tile", "block")
    node_buckets = assignments.groupBy("block", "node").agg(buckets.alias("held"))
    candidates = node_buckets.join(
        store(tile_blocks.agg(buckets.alias("shared"))), "block"
    )
    tile_nodes = store(
        candidates.filter(F.arrays_overlap("held", "shared")).select("tile", "node")
    )
    tiles = skew_lookup_join(
        tile_nodes, nodes.select("node", "text"), "node", "inner"
    ).groupBy("tile")
    return tiles.applyInArrow(build_spanning_edges, "source bigint, target bigint")


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Yield each text's shingle count and views, with the signatures of its non-empty segments."""
    for chunk in iter_chunks(batches):
        segments = Segments.of(chunk["text"], similarity)
        non_empty = np.flatnonzero(segments.lengths)
        offsets = np.searchsorted(non_empty, counts_to_offsets(segments.counts))
        signatures = pa.ListArray.from_arrays(offsets, segments.signatures[non_empty])
        views = pa.StructArray.from_arrays(
            [segments.any_distance, signatures], ["distance", "signatures"]
        )
        views_by_text = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(segments.rows, minlength=chunk.num_rows)),
            views.take(np.argsort(segments.rows, kind="stable")),
        )
        with_sizes = chunk.drop_columns("text").append_column(
            "n_shingles", pa.array(segments.sizes)
        )
        yield with_sizes.append_column("views", views_by_text)


def _iter_segmented_chunks(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, Segments, np.ndarray, np.ndarray]]:
    """Yield each chunk and its segments, with a node id and a home-band flag per segment."""
    for chunk in iter_chunks(batches):
        segments = Segments.of(chunk["text"], similarity)
        nodes = np.repeat(chunk["node"].to_numpy()[segments.rows], segments.counts)
        yield chunk, segments, nodes, np.repeat(segments.home, segments.counts)


def _build_index_entries(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for _, segments, nodes, in_home_band in _iter_segmented_chunks(batches, similarity):
        yield pa.record_batch(
            {"node": nodes, "bucket": segments.signatures, "home": in_home_band}
        )


def _build_deletion_index_entries(
    batches: Batches, similarity: SimilarityConfig
) -> Batches:
    """Yield one-deletion keys, bit-inverted to distinguish them from full-segment keys."""
    for _, segments, nodes, in_home_band in _iter_segmented_chunks(batches, similarity):
        indices, deletion_keys = segments.deletions(in_home_band)
        yield pa.record_batch({"node": nodes[indices], "bucket": ~deletion_keys})


def _build_expansion_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Batches:
    """Yield the additional probe keys for each ``segment`` worth expanding."""
    for chunk, segments, nodes, _ in _iter_segmented_chunks(batches, similarity):
        expand_mask = segments.worth_widening(
            _lookup_probe_costs(segments, chunk["costs"])
        )
        indices, keys = _build_neighbour_keys(segments, expand_mask)
        signatures = segments.signatures[indices]
        yield pa.record_batch(
            {"node": nodes[indices], "bucket": keys, "segment": signatures}
        )


def _select_probe_keys(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Yield each text's lowest-cost probe keys, skipping exact probes that match no other text."""
    for chunk, segments, nodes, _ in _iter_segmented_chunks(batches, similarity):
        costs = _lookup_probe_costs(segments, chunk["costs"])
        allocation = segments.allocate(
            costs, _lookup_probe_costs(segments, chunk["near_costs"])
        )
        exact_mask = (allocation > 0) & (costs > 0)
        indices, keys = _build_neighbour_keys(segments, allocation == 2)
        yield pa.record_batch(
            {"node": nodes[exact_mask], "bucket": segments.signatures[exact_mask]}
        )
        yield pa.record_batch({"node": nodes[indices], "bucket": keys})


def _build_neighbour_keys(
    segments: Segments, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return selected segment indices, with keys for neighbours one shingle shorter or longer."""
    indices, subset_keys = segments.deletions(mask)
    superset_keys = ~segments.signatures[mask]
    return np.append(indices, np.flatnonzero(mask)), np.append(
        subset_keys, superset_keys
    )


def _lookup_probe_costs(segments: Segments, cost_lists: pa.ListArray) -> np.ndarray:
    entries = cost_lists.flatten()
    indices = pc.index_in(segments.signatures, entries.field("segment"))
    return entries.field("cost").take(indices).fill_null(0).to_numpy()
