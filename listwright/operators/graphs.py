"""Iterative graph algorithms that handle paths of any length.

Each algorithm runs to convergence and materializes every iteration to shared storage, so query
plans stay short and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.operators.joins import skew_lookup_join, union_all
from listwright.sources.scratch import materialize, materialize_and_count

# Approximate number of edges a task holds in memory at a time.
LINKS_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of an edge list with its ``component`` (minimum node) and that one's size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into its lowest-hash neighbour, which removes a constant fraction of the nodes regardless of
    topology. This takes O(log n) iterations, and converged components drop out early.
    """
    star_edges = materialize(
        _build_local_star_edges(edges.toDF("source", "target"), 0, edges_per_chunk)
    )
    label_maps: list[DataFrame] = []
    while True:
        min_neighbour = F.min_by("target", _rank("target", len(label_maps))).alias(
            "label"
        )
        label_maps.append(
            materialize(
                star_edges.groupBy(F.col("source").alias("node")).agg(min_neighbour)
            )
        )
        remaining = _build_local_star_edges(
            _contract_edges(star_edges, label_maps[-1]),
            len(label_maps),
            edges_per_chunk,
        )
        star_edges, n_remaining = materialize_and_count(remaining)
        if not n_remaining:
            break

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = skew_lookup_join(label_map, labels.toDF("label", "final"), "label")
        labels = materialize(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_lookup_join(labels, components, "label", "inner").drop("label")


def find_nearest_roots(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Find the nearest ``root`` and its distance in ``hops`` for each reachable ``node``.

    Edges are directed, ties go to the smallest root, and the roots themselves are excluded. Each
    iteration relaxes every node's path using its predecessors' best paths. A node also keeps
    shortcuts to two ancestors, whose distance doubles each iteration (pointer jumping). A chain of
    n edges therefore takes O(log n) iterations, even if every edge is bidirectional.
    """
    roots = materialize(roots.toDF("node").dropna().distinct())
    edges = edges.toDF("source", "node").filter(F.col("source") != F.col("node"))
    edges_to_non_roots = skew_lookup_join(edges, roots, "node", "left_anti")
    root_sources = roots.select(
        F.col("node").alias("source"), F.col("node").alias("root")
    )
    edges, n_edges = materialize_and_count(
        skew_lookup_join(edges_to_non_roots, root_sources, "source", profile=edges)
    )

    is_internal = F.col("root").isNull()
    first_hop = F.when(
        ~is_internal, F.struct(F.lit(1).cast("bigint").alias("hops"), "root")
    )
    best_paths = edges.groupBy("node").agg(
        F.min(first_hop).alias("path"),
        _min_max_ancestors(F.when(is_internal, F.array("source"))),
    )
    best_paths, n_improved = materialize_and_count(
        best_paths, F.col("path").isNotNull()
    )
    internal_edges = edges.filter(is_internal).select("source", "node")
    shortcut_hops = 1
    while n_improved:
        is_improved = ~F.col("path").eqNullSafe(F.col("earlier"))
        best_paths, n_improved = materialize_and_count(
            _relaxed(best_paths, internal_edges, shortcut_hops), is_improved
        )
        shortcut_hops *= 2
        if shortcut_hops > n_edges:
            # Any remaining shortcuts only traverse cycles, so clear them.
            best_paths = best_paths.withColumn("ancestors", F.slice("ancestors", 1, 0))
            shortcut_hops = 1
    return best_paths.filter(F.col("path").isNotNull()).select(
        "node", F.col("path.hops").cast("int").alias("hops"), "path.root"
    )


def _relaxed(known: DataFrame, steps: DataFrame, reach: int) -> DataFrame:
    """Relax all edges and shortcuts once, returning each node's best path and next ancestors."""
    is_shortcut = F.col("far")
    shortcuts = known.select(F.explode("ancestors").alias("source"), "node").dropna()
    edges = union_all([steps, shortcuts.withColumn("far", F.lit(True))])
    source_paths = known.select(F.col("node").alias("source"), "path", "ancestors")
    hops = F.col("path.hops") + F.when(is_shortcut, reach).otherwise(1)
    candidates = skew_lookup_join(edges, source_paths, "source", "inner").select(
        "node",
        F.when(
            F.col("path").isNotNull(), F.struct(hops.alias("hops"), "path.root")
        ).alias("path"),
        F.when(is_shortcut, F.array_remove("ancestors", F.col("node"))).alias(
            "ancestors"
        ),
    )
    current = known.select("node", "path", F.col("path").alias("earlier"))
    min_paths = (F.min(name).alias(name) for name in ("path", "earlier"))
    return (
        union_all([candidates, current])
        .groupBy("node")
        .agg(*min_paths, _min_max_ancestors(F.col("ancestors")))
    )


def _min_max_ancestors(candidates: Column) -> Column:
    """Aggregate a group's arrays to their min and max: on a chain, one ancestor per direction."""
    min_max = F.array(F.min(F.array_min(candidates)), F.max(F.array_max(candidates)))
    return F.array_distinct(min_max).alias("ancestors")


def _rank(node: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node)


def _contract_edges(star_edges: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace both nodes of each edge with their labels, then drop self-loops and duplicates."""
    edges = star_edges
    for node_col in ("source", "target"):
        labelled = skew_lookup_join(
            edges,
            label_map.toDF(node_col, "label"),
            node_col,
            "inner",
            profile=star_edges,
        )
        edges = labelled.withColumn(node_col, F.col("label")).drop("label")
    return edges.filter(F.col("source") != F.col("target")).distinct()


def _build_local_star_edges(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Link each node to the lowest-ranked node of its connected component within a chunk.

    This is the contraction's map-side combine: it preserves connectivity and avoids a long tail
    of iterations over only a few edges.
    """

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        def concat_columns(*names: str) -> pa.Array:
            return pa.concat_arrays(
                [batch.column(name) for name in names for batch in batches]
            )

        rank_order = np.argsort(concat_columns("source_rank", "target_rank").to_numpy())
        encoded = (
            concat_columns("source", "target").take(rank_order).dictionary_encode()
        )
        left, right = encoded.indices.to_numpy()[np.argsort(rank_order)].reshape(2, -1)
        # Union-find on nodes numbered by rank: attach roots to lower ones until no edge spans two trees.
        nodes = encoded.dictionary
        parent = np.arange(len(encoded.dictionary))
        while (spans_trees := parent[left] != parent[right]).any():
            left = parent[left[spans_trees]]
            right = parent[right[spans_trees]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pa.record_batch({"source": nodes, "target": nodes.take(parent)})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= edges_per_chunk:
                yield build_stars(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield build_stars(chunk)

    ranks = {f"{node_col}_rank": _rank(node_col, seed) for node_col in edges.columns}
    return edges.withColumns(ranks).mapInArrow(
        process_partition, edges.schema.toNullable()
    )
