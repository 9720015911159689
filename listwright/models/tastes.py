"""Recommendations and reader clustering based on opt-ins to open newsletters.

A reader's ``choices`` are the names of their enabled flags, in ``flags`` order. The models operate
on reader counts per set of choices, aggregated in Spark, so there is no limit on the number of
newsletters or distinct sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.functions.flags import column
from listwright.operators.joins import skew_lookup_join
from listwright.sources.scratch import materialize
from listwright.sources.tables import literal_table

# Flag columns for the newsletters that require no entitlement.
OPEN_FLAGS = (
    "nl_free",
    "nl_sport",
    "nl_markets",
    "nl_politics",
    "nl_culture",
    "nl_food",
    "nl_science",
)

# Weight of the global popularity prior in a recommendation, as a pseudo-count of readers.
POPULARITY_WEIGHT = 10.0

_Cluster = tuple[int, list[float]]


def get_reader_choices(preferences: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return each ``email`` and its non-empty ``choices``, the flags enabled in any of its rows."""
    enabled_flags = (F.when(F.bool_or(column(flag)), flag) for flag in flags)
    choices = F.array_compact(F.array(*enabled_flags)).alias("choices")
    readers = (
        preferences.filter(F.col("email").isNotNull()).groupBy("email").agg(choices)
    )
    return readers.filter(F.size("choices") > 0)


def hold_out_choices(readers: DataFrame) -> DataFrame:
    """Hold out one choice from 25% of readers with multiple choices, to evaluate recommendations.

    The readers and their ``hidden_flag`` are selected by email hash, so the split is deterministic.
    """
    hashed_choices = F.transform(
        "choices",
        lambda flag: F.struct(F.md5(F.concat("email", flag)), flag.alias("flag")),
    )
    is_holdout = (F.size("choices") > 1) & (F.md5("email") < "4")
    with_holdout = readers.withColumn(
        "hidden_flag", F.when(is_holdout, F.array_min(hashed_choices)["flag"])
    )
    return with_holdout.withColumn(
        "choices", F.array_except("choices", F.array("hidden_flag"))
    )


def recommend_newsletters(readers: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Add ``recommended_flag``, dropping readers who already subscribe to every newsletter.

    Candidates are ranked by how many readers have exactly the same choices plus that newsletter.
    Global popularity dominates when those counts are small.
    """
    readers = materialize(readers)
    counts = materialize(readers.groupBy("choices").count())
    candidates = counts.withColumn("flag", F.explode(F.lit(list(flags))))
    is_subscribed = F.array_contains("choices", F.col("flag"))
    share = F.sum(F.when(is_subscribed, F.col("count")).otherwise(0)) / F.sum("count")
    popularity = candidates.groupBy("flag").agg(share.alias("share"))
    superset_counts = candidates.filter(is_subscribed).select(
        F.array_remove("choices", F.col("flag")).alias("choices"),
        "flag",
        F.col("count").alias("n_extended"),
    )

    score = F.coalesce("n_extended", F.lit(0)) + POPULARITY_WEIGHT * F.col("share")
    recommendations = (
        candidates.filter(~is_subscribed)
        .join(superset_counts, ["choices", "flag"], "left")
        .join(F.broadcast(popularity), "flag")
        .groupBy("choices")
        .agg(F.min(F.struct(-score, "flag"))["flag"].alias("recommended_flag"))
    )
    return skew_lookup_join(readers, recommendations, "choices", "inner")


def fit_clusters(readers: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Fit up to four k-means clusters and return ``cluster_id``, ``size`` and the centroid ``mean``.

    Clusters are initialized from the best split on two newsletters. Since k-means never increases
    the cost, the result is at least as good as that split. Only cluster statistics are collected
    to the driver.
    """
    counts = materialize(readers.groupBy("choices").count())
    previous, clusters = [], _compute_cluster_stats(
        counts, _find_best_split(counts, flags), flags
    )
    while clusters != previous:
        previous = clusters
        clusters = _compute_cluster_stats(
            counts,
            _nearest_centroid([centroid for _, centroid in previous], flags),
            flags,
        )
    rows = [
        (cluster_id, size, centroid)
        for cluster_id, (size, centroid) in enumerate(clusters)
    ]
    schema = "cluster_id int, size bigint, mean array<double>"
    return literal_table(readers.sparkSession, schema, rows)


def assign_clusters(
    readers: DataFrame, clusters: DataFrame, flags: Sequence[str]
) -> DataFrame:
    """Return each ``email`` with the ``cluster_id`` of its nearest centroid."""
    centroids = [
        centroid
        for _, centroid in sorted(clusters.select("cluster_id", "mean").collect())
    ]
    cluster_id = (
        _nearest_centroid(centroids, flags) if centroids else F.lit(None).cast("int")
    )
    return readers.select("email", cluster_id.alias("cluster_id"))


def _find_best_split(counts: DataFrame, flags: Sequence[str]) -> Column:
    """Return a reader's cluster label under the lowest-cost split on two flags.

    The cost is a constant minus the sum over clusters of |vector sum|^2 / reader count.
    """

    def assign_label(flag_a: Column | str, flag_b: Column | str) -> Column:
        indicators = [
            F.array_contains("choices", flag).cast("int") for flag in (flag_a, flag_b)
        ]
        return 2 * indicators[0] + indicators[1]

    exploded_flags = F.explode(F.lit(list(flags)))
    splits = (
        counts.withColumn("a", exploded_flags)
        .withColumn("b", exploded_flags)
        .filter("a <= b")
    )
    flag_counts = _count_readers_by_flag(
        splits, "a", "b", assign_label(F.col("a"), F.col("b")).alias("cell")
    )
    squared_norm = F.sum(F.when(F.col("flag").isNotNull(), F.pow("n", 2)))
    cluster_scores = flag_counts.groupBy("a", "b", "cell").agg(
        (squared_norm / F.max("n")).alias("merit")
    )
    split_scores = cluster_scores.groupBy("a", "b").agg(
        F.round(F.sum("merit"), 6).alias("merit")
    )
    best_split = split_scores.orderBy(F.desc("merit"), "a", "b").first()
    return assign_label(best_split.a, best_split.b) if best_split else F.lit(0)


def _compute_cluster_stats(
    counts: DataFrame, label_col: Column, flags: Sequence[str]
) -> list[_Cluster]:
    """Return the size and centroid of each cluster, ordered by label."""
    rows = _count_readers_by_flag(
        counts.withColumn("label", label_col), "label"
    ).collect()
    flag_counts = {(row.label, row.flag): row.n for row in rows}
    sizes = sorted((row.label, row.n) for row in rows if row.flag is None)
    return [
        (size, [flag_counts.get((label, flag), 0) / size for flag in flags])
        for label, size in sizes
    ]


def _count_readers_by_flag(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Count readers as ``n`` per group and ``flag``. The null-flag row holds the group total."""
    exploded_flags = F.explode(F.array_append("choices", F.lit(None).cast("string")))
    return (
        counts.withColumn("flag", exploded_flags)
        .groupBy(*keys, "flag")
        .agg(F.sum("count").alias("n"))
    )


def _nearest_centroid(centroids: Sequence[list[float]], flags: Sequence[str]) -> Column:
    """Return the index of the centroid nearest to a reader's choices."""

    def squared_distance(centroid: list[float]) -> Column:
        delta_by_flag = F.map_from_arrays(
            F.lit(list(flags)), F.lit([1 - 2 * share for share in centroid])
        )
        squared_norm = F.lit(sum(share * share for share in centroid))
        return F.aggregate(
            "choices", squared_norm, lambda acc, flag: acc + delta_by_flag[flag]
        )

    distances = (
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("place")
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))["place"]
