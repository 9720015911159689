"""Skew-aware aggregation: heavy hitters are handled map-side and other keys are shuffled.

Heavy hitters are detected with Spark's frequent-items sketch, the mergeable form of the
Misra-Gries summary (Anderson et al., 2017): each task keeps a fixed number of counters and
decrements all of them when none is free. With k counters it detects every key that accounts for
more than about 5/k of the rows. The detected keys affect only where rows are processed, never the
result.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwright.llm.staging import store

# By default, an undetected key has fewer rows than an average shuffle partition.
_COUNTERS_PER_PARTITION = 8
_FEWEST_COUNTERS, _MOST_COUNTERS = 1024, 100_000


def find_heavy_hitters(
    input_df: DataFrame,
    keys: list[str],
    counters: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return at most ``counters`` frequent keys with their exact ``aggregates``."""
    num_partitions = int(input_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if counters is None:
        counters = min(
            max(_COUNTERS_PER_PARTITION * num_partitions, _FEWEST_COUNTERS),
            _MOST_COUNTERS,
        )
    hashed_df = input_df.withColumn("_code", F.xxhash64(*keys))
    candidates_df = _misra_gries(hashed_df, counters, mergers=2 * isqrt(num_partitions))
    aggregated_df = (
        hashed_df.join(F.broadcast(candidates_df), "_code", "left_semi")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    return store(aggregated_df.filter(F.col("_rows") > 1).drop("_rows").limit(counters))


def with_group_totals(
    input_df: DataFrame,
    keys: list[str],
    counters: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to every row. The ``keys`` columns must not contain nulls.

    Equivalent to a window aggregation, but avoids shuffling all rows of a hot key to one task.
    The input is scanned several times, so it should be materialized first.
    """
    hot_keys_df = F.broadcast(
        find_heavy_hitters(input_df, keys, counters, **aggregates)
    )
    window = Window.partitionBy(*keys)
    non_skewed_df = input_df.join(hot_keys_df, keys, "left_anti").withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    return non_skewed_df.unionByName(input_df.join(hot_keys_df, keys))


def _misra_gries(hashed_df: DataFrame, counters: int, mergers: int) -> DataFrame:
    """Return candidate key hashes. Sketches merge in two stages, so no task reads all of them."""
    return (
        hashed_df.groupBy(F.spark_partition_id() % mergers)
        .agg(F.expr(f"approx_top_k_accumulate(_code, {counters})").alias("summary"))
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"approx_top_k_combine(summary, {counters})").alias("summary"))
        .select(F.inline(F.expr(f"approx_top_k_estimate(summary, {counters})")))
        .select(F.col("item").alias("_code"))
    )
