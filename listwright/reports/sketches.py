"""Approximate aggregations using compact sketches that can be stored and merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwright.functions.addresses import extract_domain
from listwright.functions.clock import seconds_between
from listwright.operators.audiences import (
    explode_flags,
    filter_mailable,
    newsletter_pairs,
)
from listwright.operators.suppression import HARD_BOUNCE
from listwright.reports.delivery import get_event_addresses

# 2^14 HyperLogLog buckets take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def build_audience_sketches(preferences: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of each catalogue newsletter's addresses, or null if it has none."""
    per_flag = (
        explode_flags(filter_mailable(preferences))
        .groupBy("flag_column")
        .agg(_hll_sketch("email"))
    )
    return catalogue.join(per_flag, "flag_column", "left").select(
        "name", "flag_column", "sketch"
    )


def estimate_audience_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the ``reach`` of each newsletter and of the union of each pair."""
    return (
        newsletter_pairs(sketches)
        .groupBy(
            F.least("name", "other.name").alias("newsletter_a"),
            F.greatest("name", "other.name").alias("newsletter_b"),
        )
        .agg(_estimate_distinct_count(F.col("sketch")).alias("reach"))
    )


def build_daily_event_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the distinct addresses per ``event_type`` and ``event_date``."""
    return (
        get_event_addresses(events)
        .groupBy("event_type", "event_date")
        .agg(_hll_sketch("address"))
    )


def estimate_event_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct address counts for each day with a sketch."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(
            "event_type", F.date_add("event_date", "days_later").alias("event_date")
        )
        .agg(
            _estimate_distinct_count(F.when(is_same_day, F.col("sketch"))).alias(
                "n_day"
            ),
            _estimate_distinct_count(F.col("sketch")).alias("n_week"),
        )
        .filter(F.col("n_day") > 0)
    )


def find_bounce_heavy_hitters(events: DataFrame, percent: int = 1) -> DataFrame:
    """Find the addresses and domains that account for at least ``percent`` of hard-bounce rows.

    The first pass finds candidates with a fixed number of counters (Misra-Gries) and has no false
    negatives. The second counts only those candidates. Neither pass shuffles the event log.
    """
    address = F.lower("destination")
    bounces = events.filter(
        (F.col("event_type") == HARD_BOUNCE) & address.contains("@")
    )
    items = bounces.select(
        address.alias("address"), extract_domain(address).alias("domain")
    )
    candidates = items.freqItems(items.columns, percent / 200).first()
    candidate_items = items.select(
        *(
            F.when(F.col(column_name).isin(values), F.col(column_name)).alias(
                column_name
            )
            for column_name, values in zip(items.columns, candidates)
        )
    )
    counts = (
        candidate_items.unpivot([], items.columns, "kind", "item")
        .groupBy("kind", "item")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("n_all", F.sum("n_rows").over(Window.partitionBy("kind")))
    )
    is_frequent = F.col("item").isNotNull() & (
        F.col("n_rows") * 100 >= F.col("n_all") * percent
    )
    return counts.filter(is_frequent).drop("n_all")


def estimate_delay_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the arrival delay, in seconds, for each event type."""
    delay = seconds_between(F.col("event_timestamp"), F.col("arrived_at")).alias(
        "delay"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    per_type = (
        events.filter(F.col("event_timestamp").isNotNull())
        .select("event_id", "event_type", delay)
        .distinct()
        .groupBy("event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.percentile_approx("delay", probabilities, PERCENTILE_ACCURACY).alias(
                "delay_seconds"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded = per_type.select(
        "event_type", "n_events", F.inline(F.arrays_zip("pct", "delay_seconds"))
    )
    return exploded.select("event_type", "pct", "n_events", "delay_seconds")


def _hll_sketch(column_name: str) -> Column:
    # Hash first, because HLL sketches ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64(column_name), HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
