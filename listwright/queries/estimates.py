"""Approximate queries backed by sketches and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwright.functions.addresses import normalize_address
from listwright.operators.suppression import get_suppressed_addresses
from listwright.queries.base import Data, open_tables, create_scratch_store
from listwright.reports import screening, sketches


def audience_reach_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Store a sketch per newsletter and estimate the reach of each newsletter and each pair."""
    tables = open_tables(spark, data)
    sketch_table = create_scratch_store(tables).table("audience_sketches")
    sketch_table.replace(
        sketches.build_audience_sketches(tables["segments"], tables["newsletters"])
    )
    return sketches.estimate_audience_reach(sketch_table.read())


def event_reach_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Store a sketch per event type and day, and estimate daily and weekly distinct addresses."""
    tables = open_tables(spark, data)
    sketch_table = create_scratch_store(tables).table("event_sketches")
    sketch_table.replace(sketches.build_daily_event_sketches(tables["mail_events"]))
    return sketches.estimate_event_reach(sketch_table.read())


def bounce_heavy_hitters_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Find addresses and email domains that account for at least 1% of hard-bounce events."""
    return sketches.find_bounce_heavy_hitters(open_tables(spark, data)["mail_events"])


def event_delay_quantiles_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate ingestion delay percentiles for each event type."""
    return sketches.estimate_delay_quantiles(open_tables(spark, data)["mail_events"])


def suppression_screen_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Store a shareable Bloom filter of the suppression lists and check readers against it."""
    tables = open_tables(spark, data)
    bloom_table = create_scratch_store(tables).table("suppression_summary")
    bloom_table.replace(
        screening.build_bloom_filter(get_suppressed_addresses(tables["address_lists"]))
    )
    readers = (
        tables["segments"].select(normalize_address("email").alias("email")).dropna()
    )
    return screening.probe_bloom_filter(readers, bloom_table.read())
