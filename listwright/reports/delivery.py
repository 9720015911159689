"""Delivery log reports: per-domain metrics and suppression list growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwright.functions.addresses import extract_domain, normalize_address
from listwright.operators.joins import build_membership_flags
from listwright.operators.suppression import HARD_BOUNCE, UNSUBSCRIBE


def get_event_addresses(events: DataFrame) -> DataFrame:
    """Return each event's ID, type, date and lowercase address, skipping null dates or addresses."""
    return events.dropna(subset=["destination", "event_timestamp"]).select(
        "event_id",
        "event_type",
        F.col("event_timestamp").cast("date").alias("event_date"),
        F.lower("destination").alias("address"),
    )


def build_domain_report(preferences: DataFrame, events: DataFrame) -> DataFrame:
    """Count known addresses per email domain, and how many ever hard-bounced or unsubscribed."""

    def get_destinations(event_type: str) -> DataFrame:
        matching_events = events.filter(F.col("event_type") == event_type)
        return matching_events.select(normalize_address("destination").alias("email"))

    recipients = preferences.filter(F.col("email").contains("@"))
    addresses = build_membership_flags(
        {
            "reader": recipients.select(normalize_address("email").alias("email")),
            "bounced": get_destinations(HARD_BOUNCE),
            "unsubscribed": get_destinations(UNSUBSCRIBE),
        }
    )
    return (
        addresses.filter("reader")
        .groupBy(extract_domain("email").alias("domain"))
        .agg(
            F.count("*").alias("n_addresses"),
            F.count_if("bounced").alias("n_bounced"),
            F.count_if("unsubscribed").alias("n_unsubscribed"),
        )
        .withColumn("bounce_share", F.col("n_bounced") / F.col("n_addresses"))
    )


def compute_suppression_growth(events: DataFrame) -> DataFrame:
    """Count events, first-seen addresses and cumulative addresses per event type and day."""
    suppression_events = get_event_addresses(
        events.filter(F.col("event_type").isin(UNSUBSCRIBE, HARD_BOUNCE))
    )
    group_keys = ["event_type", "event_date"]
    event_counts = suppression_events.groupBy(*group_keys).agg(
        F.count_distinct("event_id").alias("n_events")
    )
    new_address_counts = (
        suppression_events.groupBy("event_type", "address")
        .agg(F.min("event_date").alias("event_date"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_new"))
    )
    # Each window partition has at most one row per calendar day.
    cumulative_window = Window.partitionBy("event_type").orderBy("event_date")
    daily_counts = event_counts.join(new_address_counts, group_keys, "left").fillna(0)
    return daily_counts.withColumn("n_total", F.sum("n_new").over(cumulative_window))
