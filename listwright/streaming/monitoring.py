"""Delivery log monitoring: hourly event counts and alerts for mail sent after an unsubscribe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listwright.functions.clock import truncate_to_hour
from listwright.operators.joins import skew_lookup_join, prefilter_by_keys
from listwright.operators.suppression import HARD_BOUNCE, SOFT_BOUNCE, UNSUBSCRIBE
from listwright.plans.store import Store
from listwright.sources.tables import StoredTable, partition_by_period
from listwright.streaming.feeds import append_new_rows, start_foreach_batch

LATENESS_THRESHOLD = dt.timedelta(hours=1)

# A bounce within this many days after an unsubscribe raises an alert.
ALERT_DAYS = 14

# Partition size, in days, for the hourly counts and their underlying events.
COUNT_DAYS = 7

_HOURLY_GROUP_KEYS = ("hour_start", "app_id", "event_type")


def hourly_counts(store: Store) -> StoredTable:
    """Return the table of total and late event counts by hour, application and event type."""
    schema = "hour_start timestamp_ntz, app_id string, event_type string, n_events bigint, n_late bigint"
    return store.table(
        "hourly_events",
        schema,
        partitioning=partition_by_period("hour_start", COUNT_DAYS),
    )


def alerts(store: Store) -> StoredTable:
    """Return the table of bounces that followed an unsubscribe."""
    schema = "event_id bigint, email string, app_id string, bounced_at timestamp_ntz"
    partitioning = partition_by_period("bounced_at", ALERT_DAYS)
    return store.table("mailed_after_unsubscribe", schema, partitioning=partitioning)


def counted_events(store: Store) -> StoredTable:
    """Return the table of events from which the hourly counts are aggregated."""
    schema = "event_id bigint, hour_start timestamp_ntz, app_id string, event_type string, late boolean"
    partitioning = partition_by_period("hour_start", COUNT_DAYS)
    return store.table("hourly_events_counted", schema, partitioning=partitioning)


def kept_evidence(store: Store) -> StoredTable:
    """Return the unsubscribe and bounce history table that new events are matched against."""
    schema = (
        "event_id bigint, email string, app_id string, at timestamp_ntz, unsubscribed boolean, "
        "period bigint"
    )
    partitioning = partition_by_period("at", ALERT_DAYS)
    return store.table(
        "mailed_after_unsubscribe_evidence", schema, partitioning=partitioning
    )


APPENDED_TABLES = (alerts, counted_events, kept_evidence)


def count_hourly(
    events: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events and aggregate them into ``hourly_counts`` by event time.

    The streaming query is stateless. Counted events are stored in partitions by event time, and
    each batch deduplicates against and re-aggregates only the partitions it affects.
    """
    event_time = F.col("event_timestamp")
    hourly_events_df = events.filter(event_time.isNotNull()).select(
        "event_id",
        truncate_to_hour(event_time).alias("hour_start"),
        F.coalesce("app_id", F.lit("unknown")).alias("app_id"),
        "event_type",
        (F.col("arrived_at") > event_time + F.lit(LATENESS_THRESHOLD)).alias("late"),
    )
    events_table = counted_events(store)

    def write_batch(batch_df: DataFrame) -> None:
        periods = events_table.parts_of(batch_df)
        append_new_rows(events_table, batch_df, periods, "event_id")
        aggregations = F.count("*").alias("n_events"), F.count_if("late").alias(
            "n_late"
        )
        counts_df = (
            events_table.read(periods).groupBy(*_HOURLY_GROUP_KEYS).agg(*aggregations)
        )
        hourly_counts(store).replace_parts(counts_df, periods)

    return start_foreach_batch(hourly_events_df, write_batch, checkpoint, every)


def alert_on_late_mail(
    events: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append to ``alerts`` each bounce within ``ALERT_DAYS`` after its address unsubscribed.

    Events can arrive out of order, so both types are stored in a history table. Each batch reads
    only its own and adjacent periods, and past events are never matched against each other again.
    """
    history_table = kept_evidence(store)

    def write_batch(batch_df: DataFrame) -> None:
        periods = _get_periods_with_neighbours(batch_df)
        history_df = history_table.read(periods)
        combined_df = prefilter_by_keys(history_df, batch_df, ["email"]).unionByName(
            batch_df
        )
        alerts_df = find_bounces_after_unsubscribe(batch_df, combined_df).unionByName(
            find_bounces_after_unsubscribe(history_df, batch_df)
        )
        append_new_rows(alerts(store), alerts_df, periods, "event_id")
        # A replayed batch may add duplicate history rows, but these cannot trigger extra alerts.
        history_table.append(batch_df.distinct())

    return start_foreach_batch(
        select_alert_events(events), write_batch, checkpoint, every
    )


def select_alert_events(events: DataFrame) -> DataFrame:
    """Select unsubscribes and bounces that have an address and a timestamp.

    Each event is assigned to a period of ``ALERT_DAYS`` days.
    """
    event_type = F.col("event_type")
    event_time = F.col("event_timestamp")
    filtered_df = events.filter(event_type.isin(UNSUBSCRIBE, HARD_BOUNCE, SOFT_BOUNCE))
    return filtered_df.dropna(subset=["destination", "event_timestamp"]).select(
        "event_id",
        F.lower("destination").alias("email"),
        "app_id",
        event_time.alias("at"),
        (event_type == UNSUBSCRIBE).alias("unsubscribed"),
        F.floor(F.unix_date(event_time.cast("date")) / ALERT_DAYS).alias("period"),
    )


def find_bounces_after_unsubscribe(
    bounce_source_df: DataFrame, unsubscribe_source_df: DataFrame
) -> DataFrame:
    """Return bounces in the first input within ``ALERT_DAYS`` after an unsubscribe in the second.

    An unsubscribe's alert window spans the rest of its period and the start of the next, so only
    the earliest and latest unsubscribe per address and period matter. Each bounce therefore joins
    to at most one row, regardless of how many unsubscribes its address has.
    """
    event_time, period = F.col("at"), F.col("period")

    def build_window(window_period: Column, start: Column, end: Column) -> Column:
        return F.struct(
            window_period.alias("period"), start.alias("after"), end.alias("until")
        )

    window_end = event_time + F.lit(dt.timedelta(days=ALERT_DAYS))
    windows = F.array(
        build_window(period, event_time, F.lit(None)),
        build_window(period + 1, F.lit(None), window_end),
    )
    alert_windows_df = (
        unsubscribe_source_df.filter("unsubscribed")
        .select("email", F.inline(windows))
        .groupBy("email", "period")
        .agg(F.min("after").alias("after"), F.max("until").alias("until"))
    )
    return (
        skew_lookup_join(
            bounce_source_df.filter(~F.col("unsubscribed")),
            alert_windows_df,
            ["email", "period"],
            "inner",
        )
        .filter((event_time > F.col("after")) | (event_time <= F.col("until")))
        .select("event_id", "email", "app_id", event_time.alias("bounced_at"))
    )


def _get_periods_with_neighbours(batch_df: DataFrame) -> list[int]:
    """Return a batch's periods and the adjacent ones. At about 26 a year, collecting is cheap."""
    periods = batch_df.select("period").distinct().collect()
    return sorted({period + offset for (period,) in periods for offset in (-1, 0, 1)})
