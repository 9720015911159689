"""Operators that derive the entries of the three suppression lists.

The lists are passed as a single DataFrame of ``list_name`` and ``email``. Addresses are lowercased
but not trimmed, and otherwise kept as they appear in the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwright.config import Rules, Safeguards
from listwright.functions.addresses import suppression_join_key, normalize_address
from listwright.functions.clock import timestamp_literal
from listwright.operators.joins import unseen
from listwright.sources.warehouse import Warehouse

UNSUBSCRIBED = "unsubscribed"
HARD_BOUNCED = "hard_bounced"
DO_NOT_CONTACT = "do_not_contact"
SUPPRESSION_LISTS = (UNSUBSCRIBED, HARD_BOUNCED, DO_NOT_CONTACT)

# Event types in the delivery log.
UNSUBSCRIBE = "unsubscribe"
HARD_BOUNCE = "hardbounce"
SOFT_BOUNCE = "softbounce"

SOFT_BOUNCE_SCHEMA = (
    "email string, qualified_on date, last_bounce_on date, n_days bigint"
)


def get_list_entries(lists: DataFrame, *list_names: str) -> DataFrame:
    """Return the ``email`` entries of the named lists, as stored."""
    return lists.filter(F.col("list_name").isin(*list_names)).select("email")


def filter_suppression_lists(lists: DataFrame) -> DataFrame:
    """Keep only the rows that belong to a suppression list."""
    return lists.filter(F.col("list_name").isin(*SUPPRESSION_LISTS))


def get_suppressed_addresses(lists: DataFrame) -> DataFrame:
    """Return the distinct normalized addresses on any suppression list."""
    entries = filter_suppression_lists(lists).dropna()
    return entries.select(normalize_address("email").alias("email")).distinct()


def get_unsubscribes(events: DataFrame) -> DataFrame:
    """Return the address of every unsubscribe event in the delivery log, regardless of age."""
    return _select_addresses(events.filter(_is_unsubscribe()), "destination")


def get_recent_hard_bounces(events: DataFrame, rules: Rules) -> DataFrame:
    """Return the address of every hard bounce, starting from ``rules.bounce_since`` if it is set."""
    return _select_addresses(
        events.filter(_is_recent_hard_bounce(rules)), "destination"
    )


def get_do_not_contact_requests(cells: DataFrame, rules: Rules) -> DataFrame:
    """Return the address of every request on the workbooks' request sheets."""
    return _select_addresses(
        cells.filter(F.col("sheet_name") == rules.request_sheet), "email"
    )


def get_event_candidates(events: DataFrame, rules: Rules) -> DataFrame:
    """Extract unsubscribe and hard bounce candidates in one pass over the log, keeping duplicates."""
    list_name = (
        F.when(_is_unsubscribe(), UNSUBSCRIBED)
        .otherwise(HARD_BOUNCED)
        .alias("list_name")
    )
    suppression_events = events.filter(
        _is_unsubscribe() | _is_recent_hard_bounce(rules)
    )
    return _select_addresses(suppression_events, "destination", list_name)


def get_candidates(tables: Warehouse, rules: Rules) -> DataFrame:
    """Return candidates for all three lists from the log and the workbooks, keeping duplicates."""
    requests = get_do_not_contact_requests(tables["dnc_sheet"], rules)
    event_candidates = get_event_candidates(tables["mail_events"], rules)
    return event_candidates.unionByName(
        requests.withColumn("list_name", F.lit(DO_NOT_CONTACT))
    )


def union_with_candidates(tables: Warehouse, rules: Rules) -> DataFrame:
    """Union the lists with their candidates, covering every address they will match once updated."""
    return filter_suppression_lists(tables["address_lists"]).unionByName(
        get_candidates(tables, rules)
    )


def find_missing_entries(
    candidates: DataFrame, stored: DataFrame, safeguards: Safeguards
) -> DataFrame:
    """Return the distinct candidates not yet stored, with ``email`` replaced by its join key."""
    join_key = suppression_join_key(F.col("email"), safeguards)
    return unseen(
        candidates.withColumn("email", join_key), stored.withColumn("email", join_key)
    )


def find_repeated_soft_bounces(events: DataFrame, rules: Rules) -> DataFrame:
    """Find addresses that soft-bounced on enough UTC dates in a window, and when they first qualified.

    Events are deduplicated by date before the shuffle, so a high-volume address yields few rows.
    """
    bounces = events.filter(
        (F.col("event_type") == SOFT_BOUNCE) & F.isnotnull("event_timestamp")
    )
    bounce_days = _select_addresses(
        bounces, "destination", F.col("event_timestamp").cast("date").alias("day")
    )
    window = Window.partitionBy("email").orderBy(F.unix_date("day"))
    rolling_count = F.count("*").over(
        window.rangeBetween(1 - rules.soft_bounce_window, 0)
    )
    return (
        bounce_days.distinct()
        .withColumn("qualifies", rolling_count >= rules.soft_bounce_days)
        .groupBy("email")
        .agg(
            F.min(F.when(F.col("qualifies"), F.col("day"))).alias("qualified_on"),
            F.max("day").alias("last_bounce_on"),
            F.count("*").alias("n_days"),
        )
        .filter(F.col("qualified_on").isNotNull())
    )


def count_list_growth(lists: DataFrame, additions: DataFrame) -> DataFrame:
    """Count ``previous``, ``added`` and ``total`` entries per suppression list, even if it is empty."""
    entries = lists.withColumn("new", F.lit(False)).unionByName(
        additions.withColumn("new", F.lit(True))
    )

    def build_counts(list_name: str) -> Column:
        in_list = F.col("list_name") == list_name
        return F.struct(
            F.lit(list_name).alias("list_name"),
            F.count_if(in_list & ~F.col("new")).alias("previous"),
            F.count_if(in_list & F.col("new")).alias("added"),
            F.count_if(in_list).alias("total"),
        )

    return entries.agg(
        F.array(*map(build_counts, SUPPRESSION_LISTS)).alias("rows")
    ).select(F.inline("rows"))


def _is_unsubscribe() -> Column:
    return F.col("event_type") == UNSUBSCRIBE


def _is_recent_hard_bounce(rules: Rules) -> Column:
    is_hard_bounce = F.col("event_type") == HARD_BOUNCE
    if rules.bounce_since is None:
        return is_hard_bounce
    return is_hard_bounce & (
        F.col("event_timestamp") >= timestamp_literal(rules.bounce_since)
    )


def _select_addresses(
    df: DataFrame, address_col: str, *extra_cols: Column
) -> DataFrame:
    return df.filter(F.col(address_col).isNotNull()).select(
        *extra_cols, F.lower(address_col).alias("email")
    )
