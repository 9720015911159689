"""Queries on the suppression lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run
from listwright.operators import suppression
from listwright.operators.joins import unseen
from listwright.plans.lists import escalate_soft_bounces, grow_lists
from listwright.queries.base import (
    BOUNCE_SINCE,
    DEFAULT_RUN,
    Data,
    open_tables,
    create_scratch_store,
)


def unsubscribe_delta(spark: SparkSession, data: Data) -> DataFrame:
    """Return addresses in the unsubscribe log that are not yet on the unsubscribed list."""
    tables = open_tables(spark, data)
    existing = suppression.get_list_entries(
        tables["address_lists"], suppression.UNSUBSCRIBED
    )
    return unseen(suppression.get_unsubscribes(tables["mail_events"]), existing)


UNSUBSCRIBE_DELTA_SQL = """
SELECT lower(destination) AS email FROM mail_events
WHERE event_type = 'unsubscribe' AND destination IS NOT NULL
EXCEPT SELECT email FROM address_lists WHERE list_name = 'unsubscribed'
"""


def hard_bounce_delta(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return addresses that hard-bounced since the cutoff and are not on the hard-bounce list."""
    tables = open_tables(spark, data)
    existing = suppression.get_list_entries(
        tables["address_lists"], suppression.HARD_BOUNCED
    )
    return unseen(
        suppression.get_recent_hard_bounces(tables["mail_events"], run.rules), existing
    )


HARD_BOUNCES_SQL = f"""
SELECT lower(destination) AS email FROM mail_events
WHERE event_type = 'hardbounce' AND event_timestamp >= {BOUNCE_SINCE} AND destination IS NOT NULL
"""
HARD_BOUNCE_DELTA_SQL = f"""
{HARD_BOUNCES_SQL} EXCEPT SELECT email FROM address_lists WHERE list_name = 'hard_bounced'
"""


def do_not_contact_delta(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return addresses on the request sheets that are not yet on the do-not-contact list."""
    tables = open_tables(spark, data)
    existing = suppression.get_list_entries(
        tables["address_lists"], suppression.DO_NOT_CONTACT
    )
    return unseen(
        suppression.get_do_not_contact_requests(tables["dnc_sheet"], run.rules),
        existing,
    )


DO_NOT_CONTACT_DELTA_SQL = """
SELECT lower(email) AS email FROM dnc_sheet WHERE sheet_name = 'Correos' AND email IS NOT NULL
EXCEPT SELECT email FROM address_lists WHERE list_name = 'do_not_contact'
"""


def suppression_append(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Append new entries to the three suppression lists and return the stored lists."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    grow_lists(store, suppression.get_candidates(tables, run.rules), run.safeguards)
    return store.read_lists()


LIST_ADDITIONS_SQL = f"""
SELECT 'unsubscribed' AS list_name, email FROM ({UNSUBSCRIBE_DELTA_SQL})
UNION ALL SELECT 'hard_bounced', email FROM ({HARD_BOUNCE_DELTA_SQL})
UNION ALL SELECT 'do_not_contact', email FROM ({DO_NOT_CONTACT_DELTA_SQL})
"""
GROWN_LISTS_SQL = (
    f"SELECT list_name, email FROM address_lists UNION ALL {LIST_ADDITIONS_SQL}"
)
SUPPRESSION_APPEND_SQL = f"""
SELECT * FROM ({GROWN_LISTS_SQL})
WHERE list_name IN ('unsubscribed', 'hard_bounced', 'do_not_contact')
"""


def suppression_counts(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each suppression list's row count before and after the daily additions."""
    tables = open_tables(spark, data)
    suppression_lists = suppression.filter_suppression_lists(tables["address_lists"])
    candidates = suppression.get_candidates(tables, run.rules)
    additions = suppression.find_missing_entries(
        candidates, suppression_lists, run.safeguards
    )
    return suppression.count_list_growth(suppression_lists, additions)


SUPPRESSION_COUNTS_SQL = f"""
SELECT *, previous + added AS total FROM (
    SELECT name AS list_name,
           (SELECT count(*) FROM address_lists l WHERE l.list_name = name) AS previous,
           (SELECT count(*) FROM ({LIST_ADDITIONS_SQL}) a WHERE a.list_name = name) AS added
    FROM (VALUES ('unsubscribed'), ('hard_bounced'), ('do_not_contact')) lists(name)
)
"""


def soft_bounce_escalation(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store and return addresses to pause: those with repeated soft bounces and no hard bounce.

    ``qualified_on`` is the first date an address reached three bounce days in a 14-day
    window. ``last_bounce_on`` and ``n_days`` are computed over all of its bounce days.
    """
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    escalate_soft_bounces(store, tables["mail_events"], run.rules)
    return store.soft_bounced.read()


SOFT_BOUNCE_ESCALATION_SQL = f"""
WITH days AS (
    SELECT DISTINCT lower(destination) AS email, event_timestamp::DATE AS day FROM mail_events
    WHERE event_type = 'softbounce' AND destination IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT email, min(day) FILTER (day - two_before < 14) AS qualified_on, max(day) AS last_bounce_on,
       count(*) AS n_days
FROM (SELECT *, lag(day, 2) OVER (PARTITION BY email ORDER BY day) AS two_before FROM days)
ANTI JOIN (FROM ({GROWN_LISTS_SQL}) WHERE list_name = 'hard_bounced') USING (email)
GROUP BY email HAVING qualified_on IS NOT NULL
"""
