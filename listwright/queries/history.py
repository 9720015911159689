"""Queries for entitlement and delivery trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run
from listwright.queries.base import DEFAULT_RUN, RUN_DATE, Data, open_tables
from listwright.queries.entitlement import CONTRACT_LINES_SQL, ELIGIBLE_MEMBERS_SQL
from listwright.reports import coverage, delivery

COVERING_LINES_SQL = f"""
SELECT DISTINCT partner_id, valid_from, valid_to FROM ({CONTRACT_LINES_SQL})
WHERE is_primary AND partner_id IS NOT NULL AND valid_from < valid_to
"""


def coverage_spells(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each partner's continuous coverage intervals for the primary product."""
    return coverage.compute_coverage_intervals(open_tables(spark, data), run.rules)


COVERAGE_SPELLS_SQL = f"""
WITH gaps AS (
    SELECT *, valid_from - max(valid_to) OVER (
        PARTITION BY partner_id ORDER BY valid_from, valid_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap
    FROM ({COVERING_LINES_SQL})
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 0) OVER (
        PARTITION BY partner_id ORDER BY valid_from, valid_to
    ) AS spell
    FROM gaps
)
SELECT partner_id, min(valid_from) + 1 AS first_day, max(valid_to) AS last_day,
       (max(gap) FILTER (gap > 0))::INTEGER AS gap_days
FROM numbered GROUP BY partner_id, spell
"""


def holders_per_day(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN, n_days: int = 365
) -> DataFrame:
    """Count total, gained and lost primary product holders per day through the run date."""
    start_date = run.day(1 - n_days)
    return coverage.holders_per_day(
        open_tables(spark, data), run.rules, start_date, run.date
    )


HOLDERS_PER_DAY_SQL = f"""
SELECT run_date, count(*) FILTER (today) AS n_holders,
       count(*) FILTER (today AND NOT yesterday) AS n_gained,
       count(*) FILTER (yesterday AND NOT today) AS n_lost
FROM (
    SELECT run_date, bool_or(run_date <= valid_to) AS today,
           bool_or(valid_from < run_date - 1) AS yesterday
    FROM (SELECT {RUN_DATE} - back::INTEGER AS run_date FROM range(365) days(back))
    LEFT JOIN ({COVERING_LINES_SQL}) ON valid_from < run_date AND run_date - 1 <= valid_to
    GROUP BY run_date, partner_id
)
GROUP BY run_date
"""


def member_lapse_forecast(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return members who will lapse within two weeks without a renewal, with their lapse dates."""
    tables = open_tables(spark, data)
    return coverage.forecast_lapses(tables, tables["segments"], run)


_DAYS_OUT = " UNION ALL ".join(f"""SELECT email, {RUN_DATE} + {offset} AS day_out FROM (
        FROM today EXCEPT ({ELIGIBLE_MEMBERS_SQL.replace(RUN_DATE, f"({RUN_DATE} + {offset})")})
    )""" for offset in range(1, 15))
MEMBER_LAPSE_FORECAST_SQL = f"""
WITH today AS ({ELIGIBLE_MEMBERS_SQL})
SELECT email, min(day_out) AS lapses_on, count(*)::INTEGER AS days_out
FROM ({_DAYS_OUT}) GROUP BY email
"""


def domain_bounce_report(spark: SparkSession, data: Data) -> DataFrame:
    """Count known readers who have hard-bounced or unsubscribed, per email domain."""
    tables = open_tables(spark, data)
    return delivery.build_domain_report(tables["segments"], tables["mail_events"])


DOMAIN_BOUNCE_REPORT_SQL = """
SELECT split_part(email, '@', -1) AS domain, count(DISTINCT email) AS n_addresses,
       count(DISTINCT email) FILTER (event_type = 'hardbounce') AS n_bounced,
       count(DISTINCT email) FILTER (event_type = 'unsubscribe') AS n_unsubscribed,
       n_bounced / n_addresses AS bounce_share
FROM (SELECT DISTINCT lower(trim(email, ' ')) AS email FROM segments WHERE contains(email, '@'))
LEFT JOIN mail_events ON lower(trim(destination, ' ')) = email
GROUP BY domain
"""


def suppression_growth(spark: SparkSession, data: Data) -> DataFrame:
    """Count addresses that unsubscribed or hard-bounced for the first time on each day."""
    return delivery.compute_suppression_growth(open_tables(spark, data)["mail_events"])


DATED_EVENTS_SQL = """
SELECT event_id, event_type, event_timestamp::DATE AS event_date, lower(destination) AS address
FROM mail_events WHERE destination IS NOT NULL AND event_timestamp IS NOT NULL
"""
SUPPRESSION_GROWTH_SQL = f"""
WITH dated AS (FROM ({DATED_EVENTS_SQL}) WHERE event_type IN ('unsubscribe', 'hardbounce'))
SELECT event_type, event_date, n_events,
       count(*) FILTER (first_date = event_date) AS n_new,
       count(*) FILTER (first_date <= event_date) AS n_total
FROM (SELECT event_type, event_date, count(DISTINCT event_id) AS n_events FROM dated GROUP BY ALL)
JOIN (SELECT event_type, address, min(event_date) AS first_date FROM dated GROUP BY ALL)
USING (event_type)
GROUP BY ALL
"""
