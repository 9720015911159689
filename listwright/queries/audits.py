"""Queries that audit audiences before email is sent."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run
from listwright.operators import suppression
from listwright.operators.audiences import get_export_recipients
from listwright.operators.subscribers import get_activations, get_subscribers
from listwright.queries.base import DEFAULT_RUN, RUN_DATE, Data, open_tables
from listwright.queries.entitlement import ACTIVATIONS_SQL, ACTIVE_SUBSCRIBERS_SQL
from listwright.queries.publishing import AUDIENCE_ROWS_SQL, FLAGGED_ROWS_SQL
from listwright.queries.suppression import SUPPRESSION_APPEND_SQL
from listwright.reports import audience


def audience_waterfall(spark: SparkSession, data: Data) -> DataFrame:
    """Count opted-in rows per newsletter and those excluded by bounces and opt-outs."""
    tables = open_tables(spark, data)
    return audience.compute_waterfall(tables["segments"], tables["newsletters"])


AUDIENCE_WATERFALL_SQL = f"""
SELECT name AS newsletter, count(is_on) AS n_flagged,
       count(is_on) FILTER (hard_bounce) AS n_bounced,
       count(is_on) FILTER (hard_bounce IS NOT TRUE AND opted_out) AS n_opted_out,
       count(is_on) FILTER ((hard_bounce OR opted_out) IS NOT TRUE AND email IS NULL)
           AS n_no_address,
       count(email) FILTER ((hard_bounce OR opted_out) IS NOT TRUE) AS n_exported
FROM newsletters LEFT JOIN ({FLAGGED_ROWS_SQL}) USING (flag_column)
GROUP BY name
"""


def audience_overlap(spark: SparkSession, data: Data) -> DataFrame:
    """Count the readers shared by each pair of newsletters."""
    tables = open_tables(spark, data)
    return audience.compute_overlap(tables["segments"], tables["newsletters"])


AUDIENCE_OVERLAP_SQL = f"""
WITH readers AS (SELECT DISTINCT newsletter, email FROM ({AUDIENCE_ROWS_SQL}))
SELECT *, n_both / nullif(n_a + n_b - n_both, 0) AS jaccard FROM (
    SELECT a.name AS newsletter_a, b.name AS newsletter_b,
           (SELECT count(*) FROM readers WHERE newsletter = a.name) AS n_a,
           (SELECT count(*) FROM readers WHERE newsletter = b.name) AS n_b,
           (SELECT count(*) FROM readers x JOIN readers y USING (email)
            WHERE x.newsletter = a.name AND y.newsletter = b.name) AS n_both
    FROM newsletters a JOIN newsletters b ON a.name < b.name
)
"""


def suppression_leak_audit(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find addresses that would be exported even though they should be suppressed."""
    tables = open_tables(spark, data)
    recipients = get_export_recipients(
        tables["segments"], get_subscribers(tables, run), tables["newsletters"], run
    )
    return audience.find_suppression_leaks(
        recipients, suppression.union_with_candidates(tables, run.rules)
    )


SUPPRESSION_LEAK_AUDIT_SQL = f"""
SELECT DISTINCT app_id, lower(trim(mailed.email, ' ')) AS email, list_name
FROM (
    SELECT app_id, email FROM ({AUDIENCE_ROWS_SQL})
    UNION SELECT 'app_editorial', email FROM ({ACTIVE_SUBSCRIBERS_SQL})
) mailed
JOIN ({SUPPRESSION_APPEND_SQL}) listed
  ON lower(trim(mailed.email, ' ')) = lower(trim(listed.email, ' '))
WHERE trim(mailed.email, ' ') <> ''
"""


def newcomer_catch_up(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN, lookback_days: int = 7
) -> DataFrame:
    """Find recent subscribers without the primary newsletter enabled, e.g. after skipped runs."""
    tables = open_tables(spark, data)
    lookback_run = replace(run, rules=replace(run.rules, lookback_days=lookback_days))
    recent_activations = get_activations(tables, lookback_run, recent_only=True)
    return audience.find_missed_new_subscribers(recent_activations, tables["segments"])


NEWCOMER_CATCH_UP_SQL = f"""
SELECT email, activated_on,
       CASE WHEN email IN (SELECT email FROM segments WHERE NOT nl_primary) THEN 'switched_off'
            WHEN email IN (SELECT email FROM segments) THEN 'never_set'
            ELSE 'not_enrolled' END AS state
FROM (
    SELECT email, max(activated_on) AS activated_on FROM ({ACTIVATIONS_SQL})
    WHERE activated_on BETWEEN {RUN_DATE} - 7 AND {RUN_DATE} - 1 GROUP BY email
)
ANTI JOIN (FROM segments WHERE nl_primary) USING (email)
"""
