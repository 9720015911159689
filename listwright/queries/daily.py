"""End-to-end dry runs of the daily job, and the ledger freshness check that precedes it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.config import Run, Safeguards
from listwright.operators.endpoints import count_segment_members
from listwright.operators.ledger import check_job_freshness
from listwright.operators.preferences import REFRESHED_FLAGS
from listwright.operators.suppression import UNSUBSCRIBED
from listwright.plans import daily
from listwright.plans.publish import published_members
from listwright.plans.store import Store
from listwright.queries.base import (
    DEFAULT_RUN,
    RUN_DATE,
    Data,
    open_tables,
    create_scratch_store,
)
from listwright.queries.entitlement import (
    ACTIVE_SUBSCRIBERS_SQL,
    CRM_LISTED_SQL,
    LINES_IN_FORCE_SQL,
    MEMBER_CONTRACTORS_SQL,
    MEMBER_HOLDERS_SQL,
    PERSONS_SQL,
    SECONDARY_SUBSCRIBERS_SQL,
    SUBSCRIPTIONS_SQL,
    USABLE_CONTACTS_SQL,
)
from listwright.queries.preferences import SEGMENTS_REFRESH_SQL
from listwright.queries.publishing import (
    AUDIENCE_PUBLISH_SQL,
    AUDIENCE_ROWS_SQL,
    SEGMENT_DEFINITIONS_SQL,
)
from listwright.queries.suppression import GROWN_LISTS_SQL, SUPPRESSION_APPEND_SQL
from listwright.sources.scratch import new_scratch_path


def run_freshness(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report whether each scheduled job can run on the run date, with the reason if not."""
    return check_job_freshness(open_tables(spark, data)["run_ledger"], run)


LAST_RUN_DATES_SQL = """
SELECT job, timezone('America/Santiago', timezone('UTC', max(last_run_at)))::DATE AS ran_on
FROM run_ledger GROUP BY job
"""
RUN_FRESHNESS_SQL = f"""
SELECT DISTINCT l.job, l.upstream_job,
       CASE WHEN upstream.ran_on IS NULL THEN 'upstream_missing'
            WHEN upstream.ran_on <> {RUN_DATE} THEN 'upstream_stale'
            WHEN own.ran_on = {RUN_DATE} THEN 'already_ran'
            WHEN own.ran_on IS NULL THEN 'first_run'
            ELSE 'ready' END AS status
FROM run_ledger l
JOIN ({LAST_RUN_DATES_SQL}) own ON own.job = l.job
LEFT JOIN ({LAST_RUN_DATES_SQL}) upstream ON upstream.job = l.upstream_job
WHERE l.upstream_job IS NOT NULL
"""


def daily_refresh(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the daily job end to end and return the members of the published segments."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    daily.daily_refresh(tables, store, run)
    return published_members(store.in_mode(test=run.test))


UPSTREAM_IS_FRESH_SQL = f"""
EXISTS (FROM ({LAST_RUN_DATES_SQL}) WHERE job = 'crm_load' AND ran_on = {RUN_DATE})
"""
_OWN_LAST_DATE = (
    f"(SELECT max(ran_on) FROM ({LAST_RUN_DATES_SQL}) WHERE job = 'audience_refresh')"
)
GATE_IS_OPEN_SQL = (
    f"{UPSTREAM_IS_FRESH_SQL} AND {_OWN_LAST_DATE} IS DISTINCT FROM {RUN_DATE}"
)
DAILY_PREFERENCES_SQL = f"""
WITH address_lists AS ({GROWN_LISTS_SQL})
SELECT * REPLACE (
    CASE WHEN {_OWN_LAST_DATE} IS NULL AND email IN ({ACTIVE_SUBSCRIBERS_SQL}) THEN true
         ELSE nl_primary END AS nl_primary
)
FROM ({SEGMENTS_REFRESH_SQL})
"""
PLANNED_MEMBERS_SQL = (
    f"WITH segments AS ({DAILY_PREFERENCES_SQL}) FROM ({AUDIENCE_PUBLISH_SQL})"
)
DAILY_REFRESH_SQL = f"SELECT * FROM ({PLANNED_MEMBERS_SQL}) WHERE {GATE_IS_OPEN_SQL}"


def daily_refresh_strict(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the daily job with all safeguards enabled and return the segment members."""
    members = daily_refresh(
        spark, data, run=replace(run, safeguards=Safeguards.strict())
    )
    return members.select("app_id", "address", "segment_id")


STRICT_MEMBERS_SQL = f"""
WITH crm_listed AS (SELECT lower(trim(email, ' ')) AS email FROM ({CRM_LISTED_SQL})),
active AS (
    SELECT email, bool_or(activated_at::DATE = {RUN_DATE} - 1) OR {_OWN_LAST_DATE} IS NULL AS is_new
    FROM ({SUBSCRIPTIONS_SQL}) ANTI JOIN crm_listed USING (email) WHERE is_primary GROUP BY email
),
secondary AS ({SECONDARY_SUBSCRIBERS_SQL}),
covered AS (SELECT partner_tax_id FROM ({LINES_IN_FORCE_SQL}) WHERE is_primary),
member_ids AS (
    ({MEMBER_HOLDERS_SQL}) UNION ({MEMBER_CONTRACTORS_SQL}) UNION (
        SELECT tax_id FROM partner_relations JOIN ({PERSONS_SQL}) ON tax_id = related_tax_id
        WHERE is_beneficiary = 'Y' AND holder_tax_id IN (FROM covered) EXCEPT FROM covered
    )
),
members AS (
    SELECT lower(email) AS email FROM ({USABLE_CONTACTS_SQL})
    WHERE partner_tax_id IN (FROM member_ids) AND NOT regexp_matches(email, '[ ,]')
    EXCEPT FROM crm_listed
    EXCEPT SELECT email FROM segments WHERE NOT nl_member AND member_changed_date IS NOT NULL
),
refreshed AS (
    SELECT * REPLACE (
        CASE WHEN email IN (SELECT email FROM active WHERE is_new) THEN true
             WHEN email IN (SELECT email FROM active) THEN nl_primary END AS nl_primary,
        email IN (FROM secondary) AS nl_secondary,
        email IN (FROM members) AS nl_member
    )
    FROM (
        FROM segments UNION ALL BY NAME (
            (SELECT email FROM active UNION FROM secondary UNION FROM members)
            EXCEPT SELECT email FROM segments
        )
    )
),
mailed AS (
    SELECT app_id, email AS address, segment_id
    FROM (WITH segments AS (FROM refreshed) {AUDIENCE_ROWS_SQL}) JOIN newsletters USING (app_id)
    UNION SELECT 'app_editorial', email, 'seg_editorial'
    FROM active ANTI JOIN (FROM refreshed WHERE hard_bounce OR opted_out) USING (email)
)
SELECT * FROM mailed
ANTI JOIN ({SUPPRESSION_APPEND_SQL}) ON lower(trim(email, ' ')) = lower(trim(address, ' '))
"""
DAILY_REFRESH_STRICT_SQL = (
    f"SELECT * FROM ({STRICT_MEMBERS_SQL}) WHERE {GATE_IS_OPEN_SQL}"
)


def daily_refresh_test_mode(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the daily job against the test tables and return the size of each test segment."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    daily.daily_refresh(tables, store, replace(run, test=True))
    test_store = store.in_mode(test=True)
    return count_segment_members(
        test_store.endpoints.read(), test_store.definitions.read()
    )


DAILY_REFRESH_TEST_MODE_SQL = f"""
WITH segments AS ({DAILY_PREFERENCES_SQL})
SELECT d.app_id, d.segment_id, 'NO USAR - ' || d.segment_name AS segment_name,
       count(address) AS n_members
FROM ({SEGMENT_DEFINITIONS_SQL}) d LEFT JOIN ({AUDIENCE_PUBLISH_SQL}) USING (app_id)
WHERE {UPSTREAM_IS_FRESH_SQL}
GROUP BY ALL
"""


def daily_refresh_restart(
    spark: SparkSession,
    data: Data,
    *,
    run: Run = DEFAULT_RUN,
    stops: tuple[str, ...] = (UNSUBSCRIBED, "endpoints"),
) -> DataFrame:
    """Interrupt and restart the daily job, then count rows per address in each stored table.

    Each attempt resumes from persisted state only. The last is a no-op, as the run is complete.
    """
    root = new_scratch_path(spark)
    for stop_after in (*stops, None, None):
        tables = open_tables(spark, data)
        store = Store(spark, root, tables)
        daily.daily_refresh(tables, store, run, stop_after=stop_after)
    stored_rows = (
        store.read_lists()
        .toDF("store", "email")
        .union(store.preferences.read().select(F.lit("segments"), "email"))
        .union(store.endpoints.read().select(F.lit("endpoints"), "address"))
    )
    has_finished = F.lit(store.ledger.exists())
    addresses = stored_rows.filter(has_finished & F.col("email").isNotNull())
    return addresses.groupBy("store", "email").agg(F.count("*").alias("n_rows"))


DAILY_REFRESH_RESTART_SQL = f"""
WITH imported AS ({DAILY_REFRESH_SQL})
SELECT store, email, count(*) AS n_rows FROM (
    SELECT list_name AS store, email FROM ({SUPPRESSION_APPEND_SQL})
    UNION ALL SELECT 'segments', email FROM ({DAILY_PREFERENCES_SQL})
    UNION ALL SELECT 'endpoints', address FROM imported
    UNION ALL SELECT 'endpoints', address FROM endpoints ANTI JOIN imported USING (app_id, address)
)
WHERE email IS NOT NULL AND {GATE_IS_OPEN_SQL}
GROUP BY store, email
"""


def daily_refresh_replay(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN, n_days: int = 3
) -> DataFrame:
    """Backfill ``n_days`` days through the run date and return the final preference flags."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables).in_mode(test=run.test)
    daily.backfill(tables, store, run, run.day(1 - n_days), run.date)
    return store.preferences.read().select("email", *REFRESHED_FLAGS)


# The lists are append-only, so each day's state is the input plus all events received by then.
_REPLAYED_DAY = f"""
WITH mail_events AS (FROM mail_events WHERE arrived_at <= {RUN_DATE} + TIME '08:20:00'),
address_lists AS ({GROWN_LISTS_SQL})
FROM ({SEGMENTS_REFRESH_SQL})
"""
DAILY_REFRESH_REPLAY_SQL = f"""
WITH first_day AS ({_REPLAYED_DAY.replace(RUN_DATE, f"({RUN_DATE} - 2)")}),
second_day AS (
    WITH segments AS (FROM first_day) FROM ({_REPLAYED_DAY.replace(RUN_DATE, f"({RUN_DATE} - 1)")})
)
SELECT email, nl_primary, nl_secondary, nl_member, hard_bounce, opted_out
FROM (WITH segments AS (FROM second_day) FROM ({_REPLAYED_DAY}))
"""
