"""Queries on the preference table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.config import Run, Schedule
from listwright.operators import preferences
from listwright.operators.entitlements import entitlements
from listwright.operators.ledger import has_run
from listwright.operators.members import eligible_members
from listwright.operators.subscribers import (
    ACTIVE,
    NEW,
    SECONDARY,
    build_subscriber_cohorts,
    get_subscribers,
)
from listwright.plans import maintenance
from listwright.plans.daily import refresh_preferences
from listwright.queries.base import DEFAULT_RUN, Data, open_tables, create_scratch_store
from listwright.queries.entitlement import (
    ACTIVE_SUBSCRIBERS_SQL,
    ELIGIBLE_MEMBERS_SQL,
    NEW_SUBSCRIBERS_SQL,
    SECONDARY_SUBSCRIBERS_SQL,
)
from listwright.reports.audience import build_change_log
from listwright.sources.warehouse import Warehouse

LAUNCH_RUN = replace(DEFAULT_RUN, schedule=Schedule(job="audience_launch"))


def segments_enroll(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the preference table with a row added for each missing active subscriber."""
    tables = open_tables(spark, data)
    return preferences.enroll_cohort(tables["segments"], get_subscribers(tables, run))


SEGMENTS_ENROLL_SQL = f"""
SELECT * FROM segments
UNION ALL BY NAME (({ACTIVE_SUBSCRIBERS_SQL}) EXCEPT SELECT email FROM segments)
"""


def flag_sticky(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each row's primary flag before and after the daily update."""
    return _compute_primary_flags(open_tables(spark, data), run, first_run=False)


_STICKY_FLAG = f"""
CASE WHEN email IN ({NEW_SUBSCRIBERS_SQL}) THEN true
     WHEN email IN ({ACTIVE_SUBSCRIBERS_SQL}) THEN nl_primary
     ELSE false END
"""
FLAG_STICKY_SQL = f"""
SELECT email, nl_primary AS old_flag, {_STICKY_FLAG} AS nl_primary FROM segments
"""


def flag_bootstrap(
    spark: SparkSession, data: Data, *, run: Run = LAUNCH_RUN
) -> DataFrame:
    """Return each row's old and new primary flag. A first run enables all active subscribers."""
    tables = open_tables(spark, data)
    first_run = not has_run(tables["run_ledger"], run.schedule.job)
    return _compute_primary_flags(tables, run, first_run=first_run)


FLAG_BOOTSTRAP_SQL = f"""
SELECT email, nl_primary AS old_flag,
       CASE WHEN EXISTS (FROM run_ledger WHERE job = 'audience_launch' AND last_run_at IS NOT NULL)
            THEN {_STICKY_FLAG}
            ELSE (email IN ({ACTIVE_SUBSCRIBERS_SQL})) IS TRUE END AS nl_primary
FROM segments
"""


def flag_mirror(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each row's secondary and member flags, synced with the run date's entitlements."""
    tables = open_tables(spark, data)
    cohorts = {
        "nl_secondary": get_subscribers(tables, run, SECONDARY),
        "nl_member": eligible_members(tables, tables["segments"], run),
    }
    return preferences.sync_cohort_flags(
        tables["segments"].select("email", *cohorts), cohorts
    )


FLAG_MIRROR_SQL = f"""
SELECT email,
       (email IN ({SECONDARY_SUBSCRIBERS_SQL})) IS TRUE AS nl_secondary,
       (email IN ({ELIGIBLE_MEMBERS_SQL})) IS TRUE AS nl_member
FROM segments
"""


def segments_suppress(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the suppression flags after applying the hard-bounce and do-not-contact lists."""
    tables = open_tables(spark, data)
    flags = tables["segments"].select("email", "hard_bounce", "opted_out")
    return preferences.apply_suppression_lists(
        flags, tables["address_lists"], run.safeguards
    )


_SUPPRESSION_FLAGS = """
CASE WHEN email IN (SELECT email FROM address_lists WHERE list_name = 'hard_bounced')
     THEN true ELSE hard_bounce END AS hard_bounce,
CASE WHEN email IN (SELECT email FROM address_lists WHERE list_name = 'do_not_contact')
     THEN true ELSE opted_out END AS opted_out
"""
SEGMENTS_SUPPRESS_SQL = f"SELECT email, {_SUPPRESSION_FLAGS} FROM segments"


def segments_refresh(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Refresh preferences from the CRM and address lists, and return the stored table."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    refresh_preferences(store, entitlements(tables, store.preferences.read(), run), run)
    return store.preferences.read()


SEGMENTS_REFRESH_SQL = f"""
WITH members AS ({ELIGIBLE_MEMBERS_SQL}),
flagged AS (
    SELECT * REPLACE (
        {_STICKY_FLAG} AS nl_primary,
        (email IN ({SECONDARY_SUBSCRIBERS_SQL})) IS TRUE AS nl_secondary
    )
    FROM ({SEGMENTS_ENROLL_SQL})
)
SELECT * REPLACE ((email IN (FROM members)) IS TRUE AS nl_member, {_SUPPRESSION_FLAGS})
FROM (FROM flagged UNION ALL BY NAME (FROM members EXCEPT SELECT email FROM flagged))
"""


def segments_change_log(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the changes a refresh would make, one row per address and flag."""
    tables = open_tables(spark, data)
    current_preferences = tables["segments"]
    address_lists = tables["address_lists"]
    return build_change_log(
        current_preferences,
        entitlements(tables, current_preferences, run),
        address_lists,
        run,
    )


SEGMENTS_CHANGE_LOG_SQL = f"""
SELECT email, flag,
       bool_or(value) FILTER (is_old) AS old_value,
       bool_or(value) FILTER (NOT is_old) AS new_value,
       NOT bool_or(is_old) AS enrolled
FROM (
    SELECT *, true AS is_old FROM segments
    UNION ALL SELECT *, false FROM ({SEGMENTS_REFRESH_SQL})
) UNPIVOT INCLUDE NULLS (
    value FOR flag IN (nl_primary, nl_secondary, nl_member, hard_bounce, opted_out)
)
WHERE email IS NOT NULL
GROUP BY email, flag
HAVING old_value IS DISTINCT FROM new_value
"""


def flags_encode(spark: SparkSession, data: Data) -> DataFrame:
    """Stage the preference table as CSV files, and return the rows with flags as 1, 0 or null."""
    store = create_scratch_store(open_tables(spark, data))
    maintenance.stage_preferences(store)
    return preferences.encode_flags(store.preferences.read())


FLAGS_ENCODE_SQL = """
SELECT email, COLUMNS('nl_(primary|secondary|member)')::INTEGER, member_changed_date,
       COLUMNS('nl_(free|sport|markets|politics|culture|food|science)')::INTEGER, signup_date,
       COLUMNS('hard_bounce|opted_out')::INTEGER
FROM segments
"""


def segments_without_dates(spark: SparkSession, data: Data) -> DataFrame:
    """Return the preference table without its date columns."""
    return preferences.drop_date_columns(open_tables(spark, data)["segments"])


SEGMENTS_WITHOUT_DATES_SQL = (
    "SELECT * EXCLUDE (member_changed_date, signup_date) FROM segments"
)


def segments_add_newsletter(
    spark: SparkSession,
    data: Data,
    *,
    flag: str = "nl_weekend",
    seed_flag: str = "nl_culture",
) -> DataFrame:
    """Add a newsletter flag seeded from an existing audience, and return the stored table."""
    store = create_scratch_store(open_tables(spark, data))
    maintenance.launch_newsletter(store, flag, seed_flag)
    return store.preferences.read()


SEGMENTS_ADD_NEWSLETTER_SQL = """
SELECT *, CASE WHEN nl_culture AND hard_bounce IS NOT TRUE AND opted_out IS NOT TRUE
               THEN true END AS nl_weekend
FROM segments
"""


def segments_deduplicate(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate the preference table by normalized address, and return the stored result."""
    return maintenance.repair_preferences(
        create_scratch_store(open_tables(spark, data))
    ).read()


SEGMENTS_DEDUPLICATE_SQL = """
SELECT lower(trim(email, ' ')) AS email,
       bool_and(COLUMNS('nl_(primary|secondary|member)')),
       max(member_changed_date) AS member_changed_date,
       bool_and(COLUMNS('nl_(free|sport|markets|politics|culture|food|science)')),
       min(signup_date) AS signup_date,
       bool_or(hard_bounce) AS hard_bounce, bool_or(opted_out) AS opted_out, count(*) AS n_rows
FROM segments WHERE trim(email, ' ') <> '' GROUP BY 1
"""


def _compute_primary_flags(
    tables: Warehouse, run: Run, *, first_run: bool
) -> DataFrame:
    flags = tables["segments"].select(
        "email", F.col("nl_primary").alias("old_flag"), "nl_primary"
    )
    cohorts = build_subscriber_cohorts(tables, run, [ACTIVE, NEW])
    return preferences.update_primary_flag(flags, cohorts, first_run=first_run)
