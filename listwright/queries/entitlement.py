"""Queries for subscription status and membership eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run
from listwright.operators import entitlements, members
from listwright.operators.subscribers import (
    ACTIVE,
    NEW,
    SECONDARY,
    STARTER,
    get_subscribers,
)
from listwright.queries.base import DEFAULT_RUN, RUN_DATE, Data, open_tables
from listwright.sources.scratch import materialize

CRM_LISTED_SQL = (
    "SELECT email FROM address_lists WHERE list_name IN ('crm_bounced', 'crm_blocked')"
)
USABLE_CONTACTS_SQL = """
SELECT * FROM contacts
WHERE contains(email, '@') AND is_active = 'Y' AND is_default = 'Y' AND contact_type = '03'
"""
CONTRACT_LINES_SQL = """
SELECT l.*, h.contractor_id, h.status, h.activated_at,
       contains(product, 'STANDARD') AS is_primary, contains(product, 'PROMO') AS is_secondary
FROM subscription_lines l JOIN subscription_headers h ON h.id = l.header_id
WHERE h.doc_state = 'CO' AND h.subscription_type <> 'EXCLUDED'
"""
PERSONS_SQL = (
    "SELECT id AS partner_id, tax_id FROM partners WHERE person_type IN ('N', 'M')"
)
SUBSCRIPTIONS_SQL = f"""
SELECT lower(trim(c.email, ' ')) AS email, c.email AS raw_email, l.*
FROM ({USABLE_CONTACTS_SQL}) c
JOIN ({PERSONS_SQL}) USING (partner_id)
JOIN ({CONTRACT_LINES_SQL}) l USING (partner_id)
WHERE status = 'ACTIVO'
"""
ACTIVATIONS_SQL = f"""
SELECT DISTINCT activated_at::DATE AS activated_on, email FROM ({SUBSCRIPTIONS_SQL})
WHERE is_primary AND raw_email NOT IN ({CRM_LISTED_SQL})
"""
LINES_IN_FORCE_SQL = f"""
SELECT * FROM ({CONTRACT_LINES_SQL})
WHERE (is_primary OR is_secondary) AND valid_from < {RUN_DATE} AND valid_to >= {RUN_DATE}
"""


def active_subscribers(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return addresses of individuals with an active primary contract, unless CRM-suppressed."""
    return get_subscribers(open_tables(spark, data), run, ACTIVE)


ACTIVE_SUBSCRIBERS_SQL = f"SELECT DISTINCT email FROM ({ACTIVATIONS_SQL})"


def new_subscribers(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return active subscribers whose contract was activated the day before the run."""
    return get_subscribers(open_tables(spark, data), run, NEW)


NEW_SUBSCRIBERS_SQL = (
    f"SELECT email FROM ({ACTIVATIONS_SQL}) WHERE activated_on = {RUN_DATE} - 1"
)


def secondary_subscribers(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return addresses of individuals with an active contract for the secondary product."""
    return get_subscribers(open_tables(spark, data), run, SECONDARY)


SECONDARY_SUBSCRIBERS_SQL = (
    f"SELECT DISTINCT email FROM ({SUBSCRIPTIONS_SQL}) WHERE is_secondary"
)


def secondary_starters(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return secondary subscribers with a subscription line that begins on the starter date."""
    return get_subscribers(open_tables(spark, data), run, STARTER)


SECONDARY_STARTERS_SQL = f"{SECONDARY_SUBSCRIBERS_SQL} AND valid_from = {RUN_DATE} - 1"


def current_lines(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return subscription lines valid on the run date, with their recipient and contractor."""
    return members.get_current_lines(open_tables(spark, data), run).drop("days")


CURRENT_LINES_SQL = f"""
SELECT partner_id, partner_tax_id, product, contractor_id FROM ({LINES_IN_FORCE_SQL})
"""


def member_holders(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return tax IDs of individuals who are recipients of a current primary subscription line."""
    tables = open_tables(spark, data)
    return members.holders(tables, members.get_current_lines(tables, run), run).select(
        "tax_id"
    )


MEMBER_HOLDERS_SQL = f"""
SELECT DISTINCT tax_id FROM ({PERSONS_SQL}) JOIN ({LINES_IN_FORCE_SQL}) USING (partner_id)
WHERE is_primary AND NOT contains(tax_id, '@')
"""


def member_beneficiaries(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return tax IDs of individuals who qualify as members only as a holder's beneficiaries."""
    tables = open_tables(spark, data)
    lines = materialize(members.get_current_lines(tables, run))
    return members.beneficiaries(tables, lines, run).select("tax_id")


MEMBER_BENEFICIARIES_SQL = f"""
WITH covered AS (SELECT partner_tax_id FROM ({LINES_IN_FORCE_SQL}) WHERE is_primary)
SELECT DISTINCT tax_id FROM partner_relations JOIN ({PERSONS_SQL}) ON tax_id = related_tax_id
WHERE is_beneficiary = 'Y' AND holder_tax_id IN (FROM covered) AND tax_id NOT IN (FROM covered)
"""


def member_contractors(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return tax IDs of individuals who pay for a current subscription line of either product."""
    tables = open_tables(spark, data)
    return members.contractors(
        tables, members.get_current_lines(tables, run), run
    ).select("tax_id")


MEMBER_CONTRACTORS_SQL = f"""
SELECT DISTINCT tax_id
FROM ({PERSONS_SQL}) p JOIN ({LINES_IN_FORCE_SQL}) l ON p.partner_id = l.contractor_id
WHERE NOT contains(tax_id, ' ') AND NOT contains(tax_id, 'RESERVED')
"""


def member_exclusions(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return addresses excluded from the member newsletter."""
    tables = open_tables(spark, data)
    return members.get_member_exclusions(tables, tables["segments"], run)


MEMBER_EXCLUSIONS_SQL = f"""
{CRM_LISTED_SQL}
UNION SELECT email FROM segments WHERE NOT nl_member AND member_changed_date IS NOT NULL
"""


def eligible_members(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return addresses eligible for the member newsletter."""
    tables = open_tables(spark, data)
    return members.eligible_members(tables, tables["segments"], run)


ELIGIBLE_MEMBERS_SQL = f"""
SELECT DISTINCT lower(c.email) AS email
FROM ({USABLE_CONTACTS_SQL}) c
JOIN (
    ({MEMBER_HOLDERS_SQL}) UNION ({MEMBER_BENEFICIARIES_SQL}) UNION ({MEMBER_CONTRACTORS_SQL})
) ON tax_id = partner_tax_id
WHERE NOT regexp_matches(c.email, '[ ,]') AND lower(c.email) NOT IN ({MEMBER_EXCLUSIONS_SQL})
"""


def cohort_counts(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return cohort sizes for the run date, as a sanity check before a production run."""
    tables = open_tables(spark, data)
    entitlements_df = entitlements.entitlements(tables, tables["segments"], run)
    return entitlements.cohort_counts(entitlements_df, tables["segments"])


COHORT_COUNTS_SQL = f"""
SELECT 'new_subscribers' AS cohort, count(*) AS n FROM ({NEW_SUBSCRIBERS_SQL})
UNION ALL SELECT 'secondary_starters', count(*) FROM ({SECONDARY_STARTERS_SQL})
UNION ALL SELECT 'eligible_members', count(*) FROM ({ELIGIBLE_MEMBERS_SQL})
UNION ALL SELECT 'members_enrolled', count(*) FROM (
    ({ELIGIBLE_MEMBERS_SQL}) EXCEPT (SELECT email FROM segments) EXCEPT ({ACTIVE_SUBSCRIBERS_SQL})
)
"""
