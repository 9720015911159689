"""Queries for entity resolution and relationships between records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run
from listwright.queries.base import DEFAULT_RUN, Data, open_tables
from listwright.queries.entitlement import LINES_IN_FORCE_SQL
from listwright.reports import groups, linkage

BENEFICIARY_LINKS_SQL = """
SELECT DISTINCT holder_tax_id AS source, related_tax_id AS target FROM partner_relations
WHERE is_beneficiary = 'Y' AND holder_tax_id IS NOT NULL AND related_tax_id IS NOT NULL
"""


def relation_households(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find households and staff groups as connected components of beneficiary relations."""
    return groups.find_households(open_tables(spark, data), run.rules)


RELATION_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE named AS ({BENEFICIARY_LINKS_SQL}),
links AS (FROM (SELECT source, target FROM named UNION SELECT target, source FROM named)),
reached(tax_id, origin) AS (
    SELECT source, source FROM links
    UNION SELECT target, origin FROM reached JOIN links ON source = tax_id WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY household_id) AS household_size
FROM (SELECT tax_id, min(origin) AS household_id FROM reached GROUP BY tax_id)
"""


def partner_identity_groups(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group partner records that share a tax ID or an email address."""
    return groups.find_identity_groups(open_tables(spark, data), run.rules)


PARTNER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE marks AS (
    FROM (
        SELECT id, 'tax id' AS kind, tax_id AS mark FROM partners WHERE tax_id <> ''
        UNION SELECT id, 'mailbox', lower(trim(email, ' '))
        FROM contacts JOIN partners ON id = partner_id
        WHERE contains(email, '@') AND is_active = 'Y' AND contact_type = '03'
          AND lower(trim(email, ' ')) <> 'sin.correo@relleno.example'
    )
),
links AS (SELECT a.id AS source, b.id AS target FROM marks a JOIN marks b USING (kind, mark)),
reached(partner_id, origin) AS (
    SELECT id, id FROM partners
    UNION SELECT target, origin FROM reached JOIN links ON source = partner_id WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT partner_id, min(origin) AS group_id FROM reached GROUP BY partner_id)
"""


def beneficiary_chain_depth(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each beneficiary's distance in hops from the nearest paying holder."""
    return groups.find_beneficiary_chains(open_tables(spark, data), run)


BENEFICIARY_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE reached(tax_id, hops, root_tax_id) USING KEY (tax_id) AS (
    SELECT DISTINCT partner_tax_id, 0, partner_tax_id FROM ({LINES_IN_FORCE_SQL})
    WHERE is_primary AND partner_tax_id IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(root_tax_id)
    FROM reached JOIN ({BENEFICIARY_LINKS_SQL}) ON source = tax_id
    WHERE target NOT IN (SELECT tax_id FROM recurring.reached)
    GROUP BY target
)
SELECT * FROM reached WHERE hops > 0
"""


def partner_fuzzy_linkage(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Fuzzy-match each partner, contact and relation record to a person and email address."""
    return linkage.link_records(open_tables(spark, data), run.rules)


def typed_form_linkage(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Match each manually entered contact and relation form to a person before CRM ingestion."""
    linked = linkage.link_records(open_tables(spark, data), run.rules, forms=True)
    return linked.filter(linked["source"].isin("contact_form", "relation_form"))
