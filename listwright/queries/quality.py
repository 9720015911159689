"""Data quality queries on the source tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run
from listwright.operators.crm import is_primary, is_secondary
from listwright.plans.maintenance import validate_contacts
from listwright.queries.base import (
    DEFAULT_RUN,
    RUN_DATE,
    Data,
    open_tables,
    create_scratch_store,
)
from listwright.queries.entitlement import (
    CONTRACT_LINES_SQL,
    CRM_LISTED_SQL,
    USABLE_CONTACTS_SQL,
)
from listwright.reports import quality, typos


def source_scan(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Validate the subscription line schema and extract primary and secondary product periods."""
    source = replace(
        open_tables(spark, data).source("subscription_lines"),
        columns=("header_id", "partner_id", "product", "valid_from", "valid_to"),
        condition=is_primary(run.rules) | is_secondary(run.rules),
    )
    return source.scan(spark, test=run.test)


SOURCE_SCAN_SQL = """
SELECT header_id, partner_id, product, valid_from, valid_to FROM subscription_lines
WHERE contains(product, 'STANDARD') OR contains(product, 'PROMO')
"""


def contact_validation(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store valid email contacts, quarantine the rest, and return both with validation results."""
    tables = open_tables(spark, data)
    valid_table, quarantine_table = validate_contacts(
        create_scratch_store(tables), tables["contacts"], run.rules
    )
    return valid_table.read().unionByName(quarantine_table.read())


CONTACT_VALIDATION_SQL = r"""
SELECT *, CASE WHEN coalesce(email, '') = '' THEN 'missing'
               WHEN email = 'sin.correo@relleno.example' THEN 'placeholder'
               WHEN contains(email, ',') THEN 'several'
               WHEN regexp_matches(email, '[ \t\n\r\x{a0}]') THEN 'white_space'
               WHEN NOT regexp_full_match(email, '[^@"<>]+@[^@"<>]+') THEN 'malformed'
               WHEN strlen(email) > 1000 THEN 'too_long'
               ELSE 'ok' END AS verdict
FROM (
    SELECT partner_id, email AS raw_email, lower(trim(email, ' ')) AS email
    FROM contacts WHERE contact_type = '03'
)
"""


def crm_integrity_report(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count CRM integrity violations, such as orphaned foreign keys and unexpected nulls."""
    return quality.build_integrity_report(open_tables(spark, data), run.rules)


CRM_INTEGRITY_REPORT_SQL = f"""
SELECT 'contact_partner' AS check_name, count(*) AS n_rows, count(*) - count(id) AS n_failed
FROM contacts LEFT JOIN partners ON id = partner_id
UNION ALL SELECT 'line_partner', count(*), count(*) - count(id)
FROM subscription_lines LEFT JOIN partners ON id = partner_id
UNION ALL SELECT 'line_header', count(*), count(*) - count(id)
FROM subscription_lines LEFT JOIN subscription_headers ON id = header_id
UNION ALL SELECT 'header_contractor', count(*), count(*) - count(p.id)
FROM subscription_headers LEFT JOIN partners p ON p.id = contractor_id
UNION ALL SELECT 'relation_partners', count(*), count(*) - count(*) FILTER (
    holder_tax_id IN (SELECT tax_id FROM partners)
    AND related_tax_id IN (SELECT tax_id FROM partners)
) FROM partner_relations
UNION ALL SELECT 'line_dates', count(*), count(*) - count(*) FILTER (valid_to >= valid_from)
FROM subscription_lines
UNION ALL SELECT 'line_tax_id', count(*),
                 count(tax_id) FILTER (partner_tax_id IS DISTINCT FROM tax_id)
FROM subscription_lines LEFT JOIN partners ON id = partner_id
UNION ALL SELECT 'partner_tax_id', count(*), count(*) FILTER (tax_id IS NULL OR n_sharing > 1)
FROM (SELECT tax_id, count(*) OVER (PARTITION BY tax_id) AS n_sharing FROM partners)
UNION ALL SELECT 'crm_list_null', count(*), count(*) - count(email) FROM ({CRM_LISTED_SQL})
"""


def subscriber_drop_reasons(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the reason each partner is included in or excluded from the active subscribers."""
    return quality.get_drop_reasons(open_tables(spark, data), run.rules)


SUBSCRIBER_DROP_REASONS_SQL = f"""
WITH contracted AS (FROM ({CONTRACT_LINES_SQL}) WHERE is_primary), usable AS ({USABLE_CONTACTS_SQL})
SELECT id AS partner_id, CASE
    WHEN (person_type IN ('N', 'M')) IS NOT TRUE THEN 'not_a_person'
    WHEN NOT EXISTS (
        FROM subscription_lines l WHERE l.partner_id = p.id AND contains(product, 'STANDARD')
    ) THEN 'no_product'
    WHEN NOT EXISTS (FROM contracted l WHERE l.partner_id = p.id) THEN 'no_valid_contract'
    WHEN NOT EXISTS (
        FROM contracted l WHERE l.partner_id = p.id AND status = 'ACTIVO'
    ) THEN 'not_active'
    WHEN NOT EXISTS (FROM usable c WHERE c.partner_id = p.id) THEN 'no_usable_contact'
    WHEN id IN (SELECT c.partner_id FROM usable c ANTI JOIN ({CRM_LISTED_SQL}) USING (email))
    THEN 'subscriber' ELSE 'crm_listed' END AS reason
FROM partners p
"""


def status_validity_conflicts(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the contracts whose status conflicts with their validity dates."""
    return quality.find_status_conflicts(open_tables(spark, data), run)


STATUS_VALIDITY_CONFLICTS_SQL = f"""
SELECT header_id,
       CASE WHEN status = 'ACTIVO' THEN 'active_not_covered' ELSE 'covered_not_active' END
           AS conflict,
       max(valid_to) AS last_valid_to
FROM ({CONTRACT_LINES_SQL}) WHERE is_primary
GROUP BY header_id, status
HAVING ((status = 'ACTIVO') IS TRUE)
    <> (bool_or(valid_from < {RUN_DATE} AND valid_to >= {RUN_DATE}) IS TRUE)
"""


def domain_typo_suggestions(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest corrections for contact addresses that appear to misspell a common domain."""
    return typos.suggest_typo_corrections(open_tables(spark, data)["contacts"])


# DuckDB's levenshtein counts bytes, so replace each multibyte character with a single byte first.
DOMAIN_TYPO_SUGGESTIONS_SQL = r"""
WITH addresses AS (
    SELECT email, split_part(email, '@', 2) AS domain
    FROM (SELECT DISTINCT lower(trim(email, ' ')) AS email FROM contacts)
    WHERE regexp_full_match(email, '[^@]+@[^@]+')
),
sizes AS (
    SELECT domain, regexp_replace(domain, '[^\x00-\x7f]', '?', 'g') AS narrow, count(*) AS size
    FROM addresses GROUP BY domain
),
best AS (
    SELECT rare.domain, common.domain AS meant, levenshtein(rare.narrow, common.narrow) AS distance
    FROM sizes rare JOIN sizes common ON common.size >= 20 * rare.size
    WHERE distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY rare.domain ORDER BY distance, common.size DESC, common.domain
    ) = 1
)
SELECT email, split_part(email, '@', 1) || '@' || meant AS suggestion, distance::INTEGER AS distance
FROM addresses JOIN best USING (domain)
"""
