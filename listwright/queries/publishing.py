"""Queries on audiences, exports, endpoints and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run
from listwright.operators import endpoints
from listwright.operators.audiences import build_audiences
from listwright.operators.subscribers import get_subscribers
from listwright.plans import maintenance, publish
from listwright.queries.base import (
    DEFAULT_RUN,
    RUN_DATE,
    RUN_TIME,
    Data,
    open_tables,
    get_published_segments,
    create_scratch_store,
)
from listwright.queries.entitlement import ACTIVE_SUBSCRIBERS_SQL
from listwright.reports.audience import reconcile_audiences
from listwright.sources.scratch import materialize

PREVIOUS_TIME = f"(TIMESTAMP {RUN_TIME} - INTERVAL 1 DAY)"


def newsletter_audiences(spark: SparkSession, data: Data) -> DataFrame:
    """Return the addresses flagged for each newsletter, excluding hard bounces and opt-outs."""
    tables = open_tables(spark, data)
    return build_audiences(tables["segments"], tables["newsletters"]).select(
        "newsletter", "email"
    )


FLAGGED_ROWS_SQL = """
SELECT * FROM segments UNPIVOT (is_on FOR flag_column IN (COLUMNS('^nl_'))) WHERE is_on
"""
AUDIENCE_ROWS_SQL = f"""
SELECT name AS newsletter, app_id, attribute, email
FROM ({FLAGGED_ROWS_SQL}) JOIN newsletters USING (flag_column)
WHERE hard_bounce IS NOT TRUE AND opted_out IS NOT TRUE AND email IS NOT NULL
"""
NEWSLETTER_AUDIENCES_SQL = f"SELECT newsletter, email FROM ({AUDIENCE_ROWS_SQL})"


def endpoint_export(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write each newsletter's import files and return their contents."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    publish.export_newsletters(
        store, get_subscribers(tables, run), tables["newsletters"], run
    )
    return store.newsletter_exports.read()


ENDPOINT_EXPORT_SQL = f"""
WITH active AS ({ACTIVE_SUBSCRIBERS_SQL})
SELECT newsletter, 'EMAIL' AS channel_type, email AS address, md5(email) AS address_md5,
       md5({RUN_TIME} || newsletter) AS include_id, attribute,
       CASE WHEN email IN (FROM active) THEN 'https://img.example/subscriber.png'
            ELSE 'https://img.example/registered.png' END AS banner_img,
       CASE WHEN email IN (FROM active) THEN '#' ELSE 'https://subscribe.example/' END AS banner_url
FROM ({AUDIENCE_ROWS_SQL})
"""


def editorial_export(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write the import files for all active subscribers and return their contents."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    publish.export_editorial(store, get_subscribers(tables, run), run)
    return store.editorial_export.read()


EDITORIAL_EXPORT_SQL = f"""
SELECT 'EMAIL' AS channel_type, email AS address, md5(email) AS address_md5,
       md5({RUN_TIME} || 'base') AS include_id
FROM ({ACTIVE_SUBSCRIBERS_SQL})
"""


def segment_definitions(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write each dynamic segment's dated name and batch token, and return the stored rows."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    publish.repoint_segments(store, tables["newsletters"], run)
    return store.definitions.read()


ALL_SEGMENTS_SQL = """
SELECT app_id, segment_id, name, name AS word FROM newsletters
UNION ALL SELECT 'app_editorial', 'seg_editorial', 'Newsletter Editorial', 'base'
"""
SEGMENT_DEFINITIONS_SQL = f"""
SELECT app_id, segment_id, {RUN_DATE} || ' ' || name AS segment_name,
       md5({RUN_TIME} || word) AS include_id
FROM ({ALL_SEGMENTS_SQL})
"""


def audience_publish(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Export and import all audiences, repoint the segments, and return their members."""
    tables = open_tables(spark, data)
    store = create_scratch_store(tables)
    publish.publish(
        store, materialize(get_subscribers(tables, run)), tables["newsletters"], run
    )
    return publish.published_members(store)


AUDIENCE_PUBLISH_SQL = f"""
SELECT DISTINCT app_id, address, segment_id, segment_name, include_id,
       address_md5, attribute, banner_img, banner_url
FROM (
    SELECT n.app_id, e.* FROM ({ENDPOINT_EXPORT_SQL}) e JOIN newsletters n ON name = newsletter
    UNION ALL BY NAME SELECT 'app_editorial' AS app_id, * FROM ({EDITORIAL_EXPORT_SQL})
)
JOIN ({SEGMENT_DEFINITIONS_SQL}) USING (app_id, include_id)
"""


def endpoints_upsert(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the newsletter audiences into the endpoint table and return the stored result."""
    tables = open_tables(spark, data)
    table = create_scratch_store(tables).endpoints
    updates = endpoints.build_audience_import(
        tables["segments"], tables["newsletters"], run
    )
    table.update(lambda existing: endpoints.upsert_endpoints(existing, updates, run))
    return table.read()


ENDPOINTS_UPSERT_SQL = f"""
WITH imported AS (
    SELECT DISTINCT app_id, email AS address, md5({RUN_TIME} || newsletter) AS include_id,
           TIMESTAMP {RUN_TIME} AS imported_at
    FROM ({AUDIENCE_ROWS_SQL})
)
SELECT * FROM imported UNION ALL SELECT * FROM endpoints ANTI JOIN imported USING (app_id, address)
"""


def endpoints_prune(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Drop superseded, stale and suppressed endpoints, and return the stored table."""
    store = create_scratch_store(open_tables(spark, data))
    maintenance.prune_endpoints(store, run)
    return store.endpoints.read()


LATEST_IMPORTS_SQL = """
SELECT * FROM endpoints WHERE address IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY app_id, address ORDER BY imported_at DESC, include_id DESC NULLS LAST
) = 1
"""
SUPPRESSED_ADDRESSES_SQL = """
SELECT DISTINCT lower(trim(email, ' ')) AS email FROM address_lists
WHERE list_name IN ('unsubscribed', 'hard_bounced', 'do_not_contact') AND email IS NOT NULL
"""
ENDPOINTS_PRUNE_SQL = f"""
SELECT * FROM ({LATEST_IMPORTS_SQL})
WHERE imported_at >= {RUN_DATE} - 30
  AND lower(trim(address, ' ')) NOT IN ({SUPPRESSED_ADDRESSES_SQL})
"""


def segment_members(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the stored endpoints that a campaign sent before the run would reach."""
    tables = open_tables(spark, data)
    published_segments = get_published_segments(tables, run)
    columns = ("app_id", "segment_id", "address")
    return endpoints.get_segment_members(
        tables["endpoints"], published_segments, *columns
    )


SEGMENT_MEMBERS_SQL = f"""
SELECT DISTINCT app_id, segment_id, address FROM endpoints JOIN ({ALL_SEGMENTS_SQL}) USING (app_id)
WHERE include_id = md5({PREVIOUS_TIME} || word) AND address IS NOT NULL
"""


def endpoint_reconciliation(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the address mismatches between the preferences and the published segments."""
    tables = open_tables(spark, data)
    published_segments = get_published_segments(tables, run)
    return reconcile_audiences(
        tables["segments"],
        tables["endpoints"],
        tables["newsletters"],
        published_segments,
    )


ENDPOINT_RECONCILIATION_SQL = f"""
WITH wanted AS (SELECT newsletter, email AS address FROM ({AUDIENCE_ROWS_SQL})),
imports AS (
    SELECT name AS newsletter, address, include_id = md5({PREVIOUS_TIME} || name) AS has_token
    FROM endpoints JOIN newsletters USING (app_id) WHERE address IS NOT NULL
),
present AS (SELECT newsletter, address FROM imports),
published AS (SELECT newsletter, address FROM imports WHERE has_token)
SELECT *, 'surplus' AS state FROM (FROM published EXCEPT FROM wanted)
UNION ALL SELECT *, 'stale' FROM ((FROM wanted INTERSECT FROM present) EXCEPT FROM published)
UNION ALL SELECT *, 'missing' FROM (FROM wanted EXCEPT FROM present)
"""
