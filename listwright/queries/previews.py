"""Queries that preview a run's changes to segment membership."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run, Safeguards
from listwright.operators.endpoints import segment_definitions, get_segment_members
from listwright.operators.entitlements import build_holdings
from listwright.queries.base import (
    DEFAULT_RUN,
    Data,
    open_tables,
    get_published_segments,
)
from listwright.queries.daily import PLANNED_MEMBERS_SQL, STRICT_MEMBERS_SQL
from listwright.queries.publishing import ALL_SEGMENTS_SQL, SEGMENT_MEMBERS_SQL
from listwright.reports.preview import get_planned_recipients, compute_turnover

_TURNOVER = f"""
SELECT app_id, segment_id, count(old.address) AS n_before,
       count(new.address) FILTER (old.address IS NULL) AS n_gained,
       count(old.address) FILTER (new.address IS NULL) AS n_lost,
       count(new.address) AS n_after, n_lost / nullif(n_before, 0) AS lost_share
FROM old FULL JOIN new USING (app_id, address) RIGHT JOIN ({ALL_SEGMENTS_SQL}) USING (app_id)
GROUP BY app_id, segment_id
"""


def segment_turnover(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the members each published segment would gain and lose in the run."""
    tables = open_tables(spark, data)
    published_segments = get_published_segments(tables, run)
    current_members = get_segment_members(
        tables["endpoints"], published_segments, "app_id", "address"
    )
    segments = segment_definitions(tables["newsletters"], run)
    return compute_turnover(
        current_members.toDF("app_id", "email"),
        get_planned_recipients(tables, run),
        segments,
    )


SEGMENT_TURNOVER_SQL = f"""
WITH old AS (SELECT app_id, address FROM ({SEGMENT_MEMBERS_SQL})),
new AS (SELECT app_id, address FROM ({PLANNED_MEMBERS_SQL}))
{_TURNOVER}
"""


def safeguard_impact(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the members each segment would gain and lose with all safeguards enabled."""
    tables = open_tables(spark, data)
    holdings = build_holdings(tables, run)
    strict_recipients = get_planned_recipients(
        tables, replace(run, safeguards=Safeguards.strict()), holdings
    )
    segments = segment_definitions(tables["newsletters"], run)
    return compute_turnover(
        get_planned_recipients(tables, run, holdings), strict_recipients, segments
    )


SAFEGUARD_IMPACT_SQL = f"""
WITH old AS (SELECT app_id, address FROM ({PLANNED_MEMBERS_SQL})),
new AS (SELECT app_id, address FROM ({STRICT_MEMBERS_SQL}))
{_TURNOVER}
"""
