"""Reports on entitlement over time: coverage intervals, daily totals and upcoming lapses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwright.config import Rules, Run
from listwright.operators.crm import CrmTables, is_in_effect, is_primary
from listwright.operators.joins import union_all
from listwright.operators.members import compute_member_days
from listwright.sources.warehouse import Warehouse


def compute_coverage_intervals(tables: Warehouse, rules: Rules) -> DataFrame:
    """Return each partner's contiguous primary product coverage intervals and the gaps between."""
    has_coverage = is_primary(rules) & (F.col("valid_from") < F.col("valid_to"))
    partner_window = Window.partitionBy("partner_id").orderBy("day")
    intervals = _get_coverage_changes(
        CrmTables(tables, rules).contract_lines(has_coverage)
    ).select(
        "partner_id",
        "gained",
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(partner_window), 1).alias("last_day"),
        F.datediff("day", F.lag("day").over(partner_window)).alias("gap_days"),
    )
    return intervals.filter("gained").drop("gained")


def holders_per_day(
    tables: Warehouse, rules: Rules, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Count total, gained and lost primary product holders for each date in the range."""
    baseline_date = start_date - dt.timedelta(days=1)
    lines = CrmTables(tables, rules).contract_lines(
        is_primary(rules) & is_in_effect(baseline_date, end_date)
    )
    # Clamp earlier changes to the day before the range to initialize the running total.
    changes = _get_coverage_changes(lines).select(
        F.greatest("day", F.lit(baseline_date)).alias("run_date"), "gained"
    )
    date_spine = tables.spark.range(
        (end_date - baseline_date).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(baseline_date), F.col("id").cast("int")).alias("run_date")
    )
    daily_counts = (
        union_all([changes, date_spine])
        .filter(F.col("run_date") <= F.lit(end_date))
        .groupBy("run_date")
        .agg(
            F.count_if("gained").alias("n_gained"),
            F.count_if(~F.col("gained")).alias("n_lost"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per day.
    running_total = F.sum(F.col("n_gained") - F.col("n_lost")).over(
        Window.orderBy("run_date")
    )
    totals = daily_counts.select(
        "run_date", running_total.alias("n_holders"), "n_gained", "n_lost"
    )
    return totals.filter(F.col("run_date") >= F.lit(start_date))


def forecast_lapses(
    tables: Warehouse, preferences: DataFrame, run: Run, days_ahead: int = 14
) -> DataFrame:
    """Return current members due to lapse within ``days_ahead`` days, given existing contracts."""
    day_mask = F.col("days")
    members = compute_member_days(tables, preferences, run, days_ahead + 1)
    # Adding 1 flips the trailing 1 bits and the lowest 0 bit, which marks the first lapsed day.
    lapse_offset = F.bit_count(day_mask.bitwiseXOR(day_mask + 1)) - 1
    lapsed_days = days_ahead + 1 - F.bit_count(day_mask)
    lapses_on = F.date_add(F.lit(run.date), lapse_offset)
    lapsing_members = members.filter((lapse_offset > 0) & (lapsed_days > 0))
    return lapsing_members.select(
        "email", lapses_on.alias("lapses_on"), lapsed_days.alias("days_out")
    )


def _get_coverage_changes(lines: DataFrame) -> DataFrame:
    """Return each ``day`` on which a partner ``gained`` or lost coverage since the previous day.

    Line deltas are summed per partner and day before sorting, so each window partition has at
    most one row per calendar day, regardless of how many lines the partner has.
    """

    def build_next_day_event(date_column: str, delta: int) -> Column:
        return F.struct(
            F.date_add(date_column, 1).alias("day"), F.lit(delta).alias("change")
        )

    boundary_events = F.array(
        build_next_day_event("valid_from", 1), build_next_day_event("valid_to", -1)
    )
    change = F.col("change")
    active_line_count = F.col("in_force")
    return (
        lines.filter(F.col("partner_id").isNotNull())
        .select("partner_id", F.inline(boundary_events))
        .groupBy("partner_id", "day")
        .agg(F.sum(change).alias("change"))
        .filter(change != 0)
        .withColumn(
            "in_force",
            F.sum(change).over(Window.partitionBy("partner_id").orderBy("day")),
        )
        .filter((active_line_count == 0) | (active_line_count == change))
        .select("partner_id", "day", (active_line_count > 0).alias("gained"))
    )
