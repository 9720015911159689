"""Combine all cohorts for a day into one table shared by the downstream steps of a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Run
from listwright.functions.flags import any_of, is_true
from listwright.operators import members
from listwright.operators.crm import CrmTables, is_primary, is_secondary
from listwright.operators.subscribers import (
    ACTIVE,
    COHORTS,
    NEW,
    STARTER,
    cohort_days_mask,
    compute_subscriber_days,
)
from listwright.sources.scratch import materialize
from listwright.sources.warehouse import Warehouse

MEMBER = "eligible_member"
ENTITLEMENTS = (*COHORTS, MEMBER)
ENTITLEMENT_SCHEMA = ", ".join(
    ["email string", *(f"{name} boolean" for name in ENTITLEMENTS)]
)


def entitlements(
    tables: Warehouse, preferences: DataFrame, run: Run, held: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``email`` with a flag for each subscriber cohort and for membership.

    Runs that differ only in their safeguards can share a ``build_holdings`` result via ``held``.
    """
    days = compute_entitled_days(
        tables, build_holdings(tables, run) if held is None else held, run
    )
    return entitled_on(days, 0, tables, preferences, run)


def build_holdings(tables: Warehouse, run: Run, n_days: int = 1) -> DataFrame:
    """Aggregate the line and contract data that all rules need for ``n_days`` from the run date.

    This is the only pass over the two largest tables. Billing periods are merged into day
    bitmasks: ``days`` for the days in effect, and one mask per subscriber cohort.
    """
    lines = CrmTables(tables, run.rules).contract_lines(
        is_primary(run.rules) | is_secondary(run.rules)
    )
    masks = {cohort: cohort_days_mask(run, cohort, n_days) for cohort in COHORTS}
    masks["days"] = members.effective_days_mask(run, n_days)
    relevant_lines = lines.withColumns(masks).filter(
        any_of(F.col(name) != 0 for name in masks)
    )
    merged_masks = (F.bit_or(name).alias(name) for name in masks)
    return materialize(relevant_lines.groupBy(*members.LINE_COLUMNS).agg(*merged_masks))


def compute_entitled_days(
    tables: Warehouse, held: DataFrame, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Derive subscribers and candidate members, with their day bitmasks, from the holdings."""
    effective_lines = held.filter(F.col("days") != 0)
    return compute_subscriber_days(tables, held, run), members.get_candidate_members(
        tables, effective_lines, run
    )


def entitled_on(
    days: tuple[DataFrame, DataFrame],
    offset: int,
    tables: Warehouse,
    preferences: DataFrame,
    run: Run,
) -> DataFrame:
    """Return entitlements for one day of ``compute_entitled_days``, given that day's opt-outs."""

    def is_day_set(mask_col: str) -> Column:
        return is_true(F.getbit(mask_col, F.lit(offset)) == 1)

    subscribers, candidates = days
    eligible = members.drop_excluded_members(
        candidates.filter(is_day_set("days")), tables, preferences, run
    )
    return subscribers.join(eligible, "email", "full").select(
        "email",
        *(is_day_set(cohort).alias(cohort) for cohort in COHORTS),
        is_day_set("days").alias(MEMBER),
    )


def cohort_counts(entitled: DataFrame, preferences: DataFrame) -> DataFrame:
    """Return the counts an operator checks before a production run, as ``cohort`` and ``n``."""
    existing_emails = (
        preferences.select("email").distinct().withColumn("stored", F.lit(True))
    )
    cohorts = {
        "new_subscribers": F.col(NEW),
        "secondary_starters": F.col(STARTER),
        "eligible_members": F.col(MEMBER),
        "members_enrolled": F.col(MEMBER) & ~F.col(ACTIVE) & ~is_true("stored"),
    }
    counts = entitled.join(existing_emails, "email", "left").agg(
        *(F.count_if(condition).alias(name) for name, condition in cohorts.items())
    )
    return counts.unpivot([], list(cohorts), "cohort", "n")
