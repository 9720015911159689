"""Dry-run preview of a run's effect on the segments, without storing or publishing anything.

A single null in a CRM list empties an audience, and a safeguard may exclude more recipients than
expected. The preview surfaces both before any segment is repointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.config import Run
from listwright.operators.audiences import get_export_recipients
from listwright.operators.entitlements import entitlements
from listwright.operators.joins import build_membership_flags
from listwright.operators.ledger import has_run
from listwright.operators.preferences import refresh
from listwright.operators.subscribers import ACTIVE
from listwright.operators.suppression import union_with_candidates
from listwright.sources.scratch import materialize
from listwright.sources.warehouse import Warehouse


def get_planned_recipients(
    tables: Warehouse, run: Run, held: DataFrame | None = None
) -> DataFrame:
    """Return the ``app_id`` and ``email`` rows the run would export if allowed to proceed."""
    preferences = tables["segments"]
    suppression_lists = union_with_candidates(tables, run.rules)
    entitled = materialize(entitlements(tables, preferences, run, held))
    is_first_run = not has_run(tables["run_ledger"], run.schedule.job)
    refreshed = refresh(
        preferences, entitled, suppression_lists, run, first_run=is_first_run
    )
    if run.safeguards.suppress_editorial:
        refreshed = materialize(refreshed)
    return get_export_recipients(
        refreshed, entitled.filter(ACTIVE), tables["newsletters"], run
    )


def compute_turnover(
    before: DataFrame, after: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Count each segment's distinct addresses before and after, and those gained and lost."""
    in_before = F.col("before")
    in_after = F.col("after")
    counts = (
        build_membership_flags({"before": before, "after": after}, ["app_id", "email"])
        .groupBy("app_id")
        .agg(
            F.count_if(in_before).alias("n_before"),
            F.count_if(in_after & ~in_before).alias("n_gained"),
            F.count_if(in_before & ~in_after).alias("n_lost"),
            F.count_if(in_after).alias("n_after"),
        )
    )
    per_segment = definitions.select("app_id", "segment_id").join(
        counts, "app_id", "left"
    )
    return per_segment.fillna(0).withColumn(
        "lost_share", F.try_divide("n_lost", "n_before")
    )
