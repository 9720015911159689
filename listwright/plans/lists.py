"""Incremental updates to the stored suppression lists."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.config import Rules, Safeguards
from listwright.operators import suppression
from listwright.operators.suppression import HARD_BOUNCED, get_list_entries
from listwright.plans.store import Store
from listwright.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ListGrowth:
    """Entry counts for a list: before the run, added by the run, and in total."""

    previous: int
    added: int
    total: int


@dataclass(frozen=True)
class WorkbookReport:
    """How many workbooks gave no addresses, and the folder of the table that names them all."""

    n_problems: int
    path: str


class ListUpdate:
    """Computes the missing entries for all lists at once, then appends them one list at a time."""

    def __init__(
        self, store: Store, candidates: DataFrame, safeguards: Safeguards
    ) -> None:
        stored = store.read_lists()
        self._tables = store.lists
        self._additions = materialize(
            suppression.find_missing_entries(candidates, stored, safeguards)
        )
        count_rows = suppression.count_list_growth(stored, self._additions).collect()
        self._growth = {
            list_name: ListGrowth(*counts) for list_name, *counts in count_rows
        }

    def apply(self, list_name: str) -> ListGrowth:
        """Append any new entries to one list, creating its table if it does not exist."""
        table = self._tables[list_name]
        growth = self._growth[list_name]
        if growth.added:
            table.append(get_list_entries(self._additions, list_name))
        table.create()
        log.info(
            "%s: %d + %d = %d entries",
            list_name,
            growth.previous,
            growth.added,
            growth.total,
        )
        return growth


def grow_lists(
    store: Store, candidates: DataFrame, safeguards: Safeguards = Safeguards()
) -> dict[str, ListGrowth]:
    """Append the missing candidates to each list. Idempotent: a rerun writes nothing."""
    with scratch_scope(store.spark):
        update = ListUpdate(store, candidates, safeguards)
        return {list_name: update.apply(list_name) for list_name in store.lists}


def report_workbooks(store: Store, requests: DataFrame) -> WorkbookReport | None:
    """Store which workbooks gave no addresses and why, if the requests come from workbooks."""
    if "problem" not in requests.columns:
        return None
    table = store.workbook_problems
    table.replace(
        requests.filter(F.col("problem").isNotNull()).select("workbook", "problem")
    )
    report = WorkbookReport(table.read().count(), table.latest().path)
    if report.n_problems:
        log.warning(
            "%d workbooks gave no addresses: see %s", report.n_problems, report.path
        )
    return report


def escalate_soft_bounces(store: Store, events: DataFrame, rules: Rules) -> None:
    """Overwrite the list of addresses that repeatedly soft-bounce and have not hard-bounced."""
    stored = store.lists[HARD_BOUNCED].read().select("email")
    hard_bounced = stored.union(
        suppression.get_recent_hard_bounces(events, rules)
    ).distinct()
    soft_bounced = suppression.find_repeated_soft_bounces(events, rules)
    store.soft_bounced.replace(soft_bounced.join(hard_bounced, "email", "left_anti"))
