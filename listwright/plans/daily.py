"""The daily job and the backfill for missed dates.

Each step writes its result atomically, and later steps read the persisted output. An interrupted
run can be resumed from any point by rerunning it.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, dropwhile, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.config import Run, Schedule
from listwright.functions.clock import timestamp_literal
from listwright.operators import entitlements, preferences, suppression
from listwright.operators.ledger import FinishedRun, Status, get_job_status, record_runs
from listwright.operators.members import MAX_DAYS
from listwright.operators.subscribers import ACTIVE
from listwright.plans import publish
from listwright.plans.lists import (
    ListGrowth,
    ListUpdate,
    WorkbookReport,
    report_workbooks,
)
from listwright.plans.store import Store
from listwright.sources.scratch import materialize, scratch_scope
from listwright.sources.shared_tables import IMPORTED
from listwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = (
    *suppression.SUPPRESSION_LISTS,
    "entitlements",
    "preferences",
    "exports",
    "endpoints",
    "definitions",
    "ledger",
)

REFRESH_TABLES = (
    "contacts",
    "partners",
    "subscription_headers",
    "subscription_lines",
    "partner_relations",
    "address_lists",
    "mail_events",
    "dnc_sheet",
)


class OutOfOrderRunError(ValueError):
    """Raised when a date would be applied after a later one, reverting flags to stale values."""


@dataclass
class RunReport:
    """The job's readiness status, the duration of each step reached in seconds, and step metrics.

    Cohorts are counted in test mode only.
    """

    status: Status
    steps: dict[str, float] = field(default_factory=dict)
    lists: dict[str, ListGrowth] = field(default_factory=dict)
    cohorts: dict[str, int] = field(default_factory=dict)
    workbooks: WorkbookReport | None = None


def daily_refresh(
    sources: Warehouse,
    targets: Store,
    run: Run,
    *,
    reimport: bool = False,
    stop_after: str | None = None,
) -> RunReport:
    """Update the suppression lists, refresh the preferences, publish, and record the run.

    Nothing is written unless the upstream job has run today and this one has not. In test mode
    the run works on fresh copies of the live tables, may be repeated, and is not recorded.
    With ``reimport`` the run starts from the preferences in the ``segments`` source; a shared
    preference table needs no import.
    ``stop_after`` names one of ``STEPS``, e.g. to inspect the exports before they are published.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {', '.join(STEPS)}")
    run_start = time.monotonic()
    report = RunReport(get_job_status(targets.whole_ledger(sources), run))
    if not report.status.allows(run):
        log.warning(
            "%s does not run on %s: %s", run.schedule.job, run.date, report.status
        )
        return report

    sources.require(*REFRESH_TABLES, "newsletters")
    targets.in_mode(test=False).require_usable()
    steps_start = time.monotonic()
    store = targets.in_mode(test=run.test)
    if run.test:
        _copy_live_tables(store)
    if reimport and not _is_refreshed(store, run):
        import_preferences(sources, store)
    with scratch_scope(sources.spark):
        for step in _run_daily_steps(sources, store, run, report, run_start):
            report.steps[step] = (
                time.monotonic() - steps_start - sum(report.steps.values())
            )
            log.info("%s done in %.1f s", step, report.steps[step])
            if step == stop_after:
                break
    return report


def backfill(
    sources: Warehouse, targets: Store, run: Run, start_date: dt.date, end_date: dt.date
) -> list[dt.date]:
    """Refresh lists and preferences for each pending date in order, and return those dates.

    Each date runs at the local time of day of ``run`` and sees the delivery events that had
    arrived by then. There is no readiness check, and nothing is published or recorded. If a later
    date has already been applied, ``OutOfOrderRunError`` is raised before anything is written;
    use ``lookback_days`` to pick up the missed new subscribers instead.
    """
    sources.require(*REFRESH_TABLES)
    store = targets.in_mode(test=run.test)
    runs = [
        run.on(start_date + dt.timedelta(days=n))
        for n in range((end_date - start_date).days + 1)
    ]
    pending_runs = list(dropwhile(partial(_is_refreshed, store), runs))
    if run.test:
        _copy_live_tables(store)
    elif (
        pending_runs
        and (last_applied := _get_last_applied_date(store)) > pending_runs[0].date
    ):
        raise OutOfOrderRunError(
            f"{pending_runs[0].date} cannot be backfilled after the refresh of {last_applied}"
        )
    if pending_runs:
        report_workbooks(store, sources["dnc_sheet"])
    for batch in batched(pending_runs, MAX_DAYS):
        with scratch_scope(sources.spark):
            _backfill_date_range(sources, store, batch)
    return [day_run.date for day_run in pending_runs]


def import_preferences(sources: Warehouse, targets: Store) -> None:
    """Overwrite the stored preferences with the source table and mark them as not refreshed."""
    targets.preferences.replace(sources["segments"], IMPORTED)


def refresh_preferences(
    targets: Store, entitled: DataFrame, run: Run, *, first_run: bool = False
) -> None:
    """Apply a day's entitlements and the stored lists to the stored preference table."""
    lists = targets.read_lists()
    targets.preferences.update(
        lambda stored: preferences.refresh(
            stored, entitled, lists, run, first_run=first_run
        ),
        label=run.date.isoformat(),
    )


def record_finished_runs(
    targets: Store, runs: Iterable[FinishedRun], schedule: Schedule
) -> None:
    """Record finished runs in the stored ledger and schedule each job's next run."""
    targets.ledger.update(lambda ledger: record_runs(ledger, runs, schedule))


def _run_daily_steps(
    sources: Warehouse, store: Store, run: Run, report: RunReport, run_start: float
) -> Iterator[str]:
    """Run the steps, yielding each step's name as soon as its result is persisted."""
    if _is_refreshed(store, run):
        # The refresh is not idempotent because it reads the flags it writes, so apply it once per date.
        yield from STEPS[: STEPS.index("exports")]
    else:
        report.workbooks = report_workbooks(store, sources["dnc_sheet"])
        compute_entitlements = partial(entitlements.entitlements, sources, run=run)
        candidates = suppression.get_candidates(sources, run.rules)
        yield from _run_refresh_steps(
            candidates, compute_entitlements, store, run, report
        )

    newsletters = sources["newsletters"]
    subscribers = store.entitlements.read().filter(ACTIVE).select("email")
    publish.write_exports(store, subscribers, newsletters, run)
    yield "exports"
    publish.import_exports(store, newsletters, run)
    yield "endpoints"
    publish.repoint_segments(store, newsletters, run)
    yield "definitions"

    if not run.test:
        finished_run = FinishedRun(
            run.schedule.job, run.at, time.monotonic() - run_start
        )
        record_finished_runs(store, [finished_run], run.schedule)
        yield "ledger"


def _backfill_date_range(sources: Warehouse, store: Store, runs: Sequence[Run]) -> None:
    """Refresh consecutive dates in one pass over the CRM, reading each event only once."""
    holdings = entitlements.build_holdings(sources, runs[0], len(runs))
    entitled_days = tuple(
        map(materialize, entitlements.compute_entitled_days(sources, holdings, runs[0]))
    )
    for offset, run in enumerate(runs):
        events = sources["mail_events"].filter(
            F.col("arrived_at") <= timestamp_literal(run.at)
        )
        if offset:
            events = events.filter(
                F.col("arrived_at") > timestamp_literal(runs[offset - 1].at)
            )
            candidates = suppression.get_event_candidates(events, run.rules)
        else:
            candidates = suppression.get_candidates(
                sources.replacing(mail_events=events), run.rules
            )
        compute_entitlements = partial(
            entitlements.entitled_on, entitled_days, offset, sources, run=run
        )
        with scratch_scope(sources.spark):
            for step in _run_refresh_steps(
                candidates, compute_entitlements, store, run, RunReport(Status.READY)
            ):
                log.info("%s done for %s", step, run.date)


def _run_refresh_steps(
    candidates: DataFrame,
    compute_entitlements: Callable[[DataFrame], DataFrame],
    store: Store,
    run: Run,
    report: RunReport,
) -> Iterator[str]:
    """Append new list entries, then compute entitlements using the stored opt-outs and apply them."""
    update = ListUpdate(store, candidates, run.safeguards)
    for list_name in store.lists:
        report.lists[list_name] = update.apply(list_name)
        yield list_name

    stored = store.preferences.read()
    store.entitlements.replace(compute_entitlements(stored), run.date.isoformat())
    entitled = store.entitlements.read()
    if run.test:
        report.cohorts = dict(entitlements.cohort_counts(entitled, stored).collect())
        log.info("cohorts: %s", report.cohorts)
    yield "entitlements"

    refresh_preferences(
        store, entitled, run, first_run=report.status is Status.FIRST_RUN
    )
    yield "preferences"


def _is_refreshed(store: Store, run: Run) -> bool:
    labels_since_import = takewhile(
        lambda label: label != IMPORTED, store.preferences.labels()
    )
    return not run.test and run.date.isoformat() in labels_since_import


def _get_last_applied_date(store: Store) -> dt.date:
    labels = filter(None, store.preferences.labels())
    dates = (label for label in labels if re.fullmatch(r"\d{4}-\d\d-\d\d", label))
    return dt.date.fromisoformat(next(dates, dt.date.min.isoformat()))


def _copy_live_tables(test_store: Store) -> None:
    live_store = test_store.in_mode(test=False)
    test_store.preferences.replace(live_store.preferences.read())
    for list_name, table in live_store.lists.items():
        test_store.lists[list_name].replace(table.read())
