"""The run ledger: when each job last ran, and whether it may run today."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Run, Schedule, to_naive_utc
from listwright.functions.clock import format_duration, local_date, next_day_at
from listwright.operators.joins import broadcast_if_small
from listwright.sources.tables import literal_table


class Status(StrEnum):
    """A job's status on the run date, listed in order of precedence."""

    UPSTREAM_MISSING = "upstream_missing"
    UPSTREAM_STALE = "upstream_stale"
    ALREADY_RAN = "already_ran"
    FIRST_RUN = "first_run"
    READY = "ready"

    def allows(self, run: Run) -> bool:
        """Check whether the run may proceed. A test run may follow the day's production run."""
        return self in (Status.READY, Status.FIRST_RUN) or (
            run.test and self is Status.ALREADY_RAN
        )


class FinishedRun(NamedTuple):
    """A completed run to record in the ledger."""

    job: str
    finished_at: dt.datetime
    seconds: float


def check_job_freshness(ledger: DataFrame, run: Run) -> DataFrame:
    """Return the ``status`` of each distinct pair of ``job`` and ``upstream_job``."""
    last_runs = ledger.groupBy("job").agg(F.max("last_run_at"))
    dependencies = ledger.select("job", "upstream_job").dropna().distinct()
    return (
        dependencies.join(last_runs.toDF("job", "own"), "job", "left")
        .join(last_runs.toDF("upstream_job", "upstream"), "upstream_job", "left")
        .select(
            "job", "upstream_job", _status_column(F.col("own"), F.col("upstream"), run)
        )
    )


def get_job_status(ledger: DataFrame, run: Run) -> Status:
    """Return the status of this run's job."""
    job_last_run = _last_run(run.schedule.job)
    upstream_last_run = _last_run(run.schedule.upstream_job)
    return Status(
        ledger.agg(_status_column(job_last_run, upstream_last_run, run)).first()[
            "status"
        ]
    )


def has_run(ledger: DataFrame, job: str) -> bool:
    """Check whether a job has ever finished."""
    return last_run_at(ledger, job) is not None


def last_run_at(ledger: DataFrame, job: str) -> dt.datetime | None:
    """Return the time a job last finished, or None if it never has."""
    return ledger.agg(_last_run(job)).first()[0]


def record_runs(
    ledger: DataFrame, runs: Iterable[FinishedRun], schedule: Schedule
) -> DataFrame:
    """Upsert each job's latest run into the ledger, updating the timings on all of its rows."""
    records = sorted(
        (job, to_naive_utc(finished_at).replace(microsecond=0), seconds)
        for job, finished_at, seconds in runs
    )
    latest_records = {record[0]: record for record in records}.values()
    schema = "job string, _at timestamp_ntz, _took double"
    updates = literal_table(ledger.sparkSession, schema, latest_records)
    timing_cols = {
        "last_run_at": F.col("_at"),
        "elapsed": format_duration(F.col("_took")),
        "next_run_at": next_day_at(F.col("_at"), schedule.next_run_hour, schedule.zone),
    }
    has_update = F.col("_at").isNotNull()
    existing_jobs = ledger.join(broadcast_if_small(updates), "job", "left").withColumns(
        {
            name: F.when(has_update, value).otherwise(F.col(name))
            for name, value in timing_cols.items()
        }
    )
    new_jobs = updates.join(
        ledger.select("job").distinct(), "job", "left_anti"
    ).withColumns(
        {
            **timing_cols,
            "lang": F.lit(schedule.language),
            "frequency": F.lit(schedule.frequency),
        }
    )
    return existing_jobs.unionByName(new_jobs, allowMissingColumns=True).select(
        *ledger.columns
    )


def _last_run(job: str) -> Column:
    return F.max(F.when(F.col("job") == job, F.col("last_run_at")))


def _status_column(job_last_run: Column, upstream_last_run: Column, run: Run) -> Column:
    def is_on_run_date(timestamp: Column) -> Column:
        return local_date(timestamp, run.schedule.zone) == F.lit(run.date)

    return (
        F.when(upstream_last_run.isNull(), Status.UPSTREAM_MISSING.value)
        .when(~is_on_run_date(upstream_last_run), Status.UPSTREAM_STALE.value)
        .when(is_on_run_date(job_last_run), Status.ALREADY_RAN.value)
        .when(job_last_run.isNull(), Status.FIRST_RUN.value)
        .otherwise(Status.READY.value)
        .alias("status")
    )
