"""Shared query helpers: default settings, input tables and scratch storage."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Rules, Run
from listwright.operators.endpoints import segment_definitions
from listwright.plans.store import Store
from listwright.sources.scratch import new_scratch_path
from listwright.sources.warehouse import Warehouse

# A directory with a ``<name>.parquet`` for each table, or a configured ``Warehouse``.
Data = str | Warehouse

# A fixed default run keeps query results reproducible regardless of the current date.
DEFAULT_RUN = Run(
    at=dt.datetime(2024, 1, 31, 8, 20),
    rules=Rules(bounce_since=dt.datetime(2023, 12, 1)),
)

# SQL literals for the default run.
RUN_DATE = f"DATE '{DEFAULT_RUN.date}'"
RUN_TIME = f"'{DEFAULT_RUN.at}'"
BOUNCE_SINCE = f"TIMESTAMP '{DEFAULT_RUN.rules.bounce_since}'"


def open_tables(spark: SparkSession, data: Data) -> Warehouse:
    """Open the input tables with their declared schemas."""
    return (
        data
        if isinstance(data, Warehouse)
        else Warehouse.from_folder(spark, data, verify=False)
    )


def get_published_segments(tables: Warehouse, run: Run) -> DataFrame:
    """Return the segment definitions stored before a run, or else build the previous day's."""
    if "segment_definitions" in tables:
        return tables["segment_definitions"]
    previous_run = replace(run, at=run.at - dt.timedelta(days=1))
    return segment_definitions(tables["newsletters"], previous_run)


def create_scratch_store(tables: Warehouse) -> Store:
    """Create a store in the shared checkpoint directory, seeded from the input tables."""
    return Store(tables.spark, new_scratch_path(tables.spark), tables)
