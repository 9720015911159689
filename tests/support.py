"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from listwright.operators.joins import ROWS_PER_SLICE, SMALL_TABLE_BYTES
from listwright.queries.base import DEFAULT_RUN as RUN
from listwright.sources import schemas
from listwright.sources.warehouse import Warehouse

OPEN_FLAGS = [
    "nl_free",
    "nl_sport",
    "nl_markets",
    "nl_politics",
    "nl_culture",
    "nl_food",
    "nl_science",
]
SCHEMAS = {
    **schemas.TABLES,
    "dnc_sheet": f"{schemas.REQUEST_CELLS}, note string",
    "segments": (
        "email string, nl_primary boolean, nl_secondary boolean, nl_member boolean, "
        f"member_changed_date date, {' boolean, '.join(OPEN_FLAGS)} boolean, signup_date date, "
        "hard_bounce boolean, opted_out boolean"
    ),
}

# Make tiny tables behave like large ones: split into partitions, salted and never broadcast.
LARGE_TABLE_CONF = {
    SMALL_TABLE_BYTES: -1,
    ROWS_PER_SLICE: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.openCostInBytes": 1,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(records), schema)


def table(spark: SparkSession, name: str, *records: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def make_addresses(spark: SparkSession, *emails: str | None) -> DataFrame:
    return spark.createDataFrame(pa.table({"email": pa.array(emails, pa.string())}))


def warehouse(
    spark: SparkSession, *datasets: Mapping[str, list], **extra_rows: list
) -> Warehouse:
    """Build a warehouse of all input tables, combining the rows of the given datasets."""
    tables = {
        name: table(
            spark,
            name,
            *(row for data in (*datasets, extra_rows) for row in data.get(name, [])),
        )
        for name in SCHEMAS
    }
    return Warehouse(spark, tables)


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet, with row groups small enough to allow split reads."""
    for name in SCHEMAS:
        arrow_table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=50)
    return str(folder)


def make_customer(
    customer_id: int, email: str | None = None, **overrides: object
) -> dict[str, list[dict]]:
    """Build CRM rows for a person with an email and a current, active primary contract.

    ``overrides`` replaces the default values of the named columns.
    """
    tax_id = overrides.get("tax_id", f"T{customer_id}")
    partner_keys = {"partner_id": customer_id, "partner_tax_id": tax_id}
    tables = {
        "partners": {"id": customer_id, "tax_id": tax_id, "person_type": "N"},
        "contacts": {
            **partner_keys,
            "email": email or f"{customer_id}@x",
            "is_active": "Y",
            "is_default": "Y",
            "contact_type": "03",
        },
        "subscription_headers": {
            "id": customer_id,
            "contractor_id": customer_id,
            "doc_state": "CO",
            "status": "ACTIVO",
            "subscription_type": "PAID",
            "activated_at": dt.datetime(2023, 1, 1),
        },
        "subscription_lines": {
            **partner_keys,
            "header_id": customer_id,
            "product": "PLAN STANDARD",
            "valid_from": RUN.day(-30),
            "valid_to": RUN.day(30),
        },
    }
    assert overrides.keys() <= {column for row in tables.values() for column in row}
    return {
        name: [{column: overrides.get(column, value) for column, value in row.items()}]
        for name, row in tables.items()
    }


def listed(list_name: str, *emails: str | None) -> dict[str, list[dict]]:
    return {
        "address_lists": [{"list_name": list_name, "email": email} for email in emails]
    }


def make_relations(*pairs: tuple[str, str]) -> dict[str, list[dict]]:
    """Build beneficiary relations from (holder tax id, related tax id) pairs."""
    columns = ("holder_tax_id", "related_tax_id", "is_beneficiary")
    return {"partner_relations": [dict(zip(columns, (*pair, "Y"))) for pair in pairs]}


def make_event(
    event_id: int,
    event_type: str,
    destination: str | None,
    event_time: dt.datetime | None,
    **overrides,
) -> dict:
    columns = {
        "event_type": event_type,
        "destination": destination,
        "event_timestamp": event_time,
    }
    return {
        "event_id": event_id,
        **columns,
        "app_id": "app1",
        "arrived_at": event_time or RUN.at,
        **overrides,
    }


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, optionally selecting columns. A single column yields scalars."""
    collected = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in collected)


def to_multiset(*items: object) -> Counter:
    return Counter(items)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file and directory under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert Counter(map(tuple, df.collect())) == Counter(expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
