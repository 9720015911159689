"""Tests for reading folder, catalog and JDBC sources."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from listwright.sources.scan import (
    CatalogTable,
    Folder,
    SchemaMismatchError,
    Source,
    WarehouseQuery,
)
from listwright.sources.scratch import scratch_scope
from listwright.sources.tables import literal_table
from listwright.sources.warehouse import Warehouse
from tests.support import to_multiset, get_executed_plan, rows

SCHEMA = "id bigint, product string, valid_to date"
DAY = dt.date(2024, 1, 31)
LINES = [
    (1, "STANDARD", DAY),
    (1, "STANDARD", DAY),
    (None, "PROMO", None),
    (90, "OTHER", DAY),
]


def make_derby_query(spark, tmp_path, **partition_options):
    """Build a JDBC query returning LINES from Spark's embedded Derby, which opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    sql = f"""
        SELECT * FROM (VALUES
            (1, CAST('STANDARD' AS VARCHAR(20)), DATE('{DAY}')), (1, 'STANDARD', DATE('{DAY}')),
            (CAST(NULL AS INT), 'PROMO', CAST(NULL AS DATE)), (90, 'OTHER', DATE('{DAY}'))
        ) t(id, product, valid_to)
    """
    return WarehouseQuery(
        "jdbc:derby:memory:lines;create=true", sql, **partition_options
    )


@pytest.fixture
def folder_of_lines(spark, tmp_path):
    literal_table(spark, SCHEMA, LINES).write.parquet(str(tmp_path / "lines"))
    return Folder(str(tmp_path / "lines"))


@pytest.fixture(params=["folder", "catalog", "query", "split query"])
def location(request, spark, tmp_path, folder_of_lines):
    folder_of_lines.open(spark).createOrReplaceTempView("lines")
    return {
        "folder": folder_of_lines,
        "catalog": CatalogTable("lines"),
        "query": make_derby_query(spark, tmp_path),
        "split query": make_derby_query(spark, tmp_path, split_by="id", splits=3),
    }[request.param]


def test_all_source_types_return_the_same_rows(spark, location):
    df = Source(location, SCHEMA, ("valid_to", "id"), "product <> 'OTHER'").scan(spark)
    assert df.dtypes == [("valid_to", "date"), ("id", "bigint")]
    assert rows(df) == to_multiset((DAY, 1), (DAY, 1), (None, None))


def test_partitioned_jdbc_query_is_read_in_parallel(spark, tmp_path):
    query = make_derby_query(spark, tmp_path, split_by="id", splits=3)
    assert "[numPartitions=3]" in get_executed_plan(query.open(spark))


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"schema": f"{SCHEMA}, price double"}, "price is missing"),
        (
            {"schema": "id int, product date"},
            "id is bigint, not int; product is string, not date",
        ),
        ({"columns": ("id", "price")}, "has no column price"),
    ],
)
def test_scan_raises_on_schema_mismatch(spark, folder_of_lines, change, complaint):
    with pytest.raises(SchemaMismatchError, match=complaint):
        replace(Source(folder_of_lines, SCHEMA), **change).scan(spark)


def test_test_mode_reads_test_table_when_configured(spark, folder_of_lines):
    literal_table(spark, SCHEMA, LINES[:1]).createOrReplaceTempView("lines_test")
    source = Source(folder_of_lines, SCHEMA, test_twin=CatalogTable("lines_test"))
    assert [
        source.scan(spark, test=test_mode).count() for test_mode in (False, True)
    ] == [4, 1]
    assert Source(folder_of_lines, SCHEMA).scan(spark, test=True).count() == 4


def test_materialized_source_is_not_queried_again(spark, tmp_path):
    query = make_derby_query(spark, tmp_path)
    tables = Warehouse(spark, {"lines": Source(query, SCHEMA, copy_first=True)})
    with scratch_scope(spark):
        materialized_df = tables["lines"]
    assert "JDBC" not in get_executed_plan(materialized_df)
    assert rows(materialized_df) == to_multiset(*LINES)


def test_undeclared_columns_are_kept_only_when_requested(spark, folder_of_lines):
    source = Source(folder_of_lines, "product string")
    assert source.scan(spark).columns == ["product"]
    passthrough_source = replace(source, keep_undeclared=True)
    assert passthrough_source.scan(spark).columns == ["id", "product", "valid_to"]


def test_zoned_timestamp_is_converted_to_utc_timestamp_ntz(spark):
    instant = F.lit("2023-11-05 01:30:00.000001-05:00").cast("timestamp")
    spark.range(1).select(instant.alias("AT")).createOrReplaceTempView("zoned")
    df = Source(CatalogTable("zoned"), "at timestamp_ntz").scan(spark)
    assert rows(df) == to_multiset(dt.datetime(2023, 11, 5, 6, 30, 0, 1))


def test_query_repr_hides_credentials():
    # The password is a dummy value for this test.
    query = WarehouseQuery(
        "jdbc:x://host?password=made-up", "SELECT 1", options={"key": "made-up"}
    )
    assert "made-up" not in repr(query)
