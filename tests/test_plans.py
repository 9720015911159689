"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from listwright import Warehouse, queries
from listwright.functions.addresses import extract_domain
from listwright.operators import preferences
from listwright.operators.entitlements import entitlements
from listwright.operators.joins import ROWS_PER_SLICE, SMALL_TABLE_BYTES
from listwright.operators.members import get_current_lines
from listwright.operators.subscribers import build_subscriber_cohorts
from listwright.operators.suppression import filter_suppression_lists
from listwright.queries.base import open_tables
from listwright.reports.typos import find_domain_corrections
from tests.support import (
    LARGE_TABLE_CONF,
    RUN,
    make_customer,
    rows,
    settings,
    warehouse,
)

QUERIES = queries.get_queries_by_name()


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    full_metadata_conf = {"spark.sql.maxMetadataStringLength": 2000}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **full_metadata_conf}
    ):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(df, table_name):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table_name}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "cohort_counts",
        "segments_change_log",
        "audience_overlap",
        "crm_integrity_report",
    ],
)
def test_plan_has_no_broadcasts_cartesian_products_or_python_udfs(
    spark, medium_folder, name
):
    plan = get_physical_plan(QUERIES[name](spark, medium_folder))
    assert not re.search("Broadcast|Cartesian|Python|InArrow|InPandas", plan)


def test_domain_variants_are_not_auto_broadcast_from_size_estimate(
    spark, medium_folder
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m", SMALL_TABLE_BYTES: 1000}
    ):
        contacts_df = open_tables(spark, medium_folder)["contacts"]
        corrections_df = find_domain_corrections(
            contacts_df.select(extract_domain("email").alias("domain"))
        )
        assert not re.search(
            "Broadcast|Cartesian|Python", get_physical_plan(corrections_df)
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, medium_folder):
    new_subscribers_df = QUERIES["new_subscribers"](spark, medium_folder)
    (lines_scan,), (headers_scan,) = (
        find_table_scans(new_subscribers_df, f"subscription_{n}")
        for n in ("lines", "headers")
    )
    assert "StringContains(product,STANDARD)" in lines_scan
    assert "struct<header_id:bigint,partner_id:bigint,product:string>" in lines_scan
    assert (
        "EqualTo(status,ACTIVO)" in headers_scan
        and "GreaterThanOrEqual(activated_at" in headers_scan
    )


def test_subscriber_cohorts_scan_subscription_lines_once(spark, medium_folder):
    cohorts_df = build_subscriber_cohorts(open_tables(spark, medium_folder), RUN)
    (lines_scan,) = find_table_scans(cohorts_df, "subscription_lines")
    assert "StringContains(product,PROMO)" in lines_scan


def test_suppression_counts_scan_mail_events_once(spark, medium_folder):
    assert (
        len(
            find_table_scans(
                QUERIES["suppression_counts"](spark, medium_folder), "mail_events"
            )
        )
        == 1
    )


def test_audiences_scan_segments_once_without_shuffle(spark, medium_folder):
    audiences_df = QUERIES["newsletter_audiences"](spark, medium_folder)
    assert len(find_table_scans(audiences_df, "segments")) == 1
    assert "hashpartitioning" not in get_physical_plan(audiences_df)


def test_refresh_scans_full_preference_rows_once(spark, medium_folder):
    tables = open_tables(spark, medium_folder)
    segments_df = tables["segments"]
    suppression_df = filter_suppression_lists(tables["address_lists"])
    refreshed_df = preferences.refresh(
        segments_df, entitlements(tables, segments_df, RUN), suppression_df, RUN
    )
    assert (
        sum("nl_sport" in scan for scan in find_table_scans(refreshed_df, "segments"))
        == 1
    )


def test_skewed_contract_lines_are_distributed_across_tasks(spark):
    templates = warehouse(spark, make_customer(1))

    def replicate_row(table_name, key_column, key_expr):
        constants = {
            column: F.lit(value)
            for column, value in templates[table_name].first().asDict().items()
        }
        range_df = spark.range(90_000, numPartitions=48).toDF("n")
        return range_df.withColumns({**constants, key_column: key_expr}).to(
            templates[table_name].schema
        )

    skewed_key = F.when(F.col("n") % 3 == 0, 0).otherwise(F.col("n"))
    tables = {
        "subscription_lines": replicate_row(
            "subscription_lines", "header_id", skewed_key
        ),
        "subscription_headers": replicate_row("subscription_headers", "id", F.col("n")),
    }
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(
        spark, {**LARGE_TABLE_CONF, **fixed_partitions_conf, ROWS_PER_SLICE: 500}
    ):
        partition_counts = rows(
            get_current_lines(Warehouse(spark, tables), RUN).select(
                F.spark_partition_id()
            )
        )
    assert partition_counts.total() == 90_000
    assert max(partition_counts.values()) < 9_000
