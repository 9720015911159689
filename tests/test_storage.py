"""Tests for stored tables and scratch space."""

import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from listwright.sources import scratch
from listwright.sources.files import Path
from listwright.sources.tables import (
    BUCKETS_CONF_KEY,
    StoredTable,
    partition_by_hash,
    literal_table,
)
from listwright.sources.versions import ConcurrentWriteError
from tests.support import make_addresses, to_multiset, rows, settings


@pytest.fixture
def stored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), "email string")
    table.replace(make_addresses(spark, "a", "b"))
    return table


def test_update_preserves_snapshot_for_existing_readers(stored):
    snapshot_df = stored.read()
    stored.update(lambda df: df.select(F.upper("email").alias("email")))
    assert (rows(snapshot_df), rows(stored.read())) == (
        to_multiset("a", "b"),
        to_multiset("A", "B"),
    )
    assert [os.path.basename(path) for path in stored.superseded()] == ["00000001"]


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_leaves_table_unchanged(spark, stored, write):
    fail_on_last_row = F.when(F.col("id") < 99, "x").otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(SparkRuntimeException):
        write(
            stored,
            spark.range(100, numPartitions=20).select(fail_on_last_row.alias("email")),
            "day-1",
        )
    assert rows(stored.read()) == to_multiset("a", "b")
    assert "day-1" not in stored.labels()

    write(stored, make_addresses(spark, "c"), "day-1")
    assert (
        stored.is_at("day-1")
        and "c" in rows(stored.read())
        and "x" not in rows(stored.read())
    )


def test_conflicting_update_does_not_overwrite_concurrent_write(spark, stored):
    def filter_with_concurrent_append(df):
        stored.append(make_addresses(spark, "c"))
        return df.filter("email = 'a'")

    with pytest.raises(ConcurrentWriteError):
        stored.update(filter_with_concurrent_append)
    assert rows(stored.read()) == to_multiset("a", "b", "c")


def test_append_keeps_existing_files_until_table_is_rewritten(spark, stored):
    files = set(stored.read().inputFiles())
    stored.append(make_addresses(spark, "c"))
    assert files < set(stored.read().inputFiles()) and not stored.superseded()
    stored.update(lambda df: df)
    assert (
        rows(stored.read()) == to_multiset("a", "b", "c")
        and len(stored.superseded()) == 2
    )


def test_merge_rewrites_only_affected_bucket_without_merge_on_read(spark, tmp_path):
    def sum_counts(existing_df, updates_df):
        files_read.extend(existing_df.inputFiles())
        return existing_df.union(updates_df).groupBy("key").agg(F.sum("n").alias("n"))

    schema, files_read = "key bigint, n bigint", []
    counts = StoredTable(
        spark, str(tmp_path), schema, partitioning=partition_by_hash("key")
    )
    with settings(spark, {BUCKETS_CONF_KEY: 5}):
        counts.replace(
            spark.range(2_500_000).select(F.xxhash64("id"), "id").toDF("key", "n")
        )
    assert Path(spark, str(tmp_path)).stamp()[1] > 20_000_000
    files_before, (key, n) = set(counts.read().inputFiles()), counts.read().first()

    counts.merge(literal_table(spark, schema, [(key, 1)]), sum_counts)

    files_after = counts.read().inputFiles()
    assert len(
        {os.path.dirname(file) for file in files_read}
    ) == 1 and files_before - set(files_after) == set(files_read)
    raw_df = spark.read.parquet(*files_after)
    assert (raw_df.count(), rows(raw_df.filter(F.col("key") == key), "n")) == (
        2_500_000,
        to_multiset(n + 1),
    )


def test_truncated_commit_marker_is_ignored(stored, tmp_path):
    (tmp_path / "table" / "00000002").mkdir()
    (tmp_path / "table" / "00000002" / "_COMMITTED").write_text('{"columns": "em')
    assert rows(stored.read()) == to_multiset("a", "b")


def test_listing_handles_empty_or_missing_folders_and_special_characters(
    spark, tmp_path
):
    assert (
        Path(spark, str(tmp_path)).names()
        == Path(spark, f"{tmp_path}/missing").names()
        == []
    )
    names = ["a b", "a,b", "a=5%25"]
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(Path(spark, str(tmp_path)).names()) == names


def test_invalid_table_operations_raise(spark, stored, tmp_path):
    with pytest.raises(ValueError, match="takes no additions"):
        stored.append(spark.range(1))
    with pytest.raises(ValueError, match="label"):
        stored.replace(stored.read(), "../elsewhere")
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "never written")).read()


def test_scratch_tables_stay_in_checkpoint_folder_until_scope_exits(spark):
    with scratch.scratch_scope(spark):
        materialized_df, n_even = scratch.materialize_and_count(
            spark.range(5), F.col("id") % 2 == 0
        )
        file = urlparse(materialized_df.inputFiles()[0]).path
        assert (rows(materialized_df), n_even) == (to_multiset(0, 1, 2, 3, 4), 3)
        assert file.startswith(urlparse(scratch.get_checkpoint_folder(spark)).path)
    assert not os.path.exists(file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
