"""Staging helpers that materialize intermediate tables with minimal disk usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from listwright.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using a new shared scratch path by default.

    Shuffle files are no longer needed after the write, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it staged."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return store(compute(), path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
