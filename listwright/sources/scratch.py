"""Intermediate tables stored in the cluster's shared checkpoint directory.

Results that are reused across plans or loop iterations are written there as Parquet. This makes
them resilient to executor loss and gives Spark accurate size statistics for planning joins.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listwright.sources.files import Path


class _ScratchFolder(Path):
    """A newly created, uniquely named directory. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession) -> None:
        self.location = (
            f"{get_checkpoint_folder(spark).rstrip('/')}/listwright-{uuid.uuid4().hex}"
        )
        super().__init__(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


_scope_folder: ContextVar[_ScratchFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing scope (or, if none, the application) ends."""
    scratch_dir = _scope_folder.get() or _ScratchFolder(spark)
    return f"{scratch_dir.location}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit."""
    scratch_dir = _ScratchFolder(spark)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows (or those matching ``condition``) in one pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count(F.when(condition, 1))
    materialized_df = materialize(rows.observe(observation, count_expr.alias("n")))
    return materialized_df, observation.get["n"]
