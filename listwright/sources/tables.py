"""Versioned Parquet tables maintained by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listwright.sources.files import Path
from listwright.sources.versions import Version, VersionedFolder

# Session config for the bucket count used on a full table write. Defaults to one per core.
BUCKETS_CONF_KEY = "spark.listwright.buckets"

# Takes the table's bucket count and returns an expression for each row's partition ID.
Partitioning = Callable[[int], Column]

_PARTITION_COLUMN = "stored_part"


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the join planner."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def partition_by_hash(*keys: Column | str) -> Partitioning:
    """Partition by a hash of the key columns."""
    return lambda num_buckets: F.pmod(F.hash(*keys), F.lit(num_buckets))


def partition_by_period(time_column: str, days: int) -> Partitioning:
    """Partition into periods of ``days`` days by a non-null date or timestamp column."""
    return lambda _num_buckets: F.floor(
        F.unix_date(F.col(time_column).cast("date")) / days
    )


@dataclass(frozen=True)
class _Manifest:
    """Metadata in a version's commit marker: schema, bucket count and data directories."""

    columns: str
    buckets: int
    folders: list[str]


class StoredTable(VersionedFolder):
    """A versioned table with atomic writes. Reads are plain Parquet scans.

    schema: the table's fixed schema. If omitted, each snapshot defines its own.
    initial: returns the table's contents before its first write. If only a schema is given,
        the table starts empty.
    partitioning: partitions the table so a batch reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        initial: Callable[[], DataFrame] | None = None,
        partitioning: Partitioning | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._schema = schema
        self._initial = initial
        self._partitioning = partitioning

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current() is not None

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or at least ``partitions``, unaffected by later writes."""
        if not (current := self.current()):
            return self._unwritten()
        manifest = self._contents(current)
        selected_dirs = (
            name
            for name in manifest.folders
            if partitions is None or _is_selected_partition(name, partitions)
        )
        paths = [f"{self.path}/{name}" for name in selected_dirs]
        if not paths:
            return literal_table(self.spark, manifest.columns)
        return self.spark.read.schema(manifest.columns).parquet(*paths)

    def parts_of(self, df: DataFrame) -> set[int] | None:
        """Return the rows' partition IDs, or None if the table is unpartitioned or unwritten."""
        if not (self._partitioning and (current := self.current())):
            return None
        partition_expr = self._partitioning(self._contents(current).buckets)
        return {
            partition_id
            for (partition_id,) in df.select(partition_expr).distinct().collect()
        }

    def create(self) -> None:
        """Write the initial rows if the table does not exist yet."""
        if not self.exists():
            self.update(lambda initial: initial)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, label, self.current())

    def replace_parts(self, df: DataFrame, partitions: Collection[int] | None) -> None:
        """Overwrite only the given partitions, or the whole table if ``partitions`` is None."""
        base_version = self.current()
        self._write(
            df, None, base_version, rewritten=partitions if base_version else None
        )

    def update(
        self, transform: Callable[[DataFrame], DataFrame], label: str | None = None
    ) -> None:
        """Apply ``transform`` to the table and overwrite it, failing on a concurrent write."""
        base_version = self.current()
        self._write(transform(self.read()), label, base_version)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows without rewriting existing data."""
        self._require_columns(df)
        if base_version := self.current():
            self._write(df, label, base_version, rewritten=set())
        else:
            self._write(self._unwritten().unionByName(df), label, base_version)

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions a batch affects with ``merge_fn(existing_df, batch_df)``."""
        base_version = self.current()
        partitions = self.parts_of(batch_df)
        if partitions is None:
            self.update(lambda existing_df: merge_fn(existing_df, batch_df))
        else:
            self._write(
                merge_fn(self.read(partitions), batch_df),
                None,
                base_version,
                rewritten=partitions,
            )

    def _unwritten(self) -> DataFrame:
        if self._initial:
            return self._initial()
        if self._schema:
            return literal_table(self.spark, self._schema)
        raise FileNotFoundError(f"{self.path} has no complete version")

    def _require_columns(self, df: DataFrame) -> None:
        expected_fields = StructType.fromDDL(self._schema) if self._schema else []
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in expected_fields
        }:
            raise ValueError(
                f"{self.path} takes no additions with the columns {df.dtypes}"
            )

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        base_version: Version | None,
        rewritten: Collection[int] | None = None,
    ) -> None:
        """Commit a version that replaces the whole table, or only the ``rewritten`` partitions."""
        if rewritten is None:
            num_buckets = self.spark.conf.get(
                BUCKETS_CONF_KEY, str(self.spark.sparkContext.defaultParallelism)
            )
            base_manifest = _Manifest(
                df.schema.toNullable().toDDL(), int(num_buckets), []
            )
        else:
            base_manifest = self._contents(base_version)
        version = self.next_version(label)
        if self._partitioning:
            partitioned_df = df.withColumn(
                _PARTITION_COLUMN, self._partitioning(base_manifest.buckets)
            )
            partitioned_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(version.path)
            names = Path(self.spark, version.path).names()
            new_dirs = [
                f"{version.name}/{name}"
                for name in names
                if name.startswith(_PARTITION_COLUMN)
            ]
        else:
            df.write.parquet(version.path)
            new_dirs = [version.name]
        retained_dirs = [
            name
            for name in base_manifest.folders
            if not _is_selected_partition(name, rewritten)
        ]
        manifest = _Manifest(
            base_manifest.columns,
            base_manifest.buckets,
            retained_dirs + sorted(new_dirs),
        )
        self.commit(version, base_version, **asdict(manifest))

    def _contents(self, version: Version) -> _Manifest:
        return _Manifest(**self.note(version))


def _is_selected_partition(directory: str, partitions: Collection[int]) -> bool:
    _, separator, partition_id = directory.partition("=")
    return bool(separator) and int(partition_id) in partitions
