"""Catalog tables that the jobs maintain and that external users read and modify by name."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listwright.sources.files import Path
from listwright.sources.scan import SchemaMismatchError, conform_to_schema
from listwright.sources.tables import StoredTable
from listwright.sources.versions import ConcurrentWriteError, Version

# Label reported when the table's current contents were written by an external job.
IMPORTED = "imported"


class SharedTable(StoredTable):
    """An unpartitioned Parquet catalog table that is refreshed on every read.

    An in-place overwrite would truncate the table first, so replacement data is written to a new
    directory under ``path`` and the table location is switched in a single catalog operation.
    Appends insert into the current location. The first write creates the table if it is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: str | None = None,
        *,
        initial: Callable[[], DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, path, schema, initial=initial)
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        if not self.exists():
            return self._unwritten()
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return conform_to_schema(df, self._schema, self.name) if self._schema else df

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self.update(lambda _existing_df: df, label)

    def update(
        self, transform: Callable[[DataFrame], DataFrame], label: str | None = None
    ) -> None:
        self.require_replaceable()
        base_version = self.current()
        base_files = self._files()
        version = self.next_version(label)
        df = transform(self.read())
        df.write.parquet(version.path)
        if self._files() != base_files:
            raise ConcurrentWriteError(
                f"{self.name} changed while {version.name} was being written"
            )
        self._point_at(version, df.schema.toNullable())
        self.commit(version, base_version)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._require_columns(df)
        if label or not self.exists():
            # Only a full rewrite can commit the label atomically with the data.
            self.update(
                lambda existing_df: existing_df.unionByName(
                    df, allowMissingColumns=True
                ),
                label,
            )
        else:
            df.to(self.spark.table(self.name).schema).write.insertInto(self.name)

    def labels(self) -> Iterator[str | None]:
        """Yield the live version's label, then the committed labels.

        The catalog determines the live version, even if its commit marker was never written.
        """
        live_version = self._live_version()
        yield live_version.label if live_version else IMPORTED
        yield from super().labels()

    def require_replaceable(self) -> None:
        """Raise unless changing the table location would replace all of its rows."""
        if not (details := self._details()):
            return
        is_partitioned_or_bucketed = details.keys() & {
            "# Partition Information",
            "Num Buckets",
        }
        if (
            is_partitioned_or_bucketed
            or details.get("Provider", "").lower() != "parquet"
        ):
            raise SchemaMismatchError(
                f"{self.name} is not an unpartitioned Parquet table"
            )
        if self.read().dtypes != self.spark.table(self.name).dtypes:
            raise SchemaMismatchError(
                f"{self.name} must have exactly the types of {self._schema}"
            )

    def _point_at(self, version: Version, schema: StructType) -> None:
        qualified_path = Path(self.spark, version.path).qualified()
        location = "'" + qualified_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if not self.exists():
            definition = f"({schema.toDDL()}) USING parquet LOCATION {location}"
            self.spark.sql(f"CREATE TABLE {self.name} {definition}")
            return
        existing_columns = self.spark.table(self.name).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")

    def _files(self) -> set[str]:
        return set(self.read().inputFiles())

    def _details(self) -> dict[str, str]:
        if not self.exists():
            return {}
        return dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        )

    def _live_version(self) -> Version | None:
        location = self._details().get("Location", "")
        return next(
            (v for v in self._newest_first() if location.endswith(f"/{v.name}")), None
        )

    def _in_use(self, current: Version) -> set[str]:
        return {version.name for version in (current, self._live_version()) if version}
