"""Access to a run's input tables by name."""

from __future__ import annotations

from collections.abc import Mapping
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from listwright.sources import schemas
from listwright.sources.files import Path
from listwright.sources.scan import Folder, Location, Source
from listwright.sources.workbooks import Workbooks


def build_source(name: str, location: Location, **options: object) -> Source:
    """Build the source definition for a known table at the given location."""
    keep_undeclared = name in schemas.OPEN_TABLES or isinstance(location, Workbooks)
    return Source(
        location, schemas.TABLES[name], keep_undeclared=keep_undeclared, **options
    )


def build_folder_sources(base_dir: str) -> dict[str, Source]:
    """Build a source for each known table at ``<base_dir>/<name>.parquet``."""
    return {
        name: build_source(name, Folder(f"{str(base_dir).rstrip('/')}/{name}.parquet"))
        for name in schemas.TABLES
    }


class Warehouse:
    """A registry of lazily loaded input tables, each backed by a source or a DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Source | DataFrame],
        *,
        test: bool = False,
        verify: bool = True,
    ) -> None:
        self.spark = spark
        self._tables = dict(tables)
        self._opened = {
            name: table
            for name, table in tables.items()
            if isinstance(table, DataFrame)
        }
        self._scan_settings = {"test": test, "verify": verify}
        # Scope a source's scratch copy to this object, not to the step that first reads it.
        self._context = copy_context()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, base_dir: str, *, verify: bool = True
    ) -> Warehouse:
        """Create a warehouse that reads each table from ``<base_dir>/<name>.parquet``."""
        return cls(spark, build_folder_sources(base_dir), verify=verify)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        return self._opened[name]

    def source(self, name: str) -> Source:
        """Return a table's source definition."""
        if not isinstance(self._tables.get(name), Source):
            raise KeyError(f"no source is configured for the table {name}")
        return self._tables[name]

    def require(self, *names: str) -> None:
        """Load tables eagerly so a missing or changed table fails the job before it writes."""
        for name in names:
            if name not in self._opened:
                scan = self.source(name).scan
                self._opened[name] = self._context.run(
                    scan, self.spark, **self._scan_settings
                )

    def replacing(self, **overrides: Source | DataFrame | None) -> Warehouse:
        """Return a copy with the given tables overridden. Passing None removes a table."""
        merged = {**self._tables, **overrides}
        tables = {name: table for name, table in merged.items() if table is not None}
        warehouse = Warehouse(self.spark, tables, **self._scan_settings)
        warehouse._opened |= {
            name: df for name, df in self._opened.items() if name not in overrides
        }
        return warehouse

    def stamps(self, *names: str) -> list[tuple[int, int]]:
        """Return a fingerprint for each named directory-backed table, used to detect reloads."""
        sources = (
            table for name in names if isinstance(table := self._tables[name], Source)
        )
        folders = (
            source.location for source in sources if isinstance(source.location, Folder)
        )
        return [Path(self.spark, folder.path).stamp() for folder in folders]

    def reopened(self) -> Warehouse:
        """Return a copy that picks up files added since the tables were loaded."""
        return Warehouse(self.spark, self._tables, **self._scan_settings)
