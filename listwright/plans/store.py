"""Job state persisted between runs, under a single root directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions.addresses import normalize_address
from listwright.operators import entitlements
from listwright.operators.endpoints import DEFINITION_SCHEMA
from listwright.operators.joins import union_all
from listwright.operators.suppression import (
    SOFT_BOUNCE_SCHEMA,
    SUPPRESSION_LISTS,
    get_list_entries,
)
from listwright.sources import schemas
from listwright.sources.exports import EditorialExport, NewsletterExports
from listwright.sources.files import Path
from listwright.sources.scan import conform_to_schema
from listwright.sources.shared_tables import SharedTable
from listwright.sources.tables import StoredTable, partition_by_hash, literal_table
from listwright.sources.warehouse import Warehouse

TEST_SUFFIX = "_test"

# Tables that can be stored in the catalog so other jobs can read and modify them.
SHAREABLE_TABLES = (*SUPPRESSION_LISTS, "segments", "run_ledger")


class Store:
    """Tables managed by the jobs. Each has a test counterpart with a ``_test`` suffix.

    Until a table is first written, reads fall back to the table of the same name in ``adopt_from``,
    so an existing installation needs no migration. With no fallback, the table starts empty.

    ``shared`` maps names in ``SHAREABLE_TABLES`` to catalog tables. Each is both source and target:
    every run reads its current state and writes back to it. Its test table stays under the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        adopt_from: Warehouse | None = None,
        *,
        shared: Mapping[str, str] | None = None,
        test: bool = False,
    ) -> None:
        self._shared = dict(shared or {})
        if unsupported := self._shared.keys() - SHAREABLE_TABLES:
            raise ValueError(
                f"{', '.join(sorted(unsupported))} cannot be kept in the catalog"
            )
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.test = test
        self._adopt_from = adopt_from

        # Hash the normalized address so its variants share a partition however lists are matched.
        address_partitioning = partition_by_hash(normalize_address("email"))
        self.lists = {
            name: self.table(
                name,
                "email string",
                initial=partial(self._initial_list, name),
                partitioning=address_partitioning,
            )
            for name in SUPPRESSION_LISTS
        }
        self.preferences = self.table(
            "segments",
            initial=partial(self._initial, "segments"),
            partitioning=address_partitioning,
        )
        self.endpoints = self.table(
            "endpoints", initial=partial(self._initial, "endpoints")
        )
        self.ledger = self.table(
            "run_ledger",
            schemas.RUN_LEDGER,
            initial=partial(self._initial, "run_ledger"),
        )
        self.entitlements = self.table("entitlements", entitlements.ENTITLEMENT_SCHEMA)
        self.definitions = self.table("segment_definitions", DEFINITION_SCHEMA)
        self.soft_bounced = self.table("soft_bounced", SOFT_BOUNCE_SCHEMA)
        self.workbook_problems = self.table(
            "workbook_problems", "workbook string, problem string"
        )
        self.newsletter_exports = NewsletterExports(
            spark, self.path("newsletter_exports")
        )
        self.editorial_export = EditorialExport(spark, self.path("editorial_export"))

    def in_mode(self, *, test: bool) -> Store:
        """Return a store for either the live tables or the test tables."""
        return Store(
            self.spark, self.root, self._adopt_from, shared=self._shared, test=test
        )

    def path(self, name: str) -> str:
        """Return the path of the named table or directory."""
        return f"{self.root}/{name}{TEST_SUFFIX if self.test else ''}"

    def table(
        self, name: str, schema: str | None = None, **options: Any
    ) -> StoredTable:
        """Return a handle to the named table, which may not have been written yet."""
        if name in self._shared and not self.test:
            catalog_table = self._shared[name]
            initial = options.get("initial")
            return SharedTable(
                self.spark, catalog_table, self.path(name), schema, initial=initial
            )
        return StoredTable(self.spark, self.path(name), schema, **options)

    def read_lists(self) -> DataFrame:
        """Union the suppression lists into one DataFrame of ``list_name`` and ``email``."""
        return union_all(
            table.read().select(F.lit(name).alias("list_name"), "email")
            for name, table in self.lists.items()
        )

    def require_usable(self) -> None:
        """Validate externally created tables so that a job fails fast, before any write."""
        conform_to_schema(
            self.preferences.read(), schemas.PREFERENCES, "the preference table"
        )
        self.endpoints.read()
        for table in (*self.lists.values(), self.preferences, self.ledger):
            if isinstance(table, SharedTable):
                table.require_replaceable()

    def over(self, sources: Warehouse) -> Warehouse:
        """Return the source tables, overridden by the tables this store manages."""
        crm_lists = sources["address_lists"].filter(
            ~F.col("list_name").isin(*SUPPRESSION_LISTS)
        )
        return sources.replacing(
            address_lists=crm_lists.unionByName(self.read_lists()),
            segments=self.preferences.read(),
            endpoints=self.endpoints.read(),
            run_ledger=self.whole_ledger(sources),
            segment_definitions=(
                self.definitions.read() if self.definitions.exists() else None
            ),
        )

    def whole_ledger(self, sources: Warehouse) -> DataFrame:
        """Return the live ledger. Unless it is shared, union in the one other jobs write to."""
        ledger = self.in_mode(test=False).ledger
        if "run_ledger" not in sources or (
            isinstance(ledger, SharedTable) and ledger.exists()
        ):
            return ledger.read()
        return ledger.read().unionByName(sources["run_ledger"])

    def superseded(self) -> list[str]:
        """List the paths of superseded table and export versions, which new reads no longer use."""
        names = sorted(Path(self.spark, self.root).names())
        live_store = self.in_mode(test=False)
        tables = (live_store.table(name) for name in names)
        return [path for table in tables for path in table.superseded()]

    def _initial(self, name: str) -> DataFrame:
        if self._adopt_from is not None and name in self._adopt_from:
            return self._adopt_from[name]
        schema = schemas.NEW_PREFERENCES if name == "segments" else schemas.TABLES[name]
        return literal_table(self.spark, schema)

    def _initial_list(self, name: str) -> DataFrame:
        return get_list_entries(self._initial("address_lists"), name)
