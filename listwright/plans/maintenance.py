"""Ad hoc maintenance jobs for the stored tables. Pass a test-mode store to run on the test copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.config import Rules, Run
from listwright.operators import endpoints, preferences
from listwright.operators.suppression import get_suppressed_addresses
from listwright.plans.store import Store
from listwright.reports.quality import classify_contacts
from listwright.sources.csv_files import write_csv
from listwright.sources.tables import StoredTable
from listwright.sources.versions import VersionedFolder

ENDPOINT_KEEP_DAYS = 30


def launch_newsletter(store: Store, flag: str, seed_flag: str) -> None:
    """Add a newsletter column seeded from ``seed_flag``, and sync the test copy."""
    if flag not in store.preferences.read().columns:
        store.preferences.update(
            lambda stored: preferences.add_newsletter(stored, flag, seed_flag)
        )
    if not store.test:
        store.in_mode(test=True).preferences.replace(store.preferences.read())


def repair_preferences(store: Store) -> StoredTable:
    """Deduplicate the preferences by address into a separate table, and return that table.

    Rows without an address go to ``segments_quarantine``. The live table is unchanged until
    the result has been reviewed and ``apply_preference_repair`` is called.
    """
    deduplicated, missing_address = preferences.deduplicate_preferences(
        store.preferences.read()
    )
    store.table("segments_quarantine").replace(missing_address)
    repaired = store.table("segments_repaired")
    repaired.replace(deduplicated)
    return repaired


def apply_preference_repair(store: Store) -> None:
    """Deduplicate the current preference table and overwrite it with the result."""
    store.preferences.update(
        lambda stored: preferences.deduplicate_preferences(stored)[0].drop("n_rows")
    )


def stage_preferences(store: Store) -> str:
    """Write the preferences as CSV files for a warehouse bulk load, and return the output path."""
    with VersionedFolder(
        store.spark, store.path("segments_staged")
    ).new_version() as path:
        write_csv(preferences.encode_flags(store.preferences.read()), path)
    return path


def prune_endpoints(
    store: Store, run: Run, retention_days: int = ENDPOINT_KEEP_DAYS
) -> None:
    """Drop superseded imports, suppressed addresses and endpoints not imported in ``retention_days``."""
    suppressed = get_suppressed_addresses(store.read_lists())
    store.endpoints.update(
        lambda stored: endpoints.prune(stored, suppressed, run.day(-retention_days))
    )


def validate_contacts(
    store: Store, contacts: DataFrame, rules: Rules
) -> tuple[StoredTable, StoredTable]:
    """Write the valid email contacts, quarantine the rest, and return both tables."""
    classified = classify_contacts(contacts, rules)
    clean = store.table("contacts_clean")
    quarantine = store.table("contacts_quarantine")
    quarantine.replace(classified.filter(F.col("verdict") != "ok"))
    clean.replace(classified.filter(F.col("verdict") == "ok"))
    return clean, quarantine
