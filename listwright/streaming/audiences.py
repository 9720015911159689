"""Streaming jobs that process new contracts and endpoint imports."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listwright.config import Run
from listwright.operators import subscribers
from listwright.operators.endpoints import get_latest_imports
from listwright.operators.ledger import last_run_at
from listwright.plans.store import Store
from listwright.sources import schemas
from listwright.sources.scratch import materialize
from listwright.sources.tables import (
    StoredTable,
    partition_by_hash,
    partition_by_period,
)
from listwright.sources.warehouse import Warehouse
from listwright.streaming.feeds import append_new_rows, start_foreach_batch

# New subscribers are partitioned into quarter-length periods.
_NEW_SUBSCRIBER_DAYS = 91

_INDEXED_TABLES = ("subscription_lines", "contacts", "partners", "address_lists")


def newcomers(store: Store) -> StoredTable:
    """Return the table of new subscribers."""
    partitioning = partition_by_period("activated_on", _NEW_SUBSCRIBER_DAYS)
    return store.table(
        "newcomers", "activated_on date, email string", partitioning=partitioning
    )


def current_endpoints(store: Store) -> StoredTable:
    """Return the table holding the latest import for each endpoint."""
    partitioning = partition_by_hash("app_id", "address")
    return store.table(
        "current_endpoints", schemas.ENDPOINTS, partitioning=partitioning
    )


def announce_subscribers(
    headers: DataFrame,
    tables: Warehouse,
    store: Store,
    run: Run,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the activation dates and addresses of incoming primary contracts to ``newcomers``.

    Each batch reads only the matching buckets of the index from ``get_or_build_recipient_index``.
    A contract's lines and contacts must already be loaded when its header arrives.
    """

    def write_batch(contracts_df: DataFrame) -> None:
        recipients, mailboxes = get_or_build_recipient_index(tables, store, run)
        recipients_df = recipients.read(recipients.parts_of(contracts_df))
        dates_df = materialize(
            subscribers.get_activation_dates(contracts_df, recipients_df)
        )
        addresses_df = subscribers.get_activated_addresses(
            dates_df, mailboxes.read(mailboxes.parts_of(dates_df))
        )
        target_table = newcomers(store)
        append_new_rows(target_table, addresses_df, target_table.parts_of(dates_df))

    activated_df = subscribers.get_activated_contracts(
        tables.replacing(subscription_headers=headers), run
    )
    return start_foreach_batch(activated_df, write_batch, checkpoint, every)


def get_or_build_recipient_index(
    tables: Warehouse, store: Store, run: Run
) -> tuple[StoredTable, StoredTable]:
    """Return the tables of recipients (bucketed by contract) and mailboxes (bucketed by partner).

    Both are rebuilt when the rules change or the CRM data is reloaded. Reloads are detected from
    the source directories' fingerprints or the upstream job's ledger entry.
    """
    ledger = store.whole_ledger(tables.reopened())
    source_fingerprint = tables.stamps(*_INDEXED_TABLES), last_run_at(
        ledger, run.schedule.upstream_job
    )
    label = sha256(
        repr((source_fingerprint, run.rules, run.safeguards)).encode()
    ).hexdigest()[:16]
    recipients = store.table(
        "recipients_by_contract", partitioning=partition_by_hash("header_id")
    )
    mailboxes = store.table(
        "mailboxes_by_partner", partitioning=partition_by_hash("partner_id")
    )
    if not mailboxes.is_at(label):
        crm_tables = tables.reopened()
        recipients.replace(
            subscribers.recipients_by_contract(crm_tables, run).distinct(), label
        )
        mailboxes.replace(subscribers.get_mailable_addresses(crm_tables, run), label)
    return recipients, mailboxes


def track_endpoints(
    imports: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert imports into ``current_endpoints``, keeping the latest regardless of arrival order."""

    def merge_imports(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_imports(existing_df.unionByName(incoming_df))

    def write_batch(batch_df: DataFrame) -> None:
        current_endpoints(store).merge(batch_df, merge_imports)

    return start_foreach_batch(imports, write_batch, checkpoint, every)
