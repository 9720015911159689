"""Streaming jobs that apply unsubscribes and bounces to suppression lists and preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listwright.config import Rules, Run
from listwright.operators import suppression
from listwright.operators.preferences import mark_bounced
from listwright.plans.store import Store
from listwright.streaming.feeds import start_foreach_batch


def grow_lists(
    events: DataFrame, store: Store, run: Run, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append new addresses to the unsubscribed and hard-bounce lists.

    The lists serve as the deduplication state, so entries added by the daily job are also taken
    into account. Each batch reads only the buckets for its own addresses.
    """

    def write_batch(candidates_df: DataFrame) -> None:
        for list_name in (suppression.UNSUBSCRIBED, suppression.HARD_BOUNCED):
            table = store.lists[list_name]
            entries_df = suppression.get_list_entries(candidates_df, list_name)
            existing_df = table.read(table.parts_of(entries_df))
            table.append(
                suppression.find_missing_entries(
                    entries_df, existing_df, run.safeguards
                )
            )

    candidate_stream_df = suppression.get_event_candidates(events, run.rules)
    return start_foreach_batch(candidate_stream_df, write_batch, checkpoint, every)


def flag_bounces(
    events: DataFrame,
    store: Store,
    rules: Rules,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Set the ``hard_bounce`` flag in the preference table, rewriting only the affected buckets."""

    def write_batch(bounces_df: DataFrame) -> None:
        store.preferences.merge(bounces_df, mark_bounced)

    return start_foreach_batch(
        suppression.get_recent_hard_bounces(events, rules),
        write_batch,
        checkpoint,
        every,
    )
