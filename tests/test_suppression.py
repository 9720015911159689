"""Tests for adding addresses to the suppression lists."""

import datetime as dt

from listwright.config import Rules, Safeguards
from listwright.operators import suppression
from listwright.operators.joins import unseen
from listwright.plans.lists import ListGrowth, grow_lists
from listwright.plans.store import Store
from listwright.queries.suppression import soft_bounce_escalation
from tests.support import (
    RUN,
    make_addresses,
    to_multiset,
    make_event,
    get_file_mtimes,
    listed,
    rows,
    table,
    warehouse,
)


def test_addresses_are_lowercased_but_not_trimmed_and_entries_match_exactly(spark):
    emails = ["A@x", "a@x", "B@x", " b@x", "C@X", "", "Ñ@x", None]
    events_df = table(
        spark,
        "mail_events",
        *(make_event(1, "unsubscribe", email, None) for email in emails)
    )
    new_df = unseen(
        suppression.get_unsubscribes(events_df),
        make_addresses(spark, "b@x", "C@X", None),
    )
    assert rows(new_df) == to_multiset("a@x", " b@x", "c@x", "", "ñ@x")


def test_hard_bounce_cutoff_is_inclusive(spark):
    cutoff = RUN.rules.bounce_since
    events_df = table(
        spark,
        "mail_events",
        make_event(1, "hardbounce", "at@x", cutoff),
        make_event(2, "hardbounce", "before@x", cutoff - dt.timedelta(microseconds=1)),
        make_event(3, "hardbounce", "undated@x", None),
        make_event(4, "softbounce", "soft@x", cutoff),
    )
    assert rows(
        suppression.get_recent_hard_bounces(events_df, RUN.rules)
    ) == to_multiset("at@x")
    assert rows(suppression.get_recent_hard_bounces(events_df, Rules())) == to_multiset(
        "at@x", "before@x", "undated@x"
    )


def test_list_updates_are_append_only_and_idempotent(spark, tmp_path):
    existing_lists = listed("unsubscribed", "a@x", "a@x", None), listed(
        "hard_bounced", "b@x"
    )
    events = [
        make_event(1, "unsubscribe", email, RUN.at) for email in ("a@x", "b@x", "B@x")
    ]
    tables = warehouse(spark, *existing_lists, mail_events=events)
    store = Store(spark, tmp_path, tables)
    candidates = suppression.get_candidates(tables, RUN.rules)

    assert grow_lists(store, candidates)["unsubscribed"] == ListGrowth(3, 1, 4)
    assert rows(store.lists["unsubscribed"].read()) == to_multiset(
        "a@x", "a@x", None, "b@x"
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert grow_lists(store, candidates)["unsubscribed"] == ListGrowth(4, 0, 4)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_missing_lists_are_created_even_with_nothing_to_add(spark, tmp_path):
    store = Store(spark, tmp_path)
    grow_lists(store, suppression.get_candidates(warehouse(spark), RUN.rules))
    for list_table in store.lists.values():
        assert list_table.exists() and list_table.read().columns == ["email"]


def test_strict_safeguards_deduplicate_on_normalized_address(spark, tmp_path):
    events = [
        make_event(1, "unsubscribe", email, RUN.at)
        for email in ("ana@x", " ana@x ", "Bo@x ", "bo@x")
    ]
    tables = warehouse(spark, listed("unsubscribed", "Ana@x"), mail_events=events)
    store = Store(spark, tmp_path, tables)
    grow_lists(
        store, suppression.get_candidates(tables, RUN.rules), Safeguards.strict()
    )
    assert rows(store.lists["unsubscribed"].read()) == to_multiset("Ana@x", "bo@x")


def test_escalates_address_with_soft_bounces_on_three_of_fourteen_days(spark):
    bounce_days = {
        "Edge@x": (1, 2, 14, 30),
        "slow@x": (1, 2, 15),
        "busy@x": (1, 1, 2),
        "listed@x": (1, 2, 3),
        "logged@x": (1, 2, 3),
        None: (1, 2, 3),
    }
    events = [
        make_event(1, "softbounce", email, dt.datetime(2024, 1, d))
        for email in bounce_days
        for d in bounce_days[email]
    ]
    events += [
        make_event(2, "hardbounce", "Logged@x", RUN.at),
        make_event(3, "softbounce", "busy@x", None),
    ]
    tables = warehouse(
        spark, listed("hard_bounced", "listed@x", "Edge@x", None), mail_events=events
    )
    assert rows(soft_bounce_escalation(spark, tables)) == to_multiset(
        ("edge@x", dt.date(2024, 1, 14), dt.date(2024, 1, 30), 4)
    )
