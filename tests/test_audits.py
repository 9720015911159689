"""Tests for the pre-send audits, using cases small enough to verify by hand."""

import datetime as dt

import pytest

from listwright import Store, daily_refresh
from listwright.queries import audits, previews, publishing, quality
from tests.support import (
    RUN,
    to_multiset,
    make_customer,
    make_event,
    listed,
    rows,
    table,
    warehouse,
)

YESTERDAY = RUN.at - dt.timedelta(days=1)
COUNT_COLUMNS = ("app_id", "n_before", "n_gained", "n_lost", "lost_share")


@pytest.fixture(scope="module")
def tables(spark):
    return warehouse(
        spark,
        make_customer(1, "stays@x"),
        make_customer(2, "left@x"),
        make_customer(3, "listed@x"),
        make_customer(4, status="TERMINADO", valid_to=RUN.day(-1)),
        listed("crm_blocked", "listed@x"),
        mail_events=[make_event(1, "unsubscribe", " Left@x", YESTERDAY)],
        segments=[
            {"email": "stays@x", "nl_primary": True, "nl_food": True},
            {"email": "left@x", "nl_primary": True},
        ],
        newsletters=[
            {
                "name": name,
                "flag_column": flag,
                "app_id": name,
                "segment_id": "s",
                "attribute": "a",
            }
            for name, flag in {
                "daily": "nl_primary",
                "food": "nl_food",
                "new": "nl_none",
            }.items()
        ],
        run_ledger=[
            {"job": "crm_load", "last_run_at": RUN.at},
            {"job": "audience_refresh", "last_run_at": YESTERDAY},
        ],
    )


@pytest.fixture(scope="module")
def after_a_run(spark, tables, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("store"), tables)
    daily_refresh(tables, store, RUN)
    return store.over(tables)


def test_leak_audit_flags_unsubscribed_recipients(spark, tables):
    assert rows(audits.suppression_leak_audit(spark, tables)) == to_multiset(
        ("daily", "left@x", "unsubscribed"), ("app_editorial", "left@x", "unsubscribed")
    )


def test_safeguards_remove_only_suppressed_recipients(spark, tables):
    assert rows(
        previews.safeguard_impact(spark, tables), *COUNT_COLUMNS
    ) == to_multiset(
        ("daily", 2, 0, 1, 0.5),
        ("food", 1, 0, 0, 0.0),
        ("new", 0, 0, 0, None),
        ("app_editorial", 2, 0, 1, 0.5),
    )


def test_segments_match_preferences_after_refresh(spark, after_a_run):
    assert publishing.segment_members(spark, after_a_run).count() == 5
    assert publishing.endpoint_reconciliation(spark, after_a_run).isEmpty()


def test_turnover_preview_detects_segments_emptied_by_null_email(spark, after_a_run):
    null_email_df = table(
        spark, "address_lists", {"list_name": "crm_bounced", "email": None}
    )
    turnover_df = previews.segment_turnover(
        spark, after_a_run.replacing(address_lists=null_email_df)
    )
    assert rows(turnover_df.filter("lost_share = 1"), "app_id") == to_multiset(
        "daily", "app_editorial"
    )


def test_overlap_includes_pairs_with_empty_audiences(spark, tables):
    assert rows(audits.audience_overlap(spark, tables)) == to_multiset(
        ("daily", "food", 2, 1, 1, 0.5),
        ("daily", "new", 2, 0, 0, 0.0),
        ("food", "new", 1, 0, 0, 0.0),
    )


def test_drop_reason_is_first_failed_rule_per_partner(spark, tables):
    assert rows(quality.subscriber_drop_reasons(spark, tables)) == to_multiset(
        (1, "subscriber"), (2, "subscriber"), (3, "crm_listed"), (4, "not_active")
    )
