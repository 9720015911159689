"""Tests for ad hoc maintenance jobs on stored tables."""

from pathlib import Path

import pytest

from listwright import Store
from listwright.plans import maintenance
from listwright.sources.csv_files import bulk_load
from tests.support import RUN, SCHEMAS, to_multiset, listed, rows, table, warehouse


@pytest.fixture
def store(spark, tmp_path):
    readers = [
        {
            "email": 'a,"b"\n@x',
            "nl_culture": True,
            "nl_food": False,
            "signup_date": RUN.date,
        },
        {"email": "c@x", "nl_culture": True, "opted_out": True},
        {"email": " C@x"},
        {"email": None},
    ]
    imports = [
        ("fresh@x", RUN.at),
        ("fresh@x", RUN.at.replace(day=2)),
        (" Left@x", RUN.at),
    ]
    imports.append(("stale@x", RUN.at.replace(year=2023)))
    endpoints = [
        {"app_id": "a", "address": email, "imported_at": ts} for email, ts in imports
    ]
    unsubscribed = listed("unsubscribed", "LEFT@x")
    return Store(
        spark,
        tmp_path,
        warehouse(spark, unsubscribed, segments=readers, endpoints=endpoints),
    )


def test_launch_newsletter_adds_column_to_live_and_test_tables_once(store):
    maintenance.launch_newsletter(store, "nl_weekend", "nl_culture")
    launch_version = store.preferences.latest()
    maintenance.launch_newsletter(store, "nl_weekend", "nl_food")
    assert store.preferences.latest() == launch_version
    assert rows(store.preferences.read(), "nl_weekend") == to_multiset(
        True, None, None, None
    )
    assert rows(store.in_mode(test=True).preferences.read()) == rows(
        store.preferences.read()
    )
    with pytest.raises(ValueError, match="must start with nl_"):
        maintenance.launch_newsletter(store, "weekend", "nl_culture")


def test_repair_quarantines_invalid_rows_and_preserves_live_table_until_applied(store):
    assert rows(maintenance.repair_preferences(store).read(), "n_rows") == to_multiset(
        1, 2
    )
    assert rows(store.table("segments_quarantine").read(), "email") == to_multiset(None)
    before_df = store.preferences.read()
    assert before_df.count() == 4
    maintenance.apply_preference_repair(store)
    after_df = store.preferences.read()
    assert (after_df.count(), after_df.columns) == (2, before_df.columns)


def test_repair_in_test_mode_replaces_only_test_table(store):
    test_store = store.in_mode(test=True)
    maintenance.apply_preference_repair(test_store)
    assert (
        test_store.preferences.read().count(),
        store.preferences.read().count(),
    ) == (2, 4)


def test_staged_preferences_round_trip_through_csv(store):
    staging_dir = maintenance.stage_preferences(store)
    csv_text = "".join(path.read_text() for path in Path(staging_dir).glob("*.csv"))
    assert '"a,""b""\n@x",,,,,,,,,1,0,,2024-01-31,,\n' in csv_text
    reloaded = store.table("reloaded", SCHEMAS["segments"])
    bulk_load(reloaded, staging_dir)
    assert rows(reloaded.read()) == rows(store.preferences.read())


def test_prune_endpoints_is_idempotent(store):
    for _ in range(2):
        maintenance.prune_endpoints(store, RUN)
        assert rows(store.endpoints.read(), "address", "imported_at") == to_multiset(
            ("fresh@x", RUN.at)
        )


def test_validate_contacts_routes_each_row_to_clean_or_quarantine_table(spark, store):
    # Synthetic malformed and edge-case addresses.
    verdict_by_email = {
        " Ñ@x ": "ok",
        "ñ" * 499 + "@x": "ok",
        "ñ" * 499 + "@xy": "too_long",
        None: "missing",
        "  ": "missing",
        RUN.rules.placeholder_address.upper(): "placeholder",
        "a@x, b@x": "several",
        "a@x\n": "white_space",
        "a @x": "white_space",
        "a\xa0@x": "white_space",
        "a@@x": "malformed",
        "@x": "malformed",
        "<a@x>": "malformed",
    }
    contacts_df = table(
        spark,
        "contacts",
        *({"email": e, "contact_type": "03"} for e in verdict_by_email)
    )
    clean, quarantine = maintenance.validate_contacts(store, contacts_df, RUN.rules)
    expected = list(verdict_by_email.items())
    assert rows(clean.read(), "raw_email", "verdict") == to_multiset(*expected[:2])
    assert rows(quarantine.read(), "raw_email", "verdict") == to_multiset(*expected[2:])
