"""End-to-end tests for the daily job: readiness checks, restarts, test mode and backfills."""

import datetime as dt
from contextlib import contextmanager
from dataclasses import replace

import pytest

from listwright import Store, backfill, daily_refresh
from listwright.operators.crm import CrmTables
from listwright.operators.ledger import Status
from listwright.plans.daily import STEPS, OutOfOrderRunError, import_preferences
from listwright.plans.lists import ListGrowth
from listwright.plans.publish import published_members
from listwright.sources.files import Path
from listwright.sources.scan import CatalogTable, SchemaMismatchError
from listwright.sources.warehouse import build_source
from tests.support import (
    RUN,
    to_multiset,
    make_customer,
    make_event,
    get_file_mtimes,
    listed,
    rows,
    table,
    warehouse,
)

YESTERDAY = RUN.at - dt.timedelta(days=1)
UPSTREAM_RUN = {"job": "crm_load", "last_run_at": RUN.at}


class SimulatedFailure(Exception):
    """Failure injected by these tests."""


@pytest.fixture(scope="module")
def sources(spark):
    newsletters = {"daily": "nl_primary", "club": "nl_member"}
    return warehouse(
        spark,
        make_customer(1, "loyal@x"),
        make_customer(2, "new@x", activated_at=YESTERDAY),
        make_customer(3, "bounced@x"),
        make_customer(4, "missed@x", activated_at=YESTERDAY - dt.timedelta(days=1)),
        listed("unsubscribed", "old@x"),
        mail_events=[
            make_event(1, "unsubscribe", "Left@x", YESTERDAY),
            make_event(2, "hardbounce", "Bounced@x", RUN.at),
        ],
        dnc_sheet=[
            {"workbook": "a", "sheet_name": "Correos", "row_no": 2, "email": "asked@x"}
        ],
        segments=[
            {"email": "loyal@x", "nl_primary": False},
            # After a refresh, this row is a null-email opt-out, which would exclude every member.
            {"email": None, "nl_member": True, "member_changed_date": RUN.day(-9)},
        ],
        newsletters=[
            {
                "name": name,
                "flag_column": flag,
                "app_id": name,
                "segment_id": "s",
                "attribute": "a",
            }
            for name, flag in newsletters.items()
        ],
        endpoints=[{"app_id": "daily", "address": "stale@x", "imported_at": YESTERDAY}],
        run_ledger=[
            UPSTREAM_RUN,
            {"job": "audience_refresh", "last_run_at": YESTERDAY},
        ],
    )


@pytest.fixture(scope="module")
def clean_run(spark, sources, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("clean"), sources)
    return store, daily_refresh(sources, store, RUN)


def snapshot_store(store):
    tables = (
        *store.lists.values(),
        store.preferences,
        store.endpoints,
        store.definitions,
    )
    exports = (store.newsletter_exports, store.editorial_export)
    return [
        rows(output.read().drop("elapsed"))
        for output in (*tables, *exports, store.ledger)
    ]


@contextmanager
def power_cut(monkeypatch, should_fail):
    """Inject a failure after data is written but just before its commit marker is created."""
    original_create = Path.create

    def create_or_fail(path, text=""):
        if should_fail(str(path._path)):
            raise SimulatedFailure
        original_create(path, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Path, "create", create_or_fail)
        yield


def test_refresh_publishes_members_and_returns_report(clean_run):
    store, report = clean_run
    assert (report.status, tuple(report.steps)) == (Status.READY, STEPS)
    assert report.lists == {
        "unsubscribed": ListGrowth(1, 1, 2),
        "hard_bounced": ListGrowth(0, 1, 1),
        "do_not_contact": ListGrowth(0, 1, 1),
    }
    assert rows(published_members(store), "app_id", "address") == to_multiset(
        ("daily", "new@x"),
        *(("club", f"{name}@x") for name in ("loyal", "new", "missed")),
        *(
            ("app_editorial", f"{name}@x")
            for name in ("loyal", "new", "missed", "bounced")
        ),
    )


def test_same_day_rerun_writes_nothing(sources, clean_run):
    store, _ = clean_run
    mtimes_before = get_file_mtimes(store.root)
    later_run = replace(RUN, at=RUN.at + dt.timedelta(hours=5))
    assert daily_refresh(sources, store, later_run).status is Status.ALREADY_RAN
    assert get_file_mtimes(store.root) == mtimes_before


def test_stale_upstream_or_invalid_source_aborts_before_writing(
    spark, sources, tmp_path, caplog
):
    next_run = replace(RUN, at=RUN.at + dt.timedelta(days=1))
    assert not daily_refresh(sources, Store(spark, tmp_path, sources), next_run).steps
    assert "upstream_stale" in caplog.text
    with pytest.raises(KeyError, match="newsletters"):
        daily_refresh(
            sources.replacing(newsletters=None), Store(spark, tmp_path, sources), RUN
        )
    sources["segments"].drop("opted_out").createOrReplaceTempView("too_narrow")
    invalid_sources = sources.replacing(
        segments=build_source("segments", CatalogTable("too_narrow"))
    )
    with pytest.raises(SchemaMismatchError, match="opted_out is missing"):
        daily_refresh(invalid_sources, Store(spark, tmp_path, invalid_sources), RUN)
    assert not get_file_mtimes(tmp_path)


def test_recovery_from_failure_at_each_write_matches_clean_run(
    spark, sources, clean_run, tmp_path, monkeypatch
):
    folders = [
        *STEPS[:4],
        "segments",
        "newsletter_exports",
        "editorial_export",
        "endpoints",
        "segment_definitions",
        "run_ledger",
    ]
    for name in folders:
        store = Store(spark, tmp_path, sources)
        with power_cut(monkeypatch, lambda path: f"{tmp_path}/{name}/" in path):
            daily_refresh(sources, store, RUN)
        assert rows(store.ledger.read()) == rows(sources["run_ledger"])
        assert store.preferences.read().count() in (2, 5)
        assert store.definitions.read().isEmpty() == (name != "run_ledger")
    store = Store(spark, tmp_path, sources)
    daily_refresh(sources, store, RUN)
    assert snapshot_store(store) == snapshot_store(clean_run[0])


def test_delayed_restart_publishes_complete_new_batch(
    spark, sources, clean_run, tmp_path
):
    store = Store(spark, tmp_path, sources)
    assert (
        list(daily_refresh(sources, store, RUN, stop_after="endpoints").steps)[-1]
        == "endpoints"
    )
    daily_refresh(sources, store, replace(RUN, at=RUN.at + dt.timedelta(hours=2)))
    members = [
        rows(published_members(s), "app_id", "address") for s in (store, clean_run[0])
    ]
    assert members[0] == members[1]


def test_refreshes_preferences_reimported_after_partial_run(
    spark, sources, clean_run, tmp_path
):
    store = Store(spark, tmp_path, sources)
    for _ in range(2):
        import_preferences(sources, store)
        daily_refresh(sources, store, RUN, stop_after="preferences")
    assert rows(store.preferences.read()) == rows(clean_run[0].preferences.read())


def test_first_run_bootstraps_empty_store_and_next_run_continues(
    spark, sources, tmp_path
):
    new_sources = sources.replacing(run_ledger=table(spark, "run_ledger", UPSTREAM_RUN))
    store = Store(spark, tmp_path)
    assert daily_refresh(new_sources, store, RUN).status is Status.FIRST_RUN
    assert rows(store.preferences.read(), "nl_primary") == to_multiset(
        True, True, True, True
    )
    assert rows(store.ledger.read(), "job", "lang", "frequency") == to_multiset(
        ("audience_refresh", "Python", "Diaria")
    )

    next_run = replace(RUN, at=RUN.at + dt.timedelta(days=1))
    ledger_df = table(spark, "run_ledger", {**UPSTREAM_RUN, "last_run_at": next_run.at})
    report = daily_refresh(new_sources.replacing(run_ledger=ledger_df), store, next_run)
    assert (report.status, report.lists["unsubscribed"]) == (
        Status.READY,
        ListGrowth(1, 0, 1),
    )
    assert set(rows(store.endpoints.read(), "imported_at")) == {next_run.at}


def test_run_in_test_mode_copies_live_tables_without_modifying_them(
    spark, sources, tmp_path
):
    live_store = Store(spark, tmp_path, sources)
    live_store.preferences.replace(
        sources["segments"].selectExpr("*", "true AS nl_later")
    )
    live_store.ledger.replace(
        table(spark, "run_ledger", {**UPSTREAM_RUN, "job": "audience_refresh"})
    )
    test_store = live_store.in_mode(test=True)
    test_store.preferences.replace(table(spark, "segments", {"email": "outdated@x"}))
    mtimes_before = get_file_mtimes(tmp_path)

    report = daily_refresh(sources, live_store, replace(RUN, test=True))

    changed_paths = {
        path for path, _ in get_file_mtimes(tmp_path).items() - mtimes_before.items()
    }
    assert all(
        path.relative_to(tmp_path).parts[0].endswith("_test") for path in changed_paths
    )
    assert (
        test_store.preferences.read().columns == live_store.preferences.read().columns
    )
    assert "outdated@x" not in rows(test_store.preferences.read(), "email")
    assert "NO USAR - 2024-01-31 daily" in rows(
        test_store.definitions.read(), "segment_name"
    )
    assert report.cohorts == {
        "new_subscribers": 1,
        "secondary_starters": 0,
        "eligible_members": 4,
        "members_enrolled": 0,
    }


def test_backfill_resumes_from_first_incomplete_day(
    spark, sources, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path, sources)
    with power_cut(monkeypatch, lambda path: "2024-01-31" in path):
        backfill(sources, store, RUN, RUN.day(-1), RUN.date)
    assert rows(store.preferences.read().filter("hard_bounce")) == to_multiset()

    assert backfill(sources, store, RUN, RUN.day(-1), RUN.date) == [RUN.date]
    assert rows(store.preferences.read().filter("nl_primary"), "email") == to_multiset(
        "missed@x", "new@x"
    )
    assert rows(store.preferences.read().filter("hard_bounce"), "email") == to_multiset(
        "bounced@x"
    )


def test_out_of_order_backfill_is_rejected_before_writing(sources, clean_run):
    store, _ = clean_run
    mtimes_before = get_file_mtimes(store.root)
    with pytest.raises(
        OutOfOrderRunError, match="2024-01-29 cannot be backfilled after .* 2024-01-31"
    ):
        backfill(sources, store, RUN, RUN.day(-2), RUN.date)
    assert backfill(sources, store, RUN, RUN.date, RUN.date) == []
    assert get_file_mtimes(store.root) == mtimes_before


def test_backfill_joins_contract_lines_once_and_computes_entitlements_per_day(
    spark, tmp_path, monkeypatch
):
    tables = warehouse(
        spark,
        make_customer(1, valid_to=RUN.day(-1)),
        make_customer(2, valid_from=RUN.day(-1)),
    )
    store = Store(spark, tmp_path, tables)
    join = CrmTables.contract_lines
    calls = []
    monkeypatch.setattr(
        CrmTables, "contract_lines", lambda *args: calls.append(args) or join(*args)
    )
    backfill(tables, store, RUN, RUN.day(-2), RUN.date)
    assert len(calls) == 1
    daily_paths = sorted((tmp_path / "entitlements").iterdir())
    members = [
        rows(spark.read.parquet(str(path)).filter("eligible_member"), "email")
        for path in daily_paths
    ]
    assert members == [to_multiset("1@x"), to_multiset("1@x"), to_multiset("2@x")]


def test_reimport_reloads_preferences_from_source(spark, sources, clean_run, tmp_path):
    store = Store(spark, tmp_path, sources)
    store.preferences.replace(
        table(spark, "segments", {"email": "loyal@x", "nl_primary": True})
    )
    daily_refresh(sources, store, RUN, reimport=True, stop_after="preferences")
    assert rows(store.preferences.read()) == rows(clean_run[0].preferences.read())
