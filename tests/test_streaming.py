"""Streams end with the batch result, whatever the order, the repeats and the restarts."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from listwright import Store, Warehouse
from listwright.operators.endpoints import get_latest_imports
from listwright.operators.subscribers import get_activations
from listwright.sources.files import Path
from listwright.sources.tables import StoredTable
from listwright.streaming import audiences, monitoring, suppression
from listwright.streaming.feeds import read_feed
from tests.messy_tables import generate_messy_tables
from tests.support import (
    RUN,
    SCHEMAS,
    make_arrow_table,
    to_multiset,
    make_customer,
    make_event,
    rows,
    warehouse,
    write_tables,
)

TABLES = generate_messy_tables(seed=6)
EVENTS = list({row["event_id"]: row for row in TABLES["mail_events"]}.values())
TIMESTAMPED_EVENTS = [row for row in EVENTS if row["event_timestamp"]]
FORTNIGHT = dt.timedelta(days=14)
TICK = dt.timedelta(microseconds=1)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store", warehouse(spark, TABLES))


@pytest.fixture
def run_stream(spark, tmp_path, monkeypatch):
    """Feed rows to a job in three batches, with one crash just after it has stored something."""

    def run(name, start, *inputs, records=None):
        records = records or TABLES[name]
        feed = tmp_path / "feed"
        feed.mkdir()
        for number in range(3):
            pq.write_table(
                make_arrow_table(name, records[number::3]), feed / f"{number}.parquet"
            )
        stream = read_feed(spark, str(feed), SCHEMAS[name], files_per_batch=1)
        create = Path.create

        def create_and_crash(path, text=""):
            create(path, text)
            raise OSError("a crash made up for this test")

        crash = pytest.raises(StreamingQueryException, match="made up")
        with monkeypatch.context() as patch, crash:
            patch.setattr(Path, "create", create_and_crash)
            start(stream, *inputs, str(tmp_path / "checkpoint")).awaitTermination()
        start(stream, *inputs, str(tmp_path / "checkpoint")).awaitTermination()

    return run


def destinations(records, kind):
    of_kind = (row["destination"] for row in records if row["event_type"] == kind)
    return {address.lower() for address in of_kind if address is not None}


def recent_hard_bounces():
    recent = [
        row
        for row in TIMESTAMPED_EVENTS
        if row["event_timestamp"] >= RUN.rules.bounce_since
    ]
    return destinations(recent, "hardbounce")


def test_lists_gain_each_new_address_once(store, run_stream):
    before = {name: rows(table.read()) for name, table in store.lists.items()}
    run_stream("mail_events", suppression.grow_lists, store, RUN)
    assert {name: rows(table.read()) for name, table in store.lists.items()} == {
        "unsubscribed": before["unsubscribed"]
        | to_multiset(*destinations(EVENTS, "unsubscribe")),
        "hard_bounced": before["hard_bounced"] | to_multiset(*recent_hard_bounces()),
        "do_not_contact": before["do_not_contact"],
    }


def test_bounces_are_flagged_on_the_stored_rows(store, run_stream):
    run_stream("mail_events", suppression.flag_bounces, store, RUN.rules)
    bounced = recent_hard_bounces()
    expected = (
        (r["email"], r["email"] in bounced or r["hard_bounce"])
        for r in TABLES["segments"]
    )
    assert rows(store.preferences.read(), "email", "hard_bounce") == to_multiset(
        *expected
    )


def test_subscribers_are_announced_once(spark, store, run_stream):
    tables = warehouse(spark, TABLES)
    twice = TABLES["subscription_headers"] + TABLES["subscription_headers"][1:]
    announce = audiences.announce_subscribers
    run_stream("subscription_headers", announce, tables, store, RUN, records=twice)
    assert rows(audiences.newcomers(store).read()) == rows(get_activations(tables, RUN))


def test_the_latest_import_wins_whenever_it_arrives(store, run_stream):
    run_stream("endpoints", audiences.track_endpoints, store)
    expected = get_latest_imports(store.endpoints.read())
    assert rows(audiences.current_endpoints(store).read()) == rows(expected)


def test_each_event_counts_once_in_its_own_hour(store, run_stream):
    run_stream("mail_events", monitoring.count_hourly, store)
    n_events, n_late = Counter(), Counter()
    for row in TIMESTAMPED_EVENTS:
        hour = row["event_timestamp"].replace(minute=0, second=0, microsecond=0)
        key = (hour, row["app_id"] or "unknown", row["event_type"])
        n_events[key] += 1
        n_late[key] += row["arrived_at"] - row["event_timestamp"] > dt.timedelta(
            hours=1
        )
    expected = ((*key, n, n_late[key]) for key, n in n_events.items())
    assert rows(monitoring.hourly_counts(store).read()) == to_multiset(*expected)


def test_alerts_equal_a_search_through_all_pairs(store, run_stream):
    records = list(TABLES["mail_events"])
    for day in range(15):
        for gap in (-TICK, 0 * TICK, TICK, FORTNIGHT, FORTNIGHT + TICK):
            number, at = 1000 + len(records), dt.datetime(2023, 6, 1 + day)
            records.append(make_event(number, "unsubscribe", f"{number}@X", at))
            records.append(
                make_event(number + 1, "softbounce", f"{number}@x", at + gap)
            )

    run_stream("mail_events", monitoring.alert_on_late_mail, store, records=records)

    known = [
        (
            row["event_id"],
            row["event_type"],
            row["destination"].lower(),
            row["event_timestamp"],
        )
        for row in records
        if row["destination"] is not None and row["event_timestamp"]
    ]
    left = [(email, at) for _, kind, email, at in known if kind == "unsubscribe"]
    expected = {
        (number, email, at)
        for number, kind, email, at in known
        if kind in ("hardbounce", "softbounce")
        and any(who == email and when < at <= when + FORTNIGHT for who, when in left)
    }
    raised = monitoring.alerts(store).read()
    assert rows(raised, "event_id", "email", "bounced_at") == to_multiset(*expected)


def test_a_small_batch_reads_only_its_own_parts(spark, tmp_path, monkeypatch):
    moments = [RUN.at - dt.timedelta(days=2 * number) for number in range(40)]
    kinds = ("hardbounce", "unsubscribe")
    people = [
        make_customer(n, activated_at=dt.datetime(2019 + n % 5, 1, 1))
        for n in range(40)
    ]
    records = {
        "mail_events": [
            make_event(n, kinds[n % 2], f"{n // 2}@x", at)
            for n, at in enumerate(moments)
        ],
        "endpoints": [
            {"app_id": "a", "address": str(n), "imported_at": RUN.at} for n in range(40)
        ],
        "subscription_headers": [
            person["subscription_headers"][0] for person in people
        ],
    }
    tables = warehouse(
        spark, *people, segments=[{"email": f"{n}@x"} for n in range(40)]
    )
    store = Store(spark, tmp_path / "store", tables)
    streams = [
        ("mail_events", suppression.grow_lists, store, RUN),
        ("mail_events", suppression.flag_bounces, store, RUN.rules),
        ("mail_events", monitoring.count_hourly, store),
        ("mail_events", monitoring.alert_on_late_mail, store),
        ("endpoints", audiences.track_endpoints, store),
        ("subscription_headers", audiences.announce_subscribers, tables, store, RUN),
    ]

    def deliver(n_rows):
        for name, lot in records.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, lot[:n_rows]),
                tmp_path / name / f"{n_rows}.parquet",
            )
        for name, start, *inputs in streams:
            feed = read_feed(spark, str(tmp_path / name), SCHEMAS[name])
            start(feed, *inputs, str(tmp_path / start.__name__)).awaitTermination()

    def watched(table, parts=None):
        found = read(table, parts)
        parts_read[table.path] |= {file.split("/")[-2] for file in found.inputFiles()}
        return found

    deliver(40)
    read = StoredTable.read
    parts_read = defaultdict(set)
    monkeypatch.setattr(StoredTable, "read", watched)
    deliver(1)
    n_read = {
        path.rpartition("/")[2]: len(parts)
        for path, parts in parts_read.items()
        if parts
    }
    assert n_read == {
        "hard_bounced": 1,
        "segments": 1,
        "hourly_events_counted": 1,
        "mailed_after_unsubscribe": 2,
        "mailed_after_unsubscribe_evidence": 2,
        "current_endpoints": 1,
        "recipients_by_contract": 1,
        "mailboxes_by_partner": 1,
        "newcomers": 1,
    }


def test_the_recipient_index_is_built_once_for_each_load(spark, tmp_path):
    tables = Warehouse.from_folder(spark, write_tables(tmp_path, make_customer(1)))
    store = Store(spark, tmp_path / "store")
    for _ in range(2):
        _, mailboxes = audiences.get_or_build_recipient_index(tables, store, RUN)
    assert mailboxes.latest().number == 1
    write_tables(tmp_path, make_customer(1, "moved@x"))
    assert rows(
        audiences.get_or_build_recipient_index(tables, store, RUN)[1].read()
    ) == to_multiset((1, "moved@x"))
