"""Tests for publishing exports, endpoints and segments."""

import csv
import datetime as dt
from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

from listwright.config import Safeguards
from listwright.operators.endpoints import upsert_endpoints
from listwright.plans import publish
from listwright.plans.store import Store
from listwright.sources.tables import literal_table
from tests.support import (
    OPEN_FLAGS,
    RUN,
    make_addresses,
    to_multiset,
    rows,
    settings,
    get_shuffle_write_bytes,
    table,
)

EDITORIAL_HEADER = ["ChannelType", "Address", "Attributes.md5", "Attributes.includeId"]
NEWSLETTER_HEADER = [
    *EDITORIAL_HEADER,
    "Attributes.newsletter",
    "Attributes.tipo_usuario_img",
    "Attributes.tipo_usuario_url",
]


def make_catalogue(spark, **flags):
    entries = (
        {
            "name": name,
            "flag_column": flag,
            "app_id": name,
            "segment_id": "s",
            "attribute": "label",
        }
        for name, flag in flags.items()
    )
    return table(spark, "newsletters", *entries)


def make_store(spark, root, *emails, **columns):
    store = Store(spark, root)
    readers = ({"email": email, "nl_primary": True, **columns} for email in emails)
    store.preferences.replace(table(spark, "segments", *readers))
    return store


def read_csv_records(folder, expected_header):
    """Read a CSV directory as an external consumer would, validating each file's header."""
    records = []
    files = list(Path(folder).glob("*.csv"))
    assert files
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == expected_header
        records += data_rows
    return records


def test_exports_include_hash_token_and_banner(spark, tmp_path):
    email = "ana@example.com"
    email_md5 = "cdb9d6a1dddc375a09cc83e3001598dc"
    store = make_store(spark, tmp_path, email)
    publish.write_exports(
        store,
        make_addresses(spark, email),
        make_catalogue(spark, daily="nl_primary"),
        RUN,
    )

    partition_path = f"{store.newsletter_exports.latest().path}/newsletter=daily"
    banner = ["https://img.example/subscriber.png", "#"]
    assert read_csv_records(partition_path, NEWSLETTER_HEADER) == [
        [
            "EMAIL",
            email,
            email_md5,
            "342b5e7220b8e47f3a44252d1b915748",
            "label",
            *banner,
        ]
    ]
    assert read_csv_records(store.editorial_export.latest().path, EDITORIAL_HEADER) == [
        ["EMAIL", email, email_md5, "1c2e45aa046db6afa90e29a09143c70f"]
    ]


def test_malformed_addresses_round_trip_through_csv(spark, tmp_path):
    # Synthetic malformed addresses.
    emails = [
        "",
        " ",
        " a ",
        'a"b',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\ta",
        "a\\",
        "#a",
        "ñ😀",
    ]
    store = make_store(spark, tmp_path, *emails, None)
    publish.export_newsletters(
        store, make_addresses(spark), make_catalogue(spark, daily="nl_primary"), RUN
    )
    partition_path = f"{store.newsletter_exports.latest().path}/newsletter=daily"
    assert to_multiset(
        *(record[1] for record in read_csv_records(partition_path, NEWSLETTER_HEADER))
    ) == to_multiset(*emails)
    assert rows(store.newsletter_exports.read(), "address") == to_multiset(*emails)


def test_export_creates_partition_directory_for_empty_audience(spark, tmp_path):
    store = make_store(spark, tmp_path, "a@x")
    catalogue_df = make_catalogue(
        spark, **{"a/b: 5%": "nl_primary", "c/d: 5%": "nl_food", "e": "unknown"}
    )
    publish.export_newsletters(store, make_addresses(spark), catalogue_df, RUN)
    partition_paths = sorted(
        Path(store.newsletter_exports.latest().path).glob("newsletter=*")
    )
    assert [
        len(read_csv_records(path, NEWSLETTER_HEADER)) for path in partition_paths
    ] == [1, 0, 0]
    assert rows(store.newsletter_exports.read(), "newsletter") == to_multiset("a/b: 5%")


def test_stale_endpoints_are_retained_but_excluded_from_segment(spark, tmp_path):
    catalogue_df = make_catalogue(spark, daily="nl_primary")
    empty_df = make_addresses(spark)
    previous_run = replace(RUN, at=RUN.at - dt.timedelta(days=1))
    publish.publish(
        make_store(spark, tmp_path, "a", "b"), empty_df, catalogue_df, previous_run
    )
    store = make_store(spark, tmp_path, "b", "c", "c")
    publish.publish(store, empty_df, catalogue_df, RUN)

    assert rows(store.newsletter_exports.read(), "address") == to_multiset(
        "b", "c", "c"
    )
    assert rows(store.endpoints.read(), "address", "imported_at") == to_multiset(
        ("a", previous_run.at), ("b", RUN.at), ("c", RUN.at)
    )
    assert rows(publish.published_members(store), "address") == to_multiset("b", "c")


def test_repoint_segments_preserves_other_definitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    next_run = replace(RUN, at=RUN.at + dt.timedelta(days=1))
    publish.repoint_segments(
        store, make_catalogue(spark, daily="nl_primary", food="nl_food"), RUN
    )
    publish.repoint_segments(store, make_catalogue(spark, food="nl_food"), next_run)
    assert rows(store.definitions.read(), "segment_name") == to_multiset(
        "2024-01-31 daily", "2024-02-01 food", "2024-02-01 Newsletter Editorial"
    )


def test_editorial_export_applies_suppression_only_when_enabled(spark, tmp_path):
    for suppress, expected in [
        (False, to_multiset("a@x", "b@x")),
        (True, to_multiset("b@x")),
    ]:
        store = make_store(spark, tmp_path / str(suppress), "a@x", hard_bounce=True)
        run = replace(RUN, safeguards=Safeguards(suppress_editorial=suppress))
        publish.export_editorial(store, make_addresses(spark, "a@x", "b@x"), run)
        assert rows(store.editorial_export.read(), "address") == expected


def test_upsert_endpoints_preserves_input_hashes(spark, as_if_large):
    # Only the first value is the address's actual MD5 hash. The rest are dummy values.
    hashes = ["cdb9d6a1dddc375a09cc83e3001598dc", "other", "=", "", None]
    existing_rows, incoming_rows = (
        [
            (f"{app}{n}", "ana@example.com", address_md5)
            for n, address_md5 in enumerate(hashes)
        ]
        for app in "ab"
    )
    existing_rows += [(None, "ana@example.com", hashes[0]), ("b0", None, hashes[0])]
    schema = "app_id string, address string, address_md5 string"
    before_df = literal_table(
        spark, schema, [*existing_rows, ("b0", "ana@example.com", "replaced")]
    )
    after_df = upsert_endpoints(
        before_df, literal_table(spark, schema, incoming_rows * 2), RUN
    )
    assert rows(after_df, *before_df.columns) == to_multiset(
        *existing_rows, *incoming_rows
    )


def test_endpoint_import_and_segment_resolution_stay_within_shuffle_budget(
    spark, tmp_path
):
    email = F.format_string("reader%d@x.example", "id")
    flags = dict.fromkeys(OPEN_FLAGS, F.lit(True))
    readers_df = spark.range(5000).crossJoin(table(spark, "segments", {}))
    store = Store(spark, tmp_path)
    store.preferences.replace(
        readers_df.withColumns({"email": email, **flags}).drop("id")
    )
    catalogue_df = make_catalogue(spark, **{flag: flag for flag in flags})
    publish.publish(store, make_addresses(spark), catalogue_df, RUN)
    next_run = replace(RUN, at=RUN.at + dt.timedelta(days=1))
    publish.write_exports(store, make_addresses(spark), catalogue_df, next_run)

    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        publish.import_exports(store, catalogue_df, next_run)
        publish.repoint_segments(store, catalogue_df, next_run)
        members = publish.published_members(store).collect()
    assert len(members) == 5000 * len(flags)
    assert 0 < (get_shuffle_write_bytes(spark) - bytes_before) / len(members) < 80
