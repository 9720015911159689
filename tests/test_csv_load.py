"""Tests for bulk loading staged CSV files. The malformed files are synthetic."""

import csv
import datetime as dt
import random

import pytest

from listwright.sources.csv_files import RejectedBatchError, bulk_load
from listwright.sources.tables import StoredTable
from tests.support import to_multiset, rows


@pytest.fixture
def target(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), "email string, flag boolean, day date"
    )


def stage_csv_files(folder, *contents):
    folder.mkdir()
    for i, content in enumerate(contents):
        (folder / f"{i}.csv").write_bytes(content.encode())
    return str(folder)


def test_maps_columns_by_position_and_pads_short_rows(target, tmp_path):
    files = (
        'day,x,email\na,1,2024-01-31\n" b,""\n",0\n',
        "other\r\nc\r\n,,\r\n",
        "only a header",
    )
    bulk_load(target, stage_csv_files(tmp_path / "batch", *files))
    assert rows(target.read()) == to_multiset(
        ("a", True, dt.date(2024, 1, 31)),
        (' b,"\n', False, None),
        ("c", None, None),
        (None, None, None),
    )


@pytest.mark.parametrize(
    "row, fault",
    [
        ("b,1,2024-01-31,x", "surplus field"),
        ("b,1,2024-01-31,", "surplus field"),
        ('"b,\n",,,,x', "surplus field"),
        ("b,maybe", "unreadable value 'maybe' for flag"),
        ("b,1,2024-02-30", "unreadable value '2024-02-30' for day"),
        ("b,1,2024", "unreadable value '2024' for day"),
        ('"b,1', "quote left open"),
    ],
)
def test_malformed_row_rejects_entire_batch(target, tmp_path, row, fault):
    bulk_load(target, stage_csv_files(tmp_path / "good", "header\nearlier\n"))
    with pytest.raises(RejectedBatchError, match=f"{fault}.* in .*/bad/1.csv"):
        bulk_load(
            target,
            stage_csv_files(tmp_path / "bad", "header\na\n", f"header\na\n{row}\nc\n"),
        )
    assert rows(target.read(), "email") == to_multiset("earlier")


def test_labelled_batch_load_is_idempotent(target, tmp_path):
    batch_dir = stage_csv_files(tmp_path / "batch", "header\na\n")
    bulk_load(target, batch_dir, "monday")
    bulk_load(target, batch_dir, "monday")
    assert rows(target.read(), "email") == to_multiset("a")


def test_large_file_with_special_characters_and_short_rows_round_trips(
    target, tmp_path
):
    rng = random.Random(0)
    values = [
        "".join(rng.choices('a ,"\n\t\\#ñ', k=rng.randint(1, 60)))
        for _ in range(80_000)
    ]
    with open(tmp_path / "long.csv", "w", newline="", encoding="utf-8") as file:
        records = ([value, "1"][: rng.randint(1, 2)] for value in ["header", *values])
        csv.writer(file, lineterminator="\n").writerows(records)
    bulk_load(target, str(tmp_path / "long.csv"))
    assert rows(target.read(), "email") == to_multiset(*values)
