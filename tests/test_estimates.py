"""Tests that approximate queries match exact results within their documented error bounds."""

import math
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from listwright.queries import estimates
from listwright.queries.history import DATED_EVENTS_SQL
from listwright.queries.publishing import AUDIENCE_ROWS_SQL, SUPPRESSED_ADDRESSES_SQL
from listwright.reports import screening
from listwright.sources.tables import StoredTable
from tests.support import to_multiset, connect_duckdb, rows


def run_reference_sql(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def assert_counts_are_close(actual_df, expected):
    """Assert that the two leading key columns match and the counts are within tolerance."""
    actual = sorted(map(tuple, actual_df.collect()))
    assert [row[:2] for row in actual] == [row[:2] for row in sorted(expected)]
    for row, expected_row in zip(actual, sorted(expected)):
        for estimate, count in zip(row[2:], expected_row[2:], strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_audience_reach(spark, any_size_folder):
    sql = f"""
        SELECT a.name, b.name, count(DISTINCT email)
        FROM newsletters a JOIN newsletters b ON a.name <= b.name
        LEFT JOIN ({AUDIENCE_ROWS_SQL}) ON newsletter IN (a.name, b.name) GROUP BY ALL
    """
    actual_df = estimates.audience_reach_approx(spark, any_size_folder)
    assert_counts_are_close(actual_df, run_reference_sql(any_size_folder, sql))


def test_event_reach(spark, any_size_folder):
    sql = f"""
        WITH dated AS ({DATED_EVENTS_SQL})
        SELECT event_type, day, count(DISTINCT address) FILTER (event_date = day),
               count(DISTINCT address)
        FROM (SELECT DISTINCT event_type, event_date AS day FROM dated)
        JOIN dated USING (event_type)
        WHERE event_date BETWEEN day - 6 AND day GROUP BY ALL
    """
    actual_df = estimates.event_reach_approx(spark, any_size_folder)
    assert_counts_are_close(actual_df, run_reference_sql(any_size_folder, sql))


def test_heavy_hitters(spark, any_size_folder):
    sql = """
        SELECT lower(destination) FROM mail_events
        WHERE event_type = 'hardbounce' AND contains(destination, '@')
    """
    bounced = [address for (address,) in run_reference_sql(any_size_folder, sql)]
    counts = Counter(("address", address) for address in bounced)
    counts.update(("domain", address.rpartition("@")[2]) for address in bounced)
    expected = ((*item, n) for item, n in counts.items() if 100 * n >= len(bounced))
    assert rows(
        estimates.bounce_heavy_hitters_approx(spark, any_size_folder)
    ) == to_multiset(*expected)


def test_delay_quantiles(spark, any_size_folder):
    sql = """
        SELECT event_type, list_sort(list((epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1e6))
        FROM (SELECT DISTINCT * FROM mail_events WHERE event_timestamp IS NOT NULL) GROUP BY ALL
    """
    delays = dict(run_reference_sql(any_size_folder, sql))
    actual = estimates.event_delay_quantiles_approx(spark, any_size_folder).collect()
    assert to_multiset(*(row[:2] for row in actual)) == to_multiset(
        *product(delays, (50, 90, 99))
    )
    for event_type, percentile, n, estimate in actual:
        assert n == len(delays[event_type])
        low = max(math.floor((percentile / 100 - 0.005) * n), 1)
        high = min(math.ceil((percentile / 100 + 0.005) * n), n)
        assert (
            delays[event_type][low - 1] - 0.001
            <= estimate
            <= delays[event_type][high - 1] + 0.001
        )


def test_suppression_screen_has_no_false_negatives(spark, any_size_folder):
    sql = f"""
        SELECT DISTINCT lower(trim(email, ' ')) AS reader, reader IN ({SUPPRESSED_ADDRESSES_SQL})
        FROM segments WHERE email IS NOT NULL
    """
    is_suppressed = dict(run_reference_sql(any_size_folder, sql))
    actual = estimates.suppression_screen_approx(spark, any_size_folder).collect()
    assert sorted(row.email for row in actual) == sorted(is_suppressed)
    confusion_matrix = Counter(
        (is_suppressed[email], predicted) for email, predicted in actual
    )
    assert confusion_matrix.keys() <= {(True, True), (False, True), (False, False)}
    assert confusion_matrix[False, True] <= 0.005 * confusion_matrix[False, False] + 5


@pytest.mark.parametrize("n_listed", [0, 1, 33, 100_000])
def test_bloom_filter_is_compact_and_stores_no_plaintext_addresses(
    spark, tmp_path, n_listed
):
    listed_df = spark.range(n_listed).select(
        F.format_string("%d@post.example", "id").alias("email")
    )
    bloom_table = StoredTable(spark, str(tmp_path))
    bloom_table.replace(screening.build_bloom_filter(listed_df))
    content = b"".join(
        path.read_bytes() for path in Path(bloom_table.latest().path).iterdir()
    )
    assert len(content) <= 4 * n_listed + 4096
    assert b"post.example" not in content
    assert (
        screening.probe_bloom_filter(listed_df, bloom_table.read())
        .filter("maybe_listed")
        .count()
        == n_listed
    )
