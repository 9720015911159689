"""Tests for coverage intervals and daily totals against a brute-force list of covered days."""

import datetime as dt

from hypothesis import given
from hypothesis import strategies as st

from listwright.reports.coverage import compute_coverage_intervals, holders_per_day
from tests.support import RUN, to_multiset, make_customer, rows, warehouse

PERIODS = st.lists(
    st.tuples(st.integers(0, 5), st.integers(-30, 10), st.integers(-2, 6)),
    min_size=30,
    max_size=60,
)


def make_warehouse_with_lines(spark, periods):
    customers = (
        make_customer(customer_id, partner_id=partner, valid_from=start, valid_to=end)
        for customer_id, (partner, start, end) in enumerate(periods)
    )
    return warehouse(spark, *customers)


@given(periods=PERIODS)
def test_intervals_and_daily_totals_match_brute_force(spark, periods):
    tables = make_warehouse_with_lines(
        spark, [(p, RUN.day(start), RUN.day(start + n)) for p, start, n in periods]
    )
    covered = {(p, start + 1 + day) for p, start, n in periods for day in range(n)}

    intervals = []
    for partner, day in covered:
        if (partner, day - 1) not in covered:
            last_day = next(
                d for d in range(day, 99) if (partner, d + 1) not in covered
            )
            gap = min(
                (day - d - 1 for p, d in covered if p == partner and d < day),
                default=None,
            )
            intervals.append((partner, RUN.day(day), RUN.day(last_day), gap))
    assert rows(compute_coverage_intervals(tables, RUN.rules)) == to_multiset(
        *intervals
    )

    holders = {day: {p for p, d in covered if d == day} for day in range(-21, 1)}
    totals = (
        (
            RUN.day(day),
            len(holders[day]),
            len(holders[day] - holders[day - 1]),
            len(holders[day - 1] - holders[day]),
        )
        for day in range(-20, 1)
    )
    assert rows(
        holders_per_day(tables, RUN.rules, RUN.day(-20), RUN.date)
    ) == to_multiset(*totals)


def test_intervals_support_max_end_date(spark):
    periods = [
        (1, RUN.date, dt.date.max),
        (None, RUN.date, dt.date.max),
        (2, None, RUN.date),
    ]
    intervals_df = compute_coverage_intervals(
        make_warehouse_with_lines(spark, periods), RUN.rules
    )
    assert rows(intervals_df) == to_multiset((1, RUN.day(1), dt.date.max, None))
