"""Tests for subscriber eligibility rules."""

import datetime as dt
from dataclasses import replace

from listwright.config import Rules, Safeguards
from listwright.operators.subscribers import NEW, SECONDARY, STARTER, get_subscribers
from tests.support import RUN, to_multiset, make_customer, listed, rows, warehouse


def test_excludes_customers_when_any_rule_is_false_or_null(spark):
    violations = [
        {"email": "no.at.sign"},
        {"is_active": "y"},
        {"is_default": None},
        {"contact_type": "3"},
        {"person_type": "J"},
        {"product": "plan standard"},
        {"doc_state": "DR"},
        {"status": "Activo"},
        {"subscription_type": "EXCLUDED"},
        {"subscription_type": None},
        {"header_id": None},
    ]
    ineligible = [
        make_customer(10 + i, **violation) for i, violation in enumerate(violations)
    ]
    expired = make_customer(3, valid_to=RUN.day(-9), person_type="M")
    tables = warehouse(
        spark, make_customer(1, " A@X "), make_customer(2, "a@x"), expired, *ineligible
    )
    assert rows(get_subscribers(tables, RUN)) == to_multiset("a@x", "3@x")


def test_crm_lists_match_raw_address_unless_normalized(spark):
    customers = (
        make_customer(1, "a@x"),
        make_customer(2, "B@x"),
        make_customer(3, "c@x"),
        make_customer(4, "d@x"),
    )
    tables = warehouse(spark, *customers, listed("crm_bounced", "a@x", "b@x", " C@x"))
    assert rows(get_subscribers(tables, RUN)) == to_multiset("b@x", "c@x", "d@x")
    normalized_run = replace(RUN, safeguards=Safeguards(normalize_exclusions=True))
    assert rows(get_subscribers(tables, normalized_run)) == to_multiset("d@x")


def test_null_exclusion_empties_primary_cohort_unless_ignored(spark):
    tables = warehouse(spark, make_customer(1), listed("crm_blocked", None))
    assert rows(get_subscribers(tables, RUN)) == to_multiset()
    ignore_nulls_run = replace(RUN, safeguards=Safeguards(ignore_null_exclusions=True))
    assert rows(get_subscribers(tables, ignore_nulls_run)) == to_multiset("1@x")


def test_new_cohort_requires_activation_within_lookback_window(spark):
    timestamps = [
        "2024-01-29 23:59:59",
        "2024-01-30",
        "2024-01-30 23:59:59.999999",
        "2024-01-31",
    ]
    customers = (
        make_customer(i, activated_at=dt.datetime.fromisoformat(ts))
        for i, ts in enumerate(timestamps)
    )
    tables = warehouse(spark, *customers)
    assert rows(get_subscribers(tables, RUN, NEW)) == to_multiset("1@x", "2@x")
    two_day_lookback_run = replace(RUN, rules=Rules(lookback_days=2))
    assert rows(get_subscribers(tables, two_day_lookback_run, NEW)) == to_multiset(
        "0@x", "1@x", "2@x"
    )


def test_new_cohort_ignores_new_contracts_for_other_products(spark):
    yesterday = dt.datetime(2024, 1, 30)
    other_product = make_customer(
        2, partner_id=1, product="PROMO", activated_at=yesterday
    )
    assert (
        rows(
            get_subscribers(warehouse(spark, make_customer(1), other_product), RUN, NEW)
        )
        == to_multiset()
    )


def test_exclusion_lists_do_not_apply_to_secondary_product(spark):
    tables = warehouse(
        spark,
        make_customer(1, product="PROMO"),
        make_customer(2, product="STANDARD + PROMO", valid_from=RUN.day(-1)),
        make_customer(3),
        listed("crm_bounced", "1@x", "2@x", None),
    )
    assert rows(get_subscribers(tables, RUN, SECONDARY)) == to_multiset("1@x", "2@x")
    assert rows(get_subscribers(tables, RUN, STARTER)) == to_multiset("2@x")
    earlier_start_run = replace(RUN, rules=Rules(starter_date=RUN.day(-30)))
    assert rows(get_subscribers(tables, earlier_start_run, STARTER)) == to_multiset(
        "1@x"
    )
