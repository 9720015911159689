"""Check reports against hand-computed rows, with a case for each clause of their rules."""

import datetime as dt
from hashlib import md5

import pytest

from listwright.queries import (
    audits,
    daily,
    history,
    identity,
    preferences,
    publishing,
    quality,
)
from tests.support import (
    RUN,
    to_multiset,
    make_customer,
    make_event,
    listed,
    make_relations,
    rows,
    warehouse,
)


def days_ago(days):
    return RUN.at - dt.timedelta(days=days)


def make_catalogue(**flags):
    return [
        {
            "name": name,
            "flag_column": flag,
            "app_id": name,
            "segment_id": "s",
            "attribute": "a",
        }
        for name, flag in flags.items()
    ]


def test_waterfall_counts_row_under_first_matching_exclusion(spark):
    readers = [
        {"email": None, "hard_bounce": True, "opted_out": True},
        {"email": None, "hard_bounce": False, "opted_out": True},
        {"email": None},
        *[{"email": "a@x"}] * 2,
        {"email": "b@x", "nl_food": False, "hard_bounce": True},
    ]
    tables = warehouse(
        spark,
        segments=[{"nl_food": True, **reader} for reader in readers],
        newsletters=make_catalogue(food="nl_food", mistyped="NL_FOOD"),
    )
    assert rows(audits.audience_waterfall(spark, tables)) == to_multiset(
        ("food", 5, 1, 1, 1, 2), ("mistyped", 0, 0, 0, 0, 0)
    )


def test_audience_overlap_supports_large_catalogue(spark):
    entries = make_catalogue(**{f"n{i:04d}": "nl_food" for i in range(1001)})
    tables = warehouse(
        spark, segments=[{"email": "a@x", "nl_food": True}], newsletters=entries
    )
    assert (
        audits.audience_overlap(spark, tables).filter("n_both = 1").count()
        == 1001 * 500
    )


def test_catch_up_finds_new_subscribers_missed_in_last_seven_days(spark):
    ages = {
        "absent@x": 7,
        "off@x": 1,
        "unset@x": 3,
        "on@x": 2,
        "early@x": 8,
        "today@x": 0,
    }
    tables = warehouse(
        spark,
        *(
            make_customer(n, email, activated_at=days_ago(age))
            for n, (email, age) in enumerate(ages.items())
        ),
        make_customer(9, "Unset@x", activated_at=days_ago(5)),
        segments=[
            {"email": "Absent@x", "nl_primary": True},
            *({"email": "off@x", "nl_primary": flag} for flag in (None, False)),
            *({"email": "on@x", "nl_primary": flag} for flag in (False, True)),
            {"email": "unset@x"},
        ],
    )
    assert rows(audits.newcomer_catch_up(spark, tables)) == to_multiset(
        ("absent@x", RUN.day(-7), "not_enrolled"),
        ("off@x", RUN.day(-1), "switched_off"),
        ("unset@x", RUN.day(-3), "never_set"),
    )


def test_change_log_compares_per_address_not_per_row(spark):
    unchanged_flags = {"nl_secondary": False, "nl_member": False}
    tables = warehouse(
        spark,
        make_customer(1, "new@x", activated_at=days_ago(1)),
        listed("hard_bounced", "gone@x"),
        listed("do_not_contact", "same@x"),
        segments=[
            *(
                {"email": "gone@x", "nl_primary": flag, **unchanged_flags}
                for flag in (True, False)
            ),
            {
                "email": "same@x",
                "nl_primary": False,
                "opted_out": True,
                **unchanged_flags,
            },
            {"email": "same@x"},
            {"email": None, "nl_primary": True},
        ],
    )
    assert rows(preferences.segments_change_log(spark, tables)) == to_multiset(
        ("new@x", "nl_primary", None, True, True),
        ("new@x", "nl_secondary", None, False, True),
        ("new@x", "nl_member", None, True, True),
        ("gone@x", "nl_primary", True, False, False),
        ("gone@x", "hard_bounce", None, True, False),
    )


def test_integrity_report_counts_violations_per_check(spark):
    line = make_customer(1)["subscription_lines"][0]
    overrides = [
        {"partner_id": 9, "partner_tax_id": "other"},
        {"header_id": None},
        {"header_id": 9, "valid_from": None},
        {"valid_to": RUN.day(-31)},
        {"valid_to": RUN.day(-30), "partner_tax_id": "t1"},
        {"partner_tax_id": None},
        {"partner_id": 4},
    ]
    tables = warehouse(
        spark,
        make_customer(1),
        make_relations(("T1", "twice"), ("T1", "t1"), (None, "nobody")),
        listed("crm_bounced", None, "a@x"),
        listed("unsubscribed", None),
        partners=[
            {"id": 2, "tax_id": "twice"},
            {"id": 3, "tax_id": "twice"},
            {"id": 4},
        ],
        contacts=[{"partner_id": None}, {"partner_id": 9}, {"partner_id": 9}],
        subscription_headers=[{"id": 2, "contractor_id": 9}],
        subscription_lines=[{**line, **override} for override in overrides],
    )
    assert rows(quality.crm_integrity_report(spark, tables)) == to_multiset(
        ("contact_partner", 4, 3),
        ("line_partner", 8, 1),
        ("line_header", 8, 2),
        ("header_contractor", 2, 1),
        ("relation_partners", 3, 2),
        ("line_dates", 8, 2),
        ("line_tax_id", 8, 2),
        ("partner_tax_id", 4, 3),
        ("crm_list_null", 2, 1),
    )


def test_reports_conflict_when_status_and_validity_dates_disagree(spark):
    tables = warehouse(
        spark,
        make_customer(1),
        make_customer(2, valid_from=RUN.date),
        make_customer(3, status=None, valid_to=RUN.date),
        make_customer(4, valid_to=None),
        make_customer(5, status="Activo", valid_to=RUN.day(-1)),
        make_customer(6, status=None, product="PROMO"),
        make_customer(7, status=None, subscription_type=None),
        make_customer(8, status=None, doc_state="DR"),
        subscription_lines=make_customer(4, product="PROMO")["subscription_lines"],
    )
    assert rows(quality.status_validity_conflicts(spark, tables)) == to_multiset(
        (2, "active_not_covered", RUN.day(30)),
        (3, "covered_not_active", RUN.date),
        (4, "active_not_covered", None),
    )


def test_domain_report_counts_distinct_known_addresses(spark):
    emails = ("A@One ", "a@one", "b@one", "c@d@two", "bare@", "no address", None)
    events = [
        *[make_event(1, "hardbounce", " a@ONE", None)] * 2,
        make_event(2, "unsubscribe", "a@one", RUN.at),
        make_event(3, "softbounce", "b@one", RUN.at),
        make_event(4, "hardbounce", "stranger@two", RUN.at),
    ]
    tables = warehouse(
        spark, segments=[{"email": email} for email in emails], mail_events=events
    )
    assert rows(history.domain_bounce_report(spark, tables)) == to_multiset(
        ("one", 2, 1, 1, 0.5), ("two", 1, 0, 0, 0), ("", 1, 0, 0, 0)
    )


def test_suppression_growth_counts_address_as_new_on_first_event_date(spark):
    events = [
        *[make_event(1, "unsubscribe", "A@x", days_ago(3), arrived_at=RUN.at)] * 2,
        make_event(2, "unsubscribe", " a@x", days_ago(3)),
        make_event(3, "unsubscribe", "a@x", days_ago(1)),
        make_event(4, "hardbounce", "a@x", days_ago(1)),
        make_event(5, "softbounce", "b@x", days_ago(1)),
        make_event(6, "hardbounce", None, days_ago(1)),
        make_event(7, "hardbounce", "c@x", None),
    ]
    assert rows(
        history.suppression_growth(spark, warehouse(spark, mail_events=events))
    ) == to_multiset(
        ("unsubscribe", RUN.day(-3), 2, 2, 2),
        ("unsubscribe", RUN.day(-1), 1, 0, 2),
        ("hardbounce", RUN.day(-1), 1, 1, 1),
    )


def test_partners_are_grouped_by_tax_id_and_valid_email(spark):
    tables = warehouse(
        spark,
        make_customer(1),
        make_customer(2, " Home@x", tax_id="T1", is_default="N"),
        make_customer(3, "home@x"),
        make_customer(4, "home@x", tax_id="t1", is_active="N"),
        make_customer(5, "home@x", contact_type="01"),
        *(make_customer(n, RUN.rules.placeholder_address, tax_id="") for n in (6, 7)),
        *(make_customer(n, "no address", tax_id=None) for n in (8, 9)),
        contacts=[
            {**make_customer(99, email)["contacts"][0]} for email in ("1@x", "10@x")
        ],
        partners=[{"id": 10}],
    )
    assert rows(identity.partner_identity_groups(spark, tables)) == to_multiset(
        *((n, 1, 3) for n in (1, 2, 3)), *((n, n, 1) for n in range(4, 11))
    )


def test_run_freshness_reports_status_per_job_and_upstream(spark):
    entries = [
        ("load", None, days_ago(2)),
        ("load", None, RUN.at),
        ("night", None, RUN.at.replace(hour=2)),
        ("ahead", None, days_ago(-1)),
        *[("due", "load", days_ago(1))] * 2,
        ("due", "night", None),
        ("due", "ahead", None),
        ("due", "Load", None),
        ("done", "load", RUN.at),
        ("new", "load", None),
        ("next", "new", RUN.at),
    ]
    ledger = [
        dict(zip(("job", "upstream_job", "last_run_at"), entry)) for entry in entries
    ]
    assert rows(
        daily.run_freshness(spark, warehouse(spark, run_ledger=ledger))
    ) == to_multiset(
        ("due", "load", "ready"),
        ("due", "night", "upstream_stale"),
        ("due", "ahead", "upstream_stale"),
        ("due", "Load", "upstream_missing"),
        ("done", "load", "already_ran"),
        ("new", "load", "first_run"),
        ("next", "new", "upstream_missing"),
    )


@pytest.mark.parametrize(
    "job, last_run_at, is_first",
    [
        ("audience_launch", None, True),
        ("audience_refresh", days_ago(1), True),
        ("audience_launch", days_ago(400), False),
    ],
)
def test_bootstrap_overrides_preference_only_on_first_run(
    spark, job, last_run_at, is_first
):
    tables = warehouse(
        spark,
        make_customer(1),
        segments=[
            {"email": "1@x", "nl_primary": False},
            {"email": None, "nl_primary": True},
        ],
        run_ledger=[{"job": job, "last_run_at": last_run_at}],
    )
    assert rows(preferences.flag_bootstrap(spark, tables)) == to_multiset(
        ("1@x", False, is_first), (None, True, False)
    )


def test_reconciliation_classifies_surplus_stale_and_missing_endpoints(spark):
    token = md5(b"2024-01-30 08:20:00food").hexdigest()
    imports = [
        ("food", "agreed@x", token),
        ("food", "agreed@x", "older"),
        ("food", "bounced@x", token),
        ("food", "stale@x", None),
        ("food", "dropped@x", "older"),
        ("food", None, token),
        ("other", "missing@x", token),
    ]
    readers = [
        {"email": f"{name}@x", "nl_food": True}
        for name in ("agreed", "stale", "missing")
    ]
    tables = warehouse(
        spark,
        segments=[
            *readers,
            {"email": "bounced@x", "nl_food": True, "hard_bounce": True},
        ],
        endpoints=[
            dict(zip(("app_id", "address", "include_id"), row)) for row in imports
        ],
        newsletters=make_catalogue(food="nl_food"),
    )
    assert rows(publishing.endpoint_reconciliation(spark, tables)) == to_multiset(
        ("food", "bounced@x", "surplus"),
        ("food", "stale@x", "stale"),
        ("food", "missing@x", "missing"),
    )
