"""Tests for membership eligibility on the run date and on future dates."""

from dataclasses import replace

import pytest

from listwright.config import Safeguards
from listwright.operators import members
from listwright.reports.coverage import forecast_lapses
from tests.support import (
    RUN,
    to_multiset,
    make_customer,
    listed,
    make_relations,
    rows,
    warehouse,
)


def tax_ids(select_members, tables, run=RUN):
    return rows(
        select_members(tables, members.get_current_lines(tables, run), run), "tax_id"
    )


def test_line_validity_excludes_start_date_and_includes_end_date(spark):
    tables = warehouse(
        spark,
        make_customer(1, valid_from=RUN.date),
        make_customer(2, valid_to=RUN.date, status="TERMINADO"),
        make_customer(3, valid_to=None),
    )
    assert rows(members.get_current_lines(tables, RUN), "partner_id") == to_multiset(2)


def test_date_range_must_fit_in_bitmask(spark):
    tables = warehouse(spark, make_customer(1, valid_to=RUN.day(900)))
    assert rows(members.get_current_lines(tables, RUN, 62), "days") == to_multiset(
        2**62 - 1
    )
    with pytest.raises(ValueError, match="between 1 and 62"):
        members.get_current_lines(tables, RUN, 63)


def test_holders_and_contractors_exclude_different_tax_ids(spark):
    malformed_ids = ["T@1", "T 2", "RESERVED3", None]
    tables = warehouse(
        spark,
        *(make_customer(n, tax_id=tax_id) for n, tax_id in enumerate(malformed_ids)),
    )
    assert tax_ids(members.holders, tables) == to_multiset("T 2", "RESERVED3")
    assert tax_ids(members.contractors, tables) == to_multiset("T@1")


def test_secondary_product_grants_membership_to_payer_only(spark):
    gift_recipient = make_customer(2, product="PROMO", contractor_id=1)
    tables = warehouse(spark, make_customer(1, product=None), gift_recipient)
    assert tax_ids(members.contractors, tables) == to_multiset("T1")
    assert tax_ids(members.holders, tables) == to_multiset()


def test_beneficiaries_are_directly_related_individuals_without_subscription_lines(
    spark,
):
    tables = warehouse(
        spark,
        make_customer(1, person_type="J"),
        make_customer(2, product=None),
        make_customer(3, product=None),
        make_customer(4),
        make_customer(5, product=None, person_type="J"),
        make_relations(("T1", "T2"), ("T2", "T3"), ("T1", "T4"), ("T1", "T5")),
    )
    assert tax_ids(members.beneficiaries, tables) == to_multiset("T2")


def test_line_with_null_tax_id_excludes_all_beneficiaries_unless_ignored(spark):
    customers = (
        make_customer(1),
        make_customer(2, product=None),
        make_customer(3, tax_id=None),
    )
    tables = warehouse(spark, *customers, make_relations(("T1", "T2")))
    assert tax_ids(members.beneficiaries, tables) == to_multiset()
    ignore_nulls_run = replace(RUN, safeguards=Safeguards(ignore_null_exclusions=True))
    assert tax_ids(members.beneficiaries, tables, ignore_nulls_run) == to_multiset("T2")


def test_eligibility_requires_single_unsuppressed_address_and_no_dated_opt_out(spark):
    emails = [
        "OK@x",
        " padded@x",
        "a,b@x",
        "Listed@x",
        "left@x",
        "lapsed@x",
        "joined@x",
    ]
    tables = warehouse(
        spark,
        *(make_customer(partner_id, email) for partner_id, email in enumerate(emails)),
        listed("crm_bounced", "listed@x"),
        segments=[
            {"email": "left@x", "nl_member": False, "member_changed_date": RUN.day(-3)},
            {"email": "lapsed@x", "nl_member": False},
            {
                "email": "joined@x",
                "nl_member": True,
                "member_changed_date": RUN.day(-3),
            },
        ],
    )
    eligible_df = members.eligible_members(tables, tables["segments"], RUN)
    assert rows(eligible_df) == to_multiset("ok@x", "lapsed@x", "joined@x")


def test_forecast_lapses_reports_coverage_gaps_but_not_membership_type_changes(spark):
    tables = warehouse(
        spark,
        make_customer(1),
        make_customer(2, valid_to=RUN.day(3)),
        make_customer(3, valid_to=RUN.day(3)),
        make_customer(4, "3@x", valid_from=RUN.day(5)),
        make_customer(5, valid_from=RUN.day(5)),
        make_relations(("T1", "T2")),
    )
    assert rows(forecast_lapses(tables, tables["segments"], RUN)) == to_multiset(
        ("3@x", RUN.day(4), 2)
    )
