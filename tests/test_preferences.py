"""Tests for the business rules applied to the preference table."""

import datetime as dt
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from listwright.config import Safeguards
from listwright.operators import entitlements, preferences
from listwright.operators.entitlements import MEMBER
from listwright.operators.subscribers import ACTIVE, SECONDARY
from listwright.operators.suppression import SUPPRESSION_LISTS
from listwright.sources.scan import SchemaMismatchError
from listwright.sources.tables import literal_table
from tests.support import RUN, to_multiset, rows, table


def make_entitlements(spark, **cohorts):
    """Build an entitlements DataFrame from the email addresses in each cohort."""
    emails = sorted({email for members in cohorts.values() for email in members})
    members = [set(cohorts.get(name, ())) for name in entitlements.ENTITLEMENTS]
    records = [(email, *(email in cohort for cohort in members)) for email in emails]
    return literal_table(spark, entitlements.ENTITLEMENT_SCHEMA, records)


def lists(spark, **emails_by_list):
    records = [
        (name, email)
        for name in SUPPRESSION_LISTS
        for email in emails_by_list.get(name, ())
    ]
    return literal_table(spark, "list_name string, email string", records)


def test_update_primary_flag_preserves_existing_subscriber_preference(spark):
    choices = {
        "on": True,
        "off": False,
        "unset": None,
        "new": False,
        "gone": True,
        None: True,
    }
    segments_df = table(
        spark, "segments", *({"email": e, "nl_primary": v} for e, v in choices.items())
    )
    active_emails = ["on", "off", "unset", "new"]
    cohorts_df = make_entitlements(
        spark, active_subscriber=active_emails, new_subscriber=["new"]
    )

    def get_primary_flags(first_run):
        updated_df = preferences.update_primary_flag(
            segments_df, cohorts_df, first_run=first_run
        )
        return dict(updated_df.select("email", "nl_primary").collect())

    assert get_primary_flags(False) == {
        **choices,
        "new": True,
        "gone": False,
        None: False,
    }
    assert get_primary_flags(True) == {
        **dict.fromkeys(choices, True),
        "gone": False,
        None: False,
    }


def test_refresh_enrolls_cohorts_with_expected_flags(spark):
    cohorts_df = make_entitlements(
        spark,
        active_subscriber=["subscriber"],
        secondary_subscriber=["member", "secondary"],
        eligible_member=["member"],
    )

    def get_enrolled_rows(safeguards):
        run = replace(RUN, safeguards=safeguards)
        refreshed_df = preferences.refresh(
            table(spark, "segments"), cohorts_df, lists(spark), run
        )
        return rows(refreshed_df, "email", *preferences.ENTITLED_FLAGS)

    expected_default = to_multiset(
        ("subscriber", None, False, False), ("member", None, None, True)
    )
    assert get_enrolled_rows(Safeguards()) == expected_default
    assert get_enrolled_rows(Safeguards(enroll_secondary=True)) == to_multiset(
        ("subscriber", None, False, False),
        ("member", None, True, True),
        ("secondary", None, True, False),
    )


@pytest.mark.parametrize("first_run", [False, True])
@pytest.mark.parametrize(
    "safeguards", [Safeguards(), Safeguards.strict()], ids=["usual", "strict"]
)
def test_refresh_matches_sequential_steps_for_all_input_combinations(
    spark, safeguards, first_run
):
    group_names = [*entitlements.ENTITLEMENTS, *SUPPRESSION_LISTS]
    emails_by_group = {name: [] for name in group_names}
    segments = [{"email": None, "nl_primary": True}]
    email_variants = [(), (str,), (str, str), (str.upper,), (str, " {}".format)]
    cases = product(
        email_variants, [True, False, None], *[[False, True]] * len(group_names)
    )
    for i, (formatters, flag_value, is_active, is_new, *other_memberships) in enumerate(
        cases
    ):
        email, flags = f"{i}@x", dict.fromkeys(preferences.REFRESHED_FLAGS, flag_value)
        segments += [{"email": formatter(email), **flags} for formatter in formatters]
        for name, in_group in zip(
            group_names, [is_active, is_active and is_new, *other_memberships]
        ):
            emails_by_group[name] += [email] * in_group
    segments = table(spark, "segments", *segments)
    suppression_df = lists(spark, **emails_by_group)
    cohorts_df = make_entitlements(
        spark, **{name: emails_by_group[name] for name in entitlements.ENTITLEMENTS}
    )

    expected_df = preferences.enroll_cohort(segments, cohorts_df.filter(ACTIVE))
    expected_df = preferences.update_primary_flag(
        expected_df, cohorts_df, first_run=first_run
    )
    if safeguards.enroll_secondary:
        expected_df = preferences.enroll_cohort(
            expected_df, cohorts_df.filter(SECONDARY)
        )
    expected_df = preferences.sync_cohort_flags(
        expected_df, {"nl_secondary": cohorts_df.filter(SECONDARY)}
    )
    expected_df = preferences.enroll_cohort(expected_df, cohorts_df.filter(MEMBER))
    expected_df = preferences.sync_cohort_flags(
        expected_df, {"nl_member": cohorts_df.filter(MEMBER)}
    )
    expected_df = preferences.apply_suppression_lists(
        expected_df, suppression_df, safeguards
    )

    run = replace(RUN, safeguards=safeguards)
    refreshed_df = preferences.refresh(
        segments, cohorts_df, suppression_df, run, first_run=first_run
    )
    assert rows(refreshed_df) == rows(expected_df)


def test_refresh_preserves_extra_columns_and_rejects_missing_required_columns(spark):
    segments_df = table(spark, "segments", {"email": "a"}).select(
        F.lit(7).alias("odd.`name"), "*"
    )
    refreshed_df = preferences.refresh(
        segments_df, make_entitlements(spark), lists(spark), RUN
    )
    assert refreshed_df.columns == segments_df.columns
    assert refreshed_df.first()[0] == 7
    with pytest.raises(SchemaMismatchError, match="opted_out is missing"):
        preferences.refresh(
            segments_df.drop("opted_out"), make_entitlements(spark), lists(spark), RUN
        )


def test_suppression_never_clears_a_flag_or_adds_a_row(spark):
    segments_df = table(
        spark,
        "segments",
        {"email": "once", "hard_bounce": True},
        {"email": "asked", "opted_out": False},
        {"email": "left"},
        {"email": None},
    )
    suppression_df = lists(
        spark, do_not_contact=["asked", "asked", "other", None], unsubscribed=["left"]
    )
    result_df = preferences.apply_suppression_lists(
        segments_df, suppression_df, Safeguards()
    )
    assert rows(result_df, "email", "hard_bounce", "opted_out") == to_multiset(
        ("once", True, None),
        ("asked", None, True),
        ("left", None, None),
        (None, None, None),
    )


def test_flags_are_encoded_by_type_and_dates_dropped_by_name(spark):
    df = literal_table(
        spark, "vip boolean, update_note string, Date int", [(True, "x", 1)]
    )
    assert preferences.encode_flags(df).dtypes[0] == ("vip", "int")
    assert preferences.drop_date_columns(df).columns == ["vip", "Date"]


def test_deduplication_preserves_opt_outs(spark):
    early_date = dt.date(2020, 1, 1)
    late_date = dt.date(2023, 1, 1)
    deduplicated_df, missing_email_df = preferences.deduplicate_preferences(
        table(
            spark,
            "segments",
            {
                "email": "a@x",
                "nl_food": True,
                "opted_out": False,
                "signup_date": late_date,
            },
            {
                "email": " A@x",
                "nl_food": False,
                "opted_out": True,
                "signup_date": early_date,
            },
            {"email": "  "},
            {"email": None},
        )
    )
    columns = ("email", "nl_food", "nl_free", "opted_out", "signup_date", "n_rows")
    assert rows(deduplicated_df, *columns) == to_multiset(
        ("a@x", False, None, True, early_date, 2)
    )
    assert rows(missing_email_df, "email") == to_multiset("  ", None)
