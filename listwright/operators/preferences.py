"""Operators for the preference table: one wide row per reader, with a nullable flag per newsletter.

Stored addresses are compared without normalization. Duplicate rows are allowed, and every operator
except ``deduplicate_preferences`` preserves them. Other columns pass through in their original order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Run, Safeguards
from listwright.functions.addresses import suppression_join_key, normalize_address
from listwright.functions.flags import (
    column,
    is_suppressed,
    is_true,
    set_flag_on_match,
    resolve_entitled_flag,
)
from listwright.operators.entitlements import MEMBER
from listwright.operators.joins import skew_lookup_join, build_membership_flags
from listwright.operators.subscribers import ACTIVE, NEW, SECONDARY
from listwright.operators.suppression import DO_NOT_CONTACT, HARD_BOUNCED, UNSUBSCRIBED
from listwright.sources import schemas
from listwright.sources.scan import conform_to_schema

NEWSLETTER_PREFIX = "nl_"
ENTITLED_FLAGS = ("nl_primary", "nl_secondary", "nl_member")
REFRESHED_FLAGS = (*ENTITLED_FLAGS, "hard_bounce", "opted_out")


def get_newsletter_flags(preferences: DataFrame) -> list[str]:
    """Return the names of the boolean newsletter columns."""
    return [
        name
        for name, dtype in preferences.dtypes
        if name.startswith(NEWSLETTER_PREFIX) and dtype == "boolean"
    ]


def refresh(
    preferences: DataFrame,
    entitlements: DataFrame,
    lists: DataFrame,
    run: Run,
    *,
    first_run: bool = False,
) -> DataFrame:
    """Apply the daily rules to the preference table, joining the wide rows only once.

    Equivalent to these steps in order: enroll active subscribers, update the primary flag, sync
    the secondary flag, enroll members, sync the member flag, and apply the suppression lists. A
    reader enrolled only as a member therefore has null product flags until the next run.
    """
    preferences = conform_to_schema(
        preferences, schemas.PREFERENCES, "the preference table"
    )
    lookup = entitlements.join(
        _match_suppression_lists(preferences, lists, run.safeguards), "email", "full"
    )
    joined = skew_lookup_join(
        preferences.withColumn("_stored", F.lit(True)), lookup, "email", "full"
    )

    active = is_true(ACTIVE)
    secondary = is_true(SECONDARY)
    member = is_true(MEMBER)
    has_primary = is_true("_stored") | active
    has_secondary = (
        has_primary | secondary if run.safeguards.enroll_secondary else has_primary
    )
    primary = resolve_entitled_flag(
        F.col("nl_primary"), active, active if first_run else is_true(NEW)
    )
    updates = {
        "nl_primary": F.when(has_primary, primary),
        "nl_secondary": F.when(has_secondary, secondary),
        "nl_member": member,
        **_suppression_updates(),
    }
    return _apply_column_updates(
        joined.filter(has_secondary | member), preferences, updates
    )


def enroll_cohort(preferences: DataFrame, cohort: DataFrame) -> DataFrame:
    """Insert a row for each cohort address not yet in the table, with all other columns null."""
    missing = cohort.join(preferences.select("email").distinct(), "email", "left_anti")
    return preferences.unionByName(
        missing.select("email").distinct(), allowMissingColumns=True
    )


def update_primary_flag(
    preferences: DataFrame, cohorts: DataFrame, *, first_run: bool
) -> DataFrame:
    """Set ``nl_primary`` to true for new subscribers and false for non-subscribers.

    Other rows keep their value. On the job's first run, every subscriber is treated as new.
    """
    is_new = is_true(ACTIVE if first_run else NEW)
    updates = {
        "nl_primary": resolve_entitled_flag(
            F.col("nl_primary"), is_true(ACTIVE), is_new
        )
    }
    return _apply_column_updates(
        skew_lookup_join(preferences, cohorts, "email"), preferences, updates
    )


def sync_cohort_flags(
    preferences: DataFrame, cohorts: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite each named flag with whether the address belongs to the corresponding cohort."""
    membership = build_membership_flags(
        {f"_in_{flag}": cohort for flag, cohort in cohorts.items()}
    )
    updates = {flag: is_true(f"_in_{flag}") for flag in cohorts}
    return _apply_column_updates(
        skew_lookup_join(preferences, membership, "email"), preferences, updates
    )


def apply_suppression_lists(
    preferences: DataFrame, lists: DataFrame, safeguards: Safeguards
) -> DataFrame:
    """Set ``hard_bounce`` and ``opted_out`` to true for addresses on the corresponding lists."""
    joined = skew_lookup_join(
        preferences, _match_suppression_lists(preferences, lists, safeguards), "email"
    )
    return _apply_column_updates(joined, preferences, _suppression_updates())


def mark_bounced(preferences: DataFrame, bounced: DataFrame) -> DataFrame:
    """Set ``hard_bounce`` to true on rows whose address exactly matches one in ``bounced``."""
    joined = skew_lookup_join(
        preferences, build_membership_flags({"_bounced": bounced}), "email"
    )
    updates = {
        "hard_bounce": set_flag_on_match(F.col("hard_bounce"), F.col("_bounced"))
    }
    return _apply_column_updates(joined, preferences, updates)


def encode_flags(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 1, 0 or null for bulk loading."""
    flags = {
        name: column(name).cast("int")
        for name, dtype in df.dtypes
        if dtype == "boolean"
    }
    return _apply_column_updates(df, df, flags)


def drop_date_columns(df: DataFrame, substring: str = "date") -> DataFrame:
    """Drop the columns whose name contains ``substring``."""
    return df.select(*(column(name) for name in df.columns if substring not in name))


def add_newsletter(preferences: DataFrame, flag: str, seed_flag: str) -> DataFrame:
    """Add a flag that is true for unsuppressed readers with ``seed_flag`` set, and null otherwise."""
    if not flag.startswith(NEWSLETTER_PREFIX):
        raise ValueError(
            f"a newsletter column must start with {NEWSLETTER_PREFIX}: {flag}"
        )
    if flag.lower() in map(str.lower, preferences.columns):
        return preferences
    return preferences.withColumn(
        flag, F.when(column(seed_flag) & ~is_suppressed(), True)
    )


def deduplicate_preferences(preferences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per normalized address (with ``n_rows``), and the rows without an address.

    Opt-outs are preserved: false takes precedence in newsletter flags and true in suppression
    flags. The earliest sign-up date is kept; other columns take their maximum, e.g. the latest date.
    """
    email = normalize_address("email")
    has_address = is_true(email != "")
    min_columns = {*get_newsletter_flags(preferences), "signup_date"}
    aggregations = [
        (F.min if name in min_columns else F.max)(column(name)).alias(name)
        for name in preferences.columns
        if name != "email"
    ]
    deduplicated = (
        preferences.filter(has_address)
        .groupBy(email.alias("email"))
        .agg(*aggregations, F.count("*").alias("n_rows"))
        .select(*map(column, preferences.columns), "n_rows")
    )
    return deduplicated, preferences.filter(~has_address)


def _match_suppression_lists(
    preferences: DataFrame, lists: DataFrame, safeguards: Safeguards
) -> DataFrame:
    """Return ``_bounced`` and ``_refused`` flags for each raw ``email`` that matches a list entry."""
    email = F.col("email")
    list_name = F.col("list_name")
    join_key = suppression_join_key(email, safeguards).alias("email")
    bounced = list_name == HARD_BOUNCED
    opted_out = list_name == DO_NOT_CONTACT
    if safeguards.apply_unsubscribes:
        opted_out |= list_name == UNSUBSCRIBED
    suppressed = (
        lists.filter(bounced | opted_out)
        .groupBy(join_key)
        .agg(
            F.bool_or(bounced).alias("_bounced"), F.bool_or(opted_out).alias("_refused")
        )
    )
    if not safeguards.normalize_exclusions:
        return suppressed
    # Look up the few unnormalized address variants here to avoid a second join on the wide rows.
    variants = (
        preferences.filter(email != join_key)
        .select(email.alias("spelling"), join_key)
        .distinct()
    )
    matched = skew_lookup_join(variants, suppressed, "email", "inner").withColumn(
        "email", F.col("spelling")
    )
    return suppressed.unionByName(matched.drop("spelling"))


def _suppression_updates() -> dict[str, Column]:
    return {
        "hard_bounce": set_flag_on_match(F.col("hard_bounce"), F.col("_bounced")),
        "opted_out": set_flag_on_match(F.col("opted_out"), F.col("_refused")),
    }


def _apply_column_updates(
    df: DataFrame, template: DataFrame, updates: Mapping[str, Column]
) -> DataFrame:
    """Select the columns of ``template`` from ``df`` in order, replacing those in ``updates``."""
    return df.select(
        *(
            updates[name].alias(name) if name in updates else column(name)
            for name in template.columns
        )
    )
