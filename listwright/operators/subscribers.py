"""Subscriber cohorts: persons who receive a product under a contract with an active status.

Validity dates are ignored here. Output addresses are normalized.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Run
from listwright.functions.addresses import suppression_join_key, normalize_address
from listwright.functions.clock import timestamp_literal
from listwright.functions.flags import any_of
from listwright.operators.crm import CrmTables, is_active, is_primary, is_secondary
from listwright.operators.joins import many_to_many_join, has_no_null, skew_lookup_join
from listwright.sources.scratch import materialize
from listwright.sources.warehouse import Warehouse

ACTIVE = "active_subscriber"
NEW = "new_subscriber"
SECONDARY = "secondary_subscriber"
STARTER = "secondary_starter"
COHORTS = (ACTIVE, NEW, SECONDARY, STARTER)

# The cohorts of the primary product. The CRM's bounced and blocked lists apply only to these.
_PRIMARY_COHORTS = frozenset({ACTIVE, NEW})


def get_subscribers(tables: Warehouse, run: Run, cohort: str = ACTIVE) -> DataFrame:
    """Return the distinct ``email`` values of one cohort.

    ACTIVE: has the primary product and an address that is not on a CRM suppression list.
    NEW: as ACTIVE, with a contract activated within the lookback window.
    SECONDARY: has the secondary product.
    STARTER: as SECONDARY, with a subscription line that starts on the starter date.
    """
    return (
        build_subscriber_cohorts(tables, run, [cohort]).filter(cohort).select("email")
    )


def build_subscriber_cohorts(
    tables: Warehouse, run: Run, cohorts: Sequence[str] = COHORTS
) -> DataFrame:
    """Return one row per ``email`` with a boolean per cohort, in a single pass over the CRM."""
    crm = CrmTables(tables, run.rules)
    predicates = [_build_cohort_predicates(run, cohort) for cohort in cohorts]
    lines = crm.contract_lines(
        any_of(p.line for p in predicates), any_of(p.contract for p in predicates)
    )
    line_masks = lines.withColumns(
        {cohort: cohort_days_mask(run, cohort) for cohort in cohorts}
    )
    email_masks = compute_subscriber_days(tables, line_masks, run, cohorts)
    return email_masks.withColumns({cohort: F.col(cohort) != 0 for cohort in cohorts})


def cohort_days_mask(run: Run, cohort: str, n_days: int = 1) -> Column:
    """Return a bitmask of the days on which a line and its contract qualify. Bit 0 is the run date."""

    def mask_if_eligible(day_run: Run, mask: int) -> Column:
        predicates = _build_cohort_predicates(day_run, cohort)
        return F.when(
            predicates.line & predicates.contract, F.lit(mask).cast("bigint")
        ).otherwise(0)

    if cohort in (ACTIVE, SECONDARY):
        return mask_if_eligible(run, (1 << n_days) - 1)
    return sum(
        mask_if_eligible(run.on(run.day(offset)), 1 << offset)
        for offset in range(n_days)
    )


def compute_subscriber_days(
    tables: Warehouse, lines: DataFrame, run: Run, cohorts: Sequence[str] = COHORTS
) -> DataFrame:
    """Aggregate the lines' ``cohort_days_mask`` values by recipient ``email``."""
    crm = CrmTables(tables, run.rules)
    aggregations = [F.bit_or(cohort).alias(cohort) for cohort in cohorts]
    per_partner = lines.groupBy("partner_id").agg(*aggregations)
    persons = per_partner.join(crm.persons(), "partner_id", "left_semi")
    contacts = crm.usable_contacts().select("partner_id", "email")
    recipients = skew_lookup_join(
        contacts, persons, "partner_id", "inner", profile=tables["contacts"]
    )
    if primary_cohorts := _PRIMARY_COHORTS.intersection(cohorts):
        per_raw_email = _with_crm_suppression_check(
            crm, recipients.groupBy("email").agg(*aggregations), run
        )
        is_mailable = F.col("cleared").cast("int")
        recipients = per_raw_email.withColumns(
            {cohort: F.col(cohort) * is_mailable for cohort in primary_cohorts}
        )
    return recipients.groupBy(normalize_address("email").alias("email")).agg(
        *aggregations
    )


def get_activations(
    tables: Warehouse, run: Run, *, recent_only: bool = False
) -> DataFrame:
    """Return distinct (``activated_on``, ``email``) pairs for active subscribers' contracts."""
    contracts = get_activated_contracts(tables, run, recent_only=recent_only)
    dates = materialize(
        get_activation_dates(contracts, recipients_by_contract(tables, run))
    )
    return get_activated_addresses(
        dates, materialize(get_mailable_addresses(tables, run, among=dates))
    )


def get_activated_contracts(
    tables: Warehouse, run: Run, *, recent_only: bool = False
) -> DataFrame:
    """Return ``header_id`` and ``activated_on`` for valid, active contracts."""
    predicate = _build_cohort_predicates(
        run, NEW if recent_only else ACTIVE
    ).contract & F.isnotnull("activated_at")
    contracts = CrmTables(tables, run.rules).valid_contracts().filter(predicate)
    return contracts.select(
        "header_id", F.col("activated_at").cast("date").alias("activated_on")
    )


def recipients_by_contract(tables: Warehouse, run: Run) -> DataFrame:
    """Return ``header_id`` and ``partner_id`` for every line of the primary product."""
    lines = tables["subscription_lines"].filter(is_primary(run.rules))
    return lines.select("header_id", "partner_id").dropna()


def get_mailable_addresses(
    tables: Warehouse, run: Run, among: DataFrame | None = None
) -> DataFrame:
    """Return distinct (``partner_id``, ``email``) pairs of persons eligible for primary mailings."""
    crm = CrmTables(tables, run.rules)
    persons = crm.persons().select("partner_id")
    if among is not None:
        persons = persons.join(among.select("partner_id").distinct(), "partner_id")
    contacts = crm.usable_contacts().select("partner_id", "email")
    person_contacts = skew_lookup_join(
        contacts, persons, "partner_id", "left_semi", profile=tables["contacts"]
    )
    join_key = suppression_join_key(F.col("email"), run.safeguards).alias("listed")
    unsuppressed = skew_lookup_join(
        person_contacts.select("*", join_key),
        _get_listed_addresses(crm, run),
        "listed",
        "left_anti",
        profile=contacts.select(join_key),
    )
    mailable = unsuppressed.filter(_passes_null_list_check(crm, run))
    return mailable.select(
        "partner_id", normalize_address("email").alias("email")
    ).distinct()


def get_activation_dates(contracts: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return distinct (``partner_id``, ``activated_on``) pairs for the contracts' recipients."""
    return (
        skew_lookup_join(recipients, contracts, "header_id", "inner")
        .drop("header_id")
        .distinct()
    )


def get_activated_addresses(dates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return distinct (``activated_on``, ``email``) pairs. A partner may have many of each."""
    return (
        many_to_many_join(addresses, dates, "partner_id")
        .select("activated_on", "email")
        .distinct()
    )


class _CohortPredicates(NamedTuple):
    """Predicates that a subscription line and its contract must satisfy to qualify for a cohort."""

    line: Column
    contract: Column


def _build_cohort_predicates(run: Run, cohort: str) -> _CohortPredicates:
    rules = run.rules
    line = is_primary(rules) if cohort in _PRIMARY_COHORTS else is_secondary(rules)
    contract = is_active(rules)
    if cohort == NEW:
        since = timestamp_literal(run.day(-rules.lookback_days))
        until = timestamp_literal(run.date)
        contract &= (F.col("activated_at") >= since) & (F.col("activated_at") < until)
    elif cohort == STARTER:
        line &= F.col("valid_from") == F.lit(rules.starter_date or run.day(-1))
    elif cohort not in COHORTS:
        raise ValueError(f"there is no cohort {cohort}")
    return _CohortPredicates(line, contract)


def _with_crm_suppression_check(crm: CrmTables, df: DataFrame, run: Run) -> DataFrame:
    """Add ``cleared``, which is true if the raw address is known to be on neither CRM list."""
    join_condition = suppression_join_key(F.col("email"), run.safeguards) == F.col(
        "listed"
    )
    is_mailable = F.col("listed").isNull() & _passes_null_list_check(crm, run)
    return df.join(_get_listed_addresses(crm, run), join_condition, "left").withColumn(
        "cleared", is_mailable
    )


def _get_listed_addresses(crm: CrmTables, run: Run) -> DataFrame:
    return (
        crm.listed()
        .select(suppression_join_key(F.col("email"), run.safeguards).alias("listed"))
        .distinct()
    )


def _passes_null_list_check(crm: CrmTables, run: Run) -> Column:
    """Treat a null list entry as matching every address, unless ``ignore_null_exclusions`` is set."""
    if run.safeguards.ignore_null_exclusions:
        return F.lit(True)
    return has_no_null(crm.listed(), "email")
