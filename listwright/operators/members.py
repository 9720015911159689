"""Identify club members: persons who hold, benefit from or pay for a line that is in effect.

Membership depends on the lines' validity dates, regardless of contract status. The rules are
evaluated for a whole date range at once: the ``days`` column is a bitmask in which bit ``i``
represents the run date plus ``i`` days. The daily job needs one day; a forecast needs several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Run
from listwright.functions.addresses import suppression_join_key
from listwright.operators.crm import CrmTables, is_in_effect, is_primary, is_secondary
from listwright.operators.joins import has_no_null, skew_lookup_join, union_all
from listwright.sources.scratch import materialize
from listwright.sources.warehouse import Warehouse

# Number of bigint bits available for the day bitmask.
MAX_DAYS = 62

# Line columns required by the rules, in addition to the day bitmask.
LINE_COLUMNS = ("partner_id", "partner_tax_id", "product", "contractor_id")


def get_current_lines(tables: Warehouse, run: Run, n_days: int = 1) -> DataFrame:
    """Return lines of either product in effect on any of the ``n_days`` from the run date."""
    days_mask = effective_days_mask(run, n_days).alias("days")
    product_filter = is_primary(run.rules) | is_secondary(run.rules)
    lines = CrmTables(tables, run.rules).contract_lines(
        product_filter & is_in_effect(run.date, run.day(n_days - 1))
    )
    return lines.select(*LINE_COLUMNS, days_mask)


def effective_days_mask(run: Run, n_days: int) -> Column:
    """Return a bitmask of the days a line is in effect, over ``n_days`` from the run date."""
    if not 1 <= n_days <= MAX_DAYS:
        raise ValueError(f"n_days must be between 1 and {MAX_DAYS}")

    def mask_through(date_col: str) -> Column:
        day_count = F.datediff(date_col, F.lit(run.date)) + 1
        clamped_count = F.least(F.greatest(day_count, F.lit(0)), F.lit(n_days))
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), clamped_count) - 1

    days_mask = mask_through("valid_to") - mask_through("valid_from")
    return F.when(is_in_effect(run.date, run.day(n_days - 1)), days_mask).otherwise(0)


def holders(tables: Warehouse, lines: DataFrame, run: Run) -> DataFrame:
    """Return ``tax_id`` and ``days`` for persons who hold a primary line."""
    persons = (
        CrmTables(tables, run.rules).persons().filter(~F.col("tax_id").contains("@"))
    )
    holder_days = _merge_day_masks(lines.filter(is_primary(run.rules)), "partner_id")
    return _merge_day_masks(persons.join(holder_days, "partner_id"), "tax_id")


def contractors(tables: Warehouse, lines: DataFrame, run: Run) -> DataFrame:
    """Return ``tax_id`` and ``days`` for persons who pay for a line of either product."""
    tax_id = F.col("tax_id")
    has_valid_tax_id = ~tax_id.contains(" ") & ~tax_id.like(run.rules.reserved_tax_id)
    persons = CrmTables(tables, run.rules).persons().filter(has_valid_tax_id)
    contractor_days = _merge_day_masks(
        lines, F.col("contractor_id").alias("partner_id")
    )
    return _merge_day_masks(persons.join(contractor_days, "partner_id"), "tax_id")


def beneficiaries(tables: Warehouse, lines: DataFrame, run: Run) -> DataFrame:
    """Return ``tax_id`` and ``days`` for persons covered only as a holder's beneficiary.

    The holder may be a company. Beneficiary coverage is not transitive.
    """
    crm = CrmTables(tables, run.rules)
    primary_lines = lines.filter(is_primary(run.rules))
    direct_coverage = _merge_day_masks(primary_lines, "partner_tax_id")
    holder_days = direct_coverage.toDF("holder_tax_id", "days")
    relations = tables["partner_relations"]
    covered_links = skew_lookup_join(
        crm.beneficiary_links(),
        holder_days,
        "holder_tax_id",
        "inner",
        profile=relations,
    )
    beneficiary_days = _merge_day_masks(
        covered_links, F.col("related_tax_id").alias("tax_id")
    )
    persons = beneficiary_days.join(
        crm.persons().select("tax_id").distinct(), "tax_id", "left_semi"
    )

    own_days = F.coalesce("own_days", F.lit(0))
    if not run.safeguards.ignore_null_exclusions:
        # A line with a null tax ID could belong to anyone, so exclude its days for all beneficiaries.
        null_tax_id_days = primary_lines.filter(F.col("partner_tax_id").isNull()).agg(
            F.bit_or("days")
        )
        own_days = own_days.bitwiseOR(F.coalesce(null_tax_id_days.scalar(), F.lit(0)))
    return (
        persons.join(direct_coverage.toDF("tax_id", "own_days"), "tax_id", "left")
        .select(
            "tax_id", F.col("days").bitwiseAND(F.bitwise_not(own_days)).alias("days")
        )
        .filter(F.col("days") != 0)
    )


def get_member_exclusions(
    tables: Warehouse, preferences: DataFrame, run: Run
) -> DataFrame:
    """Return distinct emails excluded from the member newsletter by a CRM list or manual opt-out.

    The job itself clears the flag for non-members, so a false flag only counts as a manual
    opt-out when it has a change date.
    """
    rules = run.rules
    is_manual_opt_out = (
        ~F.col(rules.opt_out_flag) & F.col(rules.opt_out_date).isNotNull()
    )
    join_key = suppression_join_key(F.col("email"), run.safeguards).alias("email")
    crm_suppressed = CrmTables(tables, rules).listed().select(join_key)
    return crm_suppressed.unionByName(
        preferences.filter(is_manual_opt_out).select("email")
    ).distinct()


def compute_member_days(
    tables: Warehouse, preferences: DataFrame, run: Run, n_days: int
) -> DataFrame:
    """Return ``email`` and ``days`` for anyone eligible for the member newsletter in the range."""
    lines = materialize(get_current_lines(tables, run, n_days))
    return drop_excluded_members(
        get_candidate_members(tables, lines, run), tables, preferences, run
    )


def get_candidate_members(tables: Warehouse, lines: DataFrame, run: Run) -> DataFrame:
    """Return ``email`` and ``days`` for all members derived from the lines, before exclusions."""
    role_days = union_all(
        role_fn(tables, lines, run) for role_fn in (holders, beneficiaries, contractors)
    )
    members = _merge_day_masks(role_days, F.col("tax_id").alias("partner_tax_id"))

    email = F.col("email")
    contacts = (
        CrmTables(tables, run.rules).usable_contacts().select("partner_tax_id", "email")
    )
    valid_contacts = contacts.filter(~email.contains(" ") & ~email.contains(","))
    member_contacts = skew_lookup_join(
        valid_contacts, members, "partner_tax_id", "inner", profile=tables["contacts"]
    )
    return _merge_day_masks(member_contacts, F.lower(email).alias("email"))


def drop_excluded_members(
    members: DataFrame, tables: Warehouse, preferences: DataFrame, run: Run
) -> DataFrame:
    """Drop excluded emails, with NOT IN null semantics unless ``ignore_null_exclusions`` is set."""
    exclusions = get_member_exclusions(tables, preferences, run)
    eligible = members.join(exclusions, "email", "left_anti")
    if run.safeguards.ignore_null_exclusions:
        return eligible
    return eligible.filter(has_no_null(exclusions, "email"))


def eligible_members(tables: Warehouse, preferences: DataFrame, run: Run) -> DataFrame:
    """Return each distinct ``email`` eligible for the member newsletter on the run date."""
    return compute_member_days(tables, preferences, run, 1).select("email")


def _merge_day_masks(df: DataFrame, key: Column | str) -> DataFrame:
    return df.groupBy(key).agg(F.bit_or("days").alias("days"))
