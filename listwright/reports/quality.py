"""Reports on CRM data quality issues and their impact on the audiences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Rules, Run
from listwright.functions.addresses import normalize_address, verdict
from listwright.functions.flags import is_true
from listwright.operators.crm import (
    CrmTables,
    is_in_effect,
    is_active,
    is_person,
    is_primary,
)
from listwright.operators.joins import skew_lookup_join, union_all
from listwright.sources.warehouse import Warehouse


def classify_contacts(contacts: DataFrame, rules: Rules) -> DataFrame:
    """Return each email contact's raw and normalized address and its validation ``verdict``."""
    email = normalize_address("email").alias("email")
    return (
        contacts.filter(F.col("contact_type") == rules.email_contact)
        .select("partner_id", F.col("email").alias("raw_email"), email)
        .withColumn("verdict", verdict(F.col("email"), rules.placeholder_address))
    )


def build_integrity_report(tables: Warehouse, rules: Rules) -> DataFrame:
    """Count checked and failed rows per ``check_name``, e.g. orphaned keys or unsafe nulls.

    Rows are pre-aggregated by key before each join, so a hot key is looked up only once.
    """
    partners = tables["partners"]
    lines = tables["subscription_lines"]
    headers = tables["subscription_headers"]
    listed = CrmTables(tables, rules).listed()
    tax_id_counts = partners.groupBy("tax_id").count()
    return union_all(
        [
            _check_foreign_key(
                "contact_partner", tables["contacts"], "partner_id", partners
            ),
            _check_foreign_key("line_header", lines, "header_id", headers),
            _check_foreign_key("header_contractor", headers, "contractor_id", partners),
            _check_line_integrity(lines, partners),
            _check_relation_integrity(tables["partner_relations"], tax_id_counts),
            _count_failures(
                tax_id_counts, partner_tax_id=F.isnull("tax_id") | (F.col("count") > 1)
            ),
            _count_failures(
                listed.withColumn("count", F.lit(1)), crm_list_null=F.isnull("email")
            ),
        ]
    )


def get_drop_reasons(tables: Warehouse, rules: Rules) -> DataFrame:
    """Return the first active-subscriber rule each partner fails, or ``subscriber`` if none."""
    crm = CrmTables(tables, rules)
    lines = tables["subscription_lines"]
    contracts = crm.valid_contracts().select(
        "header_id", is_true(is_active(rules)).alias("active")
    )
    products = (
        skew_lookup_join(
            lines.filter(is_primary(rules)), contracts, "header_id", profile=lines
        )
        .groupBy("partner_id")
        .agg(F.lit(True).alias("has_product"), F.bool_or("active").alias("active"))
    )
    listed = crm.listed().distinct().withColumn("listed", F.lit(True))
    reachability = (
        skew_lookup_join(crm.usable_contacts(), listed, "email")
        .groupBy("partner_id")
        .agg(F.bool_or(F.col("listed").isNull()).alias("reachable"))
    )
    reason = (
        F.when(~is_true(is_person(rules)), "not_a_person")
        .when(F.col("has_product").isNull(), "no_product")
        .when(F.col("active").isNull(), "no_valid_contract")
        .when(~F.col("active"), "not_active")
        .when(F.col("reachable").isNull(), "no_usable_contact")
        .when(~F.col("reachable"), "crm_listed")
        .otherwise("subscriber")
    )
    return (
        tables["partners"]
        .withColumnRenamed("id", "partner_id")
        .join(products, "partner_id", "left")
        .join(reachability, "partner_id", "left")
        .select("partner_id", reason.alias("reason"))
    )


def find_status_conflicts(tables: Warehouse, run: Run) -> DataFrame:
    """Find primary contracts that are active but do not cover the run date, or vice versa."""
    active = is_true(is_active(run.rules))
    covered = F.col("covered")
    per_contract = (
        tables["subscription_lines"]
        .filter(is_primary(run.rules))
        .groupBy("header_id")
        .agg(
            F.bool_or(is_true(is_in_effect(run.date))).alias("covered"),
            F.max("valid_to").alias("last_valid_to"),
        )
    )
    conflict = F.when(active, "active_not_covered").otherwise("covered_not_active")
    return (
        per_contract.join(CrmTables(tables, run.rules).valid_contracts(), "header_id")
        .filter(active != covered)
        .select("header_id", conflict.alias("conflict"), "last_valid_to")
    )


def _check_foreign_key(
    check_name: str, child_df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    key_counts = (
        child_df.groupBy(key).count().join(parent_df, F.col(key) == F.col("id"), "left")
    )
    return _count_failures(key_counts, **{check_name: F.isnull("id")})


def _check_line_integrity(lines: DataFrame, partners: DataFrame) -> DataFrame:
    has_valid_dates = is_true(F.col("valid_to") >= F.col("valid_from")).alias("dated")
    tax_id = F.col("tax_id")
    line_tax_id = F.col("partner_tax_id")
    line_counts = lines.groupBy("partner_id", line_tax_id, has_valid_dates).count()
    partner_lookup = partners.withColumn("partner_id", F.col("id"))
    return _count_failures(
        skew_lookup_join(line_counts, partner_lookup, "partner_id", profile=lines),
        line_partner=F.isnull("id"),
        line_dates=~F.col("dated"),
        line_tax_id=tax_id.isNotNull() & ~tax_id.eqNullSafe(line_tax_id),
    )


def _check_relation_integrity(
    relations: DataFrame, tax_id_counts: DataFrame
) -> DataFrame:
    joined = relations.withColumn("count", F.lit(1))
    for side in ("holder", "related"):
        join_key = f"{side}_tax_id"
        joined = skew_lookup_join(
            joined, tax_id_counts.toDF(join_key, side), join_key, profile=relations
        )
    return _count_failures(
        joined, relation_partners=F.isnull("holder") | F.isnull("related")
    )


def _count_failures(counts: DataFrame, **failure_conditions: Column) -> DataFrame:
    """Return one report row per named failure condition, weighting input rows by ``count``."""
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.sum("count").alias("n_rows"),
            F.sum(F.when(condition, F.col("count"))).alias("n_failed"),
        )
        for name, condition in failure_conditions.items()
    ]
    return (
        counts.agg(F.array(*check_results).alias("rows"))
        .select(F.inline("rows"))
        .fillna(0)
    )
