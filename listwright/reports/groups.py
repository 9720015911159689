"""Graph-based reports on households, duplicate partner records and beneficiary chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.config import Rules, Run
from listwright.functions.addresses import normalize_address
from listwright.operators.crm import (
    CrmTables,
    is_in_effect,
    is_active_email,
    is_primary,
)
from listwright.operators.graphs import connected_components, find_nearest_roots
from listwright.operators.joins import skew_lookup_join
from listwright.sources.scratch import materialize
from listwright.sources.warehouse import Warehouse


def find_households(tables: Warehouse, rules: Rules) -> DataFrame:
    """Return each tax ID in a beneficiary relation with its household's minimum ID and size."""
    components = connected_components(CrmTables(tables, rules).beneficiary_links())
    return components.toDF("tax_id", "household_id", "household_size")


def find_identity_groups(tables: Warehouse, rules: Rules) -> DataFrame:
    """Group partners by shared tax ID or email, adding each group's minimum ID and size."""
    partners = tables["partners"].withColumnRenamed("id", "partner_id")
    tax_id_keys = partners.filter(F.col("tax_id") != "").select(
        "partner_id", F.concat(F.lit("tax:"), "tax_id").alias("key")
    )
    email_keys = (
        tables["contacts"]
        .filter(
            is_active_email(rules)
            & (normalize_address("email") != rules.placeholder_address)
        )
        .select(
            "partner_id",
            F.concat(F.lit("mail:"), normalize_address("email")).alias("key"),
        )
    )
    matched_email_keys = skew_lookup_join(
        email_keys, partners.select("partner_id"), "partner_id", "left_semi"
    )
    return group_partners(
        partners.select("partner_id"), tax_id_keys.unionByName(matched_email_keys)
    )


def group_partners(partners: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Add ``group_id`` and ``group_size`` for connected components of partners sharing a ``key``.

    Each partner is linked only to the minimum partner ID for the key, avoiding all-pairs edges.
    """
    match_keys = materialize(match_keys)
    shared_keys = (
        match_keys.groupBy("key")
        .agg(F.min("partner_id").alias("least"), F.max("partner_id").alias("greatest"))
        .filter(F.col("least") < F.col("greatest"))
    )
    edges = skew_lookup_join(match_keys, shared_keys, "key", "inner").select(
        "partner_id", "least"
    )
    groups = connected_components(edges).toDF("partner_id", "group_id", "group_size")
    return partners.join(groups, "partner_id", "left").select(
        *partners.columns,
        F.coalesce("group_id", "partner_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_beneficiary_chains(tables: Warehouse, run: Run) -> DataFrame:
    """Return the nearest holder and hop count for each tax ID reachable via beneficiary links."""
    crm = CrmTables(tables, run.rules)
    active_lines = crm.contract_lines(is_primary(run.rules) & is_in_effect(run.date))
    chains = find_nearest_roots(
        crm.beneficiary_links(), active_lines.select("partner_tax_id")
    )
    return chains.toDF("tax_id", "hops", "root_tax_id")
