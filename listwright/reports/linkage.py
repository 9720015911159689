"""Record linkage for the CRM, tolerant of typos in tax ids and email addresses.

Candidates are blocked by key to avoid pairwise comparison of large groups. A rule applies only if
it matches exactly one person, because a false match would send one reader's email to another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Rules
from listwright.functions.addresses import (
    extract_domain,
    has_local_part_and_domain,
    clean_address,
    verdict,
    replace_domain,
)
from listwright.operators.joins import skew_lookup_join, union_all
from listwright.operators.slips import fuzzy_join, fuzzy_join_within_group
from listwright.operators.sparse_joins import apply_bloom_filter
from listwright.reports.groups import group_partners
from listwright.reports.typos import find_domain_corrections
from listwright.sources.scratch import materialize
from listwright.sources.warehouse import Warehouse

# Match rules in priority order, most reliable first.
MATCH_RULES = (
    "partner_id",
    "tax_id",
    "near_tax_id_and_mailbox",
    "near_tax_id_and_near_mailbox",
    "near_tax_id",
    "mailbox",
)

# Shorter tax ids are within one edit of too many others, so an email must confirm the match.
MIN_DISTINCTIVE_TAX_ID_LENGTH = 6

_RECORD_COLUMNS = ("source", "partner_id", "tax_id", "email")


def link_records(tables: Warehouse, rules: Rules, *, forms: bool = False) -> DataFrame:
    """Link each distinct partner, contact and side of a relation to a person.

    ``source``, ``partner_id``, ``tax_id`` and ``email`` hold the original record. ``person_id`` is
    the person's lowest partner id and ``matched_by`` is one of ``MATCH_RULES``; both are null if
    there is no unambiguous match. ``person_tax_id`` and ``mailbox`` are the best tax id and address
    across the person's linked records, preferring more reliable matches. With ``forms``, manually
    entered contact and relation forms are also linked.

    Partners resolve to the same person if their tax ids are equal ignoring case, punctuation and
    markers, or if the tax ids are one edit apart and the partners share an email address. A shared
    address alone never merges partners, since family members often share one.
    """
    records = materialize(_build_keyed_records(tables, rules, forms))
    persons = materialize(_assign_person_ids(records))
    exact_results = _match_exact(records, persons)
    unmatched = exact_results.filter(F.col("person_id").isNull()).select(
        *records.columns
    )
    fuzzy_results = materialize(_match_fuzzy(unmatched, persons, exact_results))

    all_results = exact_results.filter(F.col("person_id").isNotNull()).unionByName(
        fuzzy_results
    )
    enriched = skew_lookup_join(
        all_results, _build_golden_records(all_results, rules), "person_id"
    )
    matched_by = F.get(F.lit(list(MATCH_RULES)), "rule").alias("matched_by")
    return enriched.select(
        *_RECORD_COLUMNS, "person_id", matched_by, "person_tax_id", "mailbox"
    )


def normalize_tax_id(tax_id: Column | str, rules: Rules) -> Column:
    """Uppercase a tax id and strip punctuation, the reserved marker and any email domain suffix."""
    marker = re.escape(rules.reserved_tax_id.strip("%").upper())
    normalized = F.regexp_replace(
        F.upper(tax_id), rf"(?s)@.*|[^\p{{L}}\p{{N}}]|{marker}", ""
    )
    return F.when(normalized.rlike("[0-9]"), normalized)


def _build_keyed_records(tables: Warehouse, rules: Rules, forms: bool) -> DataFrame:
    """Return distinct records with ``tax_key``, the corrected ``address`` and its ``mail_key``.

    ``choice`` is 1 for an active default address, 2 for any other active one, and null otherwise.
    """
    partners = tables["partners"].select(F.col("id").alias("partner_id"), "tax_id")
    is_active_email = (F.col("is_active") == rules.yes) & (
        F.col("contact_type") == rules.email_contact
    )
    priority = (
        F.when(is_active_email & (F.col("is_default") == rules.yes), 1)
        .when(is_active_email, 2)
        .alias("choice")
    )
    contact_columns = (
        "partner_id",
        F.col("partner_tax_id").alias("tax_id"),
        "email",
        priority,
    )
    relation_tax_ids = F.explode(F.array("holder_tax_id", "related_tax_id")).alias(
        "tax_id"
    )
    sources = {
        "partner": partners,
        "contact": tables["contacts"].select(*contact_columns),
        "relation": tables["partner_relations"].select(relation_tax_ids).dropna(),
    }
    if forms:
        sources["contact_form"] = tables["typed_contacts"].select(*contact_columns)
        sources["relation_form"] = (
            tables["typed_relations"].select(relation_tax_ids).dropna()
        )

    raw_records = union_all(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    records = _with_normalized_address(
        raw_records.groupBy(*_RECORD_COLUMNS).agg(F.min("choice").alias("choice"))
    )
    addresses = _with_normalized_address(raw_records).select("address", "domain")
    corrections = materialize(find_domain_corrections(addresses.distinct().dropna()))
    address = F.col("address")
    # An address with a dot typed in place of the @ gets the same join key.
    mail_key = F.translate(address, "@", ".")
    placeholder = F.lit(rules.placeholder_address.replace("@", "."))
    return (
        skew_lookup_join(records, corrections, "domain", profile=addresses)
        .withColumn("tax_key", normalize_tax_id("tax_id", rules))
        .withColumn("address", F.coalesce(replace_domain(address, "meant"), address))
        .withColumn("mail_key", F.nullif(mail_key, placeholder))
        .select(*_RECORD_COLUMNS, "choice", "tax_key", "address", "mail_key")
    )


def _with_normalized_address(df: DataFrame) -> DataFrame:
    """Add the normalized ``address`` and its ``domain``, if it has one."""
    address = F.col("address")
    # Use explode so the expression is evaluated once, not inlined into every downstream filter.
    normalized = df.withColumn("address", F.explode(F.array(clean_address("email"))))
    return normalized.withColumn(
        "domain", F.when(has_local_part_and_domain(address), extract_domain(address))
    )


def _assign_person_ids(records: DataFrame) -> DataFrame:
    """Return ``partner_id``, ``tax_key`` and the resolved ``person_id`` for each partner."""
    partners = records.filter(F.col("source") == "partner").select(
        "partner_id", "tax_key"
    )
    contacts = records.select("partner_id", "mail_key").dropna()
    mailboxes = materialize(
        skew_lookup_join(contacts, partners, "partner_id", "inner", profile=records)
    )
    shared_mail_keys = (
        mailboxes.groupBy("mail_key")
        .agg((F.min("tax_key") < F.max("tax_key")).alias("contested"))
        .filter("contested")
    )
    candidates = skew_lookup_join(
        mailboxes, shared_mail_keys, "mail_key", "left_semi"
    ).groupBy("mail_key", "tax_key")
    candidates = materialize(candidates.agg(F.min("partner_id").alias("partner_id")))
    lookup = candidates.withColumnRenamed("tax_key", "known_key")
    fuzzy_matches = fuzzy_join_within_group(
        candidates, lookup, "mail_key", "tax_key"
    ).filter("tax_key < known_key")
    keys = partners.dropna().union(fuzzy_matches.select("partner_id", "known_key"))
    groups = group_partners(partners, keys.toDF("partner_id", "key"))
    return groups.select("partner_id", "tax_key", F.col("group_id").alias("person_id"))


def _match_exact(records: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``person_id`` and the ``rule`` index for exact matches on partner id or tax key."""
    by_partner_id = persons.select("partner_id", "person_id")
    by_tax_key = persons.groupBy("tax_key").agg(F.min("person_id").alias("person_id"))
    has_partner_id = F.isnotnull("partner_id")
    is_matched = F.isnotnull("person_id")
    joined_on_id = materialize(
        skew_lookup_join(records.filter(has_partner_id), by_partner_id, "partner_id")
    )
    unmatched = records.filter(~has_partner_id).unionByName(
        joined_on_id.filter(~is_matched).drop("person_id")
    )
    joined_on_tax_key = materialize(skew_lookup_join(unmatched, by_tax_key, "tax_key"))
    joined_on_id = joined_on_id.filter(is_matched).withColumn(
        "rule", _rule_index("partner_id")
    )
    return joined_on_id.unionByName(
        joined_on_tax_key.withColumn("rule", F.when(is_matched, _rule_index("tax_id")))
    )


def _match_fuzzy(
    unmatched: DataFrame, persons: DataFrame, exact_results: DataFrame
) -> DataFrame:
    """Add ``person_id`` and ``rule`` from the highest-priority matching rule, if unambiguous."""
    id_matches = exact_results.filter(F.col("rule") == _rule_index("partner_id"))
    mailboxes = id_matches.select("person_id", "mail_key").dropna()
    candidates = materialize(
        skew_lookup_join(
            unmatched, _find_fuzzy_candidates(unmatched, persons), "tax_key", "inner"
        )
    )

    lookup = materialize(
        apply_bloom_filter(mailboxes, candidates, "person_id").distinct()
    )
    lookup = lookup.withColumnRenamed("mail_key", "known_key")
    exact_mailbox_rule = F.when(
        F.col("mail_key") == F.col("known_key"), _rule_index("near_tax_id_and_mailbox")
    )
    confirmed = fuzzy_join_within_group(candidates, lookup, "person_id", "mail_key")

    # Match on email alone only if there is no tax key: an unmatched tax id may belong to a
    # different person who shares the mailbox.
    missing_tax_key = unmatched.filter(F.col("tax_key").isNull())
    min_max_ids = F.explode(F.array(F.min("person_id"), F.max("person_id"))).alias(
        "person_id"
    )
    owners = (
        apply_bloom_filter(mailboxes, missing_tax_key, "mail_key")
        .groupBy("mail_key")
        .agg(min_max_ids)
    )

    rule_matches = [
        confirmed.withColumn(
            "rule",
            exact_mailbox_rule.otherwise(_rule_index("near_tax_id_and_near_mailbox")),
        ),
        candidates.filter(
            F.length("tax_key") >= MIN_DISTINCTIVE_TAX_ID_LENGTH
        ).withColumn("rule", _rule_index("near_tax_id")),
        skew_lookup_join(missing_tax_key, owners, "mail_key", "inner").withColumn(
            "rule", _rule_index("mailbox")
        ),
    ]
    rule = F.col("rule")
    person_id = F.col("person_id")
    min_person_id, max_person_id = (
        F.min_by(person_id, F.when(rule.isNotNull(), F.struct(rule, tiebreaker)))
        for tiebreaker in (person_id, F.bitwise_not(person_id))
    )
    return (
        union_all([*rule_matches, unmatched])
        .groupBy(*unmatched.columns)
        .agg(
            F.when(min_person_id == max_person_id, min_person_id).alias("person_id"),
            F.when(min_person_id == max_person_id, F.min(rule)).alias("rule"),
        )
    )


def _find_fuzzy_candidates(unmatched: DataFrame, persons: DataFrame) -> DataFrame:
    """Pair each unmatched ``tax_key`` with every ``person_id`` whose tax key is one edit away."""
    lookup = persons.select(F.col("tax_key").alias("known_key"), "person_id")
    candidates = fuzzy_join(unmatched.select("tax_key").distinct(), lookup, "tax_key")
    return candidates.select("tax_key", "person_id").distinct()


def _build_golden_records(linked: DataFrame, rules: Rules) -> DataFrame:
    """Return the first partner record's tax id and the best valid, active address per person."""
    has_tax_id = (F.col("source") == "partner") & F.col("tax_key").isNotNull()
    is_valid = verdict(F.col("address"), rules.placeholder_address) == "ok"
    is_mailable = is_valid & F.col("choice").isNotNull()
    # CRM contacts sort before unverified form entries.
    sort_key = F.struct("source", "rule", "choice", "partner_id", "address")
    return linked.groupBy("person_id").agg(
        F.min_by("tax_id", F.when(has_tax_id, F.col("partner_id"))).alias(
            "person_tax_id"
        ),
        F.min(F.when(is_mailable, sort_key))["address"].alias("mailbox"),
    )


def _rule_index(name: str) -> Column:
    return F.lit(MATCH_RULES.index(name))
