"""CRM table accessors and the predicates shared by all entitlement rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Rules
from listwright.operators.joins import skew_lookup_join
from listwright.operators.suppression import get_list_entries
from listwright.sources.warehouse import Warehouse

# Suppression lists maintained by the CRM. The jobs only read them.
CRM_LISTS = ("crm_bounced", "crm_blocked")


def is_person(rules: Rules) -> Column:
    """Check whether a partner is a person rather than a company."""
    return F.col("person_type").isin(*rules.person_types)


def is_active_email(rules: Rules) -> Column:
    """Check whether a contact is an active email address, default or not."""
    return (
        F.col("email").contains("@")
        & (F.col("is_active") == rules.yes)
        & (F.col("contact_type") == rules.email_contact)
    )


def is_primary(rules: Rules) -> Column:
    """Check whether a line is for the primary product. A bundle matches both products."""
    return F.col("product").like(rules.primary_product)


def is_secondary(rules: Rules) -> Column:
    """Check whether a line is for the secondary product."""
    return F.col("product").like(rules.secondary_product)


def is_active(rules: Rules) -> Column:
    """Check whether a contract has the active status."""
    return F.col("status") == rules.active_status


def is_in_effect(start_date: dt.date, end_date: dt.date | None = None) -> Column:
    """Check whether a line is in effect on a date, or on any day of a date range.

    ``valid_from`` is exclusive and ``valid_to`` is inclusive.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    return (
        (valid_from < F.lit(end_date or start_date))
        & (valid_to >= F.lit(start_date))
        & (valid_from < valid_to)
    )


@dataclass(frozen=True)
class CrmTables:
    """Filtered views of the CRM tables used by the entitlement rules."""

    tables: Warehouse
    rules: Rules

    def persons(self) -> DataFrame:
        """Return ``partner_id`` and ``tax_id`` for partners who are persons."""
        persons = self.tables["partners"].filter(is_person(self.rules))
        return persons.select(F.col("id").alias("partner_id"), "tax_id")

    def usable_contacts(self) -> DataFrame:
        """Return ``partner_id``, ``partner_tax_id`` and raw ``email`` for active default contacts."""
        is_usable = is_active_email(self.rules) & (
            F.col("is_default") == self.rules.yes
        )
        return (
            self.tables["contacts"]
            .filter(is_usable)
            .select("partner_id", "partner_tax_id", "email")
        )

    def valid_contracts(self) -> DataFrame:
        """Return completed headers with a non-null, non-excluded type, keyed by ``header_id``."""
        is_valid = (F.col("doc_state") == self.rules.completed_state) & (
            F.col("subscription_type") != self.rules.excluded_type
        )
        headers = self.tables["subscription_headers"].withColumnRenamed(
            "id", "header_id"
        )
        return headers.filter(is_valid).select(
            "header_id", "contractor_id", "status", "activated_at"
        )

    def contract_lines(
        self, line_filter: Column, contract_filter: Column | None = None
    ) -> DataFrame:
        """Filter subscription lines and valid contracts, then join them on ``header_id``."""
        lines = self.tables["subscription_lines"]
        contracts = self.valid_contracts()
        if contract_filter is not None:
            contracts = contracts.filter(contract_filter)
        return skew_lookup_join(
            lines.filter(line_filter), contracts, "header_id", "inner", profile=lines
        )

    def beneficiary_links(self) -> DataFrame:
        """Return the non-null ``holder_tax_id``, ``related_tax_id`` pairs of beneficiary relations."""
        relations = self.tables["partner_relations"].filter(
            F.col("is_beneficiary") == self.rules.yes
        )
        return relations.select("holder_tax_id", "related_tax_id").dropna()

    def listed(self) -> DataFrame:
        """Return the raw ``email`` entries of the CRM's bounced and blocked lists."""
        return get_list_entries(self.tables["address_lists"], *CRM_LISTS)
