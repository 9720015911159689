"""Column expressions for email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listwright.config import Safeguards

# Width of the address column in the warehouse's list tables.
MAX_ADDRESS_BYTES = 1000

# Space, tab, line feed, carriage return and no-break space.
WHITESPACE_PATTERN = r"[ \t\n\r\xa0]"


def normalize_address(address: Column | str) -> Column:
    """Lowercase the address and trim spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(address))


def suppression_join_key(address: Column, safeguards: Safeguards) -> Column:
    """Return the join key used to match an address against suppression list entries."""
    return normalize_address(address) if safeguards.normalize_exclusions else address


def extract_domain(address: Column | str) -> Column:
    """Return the substring after the last ``@``."""
    return F.substring_index(address, "@", -1)


def replace_domain(address: Column | str, domain: Column | str) -> Column:
    """Replace the domain of an address that contains a single ``@``."""
    return F.concat(F.substring_index(address, "@", 1), F.lit("@"), domain)


def has_local_part_and_domain(address: Column) -> Column:
    """Check that the address has exactly one ``@``, with text on both sides."""
    return address.rlike(r"\A[^@]++@[^@]++\z")


def verdict(address: Column, placeholder: str) -> Column:
    """Return the first validation failure of a normalized address, or ``ok``."""
    return (
        F.when(address.isNull() | (address == ""), "missing")
        .when(address == placeholder, "placeholder")
        .when(address.contains(","), "several")
        .when(address.rlike(WHITESPACE_PATTERN), "white_space")
        .when(~has_local_part_and_domain(address) | address.rlike('["<>]'), "malformed")
        .when(F.octet_length(address) > MAX_ADDRESS_BYTES, "too_long")
        .otherwise("ok")
    )


def clean_address(address: Column | str) -> Column:
    """Fix common data entry errors in an address, returning null if the result is empty.

    Lowercases the input, extracts the part in angle brackets or the first of several addresses,
    removes whitespace and collapses repeated ``@`` characters.
    """
    unwrapped = F.regexp_replace(F.lower(address), r"(?s)\A[^<]*+<([^>]*+)>.*", "$1")
    first_address = F.regexp_replace(unwrapped, rf"(?s)[,;].*|{WHITESPACE_PATTERN}", "")
    return F.nullif(F.regexp_replace(first_address, "@+", "@"), F.lit(""))
