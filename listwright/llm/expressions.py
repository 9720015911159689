"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text.

    The key distinguishes documents even if ids are null or duplicated. Identical rows share a key.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("version"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` iterates over an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]
