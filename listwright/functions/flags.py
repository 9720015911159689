"""Column expressions for nullable boolean flags, where null means "never set"."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_true(flag: Column | str) -> Column:
    """Check whether a flag is true, treating null as false."""
    return (column(flag) if isinstance(flag, str) else flag).eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def resolve_entitled_flag(
    stored_flag: Column, is_entitled: Column, is_new: Column
) -> Column:
    """Return true for new subscribers, else the stored preference if entitled, else false."""
    return F.when(is_new, True).when(is_entitled, stored_flag).otherwise(False)


def set_flag_on_match(stored_flag: Column, is_match: Column) -> Column:
    """Return true on a match, otherwise the stored value. The flag is never cleared."""
    return F.when(is_match, True).otherwise(stored_flag)


def is_suppressed() -> Column:
    """Check whether a preference row is flagged as hard-bounced or opted out."""
    return is_true("hard_bounce") | is_true("opted_out")
