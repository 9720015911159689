"""Batch tokens and segment names that link a dynamic segment to one run's export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listwright.config import Run

# Formats of the UTC run time in batch tokens and segment names.
TOKEN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
NAME_DATE_FORMAT = "%Y-%m-%d"


def batch_token(name: Column, run: Run) -> Column:
    """Hash the run time and ``name`` into the token shared by all addresses in an export."""
    return F.md5(F.concat(F.lit(run.at.strftime(TOKEN_TIME_FORMAT)), name))


def editorial_token(run: Run) -> Column:
    """Return the batch token for the editorial export."""
    return batch_token(F.lit(run.campaign.editorial_token_word), run)


def segment_name(name: Column, run: Run) -> Column:
    """Build a date-stamped segment name, with a warning prefix in test mode."""
    prefix = run.campaign.test_prefix if run.test else ""
    return F.concat_ws(" ", F.lit(prefix + run.at.strftime(NAME_DATE_FORMAT)), name)
