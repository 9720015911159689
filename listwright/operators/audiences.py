"""Build newsletter audiences and the export rows that the campaign service imports."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Run
from listwright.functions.flags import any_of, column, is_suppressed
from listwright.functions.tokens import batch_token, editorial_token
from listwright.operators.joins import broadcast_if_small, skew_lookup_join
from listwright.operators.preferences import get_newsletter_flags

CHANNEL = "EMAIL"


def newsletter_names(catalogue: DataFrame) -> Iterator[str]:
    """Iterate over newsletter names on the driver. The catalogue is a small configuration table."""
    return (name for (name,) in catalogue.select("name").toLocalIterator())


def newsletter_pairs(catalogue: DataFrame) -> DataFrame:
    """Pair each catalogue row with every entry's ``name`` and ``flag_column``, as ``other``."""
    entries = catalogue.agg(F.collect_list(F.struct("name", "flag_column"))).scalar()
    return catalogue.withColumn("other", entries).withColumn(
        "other", F.explode("other")
    )


def filter_mailable(preferences: DataFrame) -> DataFrame:
    """Return ``email`` and flags for unsuppressed rows with an address and at least one opt-in."""
    flags = [column(name) for name in get_newsletter_flags(preferences)]
    is_mailable = F.col("email").isNotNull() & ~is_suppressed() & any_of(flags)
    return preferences.filter(is_mailable).select("email", *flags)


def explode_flags(df: DataFrame) -> DataFrame:
    """Unpivot the newsletter flags into one row per enabled flag, named in ``flag_column``."""
    flags = get_newsletter_flags(df)
    id_cols = [column(name) for name in df.columns if name not in flags]
    unpivoted = df.unpivot(
        id_cols, [column(name) for name in flags], "flag_column", "_on"
    )
    return unpivoted.filter("_on").drop("_on")


def explode_newsletters(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per newsletter opt-in, joined to its catalogue entry, in a single scan."""
    entries = broadcast_if_small(catalogue.withColumnRenamed("name", "newsletter"))
    return explode_flags(df).join(entries, "flag_column")


def build_audiences(preferences: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``newsletter``, ``app_id`` and ``email`` for mailable rows, evaluated row by row."""
    return explode_newsletters(filter_mailable(preferences), catalogue).select(
        "newsletter", "app_id", "email"
    )


def build_editorial_audience(
    subscribers: DataFrame, preferences: DataFrame, run: Run
) -> DataFrame:
    """Return subscribers, excluding any with a bounced or opted-out row if the safeguard is on."""
    if not run.safeguards.suppress_editorial:
        return subscribers
    suppressed = preferences.filter(is_suppressed()).select("email").distinct()
    return subscribers.join(suppressed, "email", "left_anti")


def get_export_recipients(
    preferences: DataFrame, subscribers: DataFrame, catalogue: DataFrame, run: Run
) -> DataFrame:
    """Return ``app_id`` and ``email`` for every row of the newsletter and editorial exports."""
    editorial = build_editorial_audience(subscribers, preferences, run)
    editorial = editorial.select(
        F.lit(run.campaign.editorial_app_id).alias("app_id"), "email"
    )
    return (
        build_audiences(preferences, catalogue)
        .select("app_id", "email")
        .unionByName(editorial)
    )


def build_newsletter_export(
    preferences: DataFrame, subscribers: DataFrame, catalogue: DataFrame, run: Run
) -> DataFrame:
    """Build the export rows for all audiences, with a subscription banner for non-subscribers.

    ``subscribers`` must be unique by ``email``.
    """
    campaign = run.campaign
    is_subscriber = F.col("_subscribes")
    subscriber_flags = subscribers.select("email", F.lit(True).alias("_subscribes"))
    image = F.when(is_subscriber, campaign.subscriber_image).otherwise(
        campaign.registered_image
    )
    link = F.when(is_subscriber, campaign.subscriber_link).otherwise(
        campaign.registered_link
    )
    batches = catalogue.withColumn("token", batch_token(F.col("name"), run))
    return explode_newsletters(
        skew_lookup_join(filter_mailable(preferences), subscriber_flags, "email"),
        batches,
    ).select(
        "newsletter",
        *_endpoint_columns(F.col("token")),
        "attribute",
        image.alias("banner_img"),
        link.alias("banner_url"),
    )


def editorial_export(subscribers: DataFrame, run: Run) -> DataFrame:
    """Format subscribers as export rows for the editorial mailing."""
    return subscribers.select(*_endpoint_columns(editorial_token(run)))


def _endpoint_columns(token: Column) -> list[Column]:
    return [
        F.lit(CHANNEL).alias("channel_type"),
        F.col("email").alias("address"),
        F.md5("email").alias("address_md5"),
        token.alias("include_id"),
    ]
