"""Model the campaign service's endpoints and dynamic segments as tables.

A segment contains the endpoints in its application that match its token. Each run imports with a
new token and points the segment at it, so endpoints that were not re-imported leave the segment
without having to be deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.config import Run
from listwright.functions.addresses import normalize_address
from listwright.functions.clock import timestamp_literal
from listwright.functions.tokens import batch_token, segment_name
from listwright.operators.audiences import explode_newsletters, filter_mailable
from listwright.operators.joins import broadcast_if_small, upsert
from listwright.sources.tables import literal_table

ENDPOINT_KEY = ("app_id", "address")
DEFINITION_KEY = ("app_id", "segment_id")
DEFINITION_SCHEMA = (
    "app_id string, segment_id string, segment_name string, include_id string"
)


def build_audience_import(
    preferences: DataFrame, catalogue: DataFrame, run: Run
) -> DataFrame:
    """Return ``app_id``, ``address`` and this run's ``include_id`` for all newsletter audiences."""
    batches = catalogue.withColumn("include_id", batch_token(F.col("name"), run))
    audiences = explode_newsletters(filter_mailable(preferences), batches)
    return audiences.select("app_id", F.col("email").alias("address"), "include_id")


def upsert_endpoints(endpoints: DataFrame, imported: DataFrame, run: Run) -> DataFrame:
    """Upsert imported rows into the endpoint table, setting ``imported_at`` to the run time."""
    updates = imported.withColumn("imported_at", timestamp_literal(run.at))
    return _restore_address_md5(
        upsert(
            _compress_address_md5(endpoints),
            _compress_address_md5(updates),
            ENDPOINT_KEY,
        )
    )


def get_latest_imports(endpoints: DataFrame) -> DataFrame:
    """Return the latest import per endpoint, breaking ties by highest token (nulls rank lowest)."""
    order_cols = ["imported_at", "include_id"]
    attributes = [
        name for name in endpoints.columns if name not in (*ENDPOINT_KEY, *order_cols)
    ]
    return (
        endpoints.filter(F.col("address").isNotNull())
        .groupBy(*ENDPOINT_KEY)
        .agg(F.max(F.struct(*order_cols, *attributes)).alias("latest"))
        .select(*ENDPOINT_KEY, "latest.*")
        .select(*endpoints.columns)
    )


def prune(
    endpoints: DataFrame, suppressed: DataFrame, stale_before: dt.date
) -> DataFrame:
    """Drop superseded, stale and suppressed imports. ``suppressed`` must already be normalized."""
    recent = get_latest_imports(
        endpoints.filter(F.col("imported_at") >= timestamp_literal(stale_before))
    )
    return recent.join(
        suppressed, normalize_address("address") == F.col("email"), "left_anti"
    )


def segment_definitions(catalogue: DataFrame, run: Run) -> DataFrame:
    """Build the newsletter and editorial segment definitions with this run's batch tokens."""
    campaign = run.campaign
    editorial_key = (campaign.editorial_app_id, campaign.editorial_segment_id)
    editorial = literal_table(
        catalogue.sparkSession,
        "app_id string, segment_id string, name string, word string",
        [(*editorial_key, campaign.editorial_name, campaign.editorial_token_word)],
    )
    newsletters = catalogue.select(
        "app_id", "segment_id", "name", F.col("name").alias("word")
    )
    return newsletters.unionByName(editorial).select(
        *DEFINITION_KEY,
        segment_name(F.col("name"), run).alias("segment_name"),
        batch_token(F.col("word"), run).alias("include_id"),
    )


def get_segment_members(
    endpoints: DataFrame,
    definitions: DataFrame,
    *columns: str,
    by_address: bool = False,
) -> DataFrame:
    """Return the current segment members as distinct values of ``columns`` from either table.

    ``by_address`` repartitions by address, which makes the shuffle much smaller. Use it for
    batches stored by ``upsert_endpoints``, which are not skewed by address.
    """
    valid_endpoints = endpoints.filter(F.col("address").isNotNull())
    members = valid_endpoints.join(
        broadcast_if_small(definitions), ["app_id", "include_id"]
    )
    members = members.select(*columns)
    if by_address:
        return _restore_address_md5(
            _compress_address_md5(members).repartition("address").distinct()
        )
    return members.distinct()


def count_segment_members(endpoints: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each segment's key, name and member count (``n_members``)."""
    members = get_segment_members(endpoints, definitions, *DEFINITION_KEY, "address")
    counts = members.groupBy(*DEFINITION_KEY).count()
    return definitions.join(counts, list(DEFINITION_KEY), "left").select(
        *DEFINITION_KEY,
        "segment_name",
        F.coalesce("count", F.lit(0)).alias("n_members"),
    )


def _compress_address_md5(df: DataFrame) -> DataFrame:
    """Compress ``address_md5``, which would otherwise account for half of the shuffled bytes.

    A value equal to ``md5(address)`` becomes an empty string. Other values are prefixed with ``=``.
    """
    if "address_md5" not in df.columns:
        return df
    original = F.col("address_md5")
    compressed = F.when(original == F.md5("address"), "").otherwise(
        F.concat(F.lit("="), original)
    )
    return df.withColumn("address_md5", compressed)


def _restore_address_md5(df: DataFrame) -> DataFrame:
    """Restore the values compressed by ``_compress_address_md5``."""
    if "address_md5" not in df.columns:
        return df
    compressed = F.col("address_md5")
    original = F.when(compressed == "", F.md5("address")).otherwise(
        F.substr(compressed, F.lit(2))
    )
    return df.withColumn("address_md5", original)
