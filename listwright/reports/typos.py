"""Detect misspelled email domains without a cross join, using symmetric deletion.

Two strings within edit distance k become equal after deleting at most k characters from each.
Domains are joined on these deletion variants, and the distance is computed only for the matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.functions.addresses import (
    extract_domain,
    has_local_part_and_domain,
    normalize_address,
    replace_domain,
)
from listwright.operators.joins import is_broadcastable, skew_lookup_join
from listwright.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
MIN_SIZE_RATIO = 20


def suggest_typo_corrections(contacts: DataFrame) -> DataFrame:
    """Return a ``suggestion`` and ``distance`` per normalized address with a likely domain typo."""
    addresses = contacts.select(normalize_address("email").alias("email")).distinct()
    addresses = materialize(addresses.filter(has_local_part_and_domain(F.col("email"))))
    addresses = addresses.withColumn("domain", extract_domain("email"))
    corrected = skew_lookup_join(
        addresses, find_domain_corrections(addresses), "domain", "inner"
    )
    return corrected.select(
        "email", replace_domain("email", "meant").alias("suggestion"), "distance"
    )


def find_domain_corrections(
    addresses: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
    min_ratio: int = MIN_SIZE_RATIO,
) -> DataFrame:
    """Map each likely misspelled ``domain`` to its correction, ``meant``.

    A correction is within ``max_distance`` edits and has at least ``min_ratio`` times as many
    addresses. The closest is chosen, with ties broken by highest address count and then by name.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be at least 2")
    domain_counts = materialize(addresses.groupBy("domain").count())
    common_domains = domain_counts.filter(F.col("count") >= min_ratio)

    # Common domains that differ only at the deleted positions are equidistant from anything that
    # matches them there. Keeping only the most frequent is still exact and limits join fan-out.
    most_frequent = F.min(
        F.struct((-F.col("count")).alias("minus_size"), F.col("domain").alias("meant"))
    )
    index = (
        _generate_deletion_variants(common_domains, max_distance)
        .groupBy("variant", "places")
        .agg(most_frequent.alias("best"))
    )
    # Spark's size estimate misses the hundreds of variants per domain, risking an oversized broadcast.
    index = materialize(index)
    index = F.broadcast(index) if is_broadcastable(index) else index.hint("merge")

    # Skip domains too long to match any common domain, to avoid generating their many variants.
    max_length = common_domains.agg(F.max(F.length("domain"))).scalar()
    probes = _generate_deletion_variants(
        domain_counts.filter(F.length("domain") <= max_length + max_distance),
        max_distance,
    )

    distance = F.levenshtein("domain", "best.meant", max_distance).alias("distance")
    return (
        probes.join(index, "variant")
        .filter(
            (-F.col("best.minus_size") >= F.col("count") * min_ratio) & (distance >= 0)
        )
        .groupBy("domain")
        .agg(F.min(F.struct(distance, "best")).alias("nearest"))
        .select("domain", "nearest.best.meant", "nearest.distance")
    )


def _generate_deletion_variants(domains: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a hashed ``variant`` for each way of deleting up to ``max_deletions`` characters.

    ``places`` lists the positions deleted from the domain.
    """
    text, position = F.col("text"), F.col("place")
    variants = domains.withColumns(
        {"text": F.col("domain"), "place": F.length("domain") + 1, "places": F.lit("")}
    )
    for _ in range(max_deletions):
        # Positions are deleted from right to left; position 0 means no deletion.
        earlier_positions = F.sequence(F.lit(0), F.greatest(position - 1, F.lit(0)))
        variants = variants.withColumn(
            "place", F.explode(earlier_positions)
        ).withColumns(
            {
                "text": F.when(
                    position > 0, F.overlay(text, F.lit(""), position, 1)
                ).otherwise(text),
                "places": F.concat_ws(",", "places", position),
            }
        )
    return variants.select(
        *domains.columns, F.xxhash64(text).alias("variant"), "places"
    )
