"""Exact deduplication on SHA-256 digests, with heavy hitters handled separately to avoid skew.

A Misra-Gries sketch identifies frequent digests. Their exact counts and the ids to keep are
broadcast, so those duplicates are resolved map-side. Only the remaining digests are shuffled.
The implementation uses only built-in functions.

Texts are duplicates if they are identical after ``normalize``, which defaults to a no-op. Null text
is treated as empty. The largest id in each group is kept, and null ids rank last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwright.llm.expressions import text_or_empty
from listwright.llm.heavy_hitters import find_heavy_hitters, with_group_totals
from listwright.llm.staging import store

Normalizer = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, counters: int | None = None
) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    Repeated rows each count toward the group size, and all rows with the id ``keep_id`` are marked
    as kept. ``counters`` is the sketch size, which caps the number of digests broadcast.
    """
    digests_df = store(docs.select("doc_id", _text_digest(normalize)))
    groups_df = with_group_totals(
        digests_df,
        ["digest"],
        counters,
        keep_id=F.max("doc_id"),
        group_size=F.count("*"),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return groups_df.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, counters: int | None = None
) -> DataFrame:
    """Return exactly one row per distinct text, even if several rows share the largest id."""
    hashed_df = docs.select(
        F.struct("*").alias("row"), "doc_id", _text_digest(normalize)
    )
    hot_keys_df = find_heavy_hitters(
        store(hashed_df.drop("row")), ["digest"], counters, keep_id=F.max("doc_id")
    )
    is_duplicate = F.col("keep_id").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    candidates_df = hashed_df.join(F.broadcast(hot_keys_df), "digest", "left").filter(
        ~is_duplicate
    )
    row_num = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
    return (
        candidates_df.withColumn("place", row_num)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def _text_digest(normalize: Normalizer | None) -> Column:
    text = normalize(text_or_empty()) if normalize else text_or_empty()
    return F.unhex(F.sha2(text, 256)).alias("digest")
