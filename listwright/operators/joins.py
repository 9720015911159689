"""Skew-aware joins for data in which one key accounts for a large share of the rows.

Hot keys are common here: a placeholder address, a counter-sales account, a large email domain.
Where duplicates do not matter, ``distinct`` removes the skew before any shuffle. Where rows must
be kept, ``skew_lookup_join`` salts them. Adaptive query execution alone is not enough, since it
cannot split a join when one side is an aggregate that is already partitioned by the join key.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.functions.flags import any_of, column, is_true
from listwright.sources.scratch import materialize

# Session config keys and their defaults: the size up to which a table is broadcast and skips hot
# key detection, and the target number of rows per salt bucket of a hot key.
SMALL_TABLE_BYTES = "spark.listwright.smallTableBytes"
ROWS_PER_SLICE = "spark.listwright.rowsPerSlice"
_DEFAULTS = {SMALL_TABLE_BYTES: 4 * 1024 * 1024, ROWS_PER_SLICE: 25_000}

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Using more salt buckets than a stage has tasks adds no parallelism.
_MAX_SLICES = 200_000
# Number of rows sampled per salt bucket to estimate a key's frequency.
_PROBES_PER_SLICE = 50

# Hot keys are cached while their DataFrame is in use, so a run detects them only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, DataFrame | None]] = (
    WeakKeyDictionary()
)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate, based on file sizes, is within the broadcast limit."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_int_conf(df, SMALL_TABLE_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table expected to be small, unless it exceeds the size limit.

    Joins and JDBC queries have no useful size estimate, so they are materialized and measured.
    """
    measured = df if is_broadcastable(df) else materialize(df)
    return F.broadcast(measured) if is_broadcastable(measured) else measured


def skew_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, salting hot keys to avoid skew.

    Equivalent to ``df.join(lookup_df, on, how)`` for a left, inner, full, semi or anti join, with
    the columns of ``df`` first. A small lookup table is broadcast. Otherwise a hot key's rows are
    salted into buckets and its lookup rows are replicated to each bucket. Detecting hot keys takes
    a pass over the key columns, so if ``df`` is expensive to compute, pass its source table as
    ``profile``. Each table is profiled once per join key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    profile = df if profile is None else profile
    if is_broadcastable(profile):
        joined = df.join(lookup_df, keys, how)
    elif how != "full" and is_broadcastable(lookup_df):
        joined = df.join(F.broadcast(lookup_df), keys, how)
    else:
        joined = _salted_join(df, lookup_df, keys, how, _find_hot_keys(profile, keys))
    output_cols = list(dict.fromkeys([*df.columns, *joined.columns]))
    return (
        joined
        if output_cols == joined.columns
        else joined.select(*map(column, output_cols))
    )


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables that may both have many rows per key, with ``left`` having the most.

    Each key is salted according to its output size, the product of its row counts on both sides.
    """
    counts = (
        left.groupBy(key)
        .count()
        .join(right.groupBy(key).count(), key)
        .toDF(key, "n", "m")
    )
    n_buckets = F.least(
        F.floor(F.col("n") * F.col("m") / _get_int_conf(left, ROWS_PER_SLICE)),
        F.col("n"),
    )
    bucket_counts = counts.select(
        F.col(key).alias(f"_hot_{key}"), n_buckets.alias("_slices")
    )
    return _salted_join(left, right, [key], "inner", _heaviest(bucket_counts))


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the distinct updates, replacing existing rows with the same key and keeping the rest.

    Updates with a null key are dropped. Matching and inserting share one scan and one shuffle of
    the updates. The shuffle is on the last key column, which should have few distinct rows per
    value. Those rows end up adjacent, so shared values compress well in files and later shuffles.
    """
    *leading_keys, shuffle_key = keys
    value_cols = [name for name in updates.columns if name != shuffle_key]
    grouped = (
        updates.filter(~any_of(F.isnull(key) for key in keys))
        .groupBy(shuffle_key)
        .agg(F.collect_set(F.struct(*map(column, value_cols))).alias("_rows"))
    )
    update_keys = F.transform(
        "_rows", lambda row: F.struct(*(row[key].alias(key) for key in leading_keys))
    )
    is_replaced = F.exists("_taken", lambda key: key == F.struct(*leading_keys))
    joined = skew_lookup_join(
        existing, grouped.select(shuffle_key, update_keys.alias("_taken")), shuffle_key
    )
    unchanged = joined.filter(~is_true(is_replaced)).drop("_taken")
    upserted = grouped.select(shuffle_key, F.explode("_rows").alias("_row")).select(
        shuffle_key, "_row.*"
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def unseen(
    candidates: DataFrame, existing: DataFrame, key: str | None = None
) -> DataFrame:
    """Return distinct candidates not in ``existing``, matching on ``key`` or else all columns."""
    keys = [key] if key else candidates.columns
    existing_keys = existing.select(*keys)
    if not is_broadcastable(existing_keys):
        existing_keys = prefilter_by_keys(existing_keys, candidates, keys)
    return candidates.distinct().join(existing_keys.distinct(), keys, "left_anti")


def prefilter_by_keys(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Semi join to the keys of ``other``, if broadcastable, to shrink a later join's shuffle."""
    distinct_keys = other.select(*keys).distinct()
    return (
        df.join(F.broadcast(distinct_keys), keys, "left_semi")
        if is_broadcastable(distinct_keys)
        else df
    )


def build_membership_flags(
    sets: Mapping[str, DataFrame], keys: Sequence[str] = ("email",)
) -> DataFrame:
    """Return one row per key with a membership flag per set, using one shuffle instead of n joins."""
    tagged = union_all(
        df.select(*keys, F.lit(index).alias("_set"))
        for index, df in enumerate(sets.values())
    )
    return tagged.groupBy(*keys).agg(
        *(
            F.bool_or(F.col("_set") == index).alias(name)
            for index, name in enumerate(sets)
        )
    )


def has_no_null(df: DataFrame, name: str) -> Column:
    """Check with a scalar subquery that a column of another table contains no nulls.

    Combined with an anti join, this gives NOT IN semantics. Spark's own NOT IN would broadcast
    the list regardless of its size.
    """
    return df.filter(F.col(name).isNull()).agg(F.count("*")).scalar() == 0


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Estimate the hot keys and their salt bucket counts, or return None if there are none.

    The estimate only affects partitioning, never the join result.
    """
    rows_per_bucket = _get_int_conf(df, ROWS_PER_SLICE)
    cache = _hot_key_cache.setdefault(df, {})
    cache_key = (*keys, rows_per_bucket)
    if cache_key not in cache:
        samples_per_bucket = min(_PROBES_PER_SLICE, rows_per_bucket)
        cache[cache_key] = _heaviest(
            df.select(*keys)
            .sample(samples_per_bucket / rows_per_bucket, seed=0)
            .groupBy(*(F.col(key).alias(f"_hot_{key}") for key in keys))
            .agg(F.floor(F.count("*") / samples_per_bucket).alias("_slices"))
        )
    return cache[cache_key]


def _heaviest(weighed: DataFrame) -> DataFrame | None:
    """Return the keys with the most ``_slices`` as a literal table, or None if none need salting."""
    top_keys = (
        weighed.filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(_MAX_HOT_KEYS)
    )
    top_keys = top_keys.withColumn("_slices", F.least("_slices", F.lit(_MAX_SLICES)))
    arrow_table = top_keys.toArrow()
    return (
        top_keys.sparkSession.createDataFrame(arrow_table, top_keys.schema)
        if arrow_table.num_rows
        else None
    )


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a per-row salt that, unlike a random one, is stable across task retries.

    Rows read directly from files hash their partition ID and file row index. Other rows hash their
    partition ID and values, since row order within a partition may change.
    """
    plan = df._jdf.queryExecution().analyzed()
    plan_nodes = set(re.findall(r"(?m)^[ :+-]*(\w+)", plan.treeString()))
    if (
        plan_nodes <= {"Project", "Filter", "Relation"}
        and plan.metadataOutput().size() == 1
    ):
        if "row_index" in plan.metadataOutput().head().dataType().catalogString():
            return F.xxhash64(
                F.spark_partition_id(), df.metadataColumn("_metadata")["row_index"]
            )
    hashable_cols = (
        column(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    )
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot: DataFrame | None,
) -> DataFrame:
    if hot is None:
        return df.join(lookup_df, keys, how)

    def add_bucket_count(
        side: DataFrame, join_conditions: list[Column], name: str
    ) -> DataFrame:
        matched = side.join(F.broadcast(hot), join_conditions, "left")
        return matched.withColumn(name, F.coalesce("_slices", F.lit(1))).drop(
            *hot.columns
        )

    key_pairs = [(F.col(key), F.col(f"_hot_{key}")) for key in keys]
    hashed = df.withColumn("_salt", _deterministic_salt(df))
    salted = add_bucket_count(
        hashed, [a.eqNullSafe(b) for a, b in key_pairs], "_ways"
    ).withColumn("_salt", F.pmod(F.col("_salt"), F.col("_ways")))
    replicated = add_bucket_count(
        lookup_df, [a == b for a, b in key_pairs], "_copies"
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    joined = salted.join(replicated, [*keys, "_salt"], how)
    if how == "full":
        # A hot key always has left-side rows, so a replica in an empty bucket is not truly unmatched.
        joined = joined.filter(F.col("_ways").isNotNull() | (F.col("_copies") == 1))
    return joined.drop("_salt", "_ways", "_copies")
