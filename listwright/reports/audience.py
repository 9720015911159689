"""Reports on audience composition, changes and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.config import Run
from listwright.functions.addresses import normalize_address
from listwright.functions.flags import column, is_true
from listwright.operators.audiences import (
    build_audiences,
    explode_flags,
    filter_mailable,
    newsletter_pairs,
)
from listwright.operators.joins import broadcast_if_small, union_all
from listwright.operators.preferences import (
    REFRESHED_FLAGS,
    get_newsletter_flags,
    refresh,
)
from listwright.sources.scratch import materialize


def compute_waterfall(preferences: DataFrame, newsletters: DataFrame) -> DataFrame:
    """Count each newsletter's flagged rows by outcome: exported or first exclusion reason."""
    outcomes = ("n_bounced", "n_opted_out", "n_no_address", "n_exported")
    outcome = (
        F.when(F.col("hard_bounce"), "n_bounced")
        .when(F.col("opted_out"), "n_opted_out")
        .when(F.col("email").isNull(), "n_no_address")
        .otherwise("n_exported")
    )
    classified = preferences.select(
        outcome.alias("outcome"), *map(column, get_newsletter_flags(preferences))
    )
    counts = (
        explode_flags(classified)
        .groupBy("flag_column")
        .agg(
            F.count("*").alias("n_flagged"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
        )
    )
    newsletter_counts = newsletters.join(counts, "flag_column", "left").fillna(0)
    return newsletter_counts.select(
        F.col("name").alias("newsletter"), "n_flagged", *outcomes
    )


def compute_overlap(preferences: DataFrame, newsletters: DataFrame) -> DataFrame:
    """Compute audience sizes, intersection size and Jaccard index for each newsletter pair.

    Addresses are pre-aggregated by their combination of newsletter flags. The co-occurrence
    matrix is summed from those counts, which avoids generating pairs per address.
    """
    flags = get_newsletter_flags(preferences)
    flag_counts = F.array(*(F.when(column(flag), F.count("*")) for flag in flags))
    combination_counts = (
        filter_mailable(preferences)
        .groupBy("email")
        .agg(*(F.bool_or(is_true(flag)).alias(flag) for flag in flags))
        .groupBy(*map(column, flags))
        .agg(flag_counts.alias("in_each"))
    )
    sum_exprs = (
        F.sum(F.col("in_each")[index]).alias(flag) for index, flag in enumerate(flags)
    )
    matrix = explode_flags(combination_counts).groupBy("flag_column").agg(*sum_exprs)
    cells = materialize(matrix.unpivot("flag_column", None, "other", "n"))

    pairs = (
        newsletter_pairs(newsletters)
        .filter(F.col("name") < F.col("other.name"))
        .select("name", "flag_column", "other.*")
        .toDF("newsletter_a", "a", "newsletter_b", "b")
    )
    metric_keys = {"n_a": ("a", "a"), "n_b": ("b", "b"), "n_both": ("a", "b")}
    for metric, (row_key, col_key) in metric_keys.items():
        join_condition = [
            F.col("row") == F.col(row_key),
            F.col("col") == F.col(col_key),
        ]
        pairs = pairs.join(
            cells.toDF("row", "col", metric), join_condition, "left"
        ).drop("row", "col")
    jaccard = F.try_divide("n_both", F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return pairs.fillna(0).select(
        "newsletter_a", "newsletter_b", *metric_keys, jaccard.alias("jaccard")
    )


def reconcile_audiences(
    preferences: DataFrame,
    endpoints: DataFrame,
    newsletters: DataFrame,
    definitions: DataFrame,
) -> DataFrame:
    """Return the address mismatches between each newsletter's audience and published segment.

    ``state`` is ``surplus`` if published but not expected, ``stale`` if expected but imported only
    under another batch token, and ``missing`` if expected but never imported.
    """
    tokens = definitions.select(
        "app_id", "segment_id", F.col("include_id").alias("token")
    )
    segments = newsletters.select(
        F.col("name").alias("newsletter"), "app_id", "segment_id"
    )
    batches = broadcast_if_small(
        segments.join(tokens, ["app_id", "segment_id"], "left")
    )
    imported = endpoints.join(batches, "app_id").select(
        "newsletter",
        "address",
        is_true(F.col("include_id") == F.col("token")).alias("published"),
    )
    expected = build_audiences(preferences, newsletters).select(
        "newsletter", F.col("email").alias("address"), F.lit(True).alias("wanted")
    )
    is_published = F.bool_or("published")
    is_expected = F.bool_or("wanted")
    state = (
        F.when(is_published & is_expected.isNull(), "surplus")
        .when(is_expected & ~is_published, "stale")
        .when(is_expected & is_published.isNull(), "missing")
    )
    combined = union_all([imported, expected]).filter(F.col("address").isNotNull())
    return combined.groupBy("newsletter", "address").agg(state.alias("state")).dropna()


def find_suppression_leaks(
    recipients: DataFrame, suppression_lists: DataFrame
) -> DataFrame:
    """Return suppressed recipients, one row per ``app_id``, normalized ``email`` and list."""

    def get_distinct_addresses(df: DataFrame, group_column: str) -> DataFrame:
        addresses = df.select(group_column, normalize_address("email").alias("email"))
        return addresses.filter(F.col("email") != "").distinct()

    leaks = get_distinct_addresses(recipients, "app_id").join(
        get_distinct_addresses(suppression_lists, "list_name"), "email"
    )
    return leaks.select("app_id", "email", "list_name")


def build_change_log(
    preferences: DataFrame, entitlements: DataFrame, address_lists: DataFrame, run: Run
) -> DataFrame:
    """Return each ``email`` and ``flag`` that a refresh would change, with old and new values.

    Duplicate rows for an address are merged by taking the maximum of each flag. The refresh rules
    are monotonic, so they can be applied to the merged row, which keeps its old values in a struct.
    """
    merged = (
        preferences.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(*(F.max(flag).alias(flag) for flag in REFRESHED_FLAGS))
        .withColumn("old", F.struct(*REFRESHED_FLAGS))
    )
    changes = [
        F.struct(
            F.lit(flag).alias("flag"),
            F.col("old")[flag].alias("old_value"),
            F.col(flag).alias("new_value"),
        )
        for flag in REFRESHED_FLAGS
    ]
    return (
        refresh(merged, entitlements, address_lists, run)
        .select(
            "email",
            F.inline(F.array(*changes)),
            F.col("old").isNull().alias("enrolled"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_missed_new_subscribers(
    activations: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Return recently activated subscribers who have no row with the primary flag enabled."""
    latest_activations = activations.groupBy("email").agg(
        F.max("activated_on").alias("activated_on")
    )
    primary_flag = F.max("nl_primary")
    state = (
        F.when(primary_flag, "switched_on")
        .when(~primary_flag, "switched_off")
        .otherwise("never_set")
    )
    preference_states = preferences.groupBy("email").agg(state.alias("state"))
    subscriber_states = latest_activations.join(
        preference_states, "email", "left"
    ).fillna({"state": "not_enrolled"})
    return subscriber_states.filter(F.col("state") != "switched_on")
