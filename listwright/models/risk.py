"""Risk models for hard bounces, unsubscribes and renewal lapses.

Each model trains only on data available before its cutoff, then scores the state as of the cutoff.
Models with time-varying features train on the preceding month, using point-in-time features from
the start of that month. The post-cutoff outcome is returned alongside the score for evaluation
only and does not affect the score.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.config import Rules
from listwright.functions.addresses import extract_domain, normalize_address, verdict
from listwright.functions.clock import timestamp_literal
from listwright.functions.flags import column, is_true
from listwright.operators.joins import skew_lookup_join
from listwright.operators.preferences import get_newsletter_flags
from listwright.operators.suppression import HARD_BOUNCE, SOFT_BOUNCE, UNSUBSCRIBE
from listwright.sources.scratch import materialize

# Smoothing strength: the group size at which the group rate and global rate get equal weight.
PRIOR_WEIGHT = 5.0
REGULARIZATION = 1e-4


def predict_hard_bounce_risk(
    contacts: DataFrame, events: DataFrame, cutoff: dt.date, rules: Rules
) -> DataFrame:
    """Return ``email``, ``bounced`` and ``risk`` for contacts with no hard bounce before the cutoff.

    Predictors include prior soft bounces, the domain's bounce rate and address validity.
    """
    as_of_dates = {"train": _month_before(cutoff), "score": cutoff}
    addresses = (
        contacts.filter(F.col("email").contains("@"))
        .groupBy(normalize_address("email").alias("email"))
        .agg(F.bool_or(is_true(F.col("is_active") == rules.yes)).alias("in_use"))
    )
    event_type = F.col("event_type")
    event_time = F.col("event_timestamp")
    bounces = (
        events.filter(event_type.isin(HARD_BOUNCE, SOFT_BOUNCE))
        .select(
            "event_id",
            event_type,
            event_time,
            normalize_address("destination").alias("email"),
        )
        .distinct()
        .groupBy("email")
        .agg(
            F.min(F.when(event_type == HARD_BOUNCE, event_time)).alias("first_at"),
            *(
                F.count_if(
                    (event_type == SOFT_BOUNCE)
                    & (event_time < timestamp_literal(as_of))
                ).alias(f"soft_{split}")
                for split, as_of in as_of_dates.items()
            ),
        )
    )
    history = materialize(addresses.join(bounces, "email", "left").fillna(0))
    history = history.withColumn("domain", extract_domain("email"))

    def build_snapshot(split: str) -> DataFrame:
        bounced = _happened_before(as_of_dates[split])
        with_lift = skew_lookup_join(
            history.filter(~bounced),
            _compute_group_lifts(history, "domain", bounced),
            "domain",
        )
        return with_lift.withColumn("n_soft", F.col(f"soft_{split}"))

    features = [
        F.col("n_soft") > 0,
        F.log1p("n_soft"),
        F.col("in_use"),
        verdict(F.col("email"), rules.placeholder_address) == "ok",
    ]
    risk = fit_risk_model(
        build_snapshot("train"), features, _happened_before(cutoff), F.col("lift")
    )
    return build_snapshot("score").select(
        "email", F.col("first_at").isNotNull().alias("bounced"), risk
    )


def predict_unsubscribe_risk(
    preferences: DataFrame, events: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return ``email``, ``unsubscribed`` and ``risk`` for readers not unsubscribed before the cutoff.

    The features are the newsletter flags and the number of them that are set. The flags have no
    change history, so this model trains on all unsubscribes before the cutoff.
    """
    flags = get_newsletter_flags(preferences)
    readers = (
        preferences.filter(F.col("email").isNotNull())
        .groupBy(normalize_address("email").alias("email"))
        .agg(*(F.bool_or(is_true(flag)).alias(flag) for flag in flags))
    )
    first_unsubscribes = (
        events.filter(F.col("event_type") == UNSUBSCRIBE)
        .groupBy(normalize_address("destination").alias("email"))
        .agg(F.min("event_timestamp").alias("first_at"))
    )
    history = materialize(readers.join(first_unsubscribes, "email", "left"))
    n_subscriptions = sum(column(flag).cast("int") for flag in flags)
    already_unsubscribed = _happened_before(cutoff)
    risk = fit_risk_model(
        history, [F.log1p(n_subscriptions), *map(column, flags)], already_unsubscribed
    )
    outcome = F.col("first_at").isNotNull().alias("unsubscribed")
    return history.filter(~already_unsubscribed).select("email", outcome, risk)


def predict_renewal_lapse_risk(
    headers: DataFrame, lines: DataFrame, month: dt.date
) -> DataFrame:
    """Return ``header_id``, ``term_end``, ``lapsed`` and ``risk`` for contracts expiring in ``month``.

    The predictors are the subscription type's lapse rate, the contract's age and the length of its
    latest term. Status is excluded to avoid target leakage.
    """
    month = month.replace(day=1)
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")

    def build_term_features(month_start: dt.date) -> Column:
        """Aggregate terms that started before the month, or return null unless they expire in it."""
        has_started = valid_from < F.lit(month_start)
        term_end = F.max(F.when(has_started, valid_to))
        age = F.datediff(term_end, F.min(F.when(has_started, valid_from)))
        length = F.datediff(term_end, F.max(F.when(has_started, valid_from)))
        term_features = F.struct(
            term_end.alias("term_end"), age.alias("age"), length.alias("length")
        )
        return F.when(F.trunc(term_end, "month") == F.lit(month_start), term_features)

    terms = (
        lines.filter(valid_from < valid_to)
        .groupBy("header_id")
        .agg(
            build_term_features(_month_before(month)).alias("train"),
            build_term_features(month).alias("score"),
            F.max(F.when(valid_from < F.lit(month), valid_to)).alias("known_end"),
            F.max(valid_to).alias("final_end"),
        )
        .filter(F.col("train").isNotNull() | F.col("score").isNotNull())
    )
    # Wrap the subscription type in an array to make it a null-safe join key.
    subscription_types = headers.select("id", F.array("subscription_type")).toDF(
        "header_id", "kind"
    )
    history = materialize(terms.join(subscription_types, "header_id"))
    expiring = {
        split: history.filter(F.col(split).isNotNull()).select("*", f"{split}.*")
        for split in ("train", "score")
    }
    not_renewed = F.col("known_end") == F.col("term_end")
    lifts = _compute_group_lifts(expiring["train"], "kind", not_renewed)

    features = [F.log("age"), F.log("length")]
    lift = F.coalesce("lift", F.lit(0.0))
    risk = fit_risk_model(
        skew_lookup_join(expiring["train"], lifts, "kind"), features, not_renewed, lift
    )
    lapsed = (F.col("final_end") == F.col("term_end")).alias("lapsed")
    return skew_lookup_join(expiring["score"], lifts, "kind").select(
        "header_id", "term_end", lapsed, risk
    )


def fit_risk_model(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    offset: Column | None = None,
) -> Column:
    """Fit a logistic regression and return its prediction as a ``risk`` column expression.

    ``offset`` is added directly to the log odds, so it contributes even with little training data.
    Training features are rounded to one decimal and identical examples are aggregated, so the
    solver iterates over a small table regardless of the number of examples.
    """

    def quantize(value: Column) -> Column:
        return F.rint(value * 10) / 10

    feature_cols = [feature.cast("double") for feature in features]
    log_odds = F.lit(0.0) if offset is None else offset
    bins = materialize(
        examples.groupBy(
            F.array(*map(quantize, feature_cols)).alias("x"),
            quantize(log_odds).alias("offset"),
        ).agg(F.avg(label.cast("double")).alias("label"), F.count("*").alias("n"))
    )
    mean_label = bins.agg(F.avg("label")).first()[0]
    if mean_label is not None and 0 < mean_label < 1:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            weightCol="n",
            offsetCol="offset",
            regParam=REGULARIZATION,
        )
        model = estimator.fit(bins.withColumn("features", array_to_vector("x")))
        # Round to four decimals so the weights do not depend on floating-point summation order.
        intercept, *weights = np.around(
            [model.intercept, *model.coefficients], 4
        ).tolist()
        log_odds += intercept + sum(
            value * weight for value, weight in zip(feature_cols, weights)
        )
    return (1 / (1 + F.exp(-log_odds))).alias("risk")


def _compute_group_lifts(df: DataFrame, group_col: str, label: Column) -> DataFrame:
    """Compute each group's log-odds ``lift`` over the global rate, with shrinkage for small groups."""

    def log_odds(rate: Column) -> Column:
        return F.log(rate / (1 - rate))

    global_rate = df.agg((F.count_if(label) + 1) / (F.count("*") + 2)).first()[0]
    smoothed_rate = (F.count_if(label) + PRIOR_WEIGHT * global_rate) / (
        F.count("*") + PRIOR_WEIGHT
    )
    return df.groupBy(group_col).agg(
        (log_odds(smoothed_rate) - log_odds(F.lit(global_rate))).alias("lift")
    )


def _happened_before(cutoff: dt.date) -> Column:
    return is_true(F.col("first_at") < timestamp_literal(cutoff))


def _month_before(day: dt.date) -> dt.date:
    previous_month_end = day.replace(day=1) - dt.timedelta(days=1)
    return previous_month_end.replace(day=min(day.day, previous_month_end.day))
