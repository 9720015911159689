"""Queries that train models on historical data and return the outputs needed to evaluate them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from listwright.config import Run
from listwright.models import risk, tastes
from listwright.queries.base import DEFAULT_RUN, Data, open_tables, create_scratch_store
from listwright.sources.scratch import materialize


def hard_bounce_risk(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict hard-bounce risk for each contact address as of the start of the run month."""
    tables = open_tables(spark, data)
    cutoff = run.date.replace(day=1)
    return risk.predict_hard_bounce_risk(
        tables["contacts"], tables["mail_events"], cutoff, run.rules
    )


def unsubscribe_risk(
    spark: SparkSession, data: Data, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict unsubscribe risk for each reader as of the start of the run month."""
    tables = open_tables(spark, data)
    cutoff = run.date.replace(day=1)
    return risk.predict_unsubscribe_risk(
        tables["segments"], tables["mail_events"], cutoff
    )


def renewal_lapse_risk(
    spark: SparkSession,
    data: Data,
    *,
    run: Run = DEFAULT_RUN,
    month: dt.date | None = None,
) -> DataFrame:
    """Predict non-renewal risk for contracts due in ``month`` (default: the last full month)."""
    tables = open_tables(spark, data)
    headers = tables["subscription_headers"]
    lines = tables["subscription_lines"]
    return risk.predict_renewal_lapse_risk(
        headers, lines, month or run.day(-run.date.day)
    )


def newsletter_recommendations(
    spark: SparkSession, data: Data, *, flags: Sequence[str] = tastes.OPEN_FLAGS
) -> DataFrame:
    """Recommend an open newsletter for each reader, with a held-out choice for evaluation."""
    readers = tastes.hold_out_choices(
        tastes.get_reader_choices(open_tables(spark, data)["segments"], flags)
    )
    return tastes.recommend_newsletters(readers, flags).drop("choices")


def preference_clusters(
    spark: SparkSession, data: Data, *, flags: Sequence[str] = tastes.OPEN_FLAGS
) -> DataFrame:
    """Fit and store four preference clusters, and return each reader's cluster assignment."""
    tables = open_tables(spark, data)
    readers = materialize(tastes.get_reader_choices(tables["segments"], flags))
    cluster_table = create_scratch_store(tables).table("reader_types")
    cluster_table.replace(tastes.fit_clusters(readers, flags))
    return tastes.assign_clusters(readers, cluster_table.read(), flags)
