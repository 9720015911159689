"""Evaluate the models against simple baselines on held-out outcomes."""

import datetime as dt
import hashlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from listwright.models import tastes
from listwright.queries import predictions
from listwright.queries.base import open_tables
from tests.support import OPEN_FLAGS, to_multiset, connect_duckdb, rows, table

CUTOFF = "TIMESTAMP '2024-01-01'"


def first_events_sql(event_type):
    return f"""
        SELECT lower(trim(destination, ' ')) AS email, min(event_timestamp) AS first_at
        FROM mail_events WHERE event_type = '{event_type}' GROUP BY ALL
    """


def renewals_due_sql(month):
    return f"""
        SELECT header_id, subscription_type,
               max(valid_to) FILTER (valid_from < DATE '{month}-01') AS term_end,
               max(valid_to) = term_end AS lapsed
        FROM subscription_lines JOIN subscription_headers ON id = header_id
        WHERE valid_to > valid_from GROUP BY 1, 2 HAVING strftime(term_end, '%Y-%m') = '{month}'
    """


# SQL for each model's expected rows. The last two columns are the label and a baseline score.
BASELINES = {
    predictions.hard_bounce_risk: f"""
        SELECT email, first_at IS NOT NULL AS bounced,
               avg(((first_at < {CUTOFF}) IS TRUE)::INT)
                   OVER (PARTITION BY split_part(email, '@', -1)) AS risk
        FROM (SELECT DISTINCT lower(trim(email, ' ')) AS email FROM contacts WHERE email LIKE '%@%')
        LEFT JOIN ({first_events_sql("hardbounce")}) USING (email)
        QUALIFY (first_at < {CUTOFF}) IS NOT TRUE
    """,
    predictions.unsubscribe_risk: f"""
        SELECT email, first_at IS NOT NULL AS unsubscribed,
               coalesce(list_sum(list_value(*COLUMNS('^nl_'))::INT[]), 0)::DOUBLE AS risk
        FROM (
            SELECT lower(trim(email, ' ')) AS email, bool_or(COLUMNS('^nl_'))
            FROM segments WHERE email IS NOT NULL GROUP BY 1
        )
        LEFT JOIN ({first_events_sql("unsubscribe")}) USING (email)
        WHERE (first_at < {CUTOFF}) IS NOT TRUE
    """,
    predictions.renewal_lapse_risk: f"""
        SELECT header_id, term_end, lapsed, coalesce(share, 0) AS risk
        FROM ({renewals_due_sql("2023-12")}) LEFT JOIN (
            SELECT subscription_type AS kind, avg(lapsed::INT) AS share
            FROM ({renewals_due_sql("2023-11")}) GROUP BY 1
        ) ON kind IS NOT DISTINCT FROM subscription_type
    """,
}


def area_under_curve(scored_rows):
    """Return ROC AUC: the probability that a positive outscores a negative; ties count as half."""
    positives, negatives = (
        np.sort([row[-1] for row in scored_rows if row[-2] == label])
        for label in (True, False)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def read_open_flag_choices(folder):
    flag_aggs = ", ".join(f"bool_or({flag})" for flag in OPEN_FLAGS)
    with connect_duckdb(folder) as connection:
        sql = f"SELECT email, {flag_aggs} FROM segments WHERE email IS NOT NULL GROUP BY 1"
        readers = connection.sql(sql).fetchall()
    return {
        email: {f for f, enabled in zip(OPEN_FLAGS, values) if enabled}
        for email, *values in readers
    }


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("model", BASELINES, ids=lambda model: model.__name__)
def test_risk_models_score_expected_rows_and_meet_baseline_auc(
    spark, any_size_folder, large_folder, model
):
    scored_rows = model(spark, any_size_folder).collect()
    with connect_duckdb(any_size_folder) as connection:
        baseline_rows = connection.sql(BASELINES[model]).fetchall()
    assert to_multiset(*(row[:-1] for row in scored_rows)) == to_multiset(
        *(row[:-1] for row in baseline_rows)
    )
    assert all(0 <= row.risk <= 1 for row in scored_rows)
    if any_size_folder == large_folder:
        assert area_under_curve(scored_rows) >= area_under_curve(baseline_rows) - 0.01


@pytest.mark.parametrize("model", BASELINES, ids=lambda model: model.__name__)
def test_risk_scores_have_no_leakage_from_post_cutoff_data(spark, medium_folder, model):
    tables = open_tables(spark, medium_folder)
    starts_before_cutoff = F.col("valid_from") < dt.date(2023, 12, 1)
    pre_cutoff_tables = tables.replacing(
        mail_events=tables["mail_events"].filter(
            "event_timestamp < TIMESTAMP_NTZ '2024-01-01'"
        ),
        subscription_lines=tables["subscription_lines"].filter(starts_before_cutoff),
        subscription_headers=tables["subscription_headers"].drop("status"),
        segments=tables["segments"].drop("hard_bounce", "opted_out"),
    )
    full_df = model(spark, tables)
    pre_cutoff_df = model(spark, pre_cutoff_tables)
    assert rows(full_df, full_df.columns[0], "risk") == rows(
        pre_cutoff_df, full_df.columns[0], "risk"
    )


def test_recommendations_recover_held_out_subscriptions(
    spark, any_size_folder, large_folder
):
    observed = read_open_flag_choices(any_size_folder)
    held_out = {}
    for email, flags in observed.items():
        if len(flags) > 1 and md5(email)[0] in "0123":
            held_out[email] = min((md5(email + flag), flag) for flag in flags)[1]
            flags.remove(held_out[email])

    recommendations = predictions.newsletter_recommendations(
        spark, any_size_folder
    ).collect()

    eligible_emails = (
        email for email, flags in observed.items() if 1 <= len(flags) <= 6
    )
    assert to_multiset(*(row[:2] for row in recommendations)) == to_multiset(
        *((e, held_out.get(e)) for e in eligible_emails)
    )
    assert all(
        row.recommended_flag in set(OPEN_FLAGS) - observed[row.email]
        for row in recommendations
    )
    if any_size_folder == large_folder:
        subscriber_counts = Counter(
            flag for flags in observed.values() for flag in flags
        )
        by_popularity = sorted(
            OPEN_FLAGS, key=lambda flag: (-subscriber_counts[flag], flag)
        )
        baseline = {
            e: next(f for f in by_popularity if f not in observed[e]) for e in held_out
        }
        hits = sum(row.recommended_flag == row.hidden_flag for row in recommendations)
        assert hits >= len(baseline.items() & held_out.items())


def test_clusters_converge_and_match_or_beat_every_two_newsletter_split(
    spark, any_size_folder
):
    choices = {
        email: flags
        for email, flags in read_open_flag_choices(any_size_folder).items()
        if flags
    }
    assignments = predictions.preference_clusters(spark, any_size_folder).collect()
    assert sorted(row.email for row in assignments) == sorted(choices)
    if not assignments:
        return
    points = np.array(
        [[flag in choices[row.email] for flag in OPEN_FLAGS] for row in assignments],
        float,
    )
    labels = np.array([row.cluster_id for row in assignments])

    def compute_inertia(groups):
        return sum(
            points[groups == g].var(axis=0).sum() * (groups == g).sum()
            for g in set(groups)
        )

    assert set(labels) <= {0, 1, 2, 3}
    assert (
        compute_inertia(labels)
        <= min(compute_inertia(2 * a + b) for a, b in combinations(points.T, 2)) + 1e-6
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(distances[np.arange(len(labels)), labels], distances.min(axis=1))


def test_few_distinct_preferences_yield_one_cluster_each_with_size_and_centroid(spark):
    readers = [{"email": e, "nl_food": True} for e in "abb"] + [
        {"email": "c", "nl_free": True}
    ]
    flags = ["nl_free", "nl_food"]
    choices_df = tastes.get_reader_choices(table(spark, "segments", *readers), flags)
    clusters = tastes.fit_clusters(choices_df, flags).collect()
    assert sorted((row.size, row.mean) for row in clusters) == [
        (1, [1, 0]),
        (2, [0, 1]),
    ]


@pytest.mark.parametrize("name", ["newsletter_recommendations", "preference_clusters"])
def test_unconfigured_newsletter_column_is_ignored(spark, messy_folder, name):
    query = getattr(predictions, name)
    tables = open_tables(spark, messy_folder)
    extended_df = tables["segments"].withColumn("nl_weekend", F.hash("email") % 4 != 0)
    assert rows(query(spark, tables.replacing(segments=extended_df))) == rows(
        query(spark, tables)
    )


def make_reader_choices(spark, n_readers, flag_exprs):
    columns = (F.expr(expr).alias(flag) for flag, expr in flag_exprs.items())
    segments_df = spark.range(n_readers).select(
        F.col("id").cast("string").alias("email"), *columns
    )
    return tastes.get_reader_choices(segments_df, list(flag_exprs))


def test_recommendations_support_many_newsletters(spark):
    flag_exprs = {f"nl_{i}": f"id = {i} OR {i} = 69 AND id > 0" for i in range(70)}
    recommendations_df = tastes.recommend_newsletters(
        make_reader_choices(spark, 70, flag_exprs), list(flag_exprs)
    )
    assert rows(
        recommendations_df.filter("email = '0'"), "recommended_flag"
    ) == to_multiset("nl_69")


def test_clustering_supports_many_distinct_flag_combinations(spark):
    flag_exprs = {f"nl_{i}": f"getbit(id + 1, {i}) = 1" for i in range(17)}
    clusters_df = tastes.fit_clusters(
        make_reader_choices(spark, 2**16 + 4, flag_exprs), list(flag_exprs)
    )
    assert sum(row.size for row in clusters_df.collect()) == 2**16 + 4
