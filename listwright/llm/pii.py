"""Detect and redact e-mail addresses, IP addresses, card numbers and phone numbers.

Candidate generators produce overlapping spans. Those that match a strict format and pass its
validation are base spans, which are always kept. Gradient-boosted trees score the rest on format
and context, and a calibrated threshold per PII kind filters them. The trees run as a SQL
expression, so all text processing uses built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwright.llm.boosting import (
    Split,
    fit_trees,
    sigmoid,
    build_margin_sql,
    predict_margins,
    fit_platt_scaling,
)
from listwright.llm.expressions import let, row_key, text_or_empty
from listwright.llm.pii_candidates import (
    PII_KINDS,
    find_candidate_spans,
    build_feature_columns,
)
from listwright.llm.staging import store
from listwright.operators.sparse_joins import sparse_left_join


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, their Platt scaling parameters and a probability threshold per PII kind."""

    forest: list[Split | float]
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def probability(self) -> Column:
        """Return the calibrated probability that a candidate is PII, from its feature columns."""
        slope, intercept = self.calibration
        margin = F.expr(build_margin_sql(self.forest, list(build_feature_columns())))
        return 1 / (1 + F.exp(-slope * margin - intercept))


def fit_detector(
    annotated: DataFrame,
    precision: float = 0.98,
    n_trees: int = 30,
    max_depth: int = 4,
    max_examples: int = 100_000,
) -> PiiDetector:
    """Fit a detector on documents whose ``spans`` (kind, start, end) label all of their PII.

    A quarter of the documents is held out to calibrate the probabilities and to find each kind's
    lowest threshold, from 0.5 up, that reaches ``precision``. Spark aggregates candidates with
    identical features, and at most ``max_examples`` groups, sampled by hash, are used for fitting.
    A kind that does not reach that precision on the held-out set accepts only its base spans.
    """
    feature_cols = build_feature_columns()
    ground_truth = annotated.select(row_key().alias("key"), F.inline("spans"))
    labels = ground_truth.select(
        "key", "kind", "start", "end", F.lit(True).alias("true")
    ).distinct()
    feature_counts = (
        find_candidate_spans(annotated)
        .filter(~F.col("base"))
        .join(labels, ["key", "kind", "start", "end"], "left")
        .withColumns(
            {
                "held_out": (F.pmod(F.hash("key"), F.lit(4)) == 0).cast("int"),
                **feature_cols,
            }
        )
        .groupBy("held_out", *feature_cols)
        .agg(F.count("true"), F.count("*"))
    )
    rows = feature_counts.orderBy(F.xxhash64("held_out", *feature_cols)).take(
        max_examples
    )
    examples = np.array(rows, np.int64).reshape(-1, len(feature_counts.columns))

    def get_split(held_out: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        subset = examples[examples[:, 0] == held_out]
        return subset[:, 1:-2], subset[:, -2], subset[:, -1]

    forest = fit_trees(*get_split(held_out=False), n_trees, max_depth, rate=0.5)
    features, positives, counts = get_split(held_out=True)
    margins = predict_margins(forest, features)
    slope, intercept = fit_platt_scaling(margins, positives, counts)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in PII_KINDS:
        mask = features[:, list(feature_cols).index(f"is_{kind}")] == 1
        thresholds[kind] = _find_precision_threshold(
            probabilities[mask], positives[mask], counts[mask], precision
        )
    return PiiDetector(forest, (slope, intercept), thresholds)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start and then in ``PII_KINDS`` order.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``base`` and
    ``probability``. A span selected by the model is dropped if another span contains it.
    """
    keys = docs.select(row_key().alias("key"))
    with_spans = keys.join(_select_spans(docs, detector), "key", "left")
    return with_spans.select(
        "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each detected span with a placeholder such as ``[EMAIL]``. Null texts stay null."""
    rows = docs.select(
        F.struct("*").alias("row"),
        row_key().alias("key"),
        text_or_empty().alias("text"),
    )
    spans = F.col("spans")

    def build_redacted_text(characters: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            length = F.greatest(stop - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def redact_span(span: Column, previous_end: Column) -> Column:
            placeholder = F.when(
                span["end"] > previous_end, F.format_string("[%S]", span["kind"])
            )
            return F.concat_ws("", slice_text(previous_end, span["start"]), placeholder)

        tail = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat_ws("", F.zip_with(spans, "covered", redact_span), tail)

    redacted = F.when(spans.isNotNull(), let(F.split("text", ""), build_redacted_text))
    row = F.col("row").withField("text", F.coalesce(redacted, F.col("row.text")))
    joined = sparse_left_join(rows, store(_select_spans(docs, detector)), "key")
    return joined.select(row.alias("row")).select("row.*")


def _select_spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each key's ``spans`` and, in ``covered``, the maximum end of the spans before each."""
    is_base = F.col("base")
    kind_index = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).cast("int")
    threshold = F.element_at(
        F.lit([detector.thresholds[kind] for kind in PII_KINDS]), kind_index
    )
    # Materialize the features so they are not recomputed inside every tree.
    features = store(
        find_candidate_spans(docs)
        .withColumns(build_feature_columns())
        .drop("match", "before", "after")
    )
    accepted = features.withColumn(
        "probability", F.when(is_base, 1.0).otherwise(detector.probability())
    ).filter(is_base | (F.col("probability") >= threshold))

    def max_preceding_end(*order_cols: Column | str) -> Column:
        window = Window.partitionBy("key").orderBy(*order_cols)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.max("end").over(preceding_rows), F.lit(0))

    widest_first = (
        "start",
        F.desc("end"),
        is_base.desc(),
        F.desc("probability"),
        kind_index,
    )
    entry = F.struct(
        "start",
        kind_index,
        "end",
        F.struct("kind", "start", "end", "base", "probability").alias("span"),
        "covered",
    )
    return (
        accepted.withColumn("covered", max_preceding_end(*widest_first))
        .filter(is_base | (F.col("end") > F.col("covered")))
        .withColumn("covered", max_preceding_end("start", kind_index, "end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select("key", F.col("entries.span").alias("spans"), "entries.covered")
    )


def _find_precision_threshold(
    probabilities: np.ndarray,
    positives: np.ndarray,
    counts: np.ndarray,
    precision: float,
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50):
        selected = probabilities >= threshold
        if (
            selected.any()
            and positives[selected].sum() >= precision * counts[selected].sum()
        ):
            return float(threshold)
    return float("inf")
