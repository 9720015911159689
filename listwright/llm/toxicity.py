"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a low-dimensional latent vector. Every pair of terms in a text
adds the dot product of their vectors to the score. This captures interactions that a linear model
cannot, such as a harsh word being abusive only when it co-occurs with the mention of a group.

Feature hashing and feature selection run in Spark. The model is fitted on a bounded sample, and
the executors apply it to the full text of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.llm.batches import (
    build_byte_mask,
    normalize_texts,
    hash_strings,
    limit_arrow_batch_size,
    counts_to_parent_indices,
    iter_chunks,
    split_words,
)
from listwright.llm.expressions import text_or_empty
from listwright.llm.staging import store
from listwright.sources.scratch import scratch_scope

_WORD_BYTES = build_byte_mask(
    [*(ascii_lowercase + digits).encode(), *range(0x80, 0x100)]
)
# Word prefixes of these lengths also count as terms, as a language-independent form of stemming.
_STEM_LENGTHS = (4, 5)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training uses at most ``max_examples`` rows of ``max_terms`` binary features."""

    max_examples: int = 30_000
    max_terms: int = 1024
    factors: int = 4
    steps: int = 600
    batch_size: int = 512
    learning_rate: float = 0.05
    # Regularization strength relative to total log loss: L1 on weights, group lasso on vectors.
    penalty: float = 0.5
    # Fraction of a text's terms dropped at each step to prevent co-adaptation.
    dropout: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. ``weights`` and ``vectors`` have one entry per hashed term in ``terms``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of a binary document-term matrix."""
        self_interactions = features @ np.square(self.vectors).sum(axis=1)
        interactions = (
            np.square(features @ self.vectors).sum(axis=1) - self_interactions
        ) / 2
        return (
            1 + np.tanh((self.bias + features @ self.weights + interactions) / 2)
        ) / 2


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit the model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Sampling uses a hash of the ID, so reruns are deterministic. Null labels are ignored, and
    conflicting labels resolve to toxic. With no training examples, every text scores 0.
    """
    sample_key = F.xxhash64("doc_id", F.lit(config.seed))
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
        .orderBy(sample_key)
        .limit(config.max_examples)
    )
    labelled_docs = _select_valid_texts(docs).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        sample = labelled_docs.select(sample_key.alias("draw"), "toxic", "text")
        examples = store(
            sample.mapInArrow(
                _extract_term_sets, "draw long, toxic boolean, terms array<int>"
            )
        )
        terms = _select_informative_terms(examples, config.max_terms)
        packed_features, is_toxic = _pack_examples(examples, terms, config.max_examples)
    return _fit_with_adam(terms, packed_features, is_toxic, config)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that it is toxic.

    Texts that are empty or have no in-vocabulary terms are scored from the bias alone.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row_ids, word_ids, term_hashes = _hash_terms(chunk["text"])
            features = np.zeros((chunk.num_rows, len(model.terms) + 1))
            for hashes in term_hashes:
                features[
                    row_ids, _lookup_term_indices(hashes, model.terms)[word_ids]
                ] = 1
            scores = model.probabilities(features[:, :-1])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    texts = _select_valid_texts(docs)
    return texts.mapInArrow(
        score_partition, texts.select("doc_id", F.lit(0.0).alias("score")).schema
    )


def _select_valid_texts(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each word's row index and dictionary index, plus the dictionary's word and stem hashes."""
    words = split_words(normalize_texts(texts), _WORD_BYTES)
    encoded = words.values.dictionary_encode()
    term_hashes = [hash_strings(encoded.dictionary).astype(np.int32)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            encoded.dictionary, 0, length
        ).dictionary_encode()
        term_hashes.append(
            (hash_strings(stems.dictionary) + length).astype(np.int32)[
                stems.indices.to_numpy()
            ]
        )
    return (
        counts_to_parent_indices(words.value_lengths().to_numpy()),
        encoded.indices.to_numpy(),
        term_hashes,
    )


def _lookup_term_indices(
    terms: np.ndarray | pa.Array, vocabulary: np.ndarray
) -> np.ndarray:
    """Return each term's vocabulary index, or ``len(vocabulary)`` for out-of-vocabulary terms."""
    return (
        pc.index_in(terms, pa.array(vocabulary)).fill_null(len(vocabulary)).to_numpy()
    )


def _extract_term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        row_ids, word_ids, term_hashes = _hash_terms(chunk["text"])
        keys = np.sort(
            np.hstack(
                [
                    row_ids << 32 | hashes.view(np.uint32)[word_ids]
                    for hashes in term_hashes
                ]
            )
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        offsets = np.searchsorted(keys, np.arange(chunk.num_rows + 1) << 32)
        term_sets = pa.ListArray.from_arrays(offsets, keys.astype(np.int32))
        yield chunk.drop_columns("text").append_column("terms", term_sets)


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top terms by G-test, plus frequent terms that may matter only in interactions."""
    count_exprs = F.count("*").alias("n"), F.count_if("toxic").alias("n_toxic")
    n_rows, n_toxic = examples.agg(*count_exprs).first()
    occurrences = examples.select("toxic", F.explode("terms").alias("term"))
    term_counts = store(
        occurrences.groupBy("term").agg(*count_exprs).filter(F.col("n") > 1)
    )

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0)
            for n in (positives, total - positives)
        )

    toxic_freq = F.col("n_toxic")
    doc_freq = F.col("n")
    g_score = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_rows - doc_freq
    )
    frequent_terms = term_counts.orderBy(doc_freq.desc(), "term").limit(max_terms // 4)
    predictive_terms = term_counts.orderBy(g_score.desc(), "term").limit(
        max_terms - max_terms // 4
    )
    return np.unique(
        predictive_terms.union(frequent_terms).toArrow()["term"].to_numpy()
    )


def _pack_examples(
    examples: DataFrame, terms: np.ndarray, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect bit-packed features and labels in an order that is independent of partitioning."""

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_sets = batch["terms"]
            features = np.zeros((batch.num_rows, len(terms) + 1), bool)
            features[
                counts_to_parent_indices(term_sets.value_lengths().to_numpy()),
                _lookup_term_indices(term_sets.flatten(), terms),
            ] = True
            bits = pa.array(map(bytes, np.packbits(features, axis=1)), pa.binary())
            yield batch.drop_columns("terms").append_column("bits", bits)

    packed = examples.mapInArrow(pack_features, "draw long, toxic boolean, bits binary")
    table = packed.orderBy("draw", "bits").limit(max_examples).toArrow()
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
    return bits.reshape(-1, len(terms) // 8 + 1), table["toxic"].to_numpy()


def _fit_with_adam(
    terms: np.ndarray,
    packed_features: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize log loss with Adam, soft-thresholding weights and whole vectors for sparsity.

    Long texts have many term pairs, so noisy vectors would otherwise dominate their scores.
    """
    rng = np.random.default_rng(config.seed)
    bias = np.zeros(1, np.float32)
    weights = np.zeros(len(terms), np.float32)
    vectors = rng.normal(0, 0.02, (len(terms), config.factors)).astype(np.float32)
    model = FactorizationMachine(terms, bias, weights, vectors)
    if not len(labels):
        bias[:] = -np.inf
        return model

    bias[:] = np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    penalty = config.penalty / len(labels)
    param_groups = [
        (bias[:, None], 0.0),
        (weights[:, None], penalty),
        (vectors, penalty),
    ]
    moments = [
        (np.zeros_like(params), np.zeros((len(params), 1)))
        for params, _ in param_groups
    ]
    for step in range(1, config.steps + 1):
        batch = rng.choice(
            len(labels), min(config.batch_size, len(labels)), replace=False
        )
        features = np.unpackbits(
            packed_features[batch], axis=1, count=len(terms)
        ).astype(np.float32)
        features *= rng.random(features.shape, np.float32) >= config.dropout
        errors = (model.probabilities(features) - labels[batch])[:, None] / len(batch)
        weight_grad = features.T @ errors
        vector_grad = (
            features.T @ (errors * (features @ vectors)) - weight_grad * vectors
        )
        gradients = errors.sum(keepdims=True), weight_grad, vector_grad
        learning_rate = config.learning_rate * min(1, 2 * (1 - step / config.steps))
        for (params, group_penalty), (exp_avg, exp_avg_sq), gradient in zip(
            param_groups, moments, gradients
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (
                np.square(gradient).sum(axis=1, keepdims=True) - exp_avg_sq
            )
            step_size = learning_rate / (
                np.sqrt(exp_avg_sq / (1 - 0.99**step)) + penalty + 1e-9
            )
            params -= step_size * exp_avg / (1 - 0.9**step)
            norm = np.linalg.norm(params, axis=1, keepdims=True)
            params *= np.maximum(0, 1 - step_size * group_penalty / (norm + 1e-12))
    return model
