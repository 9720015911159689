"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each task counts the n-grams in its training texts, and Spark sums the partial counts. The model is
a single log-probability matrix whose size is independent of the corpus size. It is broadcast, and
each batch of texts is scored against it as a sparse matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.batches import (
    build_byte_mask,
    get_bytes_and_offsets,
    normalize_texts,
    limit_arrow_batch_size,
    counts_to_offsets,
    iter_chunks,
    split_words,
)
from listwright.llm.expressions import text_or_empty
from listwright.llm.staging import store

UNDETERMINED = "und"

_LETTERS = build_byte_mask([*ascii_lowercase.encode(), *range(0x80, 0x100)])
# An odd multiplier near 2**32 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARS = 1 << 17
# Sentinel bucket that holds a language's document count.
_DOC_COUNT_BUCKET = -1
# A task flushes its counts once it has buffered this many languages.
_MAX_BUFFERED_LANGUAGES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_likelihoods`` has one row per language and one column per bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bucket_bits: int


def fit_language_model(
    docs: DataFrame,
    max_order: int = 3,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang``, using n-grams of 1 to ``max_order`` characters.

    The matrix takes ``4 * 2**bucket_bits`` bytes per language and must fit on every executor, so
    more than ``max_languages`` distinct values raise ``ValueError``. Empty input produces a model
    with no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", _valid_utf8_text().alias("text")
    )
    count_partition = partial(
        _count_ngrams, max_order=max_order, bucket_bits=bucket_bits
    )
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, bucket int, n bigint"
    )
    counts = store(partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")))

    language_rows = (
        counts.filter(F.col("bucket") == _DOC_COUNT_BUCKET)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = tuple(row.lang for row in language_rows)
    doc_counts = np.array([row.n for row in language_rows], np.float64)

    ngram_counts = counts.filter(F.col("bucket") != _DOC_COUNT_BUCKET).toArrow()
    matrix = np.full((len(languages), 1 << bucket_bits), smoothing)
    row_indices = pc.index_in(
        ngram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    matrix[row_indices, ngram_counts["bucket"].to_numpy()] += ngram_counts[
        "n"
    ].to_numpy()
    log_likelihoods = np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(languages, log_priors, log_likelihoods, max_order, bucket_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and its probability ``score``.

    A text with no letters gets ``und`` and 0, as does every text if the model has no languages.
    Ties go to the language that sorts first.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in a ``wanted`` language with at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. A model with no languages cannot classify
    texts, so it drops only those with no letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, model)
    predictions = docs.select(F.struct("*").alias("row"), prediction.alias("guess"))
    is_wanted = F.col("guess.lang_pred").isin(
        list(model.languages) if wanted is None else wanted
    )
    return predictions.filter(is_wanted & (F.col("guess.score") >= min_score)).select(
        "row.*"
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    limit_arrow_batch_size(spark)
    broadcast_matrix = spark.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    max_order = model.max_order
    bucket_bits = model.bucket_bits

    def compute_joint_log_probs(texts: pa.Array) -> np.ndarray:
        log_probs = np.repeat(log_priors[:, None], len(texts), axis=1)
        for rows, starts, buckets in _iter_ngram_blocks(texts, max_order, bucket_bits):
            for total, log_likelihoods in zip(log_probs, broadcast_matrix.value):
                total[rows] += np.add.reduceat(
                    log_likelihoods.take(buckets), starts, dtype=np.float64
                )
        return log_probs

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        log_probs = np.hstack(
            [compute_joint_log_probs(chunk["text"]) for chunk in chunks]
        )
        posterior = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predicted = labels[np.where(has_letter, log_probs.argmax(axis=0), -1)]
        return pa.StructArray.from_arrays(
            [predicted, posterior * has_letter], ["lang_pred", "score"]
        )

    return predict(_valid_utf8_text())


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language and bucket. The last counter holds the document count."""
    buffered_counts = defaultdict(lambda: np.zeros((1 << bucket_bits) + 1, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            language, counts = buffered_counts.popitem()
            used_buckets = np.append(
                np.flatnonzero(counts[:-1]), _DOC_COUNT_BUCKET
            ).astype(np.int32)
            labels = pa.repeat(language, len(used_buckets))
            yield pa.record_batch(
                {"lang": labels, "bucket": used_buckets, "n": counts[used_buckets]}
            )

    for chunk in iter_chunks(batches):
        for language in chunk["lang"].unique():
            texts, counts = (
                chunk["text"].filter(pc.equal(chunk["lang"], language)),
                buffered_counts[language],
            )
            counts[_DOC_COUNT_BUCKET] += len(texts)
            for _, _, buckets in _iter_ngram_blocks(texts, max_order, bucket_bits):
                np.add.at(counts, buckets, 1)
            if len(buffered_counts) >= _MAX_BUFFERED_LANGUAGES:
                yield from flush_counts()
    yield from flush_counts()


def _iter_ngram_blocks(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield sparse blocks (rows, row starts, buckets) that sum to the texts' n-gram counts.

    Words are joined by single spaces, and texts are padded so that no n-gram spans two texts.
    """
    space, padding, empty = pa.array([" ", " " * max_order, ""], pa.large_string())
    normalized = pc.binary_join(split_words(normalize_texts(texts), _LETTERS), space)
    padded = pc.binary_join_element_wise(padding, normalized, empty)
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    joined = get_bytes_and_offsets(padded)[0].tobytes().decode() + padding.as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

    for start in range(0, offsets[-1], _BLOCK_CHARS):
        stop = min(start + _BLOCK_CHARS, offsets[-1])
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        )
        row_starts = np.maximum(offsets[rows] - start, 0)
        hashes = np.ones(stop - start, np.uint32)
        for shift in range(max_order):
            hashes = (
                hashes + code_points[start + shift : stop + shift]
            ) * _HASH_MULTIPLIER
            yield rows, row_starts, (hashes >> (32 - bucket_bits)).astype(np.intp)
