"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
It returns a DataFrame with the same columns as its input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from listwright.llm.decontamination import drop_contaminated
from listwright.llm.exact_dedup import drop_exact_duplicates
from listwright.llm.jaccard import drop_near_duplicates
from listwright.llm.language import fit_language_model, filter_by_language
from listwright.llm.mixing import mix
from listwright.llm.phrase_index import PhraseIndex
from listwright.llm.queries import assign_round_robin_weights, read_table
from listwright.llm.shingles import SimilarityConfig
from listwright.llm.staging import materialize_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the languages learned from ``lang``."""
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(
        PhraseIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match each source's weight."""
    return mix(docs, assign_round_robin_weights(docs))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and read back by the
    next stage, and its intermediate tables are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
