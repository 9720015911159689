"""Detect benchmark contamination in training documents by n-gram overlap.

Every ``ngram_size``-word n-gram of a benchmark item is looked up in the documents' positional
index. A shorter item yields a single n-gram, and an item with no words yields none. Items that
share an id are treated as one, and a null id is treated as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.llm.expressions import let, row_key, text_or_empty
from listwright.llm.phrase_index import PhraseIndex, word_count, words
from listwright.llm.staging import store
from listwright.operators.joins import skew_lookup_join
from listwright.operators.sparse_joins import sparse_left_join


def extract_benchmark_ngrams(
    benchmark_df: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Extract distinct (``item_id``, ``words``) n-grams from ``item_id`` and ``text`` columns."""

    def build_ngrams(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - ngram_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(tokens, start, ngram_size))

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    ngrams_df = benchmark_df.select(
        item_id, F.explode(let(words(text_or_empty()), build_ngrams)).alias("words")
    )
    return ngrams_df.filter(F.size("words") > 0).distinct()


def measure_contamination(
    index: PhraseIndex, benchmark_df: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per indexed row.

    ``spans`` holds the word positions of all matches, ``n_hit`` counts the words covered by any
    span, and ``item_ids`` lists the matching items, sorted as strings. An n-gram also matches with
    up to ``slop`` extra words inserted.
    """
    ngrams_df = store(extract_benchmark_ngrams(benchmark_df, ngram_size))
    matches_df = store(index.search(ngrams_df, slop))
    doc_matches_df = (
        skew_lookup_join(matches_df, ngrams_df, "words", "inner")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        )
    )
    word_counts_df = index.docs.select(
        row_key().alias("key"), word_count(text_or_empty()).alias("n_words")
    )
    report_df = word_counts_df.join(doc_matches_df, "key", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    )
    n_hit = _count_covered_positions(F.col("spans")).alias("n_hit")
    return report_df.select("key.doc_id", "n_words", n_hit, "item_ids", "spans")


def drop_contaminated(
    index: PhraseIndex, benchmark_df: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return the indexed documents that contain no benchmark n-gram."""
    matches_df = index.search(
        store(extract_benchmark_ngrams(benchmark_df, ngram_size)), slop
    )
    contaminated_df = store(
        matches_df.select("key", F.lit(True).alias("leaks")).distinct()
    )
    keyed_df = index.docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    return (
        sparse_left_join(keyed_df, contaminated_df, "key")
        .filter(F.col("leaks").isNull())
        .select("row.*")
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        newly_covered = max_stop - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), max_stop.alias("reach")
        )

    initial = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(spans, initial, merge_span)["total"]
