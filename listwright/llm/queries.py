"""Queries that run each corpus operator on a folder of Parquet tables with production settings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwright.llm.decontamination import measure_contamination
from listwright.llm.exact_dedup import find_exact_duplicates
from listwright.llm.jaccard import find_near_duplicates
from listwright.llm.language import fit_language_model, identify_languages
from listwright.llm.mixing import allocate_copies
from listwright.llm.phrase_index import PhraseIndex
from listwright.llm.pii import detect_pii, fit_detector
from listwright.llm.pii_candidates import PII_KINDS
from listwright.llm.pii_formats import generate_synthetic_examples
from listwright.llm.repeats import remove_repeated_substrings
from listwright.llm.shingles import SimilarityConfig
from listwright.llm.staging import store
from listwright.llm.token_counts import (
    count_tokens,
    update_token_counts,
    build_regex_edits,
)
from listwright.llm.toxicity import fit_toxicity_model, score_toxicity
from listwright.llm.url_filter import ALLOW, BLOCK, classify_urls

TOXICITY_THRESHOLD = 0.3

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Light cleaning rules (pattern -> replacement). token_counts reports their token budget impact.
CLEANING_RULES = {
    r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++": "@[DOMAIN]",
    r"[0-9]{9,}+": "[NUMBER]",
    r"[#$%&*=_~]{3,}+": "",
    r"\n{3,}+": "\n\n",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources in code point order, with nulls last."""
    source_rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        docs.select("source").distinct().withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity ``score`` and label, training on rows not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = PhraseIndex.build(read_table(spark, folder, "documents"))
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, n, unnest(range(len(words) - n + 1)) AS first,
           unnest([array_to_string(words[i + 1 : i + n], ' ') FOR i IN range(len(words) - n + 1)])
               AS run
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.first, d.first + d.n)) AS place
    FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base PII span counts by kind, their hash and all ``spans`` as text."""

    def serialize_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    detector = fit_detector(generate_synthetic_examples(spark))
    return detect_pii(read_table(spark, folder, "documents"), detector).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a corpus-sized weighted mix."""
    docs = read_table(spark, folder, "documents")
    words_taken = (F.col("size") * F.col("copies")).alias("taken")
    allocated = allocate_copies(docs, assign_round_robin_weights(docs))
    return allocated.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens before and after cleaning, and the characters re-encoded."""
    docs = read_table(spark, folder, "documents")
    count_trees = store(count_tokens(docs))
    cleaned_counts = update_token_counts(
        build_regex_edits(docs, CLEANING_RULES), count_trees
    ).select(
        F.col("old_key").alias("key"),
        F.col("n_tokens").alias("after"),
        "n_edits",
        "n_chars_encoded",
    )
    return count_trees.join(cleaned_counts.distinct(), "key", "left").select(
        "key.doc_id",
        "n_tokens",
        F.coalesce("n_edits", F.lit(0)).alias("n_edits"),
        F.coalesce("after", "n_tokens").alias("n_tokens_cleaned"),
        F.coalesce("n_chars_encoded", F.lit(0)).alias("n_chars_reencoded"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal statistics per document."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's links."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1, numPartitions=1).select(
        F.inline(rule_structs).alias("host", "path", "verdict")
    )
    return classify_urls(read_table(spark, folder, "pages"), rules)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates with a Jaccard similarity of at least 0.9 on three-word shingles."""
    similarity = SimilarityConfig(width=3, threshold=0.9)
    return find_near_duplicates(read_table(spark, folder, "documents"), similarity)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
