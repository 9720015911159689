"""Test helpers and small corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "digest",
        "keep_id",
        "score",
        "guess",
        "size",
        "copies",
        "rank",
        "stratum",
    ),
    *(
        "node",
        "doc",
        "words",
        "spans",
        "start",
        "leaks",
        "stays",
        "host",
        "_word",
        "a.b c",
    ),
)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, ties, and duplicate rows and IDs."""
    return [
        (9001, None, None, None),
        (9002, "", "en", "a"),
        (9003, " \t\n ", "en", None),
        (9004, "12 345 !?", None, "a"),
        (9005, "Ünï 😀 İSTANBUL\u00a0x\x00y ß", "de", "b"),
        (9006, random_text(9006, 60_000), "en", "b"),
        (9007, random_text(9007, 60), "en", "a"),
        (9007, random_text(9007, 60), "en", "a"),
        (9008, random_text(9008, 50), "en", "a"),
        (9008, random_text(9009, 50), "en", "b"),
        (None, random_text(9010, 70), "en", "b"),
        (None, random_text(9011, 70), "en", "b"),
        (9012, random_text(9010, 70), "en", "a"),
        (None, None, None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples.

    Short tuples are padded with nulls, and CONFLICTING_COLUMNS are appended.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).coalesce(2)


def read_sample_rows(folder: str, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def ids(docs: DataFrame) -> Counter:
    return Counter(row.doc_id for row in docs.collect())


def run_reference_sql(query: str, folder: str) -> Counter:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return to_multiset(connection.sql(query).fetchall())
