"""End-to-end tests for the corpus pipeline, from handcrafted inputs to the mixed output."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import make_documents, ids, edge_case_rows, random_text


def run(spark, folder, rows):
    docs = make_documents(spark, rows)
    docs.write.parquet(str(folder / "documents.parquet"))
    benchmark = pa.table({"item_id": [1], "text": [random_text(100, 30)]})
    pq.write_table(benchmark, folder / "benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(folder))
    assert mixed.dtypes == docs.dtypes
    return ids(mixed)


def test_pipeline_applies_every_stage(spark, tmp_path):
    cases = [
        (1, "1234 5678"),
        (2, random_text(2, 100)),
        (3, random_text(2, 100)),
        (4, random_text(4, 100)),
        (5, random_text(4, 100) + " more"),
        (6, f"{random_text(6, 50)} {random_text(100, 12)} {random_text(7, 50)}"),
        (7, f"{random_text(8, 50)} {random_text(100, 9)}"),
    ]
    # Source "a" is so small that mixing upsamples each of its remaining documents to three copies.
    mixed = run(
        spark, tmp_path, [*((*row, "en", "a") for row in cases), *edge_case_rows()]
    )
    assert [mixed[doc_id] for doc_id, _ in cases] == [0, 0, 3, 3, 0, 0, 3]
    assert [mixed[doc_id] for doc_id in (9001, 9002, 9003, 9004, 9007, 9012)] == [
        0,
        0,
        0,
        0,
        3,
        3,
    ]


def test_empty_corpus(spark, tmp_path):
    assert not run(spark, tmp_path, [])
