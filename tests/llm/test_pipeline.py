"""The whole document pipeline: what it returns can be trained on as it is."""

from __future__ import annotations

import re

import corpus_pipeline
from tagloom.llm import curriculum, decontaminate

SPACE = r"[ \t-\r]+"


def words(text: str) -> list[str]:
    return [w for w in re.split(SPACE, text) if w]


def test_result_has_the_words_taken_and_no_benchmark_passage(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).where("taken > 0").collect()
    source = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert rows and all(len(words(r.text)) == r.taken for r in rows)
    assert any(r.taken < r.size for r in rows)
    cut = [r for r in rows if not source[r.doc_id].startswith(r.text)]
    assert len(cut) < len(rows) / 4
    texts = spark.createDataFrame([(r.doc_id, r.text) for r in rows], "doc_id long, text string")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    assert decontaminate.with_contamination(texts, benchmark).where("size(spans) > 0").count() == 0
    found = decontaminate.with_contamination(spark.createDataFrame([(r.doc_id, source[r.doc_id]) for r in cut], texts.schema), benchmark)
    assert found.where("size(spans) = 0").count() == 0


def test_partial_uses_take_the_first_words(spark):
    documents = spark.createDataFrame([(1, "\n a  b\tc "), (2, "d e"), (3, None)], "doc_id long, text string")
    uses = spark.createDataFrame(
        [(1, 3, 2, 0.1), (1, 3, 3, 0.2), (2, 2, 0, None), (3, 0, 0, None)], "doc_id long, size long, taken long, position double"
    )
    found = curriculum.with_texts(uses, documents).collect()
    assert [(r.doc_id, r.text) for r in found] == [(1, "\n a  b"), (1, "\n a  b\tc "), (2, None), (3, None)]
