"""Rows that share an id, columns with clashing names and sessions outside UTC."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tagloom.llm import decontaminate, language_model, url_filter, warc
from tagloom.session import new_work_dir


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_every_payload_of_a_repeated_page_is_archived(spark, los_angeles):
    rows = [(1, "one"), (2, "two"), (2, "one"), (2, "two"), (3, "two")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumns(
        {"url": F.lit("http://a.b/"), "captured_at": F.timestamp_seconds(F.lit(1_767_225_599)), "refers_to": F.lit("x")}
    )
    folder = new_work_dir(spark, "archives-test")
    warc.write_archives(pages, folder)
    found = warc.capture_history(spark, folder).collect()
    assert {r.captured_at for r in found} == {"2025-12-31T23:59:59Z"}
    kinds = sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to or 0) for r in found)
    one, two = (warc.base64.b32encode(hashlib.sha1(t).digest()).decode() for t in (b"one", b"two"))
    assert kinds == sorted(
        [(1, one, "response", 0), (2, one, "revisit", 1), (2, two, "response", 0), (2, two, "response", 0), (3, two, "revisit", 2)]
    )


def test_an_item_with_two_texts_counts_once(spark):
    benchmark = spark.createDataFrame([("i", "one two"), ("i", "three four"), ("j", "five")], "item_id string, text string")
    documents = spark.createDataFrame([(1, "one two three four five")], "doc_id long, text string")
    assert decontaminate.with_contamination(documents, benchmark).first()["items"] == ["i", "j"]


def test_rules_are_judged_alike_in_several_passes(spark):
    rules = [url_filter.UrlRule("block" if i % 3 else "allow", host, path) for i, (host, path) in enumerate(
        (h, p) for h in ("com", "a.com", "b.a.com", "org") for p in ("/", "/x/", "/x/y/")
    )]
    urls = [f"http://{h}{p}" for h in ("com", "a.com", "b.a.com", "c.a.com", "net") for p in ("", "/", "/x/", "/x/y/z", "/q")]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    once, often = (
        {r.url: (r.rule, r.verdict) for r in url_filter.judged(pages, rules, rules_per_pass=n).collect()} for n in (100, 5)
    )
    assert once == often and len(set(once.values())) > 5


def test_texts_that_share_an_id_are_scored_apart(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["a b a b a", "b a", "b a", "zz", None]
    documents = spark.createDataFrame([(i // 2 if t else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    counts = language_model.word_counts(documents).checkpoint()
    model = language_model.train(documents, counts, path)
    found = language_model.scored(documents, counts, model, path).collect()
    assert sorted(r.n_tokens for r in found) == [1, 2, 3, 3, 6]
    assert len({round(r.score, 9) for r in found if r.n_tokens == 3}) == 1
