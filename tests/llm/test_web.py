"""URL rules and web archives against plain readings of made-up pages."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import url_filter, warc
from tagloom.session import new_work_dir

URLS = [
    None, "", "example.com/en/", "http://Example.COM/en/1?x#y", "https://www.example.com/en/", "https://a.www.example.com/en/2",
    "http://example.com", "http://com/", "http://notexample.com/en/", "http://a.net/es/x", "http://a.net/fr", "http://a.net/fr/",
    "http://net?/es/", "x://y://z.net/es/", "http://a.net:80/es/", "http://a\nb.net/es/\n", "://.net/fr/", "http://é.net/fr/é",
]


def plain_verdict(url: str | None, rules=url_filter.STANDARD_RULES) -> tuple[str, str, str | None, str]:
    rest = (url or "").partition("://")[2]
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best.key if best else None, best.verdict if best else "allow"


def test_urls_are_judged_by_their_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 3)], "page_id long, url string, Rule string")
    rows = url_filter.judged(pages).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: plain_verdict(u) for i, u in enumerate(URLS * 3)}
    assert url_filter.judged(pages.limit(0)).count() == 0


def test_many_rules_stay_exact(spark):
    rng = random.Random(1)
    hosts = [f"{rng.choice('abc')}{i % 40}.{rng.choice(['x', 'y'])}.org" for i in range(500)]
    rules = [url_filter.UrlRule(rng.choice(["allow", "block"]), h, rng.choice(["/", "/p", ""])) for h in sorted(set(hosts))[::2]]
    urls = [f"https://{rng.choice(['', 'm.'])}{h}{rng.choice(['', '/', '/p', '/q'])}" for h in hosts]
    found = url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {i: plain_verdict(u, rules)[2:] for i, u in enumerate(urls)}


def test_cascade_tells_known_keys_apart():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    listed = keys[:300]
    first = url_filter.BloomFilter.of(listed, 0.3)
    cascade = url_filter.Cascade.of(listed, first, keys[first.holds(keys)])
    assert len(cascade.filters) > 2
    assert cascade.holds(keys).tolist() == [True] * 300 + [False] * 4700


PAYLOADS = ["<p>a</p>", "", None, "é\r\n\r\nWARC/1.1\r\n", "x" * 70_000, "<p>a</p>", "", "tail\n", "tail\r\n\r\n", "é\r\n\r\nWARC/1.1\r\n"]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_archives_round_trip(spark, min_bytes):
    pages = [(100 - i, URLS[i % len(URLS)], p) for i, p in enumerate(PAYLOADS * 2)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_work_dir(spark, "archives-test")
    warc.write_archives(df.withColumn("captured_at", F.timestamp_seconds(F.col("page_id") % 7)), folder, min_bytes, 100_000)
    rows = warc.capture_history(spark, folder).collect()
    first: dict[bytes, int] = {}
    for page, _, html in sorted(pages):
        first.setdefault((html or "").encode(), page)
    expected = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        revisit = first[payload] != page and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page] = (len(payload), digest, "revisit" if revisit else "response", first[payload] if revisit else None)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected
    order = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert len({r.archive for r in rows}) > 1 and order == sorted(order)


def test_no_pages_make_an_empty_history(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    folder = new_work_dir(spark, "archives-test")
    warc.write_archives(empty, folder)
    assert warc.capture_history(spark, folder).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(3)

    def capture(n: int) -> dict[str, object]:
        return {"url_key": str(n), "captured_at": "", "page_id": n, "archive": "", "offset": 0}

    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [[capture(n) for n in sorted(rng.choices(range(10, 99), k=rng.randint(0, 9)))] for _ in range(count)]
        merged = [c["page_id"] for c in warc.LoserTree(runs)]
        assert merged == sorted(c["page_id"] for run in runs for c in run)
