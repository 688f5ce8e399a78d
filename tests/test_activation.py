"""Landed activation files: the Spark parse against a line-by-line Python reading of the same files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import defaultdict

import pytest

from tagloom.plans import activation as jobs
from conftest import assert_same_rows, spark_rows


def python_records(rows):
    """Records per file rebuilt line by line, parsed with Python's csv module."""
    files = defaultdict(list)
    for path, no, line in rows:
        files[path].append((no, line[:-1] if line.endswith("\r") else line))
    out = []
    for path, lines in files.items():
        lines.sort()
        open_quotes, current, start = 0, [], None
        for no, text in lines:
            if open_quotes % 2 == 0:
                if current:
                    out.append((path, start, "\n".join(current)))
                current, start = [text], no
            else:
                current.append(text)
            open_quotes += text.count('"')
        if current:
            out.append((path, start, "\n".join(current)))
    parsed = []
    for path, start, record in out:
        if start == 1 or record == "":
            continue
        fields = next(csv.reader(io.StringIO(record)), [""])
        parsed.append((path, start, record, fields))
    return parsed


def validate(fields):
    if len(fields) != 7:
        return "field_count"
    ts = fields[5]
    ok = re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts)
    if ok:
        try:
            dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ok = None
    if not ok:
        return "bad_time"
    if fields[6] != "" and not re.fullmatch(r"[+-]?\d+", fields[6]):
        return "bad_price"
    return None


def expected(duck):
    rows = duck.execute("SELECT file_path, line_no, line FROM csv_lines").fetchall()
    loaded, rejected = [], []
    for path, start, record, fields in python_records(rows):
        day = re.search(r"day=([^/]+)/", path).group(1)
        reason = validate(fields)
        if reason:
            rejected.append((path, start, record, reason))
        else:
            t = [f if f != "" else None for f in fields]
            ts = dt.datetime.strptime(fields[5], "%Y-%m-%d %H:%M:%S").isoformat()
            price = int(fields[6]) if fields[6] != "" else None
            loaded.append((t[0], t[1], t[2], t[3], t[4], ts, price, day))
    return loaded, rejected


@pytest.fixture(scope="module")
def want(duck):
    return expected(duck)


def test_ingest_matches_python_reading(spark, sf_dir, want):
    got = jobs.activation_csv_ingest(spark, sf_dir)
    assert got.columns == ["mac", "did", "model", "province", "city", "activated_at", "price_cents", "day"]
    assert_same_rows(spark_rows(got), want[0])


def test_quarantine_matches_python_reading(spark, sf_dir, want):
    assert_same_rows(spark_rows(jobs.activation_csv_quarantine(spark, sf_dir)), want[1])


def test_reconcile_report(spark, sf_dir, want, duck):
    loaded, rejected = want
    per_day = defaultdict(lambda: [0, 0, 0])
    for path, in duck.execute("SELECT DISTINCT file_path FROM csv_lines").fetchall():
        per_day[re.search(r"day=([^/]+)/", path).group(1)]
    for row in loaded:
        per_day[row[-1]][0] += 1
        per_day[row[-1]][1] += 1
    for path, *_ in rejected:
        d = re.search(r"day=([^/]+)/", path).group(1)
        per_day[d][0] += 1
        per_day[d][2] += 1
    exp = [(d, s, l, q, True) for d, (s, l, q) in per_day.items()]
    assert_same_rows(spark_rows(jobs.activation_load_reconcile(spark, sf_dir)), exp)


def test_relational_loads(spark, sf_dir, want):
    loaded = [r[:-1] for r in want[0]]
    assert_same_rows(spark_rows(jobs.activation_relational_full_load(spark, sf_dir)), loaded)
    early = [r[:-1] for r in want[0] if r[-1] < "2026-03-15"]
    assert_same_rows(spark_rows(jobs.activation_relational_append(spark, sf_dir)), loaded + early)


def test_daily_load_reads_one_day(spark, sf_dir, want):
    got = jobs.daily_activation_load(spark, sf_dir)
    assert_same_rows(spark_rows(got), [r for r in want[0] if r[-1] == "2026-03-12"])


def test_odd_files(spark, odd_dir):
    from conftest import duck_for

    loaded, rejected = expected(duck_for(odd_dir))
    assert_same_rows(spark_rows(jobs.activation_csv_ingest(spark, odd_dir)), loaded)
    assert_same_rows(spark_rows(jobs.activation_csv_quarantine(spark, odd_dir)), rejected)


SAMPLE = [
    # Made-up landed lines for the test: a quoted newline, a BOM header, CRLF endings and bad rows.
    ("landing/activation/day=2024-01-01/a.csv", 1, "﻿mac,did,model,province,city,activated_at,price_cents\r"),
    ("landing/activation/day=2024-01-01/a.csv", 2, 'm1,d1,"Q7 ""x""",p,"c, d",2024-01-01 10:00:00,5\r'),
    ("landing/activation/day=2024-01-01/a.csv", 3, ""),
    ("landing/activation/day=2024-01-01/a.csv", 4, 'm2,d2,"two'),
    ("landing/activation/day=2024-01-01/a.csv", 5, 'lines",p,c,2024-01-01 11:00:00,'),
    ("landing/activation/day=2024-01-02/b.csv", 1, "mac,did,model,province,city,activated_at,price_cents"),
    ("landing/activation/day=2024-01-02/b.csv", 2, "m3,d3,x,p,c"),
    ("landing/activation/day=2024-01-02/b.csv", 3, "m4,d4,x,p,c,2024-02-30 00:00:00,1"),
    ("landing/activation/day=2024-01-02/b.csv", 4, "m5,d5,x,p,c,2024-02-03 00:00:00,N/A"),
]


def test_small_chunks_give_same_records(spark):
    lines = spark.createDataFrame(SAMPLE, "file_path string, line_no long, line string")
    a = spark_rows(jobs.parse_activation(lines))
    b = spark_rows(jobs.parse_activation(lines, chunk_rows=2))
    assert sorted(a, key=str) == sorted(b, key=str)
    by_line = {(r[0], r[1]): r for r in a}
    first = by_line[("landing/activation/day=2024-01-01/a.csv", 2)]
    assert (first[5], first[6], first[7], first[9], first[-1]) == ('Q7 "x"', "p", "c, d", 5, None)
    two = by_line[("landing/activation/day=2024-01-01/a.csv", 4)]
    assert two[2] == 'm2,d2,"two\nlines",p,c,2024-01-01 11:00:00,' and two[5] == "two\nlines" and two[-1] is None
    reasons = {r[1]: r[-1] for r in a if r[0].endswith("b.csv")}
    assert reasons == {2: "field_count", 3: "bad_time", 4: "bad_price"}
