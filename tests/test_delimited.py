"""Rebuilding delimited records against Python's ``csv`` module, on text made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tagloom.operators import delimited
from tagloom.plans.activation import parse_activation
from tagloom.plans.keyvalue import person_records
from tagloom.sources.kv import read_pattern

HARD = ['"Wuhan" East,b', 'a"b,c', '"a""b" "c",d', '"open', 'still, open', 'closed",x', '"","",""', ",,", '"x"y"z,w', 'q",r', '""', '"a"\r', "b\r\r"]


@pytest.mark.parametrize("chunk_rows", [3, 1000])
def test_records_are_read_as_the_csv_module_reads_them(spark, chunk_rows):
    rng = random.Random(5)
    files = [["h", *HARD]] + [["h", *("".join(rng.choices('ab," ', k=rng.randint(0, 9))) for _ in range(12))] for _ in range(150)]
    rows = [(f"f{n}", i, line) for n, lines in enumerate(files) for i, line in enumerate(lines, 1)]
    records = delimited.assemble_records(spark.createDataFrame(rows, "file_path string, line_no long, line string"), chunk_rows=chunk_rows)
    fields = F.transform(delimited.split_fields("record"), lambda f: F.coalesce(delimited.unquote(f), F.lit("")))
    found: dict[str, list] = {}
    for r in records.select("file_path", "line_no", fields.alias("fields")).orderBy("line_no").collect():
        found.setdefault(r.file_path, []).append(r.fields)
    for n, lines in enumerate(files):
        # One carriage return at a line's end belongs to the line break. The module takes a lone one for a break of its own.
        text = "\n".join(line.removesuffix("\r").replace("\r", "\x01") for line in lines)
        want = [[f.replace("\x01", "\r") for f in row] for row in csv.reader(text.splitlines(keepends=True)) if row]
        assert found.get(f"f{n}", []) == want[1:], lines


def test_numbers_with_line_breaks_are_no_numbers(spark):
    lines = ["h", 'm,d,x,p,c,2026-03-01 00:00:00,"5', '"', "m,d,x,p,c,2026-03-01 00:00:00,5"]
    rows = [("landing/activation/day=2026-03-01/f.csv", i, line) for i, line in enumerate(lines, 1)]
    parsed = parse_activation(spark.createDataFrame(rows, "file_path string, line_no long, line string")).collect()
    assert sorted((r.line_no, r.price_cents, r.reason) for r in parsed) == [(2, None, "bad_price"), (4, 5, None)]
    kv = spark.createDataFrame([("person:1", {"age": "24\n"}, None)], "key string, fields map<string,string>, expires_at timestamp")
    assert read_pattern(kv, "person:*", [("age", "int")], F.current_timestamp()).first().age is None


def test_ages_are_stored_in_plain_decimal(spark):
    ages = {'1.0E10': "10000000000", '2.50e1': "25.0", '"1e5"': "1e5", "24": "24", "7.5": "7.5", '"x"': "x", "null": None, "1e-2": "0.01", "1e30": "1e30"}
    docs = spark.createDataFrame([(a, f'{{"name": "n", "age": {a}}}') for a in ages], "doc_id string, doc string")
    stored = person_records(docs, F.lit(dt.datetime(2026, 3, 1))).collect()
    found = {r.key.removeprefix("person:"): r.fields.get("age") for r in stored}
    assert found.pop("1e30") in ("1e30", "1.0E30")
    ages.pop("1e30")
    assert found == ages
