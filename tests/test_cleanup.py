"""Tag totals over folded names and the event type clean-up report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType, TimestampType, LongType

from tagloom.plans import activity, load_sql, profiles
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows


def test_normalised_tag_totals_match_sql(spark, sf_dir, duck):
    got = spark_rows(profiles.normalised_tag_totals(spark, sf_dir))
    assert_same_rows(got, duck_rows(duck, load_sql("normalised_tag_totals")))


def test_normalised_tag_totals_match_sql_on_odd_rows(spark, odd_dir):
    got = spark_rows(profiles.normalised_tag_totals(spark, odd_dir))
    assert_same_rows(got, duck_rows(duck_for(odd_dir), load_sql("normalised_tag_totals")))


def test_event_type_cleanup_report_matches_sql(spark, sf_dir, duck):
    got = spark_rows(activity.event_type_cleanup_report(spark, sf_dir))
    assert got, "the tables carry variant spellings"
    assert_same_rows(got, duck_rows(duck, load_sql("event_type_cleanup_report")))


def test_event_type_cleanup_report_matches_sql_on_odd_rows(spark, odd_dir):
    got = spark_rows(activity.event_type_cleanup_report(spark, odd_dir))
    assert_same_rows(got, duck_rows(duck_for(odd_dir), load_sql("event_type_cleanup_report")))


EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("mac", StringType()),
        StructField("did", StringType()),
        StructField("day", StringType(), False),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType(), False),
        StructField("event_type", StringType(), False),
        StructField("content_id", StringType()),
        StructField("duration_s", IntegerType()),
        StructField("tags", MapType(StringType(), IntegerType())),
        StructField("app_version", StringType()),
        StructField("props", StringType()),
    ]
)


def _event(i, mac, day, event_type, tags, app_version="1.0"):
    at = dt.datetime(2026, 3, 1, 12, 0, 0)
    return (i, mac, "d", day, at, at, event_type, None, None, tags, app_version, None)


def _write_events(spark, tmp_path, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(str(tmp_path / "device_events.parquet"))
    return str(tmp_path)


def test_folding_against_brute_force(spark, tmp_path):
    # Made-up events: mixed case, surrounding spaces, inner spaces, null weights,
    # an all-space tag, a null map and a missing MAC.
    rows = [
        _event(1, "m1", "2026-03-01", "play", {"Movie": 2, "  movie": 3, "drama ": 1}),
        _event(2, "m1", "2026-03-01", "play", {"MOVIE": None, "sci fi": 4, "   ": 5}),
        _event(3, "m2", "2026-03-02", "play", {"Sci Fi": 1, "sci  fi": 1}),
        _event(4, "m2", "2026-03-02", "play", None),
        _event(5, None, "2026-03-02", "play", {"movie": 9}),
        _event(6, "", "2026-03-02", "play", {"movie": 9}),
    ]
    folder = _write_events(spark, tmp_path, rows)
    want: dict[tuple[str, str], int] = {}
    for r in rows:
        mac, tags = r[1], r[9]
        if not mac or not tags:
            continue
        for k, w in tags.items():
            if w is None:
                continue
            key = (mac, k.strip(" ").lower())
            want[key] = want.get(key, 0) + w
    got = {(r["mac"], r["tag"]): r["weight"] for r in profiles.normalised_tag_totals(spark, folder).collect()}
    assert got == want
    assert got[("m1", "movie")] == 5 and got[("m1", "")] == 5 and got[("m2", "sci  fi")] == 1


def test_cleanup_report_against_brute_force(spark, tmp_path):
    # Made-up events: variants of known types, a variant with no clean form,
    # a null app version and rows without a MAC.
    rows = [
        _event(1, "m1", "2026-03-01", "play", None),
        _event(2, "m1", "2026-03-01", "PLAY", None, "2.0"),
        _event(3, "m2", "2026-03-01", "PLAY", None, "1.0"),
        _event(4, None, "2026-03-01", "PLAY", None, None),
        _event(5, "m1", "2026-03-02", " play", None, "2.0"),
        _event(6, "m3", "2026-03-02", "Zap", None, "2.0"),
        _event(7, "m3", "2026-03-02", "browse ", None, "2.0"),
        _event(8, "m3", "2026-03-02", "browse", None, "2.0"),
        _event(9, "", "2026-03-02", "Browse", None, "3.0"),
    ]
    folder = _write_events(spark, tmp_path, rows)
    known = {r[6] for r in rows if r[6] == r[6].strip(" ").lower()}
    want: dict[tuple[str, str], list] = {}
    for r in rows:
        folded = r[6].strip(" ").lower()
        if r[6] == folded or folded not in known:
            continue
        acc = want.setdefault((r[3], r[6]), [folded, 0, set(), set()])
        acc[1] += 1
        if r[1]:
            acc[2].add(r[1])
        if r[10] is not None:
            acc[3].add(r[10])
    want_rows = {k: (v[0], v[1], len(v[2]), sorted(v[3])) for k, v in want.items()}
    got = {
        (r["day"], r["event_type"]): (r["known_type"], r["rows"], r["devices"], list(r["app_versions"]))
        for r in activity.event_type_cleanup_report(spark, folder).collect()
    }
    assert got == want_rows
    assert ("2026-03-02", "Zap") not in got


def test_mac_spelling_variants_match_sql(spark, sf_dir, duck):
    got = spark_rows(activity.mac_spelling_variants(spark, sf_dir))
    assert got, "the tables carry upper-case MACs"
    assert_same_rows(got, duck_rows(duck, load_sql("mac_spelling_variants")))


def test_mac_spelling_variants_match_sql_on_odd_rows(spark, odd_dir):
    got = spark_rows(activity.mac_spelling_variants(spark, odd_dir))
    assert_same_rows(got, duck_rows(duck_for(odd_dir), load_sql("mac_spelling_variants")))


def test_mac_spelling_variants_against_brute_force(spark, tmp_path):
    # Made-up MACs: upper case, padded, an all-space MAC, one seen only in links,
    # and a MAC with a single spelling.
    event_macs = ["aa:01", "AA:01", "AA:01", " aa:01", "bb:02", "   ", None, "", "cc:03"]
    link_macs = ["aa:01", "Cc:03", "dd:04", "DD:04 ", None]
    events = [_event(i, m, "2026-03-01", "play", None) for i, m in enumerate(event_macs)]
    _write_events(spark, tmp_path, events)
    spark.createDataFrame([(m, "d", "2026-03-01") for m in link_macs], "mac string, did string, day string").write.parquet(
        str(tmp_path / "device_ids.parquet")
    )
    per: dict[str, list[int]] = {}
    for m in event_macs:
        if m:
            per.setdefault(m, [0, 0])[0] += 1
    for m in link_macs:
        if m:
            per.setdefault(m, [0, 0])[1] += 1
    groups: dict[str, list[str]] = {}
    for m in per:
        key = m.strip(" ").lower()
        if key:
            groups.setdefault(key, []).append(m)
    want = {
        (key, m, per[m][0], per[m][1], len(ms)) for key, ms in groups.items() if len(ms) >= 2 for m in ms
    }
    got = {tuple(r) for r in activity.mac_spelling_variants(spark, str(tmp_path)).collect()}
    assert got == want
    assert ("dd:04", "DD:04 ", 0, 1, 2) in got and not any(r[0] == "bb:02" for r in got)
