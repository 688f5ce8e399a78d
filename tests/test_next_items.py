"""Recommended content against a plain calculation and against what devices went on to play."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagloom.plans import next_items
from tagloom.plans.recommend import exclude_seen
from tagloom.sources.tables import read_table
from conftest import data_root

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def plain_scores(rows: list[tuple], reach: int = 5, latest: int = 5) -> dict[tuple[str, str], float]:
    """Scores of all unplayed items per device, from ``(play_id, mac, item_id, started_at)``."""
    by_device = defaultdict(list)
    for play_id, mac, item, at in set(rows):
        if mac and item:
            by_device[mac.lower()].append((at, play_id, item))
    items = {mac: [p[2] for p in sorted(plays)] for mac, plays in by_device.items()}
    weight = defaultdict(Counter)
    for played in items.values():
        for i, a in enumerate(played):
            for distance, b in enumerate(played[i + 1 : i + 1 + reach], 1):
                if a != b:
                    weight[a][b] += 1 / distance
    found = Counter()
    for mac, played in items.items():
        for rank, a in enumerate(played[::-1][:latest], 1):
            for b, w in weight[a].items():
                if b not in played:
                    found[mac, b] += w / weight[a].total() / rank / sum(1 / r for r in range(1, latest + 1))
    return found


def test_scores_equal_a_plain_calculation(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        # One device holds a third of all plays; some start at the same instant.
        mac = "aa" if i % 3 == 0 else f"d{rng.randrange(60)}"
        at = START + dt.timedelta(minutes=rng.randrange(6000))
        rows.append((i, mac.upper() if i % 7 == 0 else mac, f"v{rng.randrange(80)}", at))
    rows += rows[:50] + [(2000, None, "v1", START), (2001, "", "v1", START), (2002, "d1", None, START)]
    plays = spark.createDataFrame(rows, "play_id long, mac string, item_id string, started_at timestamp")
    found = {(r.mac, r.item_id): r.score for r in next_items.recommended(plays, n=100).collect()}
    expected = plain_scores(rows)
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(score, abs=2e-6) for key, score in expected.items())
    assert next_items.recommended(plays.limit(0)).collect() == []


def test_only_items_that_can_be_among_the_best_are_compared_with_plays(spark, monkeypatch):
    at = [START + dt.timedelta(minutes=i) for i in range(300)]
    rows = [(i, f"d{i // 3}", "v0" if i % 3 == 0 else f"v{i}", at[i]) for i in range(300)] + [(300, "new", "v0", START)]
    plays = spark.createDataFrame(rows, "play_id long, mac string, item_id string, started_at timestamp")
    compared = []

    def counted(candidates, history):
        compared.append(candidates.groupBy("mac").count().collect())
        return exclude_seen(candidates, history)

    monkeypatch.setattr(next_items, "exclude_seen", counted)
    best = next_items.recommended(plays, n=2).collect()
    everything = next_items.recommended(plays, n=1000).collect()
    # A device has at most three plays here.
    assert max(r["count"] for r in compared[0]) <= 2 + 3
    first = defaultdict(list)
    for r in sorted(everything, key=lambda r: (-r.score, r.item_id)):
        first[r.mac].append((r.item_id, r.score))
    assert {(r.mac, r.item_id, r.score) for r in best} == {(mac, *item) for mac, items in first.items() for item in items[:2]}


def test_devices_go_on_to_play_what_is_recommended(spark):
    """Ten recommended items are played in the week after at least three times as often as the ten most popular ones."""
    day, tables = "2026-03-23", f"{data_root()}/sf0.1"
    candidates = next_items.content_recommendations(spark, tables, day)
    assert candidates.dtypes == read_table(spark, tables, "rec_candidates").select("mac", "item_id", "score", "day").dtypes
    best = defaultdict(list)
    for r in candidates.orderBy(F.desc("score"), "item_id").collect():
        best[r.mac].append(r.item_id)
    before, after = defaultdict(set), defaultdict(set)
    for r in next_items.known_plays(read_table(spark, tables, "content_plays")).withColumn("past", F.col("started_at") < day).collect():
        (before if r.past else after)[r.mac].add(r.item_id)
    popular = [item for item, _ in Counter(i for items in before.values() for i in items).most_common()]
    hits = popular_hits = 0
    for mac in before.keys() & after.keys():
        new = after[mac] - before[mac]
        hits += len(new & set(best[mac][:10]))
        popular_hits += len(new & set([item for item in popular if item not in before[mac]][:10]))
    assert hits >= 3 * popular_hits > 0
