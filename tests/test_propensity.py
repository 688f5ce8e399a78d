"""Pay propensity: every device scored once, and the model beats chance on held-out devices."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagloom.plans import propensity
from tagloom.sources.tables import read_table


def test_scores_every_device_and_learns(spark):
    import os

    import tempfile

    from tagloom.sinks import topic

    # An observed write earlier in the session must not break scoring.
    msgs = topic.message_frame(spark.range(3), "t", F.col("id"))
    topic.publish(msgs, tempfile.mkdtemp(prefix="tagloom-topic-"), fmt="parquet")
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    events = read_table(spark, folder, "device_events")
    orders = read_table(spark, folder, "pay_orders")
    run = propensity.train_and_score(events, orders, "2026-03-23")
    devices = events.where("mac IS NOT NULL AND mac <> ''").select("mac").distinct().count()
    scores = run.scores
    assert scores.count() == devices
    assert scores.select("mac").distinct().count() == devices
    assert scores.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    assert run.holdout_auc > 0.55


def test_a_cutoff_after_the_data_gives_differing_scores(spark, sf_dir):
    run = propensity.train_and_score(read_table(spark, sf_dir, "device_events"), read_table(spark, sf_dir, "pay_orders"), "2026-03-31")
    assert run.scores.select("score").distinct().count() > 10


def test_every_tag_and_event_type_counts(spark):
    rows = [("a", "2026-03-01", "play", {"common": 1}), ("b", "2026-03-01", "play", {"seen once": 1}), ("c", "2026-03-01", "new type", {})]
    events = spark.createDataFrame(rows, "mac string, day string, event_type string, tags map<string,int>")
    orders = spark.createDataFrame([], "mac string, status string, created_at timestamp")
    features, names = propensity.device_features(events, orders, "2026-03-02")
    values = {r["mac"]: tuple(r[n] for n in names) for r in features.collect()}
    assert len(set(values.values())) == 3 and all(any(v) for v in values.values())
