"""Pay propensity: which devices will pay within the week after a cutoff.

Features come from each device's behaviour before a date: its merged tag
weights, its event counts per normalised event type, and its paid orders so
far. Every tag and event type is hashed into a fixed number of columns, so none
is left out and no vocabulary is collected.

The model is trained on what was known a week before the cutoff, with the
orders of the week up to the cutoff as outcome, and then scores every device by
its behaviour up to the cutoff. So a cutoff at the end of the data works, and
no score has seen its own outcome. A logistic regression from Spark MLlib is
fitted on a hash-chosen share of devices and checked on the rest.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import present_key, utc_instant
from tagloom.functions.dates import shift_day
from tagloom.functions.tags import map_entries
from tagloom.operators.profile import tag_totals
from tagloom.session import ensure_checkpoint_dir
from tagloom.sources.tables import read_table

log = logging.getLogger(__name__)

TAG_COLUMNS = 128
EVENT_TYPE_COLUMNS = 16


@dataclass
class PropensityRun:
    scores: DataFrame
    holdout_auc: float


def _hashed(totals: DataFrame, name: str, value: str, prefix: str, columns: int) -> DataFrame:
    """One row a device with ``value`` summed over the names that hash to each column."""
    place = F.pmod(F.xxhash64(name), F.lit(columns)).cast("int")
    wide = totals.groupBy("mac", place.alias("place")).agg(F.sum(value).alias("sum"))
    wide = wide.groupBy("mac").pivot("place", list(range(columns))).agg(F.sum("sum"))
    return wide.select("mac", *[F.col(f"`{i}`").alias(f"{prefix}_{i}") for i in range(columns)])


def device_features(events: DataFrame, orders: DataFrame, before: str) -> tuple[DataFrame, list[str]]:
    """One row per device with numeric feature columns as of a date; returns the frame and its feature names."""
    known = events.where((F.col("day") < F.lit(before)) & present_key("mac"))
    tags = _hashed(tag_totals(known, ["mac"], map_entries("tags")), "tag", "weight", "tag", TAG_COLUMNS)
    by_type = known.groupBy("mac", F.lower(F.trim("event_type")).alias("event_type")).agg(F.count(F.lit(1)).alias("n"))
    types = _hashed(by_type, "event_type", "n", "type", EVENT_TYPE_COLUMNS)
    paid = F.lower(F.trim(F.col("status"))) == "paid"
    prior = (
        orders.where(paid & (F.col("created_at") < utc_instant(f"{before}T00:00:00Z")) & present_key("mac"))
        .groupBy("mac")
        .agg(F.count(F.lit(1)).alias("paid_before"))
    )
    devices = events.where(present_key("mac")).select("mac").distinct()
    features = devices.join(types, "mac", "left").join(tags, "mac", "left").join(prior, "mac", "left")
    names = [c for c in features.columns if c != "mac"]
    # Counts and weights are heavy-tailed (a shared MAC holds a large share of
    # rows); a signed log keeps one device from dominating the fit.
    filled = features.fillna(0, subset=names)
    signed_log = [(F.signum(F.col(n)) * F.log1p(F.abs(F.col(n).cast("double")))).alias(n) for n in names]
    return filled.select("mac", *signed_log), names


def pay_labels(orders: DataFrame, cutoff: str, horizon_days: int = 7) -> DataFrame:
    """Devices with a paid order in ``[cutoff, cutoff + horizon_days)``."""
    start = dt.date.fromisoformat(cutoff)
    end = (start + dt.timedelta(days=horizon_days)).isoformat()
    paid = F.lower(F.trim(F.col("status"))) == "paid"
    window = (F.col("created_at") >= utc_instant(f"{cutoff}T00:00:00Z")) & (
        F.col("created_at") < utc_instant(f"{end}T00:00:00Z")
    )
    return orders.where(paid & window & present_key("mac")).select("mac").distinct().withColumn("label", F.lit(1.0))


def train_and_score(events: DataFrame, orders: DataFrame, cutoff: str, train_share: float = 0.8) -> PropensityRun:
    """Learn from the week before ``cutoff`` and score every device for the week after it."""
    ensure_checkpoint_dir(events.sparkSession)
    week_before = shift_day(cutoff, -7)
    past, names = device_features(events, orders, week_before)
    labelled = past.join(pay_labels(orders, week_before), "mac", "left").fillna(0.0, subset=["label"])
    in_training = F.pmod(F.xxhash64("mac"), F.lit(1000)) / F.lit(1000.0) < F.lit(train_share)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(
        labelled.withColumn("training", in_training)
    ).checkpoint(eager=True)
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label").fit(data.where("training"))
    # Score with built-in expressions from the fitted weights: the scoring
    # plan stays in generated code and holds no reference to the model.
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    terms = F.zip_with(F.array(*names), weights, lambda x, w: x * w)
    linear = F.aggregate(terms, F.lit(float(model.intercept)), lambda total, x: total + x)
    score = (F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))).alias("score")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC"
    ).evaluate(data.where(~F.col("training")).select("label", score))
    log.info("pay propensity hold-out AUC %.3f", auc)
    current, _ = device_features(events, orders, cutoff)
    return PropensityRun(current.select("mac", score), auc)


def pay_propensity(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-23") -> DataFrame:
    """Score every device's chance to pay in the week from ``cutoff``, learned from tag profiles."""
    events = read_table(spark, tables_dir, "device_events")
    orders = read_table(spark, tables_dir, "pay_orders")
    return train_and_score(events, orders, cutoff).scores
