"""Quality scores learnt from trusted positive texts and unlabelled web text.

Texts known to be good are few, and nobody marks bad ones reliably. So a linear model is fitted by
positive-unlabelled learning: the loss on negatives is estimated as that on unlabelled texts less the
part due to the good texts among them, and is not allowed below zero (the non-negative unbiased risk
estimator). The share of good texts, the class prior, is estimated from the data as well: a first
model ranks texts, and the prior is the least ratio, over all thresholds, between the shares of
unlabelled and of positive texts ranked above it.

Features describe how a text is written, not what about: shares of single bytes, word lengths and
repeated words. The model is fitted on a bounded sample and applied to all texts in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.samples import fold, sampled_ids, with_texts
from tagloom.llm.texts import split_words, text_bytes, with_columns_from_text
from tagloom.sources.tables import read_table


N_FEATURES = 133


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text; all zeros but the constant for a null or empty one."""
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    number, distinct = words.numbered()
    out = np.zeros((len(texts), N_FEATURES), np.float32)
    for i, (a, b, first, last) in enumerate(zip(offsets[:-1], offsets[1:], words.first[:-1], words.first[1:])):
        if b > a:
            counts = np.bincount(data[a:b], minlength=256)
            out[i, :128] = counts[:128]
            out[i, 128] = counts[128:].sum()
            out[i, :129] = np.sqrt(out[i, :129] / (b - a))
        if last > first:
            own = number[first:last]
            out[i, 129] = np.log((b - a) / (last - first))
            out[i, 130] = np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0
            out[i, 131] = np.log1p(last - first) / 10
    out[:, 132] = 1
    return out


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(gradient, width: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Weights after ``steps`` of Adam from zero."""
    weights, mean, square = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):
        g = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A linear model over scaled features; ``prior`` is the estimated share of good texts."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return _probability((rows - self.centre) / self.scale @ self.weights)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 300) -> float:
    """The share of positives among the unlabelled rows.

    A model that tells the two samples apart is fitted on one half of each. Above any threshold of
    its output, the unlabelled rows of the other half hold at least the prior times the share of the
    positives found there; the least such ratio, with room for chance, is the estimate.
    """
    p, u = positive[::2], unlabelled[::2]

    def gradient(w: np.ndarray) -> np.ndarray:
        return -p.T @ _probability(-(p @ w)) / len(p) + u.T @ _probability(u @ w) / len(u) + 1e-3 * w

    weights = _descend(gradient, positive.shape[1], steps)
    p, u = np.sort(positive[1::2] @ weights), np.sort(unlabelled[1::2] @ weights)
    if not len(p) or not len(u):
        return 0.5
    at = np.quantile(p, np.linspace(0, 0.9, 91))
    share_p = 1 - np.searchsorted(p, at) / len(p)
    share_u = 1 - np.searchsorted(u, at) / len(u)
    chance = np.sqrt(np.log(40) / 2 / len(u)) + np.sqrt(np.log(40) / 2 / len(p))
    best = np.argmin((share_u + chance) / share_p)
    return float(np.clip(share_u[best] / share_p[best], 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 600) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss."""
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    centre[-1], scale[-1] = 0, 1
    p, u = (positive - centre) / scale, (unlabelled - centre) / scale
    prior = estimate_prior(p, u)

    def gradient(w: np.ndarray) -> np.ndarray:
        zp, zu = p @ w, u @ w
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        of_negatives = u.T @ _probability(zu) / len(u) - prior * (p.T @ _probability(zp)) / len(p)
        if negative_risk < 0:  # the estimate overfits: undo that rather than follow it
            return -of_negatives
        return of_negatives - prior * (p.T @ _probability(-zp)) / len(p) + 1e-4 * w

    return QualityModel(centre, scale, _descend(gradient, p.shape[1], steps), prior)


def _sample_features(documents: DataFrame, sample: DataFrame) -> np.ndarray:
    made = with_columns_from_text(
        with_texts(documents, sample),
        "text",
        lambda batch: {"features": pa.array(list(features(batch.column("text"))), pa.list_(pa.float32()))},
        "features array<float>",
    )
    rows = made.orderBy("doc_id").select("features").toArrow()["features"].combine_chunks()
    return rows.flatten().to_numpy().reshape(-1, N_FEATURES).astype(np.float64)


def train(documents: DataFrame, positives: DataFrame, max_positives: int = 20_000, max_unlabelled: int = 20_000) -> QualityModel:
    """Fit on at most so many of the documents named in ``positives(doc_id)`` and of all documents.

    Without positives every text is taken to be good.
    """
    positive = _sample_features(documents, sampled_ids(positives.select("doc_id"), max_positives))
    unlabelled = _sample_features(documents, sampled_ids(documents.select("doc_id"), max_unlabelled))
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.eye(N_FEATURES)[-1] * 30, 1.0)
    return fit(positive, unlabelled)


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` from 0 to 1 to ``documents(text, ...)``; a null text scores like an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return with_columns_from_text(
        documents,
        "text",
        lambda batch: {"quality_score": shared.value.score(features(batch.column("text")))},
        "quality_score double",
    )


def trained_on_labels(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model whose positives are the rows of ``labels(doc_id, quality)`` with quality 1, one fold in five held out."""
    learnt_from = fold(5) != 0
    return train(documents.where(learnt_from), labels.where(learnt_from & (F.col("quality") == 1)))


def scored_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score, and whether it reaches the threshold."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = trained_on_labels(documents, read_table(spark, tables_dir, "labels"))
    return with_quality(documents, model).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )
