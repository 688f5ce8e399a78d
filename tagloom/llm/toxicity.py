"""Toxic passages in documents, and document scores calibrated from them.

Insults are inflected and compounded, so words are read by their stems: beginnings of three to eight
letters. Stems get the log-odds of occurring in toxic rather than clean text, smoothed by a Dirichlet
prior in proportion to their frequency in all of it. Stems that are clearly toxic form a lexicon, from
which a word takes the greatest weight of its stems; any other word costs a little. A passage is a
stretch of words whose total can't be raised by extending or shortening it; all of them are found in one
scan, in time linear in the number of lexicon words.

By the theory of extreme values, a clean text of ``n`` words has a passage that scores ``s`` or more
about ``n * exp(-decay * s)`` times, with the decay fixed by the words' frequencies in clean texts. A
passage counts by how far it is beyond that. The sum over a document's significant passages is turned
into a probability by logistic regression on the labelled documents.

At that small cost one insult carries a passage over many clean words, which tells how toxic a text is but not
where. So the same scan runs again inside each significant passage at a higher cost, and reports the narrower
passages in it that go beyond chance, or at least the best one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.samples import fold, sampled_ids, with_texts
from tagloom.llm.texts import LETTERS, sized_slices, split_words, with_columns_from_text
from tagloom.sources.tables import read_table

#: What a word outside the lexicon takes from a passage's total.
WORD_COST = 0.02

#: The same within a significant passage, to tell where in it the insults are.
NEAR_COST = 0.5

STEM_LETTERS = range(3, 9)
COUNTS = ("toxic_docs", "clean_docs", "toxic_words", "clean_words")


@dataclass(frozen=True)
class Passage:
    """The words from ``begin`` up to ``end`` and their total."""

    begin: int
    end: int
    total: float


def passages(places: Sequence[int], weights: Sequence[float], cost: float = WORD_COST) -> list[Passage]:
    """All maximal-scoring stretches, given the places and positive weights of lexicon words.

    Each candidate remembers the last one before it with a lower running total, so that no candidate
    is looked at twice and the scan is linear.
    """
    begins: list[int] = []
    ends: list[int] = []
    before: list[float] = []
    after: list[float] = []
    lower: list[int] = []
    total, last = 0.0, -1
    for place, weight in zip(places, weights):
        total -= cost * (place - last - 1)
        begin, left = place, total
        total, last = total + weight, place
        j = len(begins) - 1
        while True:
            while j >= 0 and before[j] >= left:
                j = lower[j]
            if j < 0 or after[j] >= total:
                break
            begin, left, previous = begins[j], before[j], lower[j]
            for column in (begins, ends, before, after, lower):
                del column[j:]
            j = previous
        begins.append(begin)
        ends.append(place + 1)
        before.append(left)
        after.append(total)
        lower.append(j)
    return [Passage(b, e, y - x) for b, e, x, y in zip(begins, ends, before, after)]


def stems(words: pa.Array, letters: int) -> pa.Array:
    """The first ``letters`` letters of each word; null for a shorter one."""
    words = words.cast(pa.string())
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), letters), pc.utf8_slice_codeunits(words, 0, letters), None)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon's stems with their weights, the decays of chance totals, and the calibration's slope and intercept."""

    stems: pa.Array
    weights: np.ndarray
    decay: float
    near_decay: float
    slope: float = 1.0
    intercept: float = 0.0

    def narrowed(self, wide: Passage, places: Sequence[int], weights: Sequence[float]) -> list[Passage]:
        """The passages inside a significant one that hold its insults closely."""
        inside = slice(bisect_left(places, wide.begin), bisect_left(places, wide.end))
        found = passages(places[inside], weights[inside], NEAR_COST)
        chance = np.log(wide.end - wide.begin)
        best = max(found, key=lambda p: p.total)
        return [p for p in found if p is best or self.near_decay * p.total > chance]

    def find(self, texts: pa.Array) -> tuple[list[list[Passage]], np.ndarray]:
        """Each text's toxic passages, and by how much the significant ones they lie in go beyond chance in all."""
        words = split_words(texts, LETTERS, lower=True)
        number, distinct = words.numbered()
        weights = np.zeros(len(distinct))
        for letters in STEM_LETTERS:
            entry = pc.index_in(stems(distinct, letters), value_set=self.stems, skip_nulls=True)
            weights = np.maximum(weights, np.append(self.weights, 0)[entry.fill_null(-1).to_numpy()])
        weight = weights[number]
        hits = np.flatnonzero(weight)
        first = np.searchsorted(hits, words.first)
        found: list[list[Passage]] = [[] for _ in range(len(texts))]
        evidence = np.zeros(len(texts))
        for i in np.flatnonzero(np.diff(first)):
            own = hits[first[i] : first[i + 1]]
            chance = np.log(words.counts[i])
            places, totals = (own - words.first[i]).tolist(), weight[own].tolist()
            for p in passages(places, totals):
                beyond = self.decay * p.total - chance
                if beyond > 0:
                    found[i] += self.narrowed(p, places, totals)
                    evidence[i] += beyond
        return found, evidence

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.intercept, -30, 30)))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of labelled texts and stem: the documents and words of each kind that have it."""
    for batch in batches:
        for part in sized_slices(batch, "text", 4 << 20):
            words = split_words(part.column("text"), LETTERS, lower=True)
            number, distinct = words.numbered()
            toxic = part.column("toxic").to_numpy()
            for letters in STEM_LETTERS:
                coded = stems(distinct, letters).dictionary_encode()
                stem = coded.indices.fill_null(-1).to_numpy()[number]
                pair, times = np.unique(words.text[stem >= 0] * np.int64(len(distinct)) + stem[stem >= 0], return_counts=True)
                text, stem = np.divmod(pair, max(len(distinct), 1))
                kinds = [(toxic[text] == 1) * 1.0, (toxic[text] == 0) * 1.0]
                counts = [np.bincount(stem, k * n, len(coded.dictionary)).astype(float) for n in (np.ones(len(pair)), times) for k in kinds]
                yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, counts)], names=["stem", *COUNTS])


def stem_odds(labelled: DataFrame, prior_words: float = 1000.0) -> DataFrame:
    """Per stem in ``labelled(text, toxic)``: its counts, ``log_odds`` and the ``certainty`` of being toxic.

    Log-odds compare words; the certainty compares documents, in which a repeated word counts once.
    """
    types = ", ".join(f"{c} double" for c in COUNTS)
    counted = labelled.select("toxic", "text").mapInArrow(_count_stems, f"stem string, {types}")
    stem_counts = counted.groupBy("stem").agg(*[F.sum(c).alias(c) for c in COUNTS])
    n_words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    toxic = F.col("toxic") == 1
    sizes = labelled.agg(
        F.count_if(toxic).alias("all_toxic_docs"), F.count_if(~toxic).alias("all_clean_docs"),
        F.sum(F.when(toxic, n_words).otherwise(0)).alias("all_toxic_words"),
        F.sum(F.when(toxic, 0).otherwise(n_words)).alias("all_clean_words"),
    )

    def odds(unit: str, strength: float) -> tuple[Column, Column]:
        a, b = F.col(f"toxic_{unit}"), F.col(f"clean_{unit}")
        all_a, all_b = F.col(f"all_toxic_{unit}"), F.col(f"all_clean_{unit}")
        prior = strength * (a + b) / (all_a + all_b)
        return (
            F.log((a + prior) / (all_a + strength + 1 - a - prior)) - F.log((b + prior) / (all_b + strength + 1 - b - prior)),
            F.sqrt(1 / (a + prior) + 1 / (b + prior)),
        )

    by_docs, spread = odds("docs", 10.0)
    return stem_counts.join(F.broadcast(sizes)).withColumns(
        {"log_odds": odds("words", prior_words)[0], "certainty": by_docs / spread}
    )


def _telling(found: Sequence[str], docs: Sequence[float]) -> list[bool]:
    """False for stems whose documents nearly all have one longer stem: ``clo`` says no more than ``clown``."""
    most = dict.fromkeys(found, 0.0)
    for stem, n in zip(found, docs):
        if stem[:-1] in most:
            most[stem[:-1]] = max(most[stem[:-1]], n)
    return [most[stem] < 0.9 * n for stem, n in zip(found, docs)]


def _decay(weights: np.ndarray, rates: np.ndarray, cost: float) -> float:
    """The positive root of ``sum(rate * exp(decay * weight)) = 1`` over all words of clean texts."""
    low, high = 0.0, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        total = rates @ np.exp(middle * weights) + (1 - rates.sum()) * np.exp(-middle * cost)
        low, high = (middle, high) if total < 1 else (low, middle)
    return max(low, 1e-3)


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on the evidence, by Newton's method with a weak prior."""
    x = np.stack([np.log1p(evidence), np.ones(len(evidence))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (toxic - p) - 0.1 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 40_000, min_certainty: float = 4.0) -> ToxicityModel:
    """Fit on at most ``max_labelled`` documents of ``labels(doc_id, toxic)``.

    The lexicon has all stems that certainly occur more often in toxic documents, however rare they are; it can't
    outgrow the labelled texts. Without toxic labels it is empty.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labelled = with_texts(documents, sampled_ids(known, max_labelled))
    clear = (F.col("certainty") >= min_certainty) & (F.col("log_odds") >= 1)
    lexicon = (
        stem_odds(labelled)
        .where(clear)
        .select("stem", "log_odds", "toxic_docs", (F.col("clean_words") / F.col("all_clean_words")).alias("rate"))
        .orderBy("stem")
        .toArrow()
        .combine_chunks()
    )
    telling = _telling(lexicon["stem"].to_pylist(), lexicon["toxic_docs"].to_pylist())
    lexicon = lexicon.filter(pa.array(telling, pa.bool_()))
    weights, rates = lexicon["log_odds"].to_numpy(), lexicon["rate"].to_numpy()
    rates = rates / max(1.0, 2 * rates.sum())
    decays = [_decay(weights, rates, cost) for cost in (WORD_COST, NEAR_COST)]
    model = ToxicityModel(lexicon["stem"].combine_chunks(), weights, *decays)
    seen = with_columns_from_text(
        labelled, "text", lambda batch: {"evidence": model.find(batch.column("text"))[1]}, "evidence double"
    )
    rows = seen.groupBy(F.round("evidence", 2).alias("evidence"), "toxic").count().toArrow()
    times = rows["count"].to_numpy()
    slope, intercept = _calibrate(np.repeat(rows["evidence"].to_numpy(), times), np.repeat(rows["toxic"].to_numpy(), times))
    return ToxicityModel(model.stems, weights, *decays, slope, intercept)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic_passages`` to ``documents(text, ...)``.

    Passages are ranges of words, counted from 0. A null or empty text has none and the score of a
    document without evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("total", pa.float64())])

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        found, evidence = shared.value.find(batch.column("text"))
        return {
            "toxicity": shared.value.probability(evidence),
            "toxic_passages": pa.array([[vars(p) for p in own] for own in found], pa.list_(passage)),
        }

    added = "toxicity double, toxic_passages array<struct<begin:int,end:int,total:double>>"
    return with_columns_from_text(documents, "text", score, added)


def scored_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity and its passages, learnt from the labels of two folds in three."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, tables_dir, "labels").where(fold(3) != 1))
    return with_toxicity(documents, model).select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        "toxic_passages",
    )
