"""Benchmark passages in training documents, found with an FM-index per shard.

A shard is a slice of documents. Words that no benchmark item has are replaced by breaks, and
stretches too short to hold a test phrase are left out, which shrinks the text to a small part and
changes no answer. What remains is indexed: its Burrows-Wheeler transform in a wavelet tree, with a
sample of suffix positions. All test phrases are searched backwards at once, each step being two rank
queries. Occurrences are located by stepping back to a sampled suffix, and overlapping ones merged
into removal spans.

Shards are independent, so nothing is shuffled. The benchmark goes to every executor, in blocks of
limited size if it is large.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import LETTERS, split_words, with_columns_from_text
from tagloom.sources.tables import read_table

#: Benchmark text searched for at a time.
BLOCK_BYTES = 16 << 20
#: A word as ``LETTERS`` has it.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOUND = "n_words long, spans array<struct<begin:int,end:int>>, items array<string>"


class WaveletTree:
    """Rank queries over a sequence of numbers, one level for each bit from the highest down."""

    def __init__(self, values: np.ndarray, n_bits: int) -> None:
        self.levels = []
        for bit in range(n_bits - 1, -1, -1):
            ones = (values >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before each end."""
        begin = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (value >> bit) & 1 == 1
            begin = np.where(one, zeros + before[begin], begin - before[begin])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - begin


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Where the suffixes begin, in their order, by doubling the length that is compared."""
    rank = np.unique(values, return_inverse=True)[1].astype(np.int64)
    length, n = 1, len(values)
    while True:
        later = np.zeros(n, np.int64)
        later[:-length] = rank[length:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        length *= 2


class FMIndex:
    """Searches many phrases at once in a sequence of positive numbers; the index ends it with a 0."""

    def __init__(self, values: np.ndarray, sample_every: int = 16) -> None:
        values = np.append(values, 0)
        suffixes = suffix_array(values)
        self.last = values[suffixes - 1]
        self.tree = WaveletTree(self.last, max(1, int(values.max()).bit_length()))
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(values))])
        self.known = np.where(suffixes % sample_every == 0, suffixes, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, one phrase a row of equal length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for word in phrases.T[::-1]:
            known = np.minimum(word, len(self.begin) - 2)
            start = self.begin[known]
            low, high = start + self.tree.rank(known, low), start + self.tree.rank(known, high)
            high = np.where(known == word, high, low)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin."""
        found, steps, active = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(active):
            position = self.known[rows]
            done = position >= 0
            found[active[done]] = position[done] + steps
            active, rows = active[~done], rows[~done]
            word = self.last[rows]
            rows, steps = self.begin[word] + self.tree.rank(word, rows), steps + 1
        return found


@dataclass(frozen=True)
class Phrases:
    """Test phrases as rows of word numbers from 1, in one table for each length, with their items."""

    vocabulary: pa.Array
    by_length: dict[int, tuple[np.ndarray, list[list[int]]]]
    items: list[str]


def phrases_of(items: list[str], texts: list[str | None], window: int) -> Phrases:
    """All runs of ``window`` words of each text; a shorter text is one phrase, an empty one none."""
    words = split_words(pa.array(texts, pa.string()), LETTERS, lower=True)
    number, vocabulary = words.numbered()
    owners: dict[int, dict[tuple[int, ...], set[int]]] = {}
    for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        length = min(window, b - a)
        for start in range(a, b - length + 1) if length else ():
            phrase = tuple((number[start : start + length] + 1).tolist())
            owners.setdefault(int(length), {}).setdefault(phrase, set()).add(item)
    tables = {n: (np.array(list(found)), [sorted(x) for x in found.values()]) for n, found in owners.items()}
    return Phrases(vocabulary, tables, items)


def _searchable(number: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of known words (numbers from 1) within a text that can hold a phrase.

    Returned are the numbers with a break after each stretch, and each one's place among the words.
    """
    known = number > 0
    begins, ends = known.copy(), known.copy()
    begins[1:] &= ~known[:-1] | (np.diff(text) != 0)
    ends[:-1] &= ~known[1:] | (np.diff(text) != 0)
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = stop - start >= shortest
    start, length = start[long], (stop - start)[long] + 1
    place = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
    breaks = np.cumsum(length) - 1
    values = number[np.minimum(place, len(number) - 1)]
    values[breaks] = 0
    return values, place


def find_phrases(texts: pa.Array, phrases: Phrases) -> dict[str, object]:
    """For each text its words, the merged spans of words that a phrase covers, and the items of these phrases."""
    words = split_words(texts, LETTERS, lower=True)
    number = pc.index_in(words.words, value_set=phrases.vocabulary).fill_null(-1).to_numpy() + 1
    items: list[set[int]] = [set() for _ in range(len(texts))]
    covered = np.zeros(len(number) + 1, np.int64)
    text = words.text
    values, place = _searchable(number, text, min(phrases.by_length, default=1)) if len(number) else (number, number)
    if len(values):
        index = FMIndex(values + 1)
        for length, (table, owners) in phrases.by_length.items():
            low, high = index.search(table + 1)
            times = high - low
            rows = np.repeat(high - np.cumsum(times), times) + np.arange(times.sum())
            begin = place[index.locate(rows)]
            np.add.at(covered, begin, 1)
            np.add.at(covered, begin + length, -1)
            pairs = np.unique(np.stack([text[begin], np.repeat(np.arange(len(table)), times)]), axis=1)
            for t, phrase in pairs.T.tolist():
                items[t].update(owners[phrase])
    hit = np.cumsum(covered)[:-1] > 0
    edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    new_text = np.flatnonzero(hit[1:] & hit[:-1] & (np.diff(text) != 0)) + 1
    begin = np.sort(np.append(np.flatnonzero(edge == 1), new_text))
    end = np.sort(np.append(np.flatnonzero(edge == -1), new_text))
    span_ends = np.searchsorted(begin, words.first).astype(np.int32)
    offset = words.first[text[begin]] if len(begin) else begin
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - offset, pa.int32()), pa.array(end - offset, pa.int32())], names=["begin", "end"]
    )
    return {
        "n_words": words.counts,
        "spans": pa.ListArray.from_arrays(pa.array(span_ends), spans),
        "items": pa.array([sorted({phrases.items[i] for i in found}) for found in items], pa.list_(pa.string())),
    }


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str | None]]]:
    """The benchmark's items and texts in blocks of about ``BLOCK_BYTES``."""
    items, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield items, texts
            items, texts, size = [], [], 0
    if items:
        yield items, texts


def _searches(benchmark: DataFrame, window: int) -> list[Broadcast[Phrases]]:
    """The phrases of each block of the benchmark, on every executor."""
    context = benchmark.sparkSession.sparkContext
    found = [context.broadcast(phrases_of(*block, window)) for block in _blocks(benchmark)]
    return found or [context.broadcast(Phrases(pa.array([], pa.binary()), {}, []))]


def _find_all(texts: pa.Array, searches: list[Broadcast[Phrases]]) -> dict[str, object]:
    """``find_phrases`` with the phrases of all blocks."""
    result = find_phrases(texts, searches[0].value)
    for phrases in searches[1:]:
        found = find_phrases(texts, phrases.value)
        result |= _joined(found, result["spans"], result["items"])
    return result


def with_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to ``documents(text, ...)``.

    ``spans`` are the merged ranges of words, counted from 0, that occurrences of the phrases of
    ``benchmark(item_id, text)`` cover; ``items`` the sorted ids of the items they come from. A null
    text has no words, and an item without words no phrase.
    """
    searches = _searches(benchmark, window)
    return with_columns_from_text(documents, "text", lambda batch: _find_all(batch.column("text"), searches), FOUND)


def without_spans(text: str, spans: list[dict[str, int]]) -> str:
    """A text without some spans of its words, and empty if no word is left. What stands between words stays."""
    data = text.encode()
    words = [word.span() for word in WORD.finditer(data)]
    if sum(span["end"] - span["begin"] for span in spans) == len(words):
        return ""
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : words[span["begin"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def with_clean_text(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``clean_text`` to ``documents(text, ...)``: the text without the spans of ``with_contamination``.

    It is null if there is nothing to cut, and empty if no word is left. Where the words on both sides of a
    cut make up a phrase again, that is cut too.
    """
    searches = _searches(benchmark, window)

    def clean(batch: pa.RecordBatch) -> dict[str, object]:
        texts, rows = batch.column("text"), np.arange(batch.num_rows)
        cleaned: list[str | None] = [None] * batch.num_rows
        while len(rows):
            spans = _find_all(texts, searches)["spans"]
            hit = np.flatnonzero(pc.list_value_length(spans).to_numpy() > 0)
            rows, found = rows[hit], zip(texts.take(pa.array(hit)).to_pylist(), spans.take(pa.array(hit)).to_pylist())
            texts = pa.array([without_spans(*pair) for pair in found], pa.string())
            for row, text in zip(rows.tolist(), texts.to_pylist()):
                cleaned[row] = text
        return {"clean_text": pa.array(cleaned, pa.string())}

    return with_columns_from_text(documents, "text", clean, "clean_text string")


def _joined(result: dict[str, object], spans: pa.Array, items: pa.Array) -> dict[str, object]:
    """Two blocks' findings as one, with overlapping and touching spans merged."""
    merged = []
    for a, b in zip(result["spans"].to_pylist(), spans.to_pylist()):
        own: list[dict[str, int]] = []
        for span in sorted(a + b, key=lambda s: s["begin"]):
            if own and span["begin"] <= own[-1]["end"]:
                own[-1]["end"] = max(own[-1]["end"], span["end"])
            else:
                own.append(span)
        merged.append(own)
    both = [sorted({*a, *b}) for a, b in zip(result["items"].to_pylist(), items.to_pylist())]
    return {"spans": pa.array(merged, result["spans"].type), "items": pa.array(both, result["items"].type)}


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those inside benchmark passages of ten words, and the items found."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_contamination(documents, read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )
