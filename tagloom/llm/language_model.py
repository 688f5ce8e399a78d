"""Text probabilities from a small causal self-attention model over subword ids.

**Model.** A token is a subword, marked if it ends its word. It is either spelt, with the frequency of
following the subword before it in the word, or copied from the recent context. One attention head
compares the token before the predicted one with the token before each earlier position; its weights
say which of the tokens that followed is likely to come again, and the weight left over goes to
spelling. So the probabilities sum to one without a softmax over the vocabulary. Embeddings are fixed
random vectors; the head's projections and the weights of distances are trained in numpy.

**Windows.** Tokens are cut into windows of ``2 * HALF``, each overlapping the one before by half. A
window scores only its second half, each token once, with the whole window as context. Windows are
computed in batches, masked to earlier tokens of the same text.

**Corpus statistics.** Words are counted over all training texts, and subwords from the distinct words. The
head learns from all training texts too: each task trains its own, and they are averaged by their
tokens. A baseline from the word counts is reported beside the model's score; the commonest words'
counts are sent to every task, and only the others are joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagloom.llm.samples import fold
from tagloom.llm.texts import sized_slices, split_words
from tagloom.session import ensure_checkpoint_dir
from tagloom.sources.tables import read_table

HALF = 16
WIDTH = 16
SLICE_BYTES = 6 << 20

#: Splits a text before byte pairs are merged; belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Subwords:
    """Byte-pair tokens of single words, each with a space before it. The empty word ends a text.

    Tokens are even for subwords that go on and odd for those that end their word.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.n_tokens = 2 * (max(ranks.values()) + 2)
        self.end = self.n_tokens - 1
        self._begins_word = np.zeros(self.n_tokens // 2, bool)
        self._begins_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' tokens one after another, and where each word's begin, with the end of the last.

        Words hold no spaces, so many are encoded as one text and parted where a subword has one.
        """
        filled = np.array([bool(word) for word in words], bool)
        found = [np.zeros(0, np.int32)]
        for start in range(0, len(words), 4096):
            text = "".join([" " + word for word in words[start : start + 4096] if word])
            found.append(np.array(self._encode(text), np.int32))
        ids = np.concatenate(found)
        lengths = np.ones(len(words), np.int64)
        lengths[filled] = np.diff(np.append(np.flatnonzero(self._begins_word[ids]), len(ids)))
        begins = np.concatenate([[0], np.cumsum(lengths)])
        tokens = np.full(begins[-1], self.end // 2, np.int32)
        tokens[np.repeat(filled, lengths)] = ids
        tokens *= 2
        tokens[begins[1:] - 1] += 1
        return tokens, begins


@lru_cache(maxsize=1)
def subwords(path: str) -> Subwords:
    return Subwords(path)


def _previous(tokens: np.ndarray, begins: np.ndarray, first: int) -> np.ndarray:
    """The token before each, ``first`` at the beginning of a word or text."""
    before = np.concatenate([np.array([first], np.int32), tokens[:-1]])[: len(tokens)]
    before[begins[:-1][np.diff(begins) > 0]] = first
    return before


@dataclass(frozen=True)
class Spelling:
    """How often a token follows another within words; pairs too rare to be kept share what is left."""

    pairs: np.ndarray
    chances: np.ndarray
    rest: np.ndarray
    shares: np.ndarray

    @staticmethod
    def of(pairs: np.ndarray, counts: np.ndarray, before: np.ndarray, tokens: np.ndarray) -> Spelling:
        """``before`` and ``tokens`` count each token as the first and second of a pair; ``pairs`` are sorted."""
        first = pairs // len(tokens)
        kept = np.bincount(first, counts, len(before))
        shares = (tokens + 0.5) / (tokens.sum() + 0.5 * len(tokens))
        return Spelling(pairs, counts / (before[first] + 1), (before - kept + 1) / (before + 1), shares)

    def of_words(self, tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The chance of each token of the given words."""
        before = _previous(tokens, begins, len(self.shares)).astype(np.int64)
        chance = self.rest[before] * self.shares[tokens]
        pair = before * len(self.shares) + tokens
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            chance += np.where(self.pairs[at] == pair, self.chances[at], 0)
        return chance.astype(np.float32)


@dataclass(frozen=True)
class Slice:
    """Some texts' distinct words and, in one sequence, their words and tokens with an end after each text."""

    names: list[bytes]
    word: np.ndarray
    word_text: np.ndarray
    token: np.ndarray
    token_text: np.ndarray
    spelt: np.ndarray


def tokenized(texts: pa.Array, path: str, spelling: Spelling) -> Slice:
    """Lower-case A-Z, cut into words and tokens, and add an empty word after each text."""
    words = split_words(texts, lower=True)
    number, distinct = words.numbered()
    names = [*distinct.to_pylist(), b""]
    tokens, begins = subwords(path).tokens([name.decode("utf-8", "replace") for name in names])
    word = np.insert(number, words.first[1:], len(names) - 1)
    word_text = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts + 1)
    lengths = np.diff(begins)[word]
    ends = np.cumsum(lengths)
    at = np.repeat((begins[word] - ends + lengths).astype(np.int32), lengths)
    at += np.arange(len(at), dtype=np.int32)
    return Slice(names, word, word_text, tokens[at], np.repeat(word_text, lengths), spelling.of_words(tokens, begins)[at])


@dataclass(frozen=True)
class Head:
    """The attention head: projections of queries and keys, a term for each distance, and one for spelling."""

    query: np.ndarray = field(default_factory=lambda: 4 * np.eye(WIDTH, dtype=np.float32))
    key: np.ndarray = field(default_factory=lambda: np.eye(WIDTH, dtype=np.float32))
    distance: np.ndarray = field(default_factory=lambda: np.zeros(2 * HALF, np.float32))
    spell: np.ndarray = field(default_factory=lambda: np.full(1, 5, np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.query.ravel(), self.key.ravel(), self.distance, self.spell])

    @staticmethod
    def of(flat: np.ndarray) -> Head:
        query, key, distance, spell = np.split(flat.astype(np.float32), np.cumsum([WIDTH**2, WIDTH**2, 2 * HALF]))
        return Head(query.reshape(WIDTH, WIDTH), key.reshape(WIDTH, WIDTH), distance, spell)


def embeddings(n_tokens: int) -> np.ndarray:
    """A fixed random unit vector for each token."""
    made = np.random.default_rng(0).standard_normal((n_tokens, WIDTH)).astype(np.float32)
    return made / np.linalg.norm(made, axis=1, keepdims=True)


@dataclass(frozen=True)
class Windows:
    """Halves of windows, with an empty one in front: tokens, those before them, their texts and spelt chances."""

    token: np.ndarray
    before: np.ndarray
    text: np.ndarray
    spelt: np.ndarray

    @staticmethod
    def of(s: Slice, end: int) -> Windows:
        begins = np.searchsorted(s.token_text, np.arange(s.token_text[-1] + 2 if len(s.token_text) else 1))
        before = _previous(s.token, begins, end)
        rest = (HALF, -len(s.token) % HALF)
        filled = ((s.token, end), (before, end), (s.token_text, -1), (s.spelt, 1))
        return Windows(*(np.pad(x, rest, constant_values=v).reshape(-1, HALF) for x, v in filled))

    def parts(self, size: int) -> Iterator[Windows]:
        """Runs of ``size`` windows, each with the half before its first one."""
        for start in range(0, len(self.token) - 1, size):
            yield Windows(*(x[start : start + size + 1] for x in (self.token, self.before, self.text, self.spelt)))


#: From each place in a window's second half, the distance back to each of its places.
_BACK = np.arange(HALF)[:, None] + HALF - np.arange(2 * HALF)[None, :]


def _context(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x[:-1], x[1:]], axis=1)


def attend(head: Head, part: Windows, queries: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights relative to that of spelling, which context tokens match, and the tokens' chances."""
    bias = np.where(_BACK > 0, head.distance[np.maximum(_BACK, 0)], np.float32(-1e9)) - head.spell
    logits = queries[1:] @ np.ascontiguousarray(_context(keys).transpose(0, 2, 1))
    logits += bias
    mixed = np.flatnonzero(part.text[:-1, 0] != part.text[1:, -1])
    logits[mixed] -= 1e9 * (_context(part.text)[mixed, None, :] != part.text[1:][mixed, :, None]).astype(np.float32)
    weights = np.exp(np.minimum(logits, 60, out=logits), out=logits)
    match = _context(part.token)[:, None, :] == part.token[1:, :, None]
    chance = ((weights * match).sum(axis=2) + part.spelt[1:]) / (weights.sum(axis=2) + 1)
    return weights, match, chance


def gradient(head: Head, part: Windows, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Of the mean negative log probability of a part's tokens, in the order of ``Head.flat``; and that mean."""
    e = vectors[part.before]
    queries, keys = e @ head.query, e @ head.key
    weights, match, chance = attend(head, part, queries, keys)
    real = part.text[1:] >= 0
    n = max(1, real.sum())
    weights /= (weights.sum(axis=2) + 1)[:, :, None]
    by_logit = weights * (1 - match / chance[:, :, None]) * (real / np.float32(n))[:, :, None]
    context = _context(e)
    by_query = by_logit @ (context @ head.key)
    by_key = by_logit.transpose(0, 2, 1) @ queries[1:]
    flat = [
        (e[1:].reshape(-1, WIDTH).T @ by_query.reshape(-1, WIDTH)).ravel(),
        (context.reshape(-1, WIDTH).T @ by_key.reshape(-1, WIDTH)).ravel(),
        np.bincount(np.maximum(_BACK, 0).ravel(), by_logit.sum(axis=0).ravel(), 2 * HALF),
        [-by_logit.sum()],
    ]
    return np.concatenate(flat), float(-(np.log(chance) * real).sum() / n)


class Trainer:
    """Fits a head by Adam, with a step for every batch of windows."""

    def __init__(self, n_tokens: int, batch: int = 128, rate: float = 0.02) -> None:
        self.flat, self.seen = Head().flat().astype(np.float64), 0
        self._vectors, self._batch, self._rate = embeddings(n_tokens), batch, rate
        self._mean, self._square, self._step = 0.0, 0.0, 0

    def learn(self, windows: Windows) -> None:
        for part in windows.parts(self._batch):
            g, _ = gradient(Head.of(self.flat), part, self._vectors)
            self._step += 1
            self._mean = 0.9 * self._mean + 0.1 * g
            self._square = 0.99 * self._square + 0.01 * g * g
            size = self._mean / (1 - 0.9**self._step) / (np.sqrt(self._square / (1 - 0.99**self._step)) + 1e-8)
            self.flat -= self._rate / np.sqrt(1 + self._step / 100) * size
            self.seen += (part.text[1:] >= 0).sum()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from sized_slices(batch, "text", SLICE_BYTES)


def word_counts(texts: DataFrame) -> DataFrame:
    """The ``count`` of each ``word`` in ``texts(text)``; the empty word counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            number, distinct = split_words(part.column("text"), lower=True).numbered()
            names = pa.concat_arrays([distinct, pa.array([b""])]).cast(pa.string())
            counts = np.append(np.bincount(number, minlength=len(distinct)), part.num_rows)
            yield pa.RecordBatch.from_arrays([names, pa.array(counts)], names=["word", "count"])

    found = texts.select("text").mapInArrow(run, "word string, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def spelling_of(words: DataFrame, path: str, min_count: int = 2) -> Spelling:
    """How the tokens of ``words(word, count)`` follow each other.

    A pair is kept if it occurs ``min_count`` times, however large the corpus. Those seen only once tell how
    often to expect pairs that were never seen.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = subwords(path).n_tokens
        for batch in batches:
            tokens, begins = subwords(path).tokens(batch.column("word").to_pylist())
            times = np.repeat(batch.column("count").to_numpy(), np.diff(begins))
            pair, place = np.unique(_previous(tokens, begins, n) * np.int64(n) + tokens, return_inverse=True)
            counts = np.bincount(place, times, len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts)], names=["pair", "count"])

    n = subwords(path).n_tokens
    found = words.mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).checkpoint()
    kept = found.where(F.col("count") >= min_count).orderBy("pair").toArrow()

    def by(token: str, size: int) -> np.ndarray:
        sums = found.groupBy(F.expr(token).alias("token")).agg(F.sum("count").alias("count")).toArrow()
        return np.bincount(sums["token"].to_numpy(), sums["count"].to_numpy(), size)

    return Spelling.of(kept["pair"].to_numpy(), kept["count"].to_numpy(), by(f"pair div {n}", n + 1), by(f"pair % {n}", n))


def trained_head(texts: DataFrame, path: str, spelling: Spelling) -> Head:
    """The average, by tokens seen, of the heads that the tasks train on their parts of ``texts(text)``."""
    shared = texts.sparkSession.sparkContext.broadcast(spelling)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(subwords(path).n_tokens)
        for part in _slices(batches):
            trainer.learn(Windows.of(tokenized(part.column("text"), path, shared.value), subwords(path).end))
        place = pa.array(np.arange(len(trainer.flat) + 1))
        yield pa.RecordBatch.from_arrays([place, pa.array(np.append(trainer.flat, 1.0) * trainer.seen)], names=["place", "value"])

    sums = texts.select("text").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = sums.orderBy("place").toArrow()["value"].to_numpy()
    return Head.of(values[:-1] / values[-1]) if len(values) and values[-1] else Head()


@dataclass(frozen=True)
class Model:
    """The head with its spelling, and the counts of common words for the baseline."""

    head: Head
    spelling: Spelling
    train_tokens: int
    distinct: int
    common: dict[bytes, int]

    def log10(self, s: Slice, end: int, n_texts: int) -> np.ndarray:
        """The log10 probability of each text of a slice."""
        vectors = embeddings(len(self.spelling.shares))
        queries, keys = vectors @ self.head.query, vectors @ self.head.key
        logs = [np.zeros(0)]
        for part in Windows.of(s, end).parts(256):
            chance = attend(self.head, part, queries[part.before], keys[part.before])[2]
            logs.append(np.log10(chance, dtype=np.float64).ravel())
        return np.bincount(s.token_text, np.concatenate(logs)[: len(s.token)], n_texts)


def train(texts: DataFrame, words: DataFrame, path: str, most_common: int = 100_000) -> Model:
    """A model of ``texts(text)`` with their ``word_counts``.

    A common word makes up at least one in ``most_common`` of all words, so there are no more than that.
    """
    spelling = spelling_of(words, path)
    head = trained_head(texts, path, spelling)
    n, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.where(F.col("count") * most_common >= n).select(F.col("word").cast("binary"), "count").toArrow()
    return Model(head, spelling, n, distinct, dict(zip(common["word"].to_pylist(), common["count"].to_pylist())))


def scored(documents: DataFrame, words: DataFrame, model: Model, path: str) -> DataFrame:
    """Per doc_id of ``documents(doc_id, text)``: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Words and one end are the tokens of the baseline; both scores are log10 probabilities of the whole
    text. A null text is an empty one. Rows that share a doc_id are scored one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    all_tokens = model.train_tokens + 0.5 * (model.distinct + 1)
    names = ["doc_id", "row", "word", "times", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            n, ids, row = part.num_rows, part.column("doc_id"), part.column("row")
            s = tokenized(part.column("text"), path, shared.value.spelling)
            count = np.array([shared.value.common.get(name, 0) for name in s.names])
            common = count[s.word] > 0
            base = np.bincount(s.word_text[common], np.log10((count + 0.5) / all_tokens)[s.word[common]], n).astype(float)
            # A text's own row has no word to look up; any numbers will do that spread such rows over tasks.
            no_word = (np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            whole = [
                ids, row, no_word, np.zeros(n, np.int64), np.bincount(s.word_text, minlength=n),
                np.bincount(s.word_text[common], minlength=n), base, shared.value.log10(s, subwords(path).end, n),
            ]
            pair, times = np.unique(s.word_text[~common] * np.int64(len(s.names)) + s.word[~common], return_counts=True)
            text, word = np.divmod(pair, len(s.names))
            used, place = np.unique(word, return_inverse=True)
            hashes = np.array([xxh64_intdigest(s.names[w], 42) for w in used], np.uint64).view(np.int64)
            empty = [pa.nulls(len(text), kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            for columns in (whole, [ids.take(pa.array(text)), row.take(pa.array(text)), hashes[place], times, *empty]):
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    types = "doc_id long, row long, word long, times long, n_tokens long, n_known long, base_score double, score double"
    found = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(run, types)
    count = F.coalesce("count", F.lit(0))
    sums = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.coalesce("n_known", F.when(count > 0, F.col("times")).otherwise(0)),
        "base_score": F.coalesce("base_score", F.log10((count + 0.5) / F.lit(all_tokens)) * F.col("times")),
        "score": F.col("score"),
    }
    return (
        found.join(words.select(F.xxhash64("word").alias("word"), "count"), "word", "left")
        .groupBy("row", "doc_id")
        .agg(*[F.sum(x).alias(name) for name, x in sums.items()])
        .drop("row")
    )


def scored_documents(spark: SparkSession, tables_dir: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Every document's probability under a model learnt from four folds in five, beside a word baseline.

    The vocabulary's file lies in the folder named by the environment variable TOKENIZER_DIR.
    """
    ensure_checkpoint_dir(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    learnt_from = documents.where(fold(5) != 1)
    words = word_counts(learnt_from).checkpoint()
    model = train(learnt_from, words, path)
    return scored(documents, words, model, path).select(
        "doc_id",
        (fold(5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
