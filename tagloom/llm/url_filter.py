"""URL rules held in a cascade of Bloom filters.

A rule allows or blocks a host with its subdomains, for the paths that begin with the rule's. The
keys under which a URL could be listed follow from the URL alone: each parent domain joined to each
path prefix of a length that some rule has. A URL is judged by its longest listed key, and allowed
when it has none.

Whether a key is listed is answered exactly and without a join. The first Bloom filter of a cascade
holds the listed keys; the second the corpus's other keys that the first lets through; the third the
listed keys that the second lets through, and so on until a filter makes no mistake. Since all keys
of the corpus are known, every one of them is told apart. The first filter is sized to let through
about as many keys as are listed, so the cascade depends on the number of rules, not on the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources.tables import read_table

#: Filters go to every executor, with about 8 bytes a rule. More rules than this are judged in several passes.
RULES_PER_PASS = 5_000_000


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host``, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


STANDARD_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


@dataclass(frozen=True)
class BloomFilter:
    """Bits set at ``(first + i * second) mod size`` for each key, which is given as two hashes; eight bits a byte.

    ``level`` changes the hashes, so that keys confused in one filter of a cascade differ in the next.
    """

    bits: np.ndarray
    n_hashes: int
    level: int

    @staticmethod
    def of(keys: np.ndarray, false_positives: float, level: int = 0) -> BloomFilter:
        size = max(64, math.ceil(-len(keys) * math.log(false_positives) / math.log(2) ** 2))
        made = BloomFilter(np.zeros(-(-size // 8), np.uint8), max(1, round(-math.log2(false_positives))), level)
        for byte, bit in made._places(keys):
            np.bitwise_or.at(made.bits, byte, bit)
        return made

    def _places(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each hash, the byte that a key falls in and its bit there."""
        mixed = (keys ^ np.uint64(self.level)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        for i in range(self.n_hashes):
            at = (mixed[:, 0] + np.uint64(i) * (mixed[:, 1] | np.uint64(1))) % np.uint64(8 * len(self.bits))
            yield at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for byte, bit in self._places(keys):
            found &= (self.bits[byte] & bit) != 0
        return found


def _without(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The distinct keys that aren't among the others."""
    known = {tuple(k) for k in others.tolist()}
    return np.array(sorted({tuple(k) for k in keys.tolist()} - known), np.uint64).reshape(-1, 2)


@dataclass(frozen=True)
class Cascade:
    """A key is listed when an odd number of filters hold it before one doesn't."""

    filters: tuple[BloomFilter, ...]

    @staticmethod
    def of(listed: np.ndarray, first: BloomFilter, let_through: np.ndarray) -> Cascade:
        """``let_through``: keys of the corpus that the first filter holds, listed ones included."""
        filters, held, others = [first], listed, _without(let_through, listed)
        while len(others):
            filters.append(BloomFilter.of(others, 0.5, len(filters)))
            held, others = others, held[filters[-1].holds(held)]
        return Cascade(tuple(filters))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        listed, open_keys = np.zeros(len(keys), bool), np.arange(len(keys))
        for depth, level in enumerate(self.filters):
            open_keys = open_keys[level.holds(keys[open_keys])]
            listed[open_keys] = depth % 2 == 0
        return listed


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _candidates(rules: Sequence[UrlRule]) -> Column:
    """The keys under which a (host, path) could be listed, longest first, each with two hashes."""
    labels = F.size(F.split("host", r"\."))
    keys = []
    for depth in sorted({rule.host.count(".") + 1 for rule in rules}):
        parent = F.substring_index("host", ".", -depth)
        for length in sorted({len(rule.path) for rule in rules}):
            key = F.concat(parent, F.substring("path", 1, length))
            fits = (labels >= depth) & (F.length("path") >= length)
            keys.append(F.when(fits, F.struct(
                F.length(key).alias("n"), key.alias("key"), F.xxhash64(key).alias("first"),
                F.xxhash64(F.lit("second"), key).alias("second"),
            )))
    return F.sort_array(F.array_compact(F.array(*keys)), asc=False)


def _hashes(first: pa.Array, second: pa.Array) -> np.ndarray:
    both = [x.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for x in (first, second)]
    return np.stack(both, axis=1)


def build_cascade(listed: DataFrame, corpus_keys: DataFrame) -> Cascade:
    """A cascade for ``listed(first, second)`` that is exact for the keys of ``corpus_keys(first, second)``."""
    columns = listed.toArrow().combine_chunks()
    held = _without(_hashes(columns["first"], columns["second"]), np.empty((0, 2), np.uint64))
    n_keys = corpus_keys.agg(F.approx_count_distinct("first")).first()[0]
    first = BloomFilter.of(held, min(0.5, max(len(held), 1) / max(n_keys, 1)))
    shared = listed.sparkSession.sparkContext.broadcast(first)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.holds(_hashes(batch.column("first"), batch.column("second")))))

    found = corpus_keys.mapInArrow(passing, "first long, second long").distinct().toArrow().combine_chunks()
    return Cascade.of(held, first, _hashes(found["first"], found["second"]))


def judged(pages: DataFrame, rules: Sequence[UrlRule] = STANDARD_RULES, rules_per_pass: int = RULES_PER_PASS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(url, ...)``.

    ``rule`` is the longest rule that fits, written like ``net/``; null if none does, and the URL is
    then allowed. A null URL, or one without ``://``, has an empty host and path. Columns of ``pages``
    with the names of the new ones are replaced.
    """
    result = _judged_once(pages, rules[:rules_per_pass])
    for start in range(rules_per_pass, len(rules), rules_per_pass):
        # The filters of one pass are out of use before the next one's are built.
        earlier = result.withColumnsRenamed({"rule": "_rule", "verdict": "_verdict"}).checkpoint()
        result = _judged_once(earlier, rules[start : start + rules_per_pass])
        keeps = F.coalesce(F.length("_rule"), F.lit(-1)) > F.coalesce(F.length("rule"), F.lit(-1))
        best = {name: F.when(keeps, F.col(f"_{name}")).otherwise(F.col(name)) for name in ("rule", "verdict")}
        result = result.withColumns(best).drop("_rule", "_verdict")
    return result


def _judged_once(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``judged`` with one set of filters for all rules."""
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "_keys", "_found")]
    parts = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = parts.withColumn("_keys", _candidates(rules))
    corpus_keys = keyed.select(F.explode("_keys").alias("k")).select("k.first", "k.second")
    table = spark.createDataFrame([(r.verdict, r.key) for r in rules], "verdict string, key string").select(
        "verdict", F.xxhash64("key").alias("first"), F.xxhash64(F.lit("second"), "key").alias("second")
    )
    cascades = spark.sparkContext.broadcast({
        verdict: build_cascade(table.where(F.col("verdict") == verdict).drop("verdict"), corpus_keys)
        for verdict in sorted({rule.verdict for rule in rules})
    })

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_keys")
            keys = lists.flatten()
            hashes = _hashes(keys.field("first"), keys.field("second"))
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            row = np.repeat(np.arange(len(lists)), np.diff(ends, prepend=0))
            place = np.full(len(lists), len(keys))
            verdicts = np.full(len(lists), None, object)
            for verdict, cascade in cascades.value.items():
                hit = np.flatnonzero(cascade.holds(hashes))
                rows, first = np.unique(row[hit], return_index=True)
                longer = hit[first] < place[rows]
                place[rows[longer]] = hit[first][longer]
                verdicts[rows[longer]] = verdict
            rule = keys.field("key").take(pa.array(np.where(place < len(keys), place, -1), mask=place == len(keys)))
            others = [batch.column(c) for c in batch.schema.names if c != "_keys"]
            yield pa.RecordBatch.from_arrays(
                [*others, rule, pa.array(verdicts, pa.string())],
                names=[c for c in batch.schema.names if c != "_keys"] + ["rule", "verdict"],
            )

    schema = parts.schema.add("rule", "string").add("verdict", "string")
    return keyed.mapInArrow(probe, schema).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the standard rules."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judged(pages).select("page_id", "host", "path", "rule", "verdict")
