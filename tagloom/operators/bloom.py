"""Bloom membership filters built and probed with Spark expressions.

The filter is split into blocks of 512 bits (eight 64-bit words; the last
block may be shorter). A key picks one block, with probability proportional
to the block's size, and sets ``num_hashes`` bits inside it. Because a key
touches one block only, probing is an equi-join of keys with filter blocks
on the block number. Adaptive execution broadcasts the blocks when their
measured size is small, so keys are then probed where they lie; otherwise
the join shuffles keys to blocks.

Building explodes each key into its bit positions and ORs them per word,
an aggregation Spark combines map-side, so a key repeated a billion times
costs one word per partition. The filter is kept as ``(word_index, word)``
rows with ``num_bits`` and ``num_hashes`` alongside; empty words are not
stored.

Sizing follows the usual formulas: ``m = -n ln p / (ln 2)^2`` bits, rounded
up to a multiple of 64, and ``k = round(m / n ln 2)`` hashes, with ``n``
estimated by HyperLogLog++ when not given.

A ``WindowFilter`` forgets: it keeps a filter for each day and combines those of a window, so a new day
costs only its own keys and a day that has left the window no longer counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import col_of
from tagloom.session import ensure_checkpoint_dir

BLOCK_SHIFT = 9
BLOCK_BITS = 1 << BLOCK_SHIFT
WORDS_PER_BLOCK = BLOCK_BITS // 64


def optimal_num_bits(n: int, fpp: float) -> int:
    """The smallest multiple of 64 not below ``-n ln p / (ln 2)^2`` (at least 64)."""
    n = max(int(n), 1)
    bits = -n * math.log(fpp) / (math.log(2) ** 2)
    return max(64, int(math.ceil(bits / 64.0)) * 64)


def optimal_num_hashes(n: int, num_bits: int) -> int:
    """``max(1, round(num_bits / n * ln 2))``."""
    n = max(int(n), 1)
    return max(1, int(round(num_bits / n * math.log(2))))


def _key_hashes(key: Column, num_bits: int, num_hashes: int) -> tuple[Column, list[tuple[Column, Column]]]:
    """The block of a key and, for each hash, the word index and bit mask it sets."""
    pos = F.pmod(F.xxhash64(F.lit("block"), key), F.lit(num_bits).cast("long"))
    block = F.shiftright(pos, BLOCK_SHIFT)
    block_start = F.shiftleft(block, BLOCK_SHIFT)
    block_len = F.least(F.lit(BLOCK_BITS).cast("long"), F.lit(num_bits).cast("long") - block_start)
    bits = []
    for i in range(num_hashes):
        bit = block_start + F.pmod(F.xxhash64(F.lit(i), key), block_len)
        word_index = F.shiftright(bit, 6)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
        bits.append((word_index, mask))
    return block, bits


@dataclass
class BloomFilter:
    """A Bloom filter held as distributed words plus its bit and hash counts."""

    words: DataFrame
    num_bits: int
    num_hashes: int

    def blocks(self) -> DataFrame:
        """The filter grouped by block: ``(block, words map<offset, word>)``, at most eight words each."""
        return self.words.groupBy(F.shiftright("word_index", BLOCK_SHIFT - 6).alias("block")).agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.col("word_index").bitwiseAND(F.lit(7)).cast("int"), F.col("word")))
            ).alias("bf_words")
        )

    def stats(self) -> DataFrame:
        """One row: bits set, fill ratio and the false-positive rate that fill implies."""
        set_bits = self.words.agg(F.coalesce(F.sum(F.bit_count("word")), F.lit(0)).cast("long").alias("bits_set"))
        fill = F.col("bits_set") / F.lit(float(self.num_bits))
        return set_bits.select(
            F.lit(self.num_bits).cast("long").alias("num_bits"),
            F.lit(self.num_hashes).cast("int").alias("num_hashes"),
            "bits_set",
            fill.alias("fill"),
            F.pow(fill, F.lit(float(self.num_hashes))).alias("expected_fpp"),
        )

    def save(self, path: str) -> None:
        """Write the words and the sizing to ``path`` so the filter can be reused."""
        spark = self.words.sparkSession
        self.words.write.parquet(f"{path}/words")
        spark.createDataFrame([(self.num_bits, self.num_hashes)], "num_bits long, num_hashes int").write.parquet(
            f"{path}/meta"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        meta = spark.read.parquet(f"{path}/meta").first()
        return cls(spark.read.parquet(f"{path}/words"), int(meta["num_bits"]), int(meta["num_hashes"]))


def build(keys: DataFrame, key: str | Column, num_bits: int, num_hashes: int) -> BloomFilter:
    """Build a filter over the non-null values of ``key``."""
    k = col_of(key).cast("string")
    members = keys.select(k.alias("k")).where(F.col("k").isNotNull())
    _, bits = _key_hashes(F.col("k"), num_bits, num_hashes)
    exploded = members.select(
        F.explode(F.array(*[F.struct(w.alias("word_index"), m.alias("mask")) for w, m in bits])).alias("b")
    )
    words = exploded.groupBy(F.col("b.word_index").alias("word_index")).agg(F.bit_or("b.mask").alias("word"))
    # The filter is a value reused by every probe: materialise it once.
    ensure_checkpoint_dir(keys.sparkSession)
    return BloomFilter(words.checkpoint(eager=True), num_bits, num_hashes)


def estimate_distinct(keys: DataFrame, key: str | Column, rsd: float = 0.01) -> int:
    """HyperLogLog++ estimate of the distinct non-null keys (one small aggregate)."""
    row = keys.select(F.approx_count_distinct(col_of(key).cast("string"), rsd).alias("n")).first()
    return int(row["n"])


def build_sized(
    keys: DataFrame, key: str | Column, fpp: float, expected: int | None = None
) -> tuple[BloomFilter, int]:
    """Size a filter for ``expected`` keys (estimated when None) and ``fpp``, then build it."""
    n = expected if expected is not None else estimate_distinct(keys, key)
    num_bits = optimal_num_bits(n, fpp)
    return build(keys, key, num_bits, optimal_num_hashes(n, num_bits)), n


def probe(
    rows: DataFrame,
    key: str | Column,
    bloom: BloomFilter,
    flag: str = "might_contain",
) -> DataFrame:
    """Add a boolean column that is true for every member (and a few non-members).

    A null key is never a member. Rows keep their columns and multiplicity.
    """
    k = col_of(key).cast("string")
    block, bits = _key_hashes(k, bloom.num_bits, bloom.num_hashes)
    block = F.when(k.isNotNull(), block)
    # Null keys have no block. Numbers below zero, one a task, keep them from meeting in one partition.
    tagged = rows.withColumn("_bf_block", F.coalesce(block, (-1 - F.spark_partition_id()).cast("long")))
    blocks = bloom.blocks().withColumnRenamed("block", "_bf_block")
    joined = tagged.join(blocks, "_bf_block", "left")
    hit = F.lit(True)
    for word_index, mask in bits:
        offset = word_index.bitwiseAND(F.lit(WORDS_PER_BLOCK - 1)).cast("int")
        word = F.coalesce(F.try_element_at(F.col("bf_words"), offset), F.lit(0).cast("long"))
        hit = hit & ((word.bitwiseAND(mask)) != F.lit(0))
    result = F.when(k.isNull() | F.col("bf_words").isNull(), F.lit(False)).otherwise(hit)
    return joined.withColumn(flag, result).drop("_bf_block", "bf_words")


class WindowFilter:
    """A filter for each day, all of one size, in a folder on shared storage; a window of days makes one filter."""

    def __init__(self, spark: SparkSession, path: str, expected: int, fpp: float = 0.01):
        """``expected`` is how many keys a whole window holds."""
        self.spark, self.path = spark, path
        self.num_bits = optimal_num_bits(expected, fpp)
        self.num_hashes = optimal_num_hashes(expected, self.num_bits)

    def add(self, keys: DataFrame, key: str | Column, day: str | Column) -> None:
        """Build the filters of the days in ``keys`` from these rows, replacing earlier ones of the same days."""
        members = keys.select(col_of(key).cast("string").alias("k"), (F.lit(day) if isinstance(day, str) else day).alias("day"))
        _, bits = _key_hashes(F.col("k"), self.num_bits, self.num_hashes)
        set_bits = F.explode(F.array(*[F.struct(w.alias("word_index"), m.alias("mask")) for w, m in bits])).alias("b")
        words = members.where("k IS NOT NULL").select("day", set_bits).groupBy("day", F.col("b.word_index").alias("word_index"))
        daily = words.agg(F.bit_or("b.mask").alias("word"))
        daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def window(self, first: str, last: str) -> BloomFilter:
        """One filter over the keys of all days from ``first`` to ``last``."""
        daily = self.spark.read.schema("word_index bigint, word bigint, day string").parquet(self.path)
        words = daily.where(F.col("day").between(first, last)).groupBy("word_index").agg(F.bit_or("word").alias("word"))
        return BloomFilter(words, self.num_bits, self.num_hashes)
