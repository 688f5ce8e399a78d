"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set when more than half of the text's word shingles have it
set in their hash. Two documents are linked when their fingerprints differ in at most
``max_bits`` bits, and groups are what these links connect.

**Finding pairs.** At most ``max_bits`` of the eight bytes can differ, so linked fingerprints
share at least ``8 - max_bits`` bytes at the same position. Fingerprints are indexed under sets of
byte positions chosen so that every possible set of shared positions contains one of them. Pairs
that meet under an entry are tallied by the positional bytes they share, kept from the guaranteed
minimum on, and verified by their differing bits.

**Crowded entries.** A large family of near copies can put many fingerprints under one entry.
Instead of pairing them, each is written with its neighbours: itself and those one bit away, and some of
those two bits away. Two fingerprints are linked exactly when a neighbour of the first kind of one meets
any neighbour of the other, so rows grow with the family's size, not with its square.

Documents are first reduced to distinct fingerprints, so exact copies cost one row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagloom.llm.texts import LOWER, with_columns_from_text
from tagloom.operators.graph import connected_components
from tagloom.session import ensure_checkpoint_dir
from tagloom.sources.tables import read_table

SEED = 42
_LOWER = LOWER.tobytes()


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The text's 64 bits as an unsigned number; 0 for a text without words."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(count)]
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = np.array(hashes[start : start + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column("text").cast(pa.binary())
        return {"fingerprint": np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64)}

    return with_columns_from_text(documents, "text", run, "fingerprint long")


def document_key() -> Column:
    """The document's id or, where it is null, a large number made from its text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2))


def position_sets(max_bits: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``8 - max_bits`` positions contain one of them."""
    open_cases = set(combinations(range(8), 8 - max_bits))
    choices = list(combinations(range(8), size))
    chosen = []
    while open_cases:
        best = max(choices, key=lambda c: sum(set(c) <= set(case) for case in open_cases))
        chosen.append(best)
        open_cases = {case for case in open_cases if not set(best) <= set(case)}
    return chosen


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _byte_mask(positions: tuple[int, ...]) -> int:
    return _signed(sum(0xFF << (8 * p) for p in positions))


def _shared_bytes(differing: Column) -> Column:
    """In how many of the eight positions two fingerprints have the same byte."""
    return sum(
        (F.when(differing.bitwiseAND(F.lit(_byte_mask((p,)))) == 0, 1).otherwise(0) for p in range(8)), start=F.lit(0)
    )


def _neighbour_flips(sets: list[tuple[int, ...]], max_bits: int) -> list[tuple[int, int, bool]]:
    """For each entry of the index, the bits to flip and whether that makes a neighbour of the first kind."""
    rows = []
    for part, positions in enumerate(sets):
        free = [b for b in range(64) if b // 8 not in positions]
        rows += [(part, 0, True)] + [(part, _signed(1 << b), max_bits > 1) for b in free]
        if max_bits == 3:  # of three differing bits, two lie in the same half of the free ones
            halves = free[: len(free) // 2], free[len(free) // 2 :]
            rows += [(part, _signed(1 << a | 1 << b), False) for half in halves for a, b in combinations(half, 2)]
    return rows


def links(distinct: DataFrame, max_bits: int = 3, entry_bytes: int = 4, crowded: int = 500) -> DataFrame:
    """Links ``(src, dst)`` between the keys of ``distinct(fingerprint, key)`` that connect all near copies.

    In entries with over ``crowded`` fingerprints, pairs are found through neighbours they share, with the same groups
    as the result. All pairs are kept by the same tally of shared bytes and then verified. ``max_bits`` may be 1 to 3.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    sets = position_sets(max_bits, entry_bytes)
    entries = distinct.select(
        "fingerprint",
        "key",
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_byte_mask(s))).alias("bytes"))
                for i, s in enumerate(sets)
            ])
        ).alias("entry"),
    ).select("fingerprint", "key", "entry.part", "entry.bytes")
    sizes = entries.groupBy("part", "bytes").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = entries.join(sizes, ["part", "bytes"]).checkpoint()

    few = shared.where(F.col("size") <= crowded)
    a, b = few.alias("a"), few.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    is_near = (_shared_bytes(differing) >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)
    paired = a.join(
        b,
        (F.col("a.part") == F.col("b.part"))
        & (F.col("a.bytes") == F.col("b.bytes"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & is_near,
    ).select(F.col("a.key").alias("src"), F.col("b.key").alias("dst"))

    flips = distinct.sparkSession.createDataFrame(_neighbour_flips(sets, max_bits), "part int, flip long, near boolean")
    around = (
        shared.where(F.col("size") > crowded)
        .join(flips, "part")
        .select("key", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at"), "near")
    )
    centres = around.where("near").groupBy("at").agg(F.min(F.struct("key", "fingerprint")).alias("centre")).select("at", "centre.*")
    met = around.alias("a").join(centres.alias("b"), "at").where((F.col("a.key") != F.col("b.key")) & is_near)
    return paired.unionByName(met.select(F.col("a.key").alias("src"), F.col("b.key").alias("dst"))).distinct()


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, entry_bytes: int = 4, crowded: int = 500
) -> DataFrame:
    """Per row of ``documents(doc_id, text)``: ``doc_id``, ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key of the group. Texts without words have fingerprint 0 and are
    linked like any other. A row without a doc_id takes part under a key made from its text, larger
    than any id. Rows that share a doc_id count as one document.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    keyed = documents.select("doc_id", document_key().alias("key"), "text")
    prints = with_fingerprints(keyed, shingle_words).drop("text").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    groups = connected_components(links(distinct, max_bits, entry_bytes, crowded))
    named = distinct.join(groups, distinct["key"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "key").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, **options: int) -> DataFrame:
    """The rows of ``documents`` with one document left of each near-duplicate group, that with the smallest key."""
    groups = near_duplicates(documents, **options)
    kept = groups.where(F.col("key") == F.col("component_id")).select(F.col("key").alias("_key")).distinct()
    keyed = documents.withColumn("_key", document_key())
    place = Window.partitionBy("_key").orderBy("text")
    return (
        keyed.join(kept, "_key", "left_semi")
        .withColumn("_place", F.row_number().over(place))
        .where("_place = 1")
        .select(*documents.columns)
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
