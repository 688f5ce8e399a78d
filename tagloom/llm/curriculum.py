"""Mixing sources to target weights over the course of training.

**Targets.** Sources share the corpus's words by weight, but none gives more than ``max_repeats``
times what it has; the excess is shared again among the others by weight. The result is one
common level: a source gets its weight times the level, or its limit if that is less.

**Schedule.** A source's weight changes linearly over training time from ``1 - ramp`` to
``1 + ramp`` times its average. Its integral is the source's cumulative demand for words, and
inverting that gives the training time at which each word of the source is due. Documents of a
source are laid out in a fixed pseudo-random order, again from the start when the source repeats,
and the last one is cut where the target ends.

Running totals within a source are summed per hash range first, so a source of any size is spread
over many tasks. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.session import ensure_checkpoint_dir
from tagloom.sources.tables import read_table

WORD = r"[^ \t-\r]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``rank``, ``weight`` and ``target`` to ``sizes(source, source_size)``, one row a source.

    Weights are dealt in turn to the sources in code point order, null last. A source without
    words gets no target.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    weighted = (
        sizes.withColumn("rank", F.row_number().over(ordered))
        .withColumn("weight", dealt.cast("double"))
        .withColumn("limit", limit.cast("double"))
    )
    # The sources at their limit are those with the least limit for their weight. For every number of them
    # there is a level for the rest; those that leave the rest within limits fall as the number grows.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    left_words = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    left_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return (
        weighted.withColumn("level", left_words / left_weight)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("limit")))
        .select("source", "source_size", "rank", "weight", "target")
    )


def training_time(demand: Column, ramp: Column) -> Column:
    """When a source has given the share ``demand`` of its target, with training running from 0 to 1.

    The inverse of ``t + ramp * (t * t - t)``, the integral of a weight that rises from
    ``1 - ramp`` to ``1 + ramp``; written so that a ramp of 0 needs no case of its own.
    """
    start = 1 - ramp
    return 2 * demand / (start + F.sqrt(start * start + 4 * ramp * demand))


def _with_uses(
    documents: DataFrame, weights: tuple[int, ...], max_repeats: int, max_ramp: float, hash_ranges: int
) -> DataFrame:
    """The columns of ``mixed`` before ``taken``, with ``place`` and ``uses``: the words and position of every use."""
    ensure_checkpoint_dir(documents.sparkSession)
    places = F.xxhash64("doc_id")
    sized = documents.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        places.alias("place"),
        F.pmod(places, F.lit(hash_ranges)).alias("range"),
    ).checkpoint()

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("rank").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    same_source = F.col("r.source").eqNullSafe(F.col("t.source"))
    begins = (
        ranges.alias("r")
        .join(targets.alias("t"), same_source)
        .select(
            "r.source", "range", "source_size", "rank", "weight", "target",
            F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_begin"),
        )
    )
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    laid = sized.withColumn("words_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = laid.alias("d").join(
        begins.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.range") == F.col("b.range"))
    )

    begin = F.col("range_begin") + F.col("words_before")
    whole_target = F.round("target").cast("long")
    lightest, heaviest = min(weights), max(weights)
    ramp = F.lit(max_ramp) * (2 * (F.col("weight") - lightest) / max(heaviest - lightest, 1) - 1)
    uses = []
    for turn in range(max_repeats):
        due = begin + F.col("source_size") * turn
        taken = F.greatest(F.lit(0), F.least(F.col("size"), whole_target - due)).cast("long")
        position = F.when(taken > 0, training_time(F.try_divide(due, F.col("target")), ramp))
        uses.append(F.struct(taken.alias("taken"), position.alias("position")))
    return placed.select(
        "doc_id", "d.source", "size", "source_size", "target", "place",
        F.filter(F.array(*uses), lambda use: use["taken"] > 0).alias("uses"),
    )


def scheduled(
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    max_ramp: float = 0.5,
    hash_ranges: int = 4096,
) -> DataFrame:
    """Every use of ``documents(doc_id, source, text)`` in the order of training.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words of this
    use) and ``position``, its training time. A document that isn't used has one row at the end, with
    nothing taken and no position. Sources of a greater weight come later in training: ramps go from
    ``-max_ramp`` to ``max_ramp``. A null text has size 0 and is never taken.
    """
    return (
        _with_uses(documents, weights, max_repeats, max_ramp, hash_ranges)
        .withColumn("use", F.explode_outer("uses"))
        .withColumns({"taken": F.coalesce("use.taken", F.lit(0).cast("long")), "position": F.col("use.position")})
        .orderBy(F.col("position").asc_nulls_last(), "place", "doc_id")
        .drop("place", "uses", "use")
    )


def with_texts(uses: DataFrame, documents: DataFrame) -> DataFrame:
    """Add to the rows of ``scheduled`` the ``text`` that each use takes: all of it, or its first words up to those ``taken``.

    ``documents(doc_id, text)`` has one row for each doc_id. Unused documents have a null text.
    """
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).*?{WORD}"), F.lit(0))
    start = F.array_join(F.slice(pieces, F.lit(1), F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") == F.col("size"), F.col("text")).when(F.col("taken") > 0, start)
    return (
        uses.join(documents.select("doc_id", "text"), "doc_id", "left")
        .withColumn("text", F.when(F.col("taken") > 0, text))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def mixed(
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    max_ramp: float = 0.5,
    hash_ranges: int = 4096,
) -> DataFrame:
    """The uses that ``scheduled`` lists, summed to one row per row of ``documents``.

    ``taken`` counts the words of all uses, ``positions`` has their training times and ``position`` the first
    one, null if there is none. Rows come in the order of their first use.
    """
    return (
        _with_uses(documents, weights, max_repeats, max_ramp, hash_ranges)
        .withColumns({
            "taken": F.aggregate("uses.taken", F.lit(0).cast("long"), lambda total, words: total + words),
            "position": F.try_element_at("uses.position", F.lit(1)),
            "positions": F.col("uses.position"),
        })
        .orderBy(F.col("position").asc_nulls_last(), "place", "doc_id")
        .drop("place", "uses")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by source weights 1, 2, 3 in turn, no document used more than three times."""
    return mixed(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position", "positions"
    )
