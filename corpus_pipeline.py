"""From a table of documents to a mix for training: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept; ``sf_dir`` is the
folder of tables, for labels and benchmark items. All stages but the last return the columns of
``documents``. ``run`` writes each stage's result to the session's shared checkpoint folder before the
next one reads it, so a lost executor costs no more than the stage that runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import curriculum, decontaminate, quality_classifier, rule_ledger, simhash
from tagloom.session import new_work_dir
from tagloom.sources.tables import read_table


def _where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """The rows of ``docs`` that a judge's columns keep, whatever other columns ``docs`` has."""
    names = {c: f"document_{c}" for c in docs.columns if c != "text"}
    judged = judge(docs.withColumnsRenamed(names)).where(keep)
    return judged.withColumnsRenamed({new: old for old, new in names.items()}).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    model = quality_classifier.trained_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return _where(docs, lambda d: quality_classifier.with_quality(d, model), F.col("quality_score") >= 0.3)


def within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the standard policy."""
    return _where(docs, rule_ledger.ledger, rule_ledger.passes(rule_ledger.STANDARD))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near copies, that with the smallest doc_id."""
    return simhash.one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out all passages of ten or more consecutive words of a benchmark item, or all of a shorter one.

    A document goes only if no word of it is left.
    """
    found = decontaminate.with_clean_text(docs, read_table(spark, sf_dir, "benchmark"))
    n_chars = F.when(F.col("clean_text").isNull(), F.col("n_chars")).otherwise(F.char_length("clean_text"))
    return (
        found.where("clean_text is null or clean_text != ''")
        .withColumns({"text": F.coalesce("clean_text", "text"), "n_chars": n_chars})
        .select(*docs.columns)
    )


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every use of a document in the mix, in the order of training, with the text that it takes."""
    keyed = docs.withColumn("doc_id", simhash.document_key())
    uses = curriculum.with_texts(curriculum.scheduled(keyed), keyed)
    return uses.withColumn("doc_id", F.when(F.col("doc_id") < 1 << 62, F.col("doc_id")))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
