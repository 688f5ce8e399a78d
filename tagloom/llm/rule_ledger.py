"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so it can be stored and judged again: a policy is a version name and the rules it
enforces, and a document is kept when it fails none of them. Changing a policy, or asking what
each of its rules costs, needs only bitwise operations on the stored bits, never the texts.

A null or empty text has no words and fails the length rule. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import NOT_SPACE, count_by_text, split_words, text_bytes, with_columns_from_text
from tagloom.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements that is true for a failing document."""

    name: str
    fails: Column


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the names of the rules it enforces."""

    version: str
    rules: tuple[str, ...]


def standard_rules() -> list[Rule]:
    """The rules in the order of their bits. Add new ones at the end, so that stored bits keep their meaning."""
    words = F.col("n_words")
    return [
        Rule("few_words", words < 50),
        Rule("repeated_windows", 100 * F.col("n_repeat_words") > 50 * words),
        Rule("many_symbols", 10 * F.col("n_symbols") > words),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("odd_word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
    ]


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", (*BASE.rules, "many_symbols", "repeated_lines", "odd_word_length"))


def _pairs(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal (text, key) pairs together, and in it the places where a new pair begins."""
    order = np.lexsort((key, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (np.diff(key[order]) != 0)
    return order, new


def _repeated_window_words(numbers: np.ndarray, text: np.ndarray, distinct: int) -> np.ndarray:
    """Flags the words in runs of three words that occur at least twice in their text."""
    covered = np.zeros(len(numbers), bool)
    if len(numbers) < 3:
        return covered
    pair = np.unique(numbers[:-1].astype(np.int64) * distinct + numbers[1:], return_inverse=True)[1]
    window = pair[:-1] * np.int64(distinct) + numbers[2:]
    whole = np.flatnonzero(text[:-2] == text[2:])
    order, new = _pairs(text[whole], window[whole])
    starts = np.flatnonzero(new)
    copies = np.diff(np.append(starts, len(order)))
    repeated = whole[order[np.repeat(copies > 1, copies)]]
    for step in range(3):
        covered[repeated + step] = True
    return covered


def _measure(batch: pa.RecordBatch) -> dict[str, object]:
    texts = batch.column("text")
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    numbers, distinct = words.numbered()
    covered = _repeated_window_words(numbers, words.text, len(distinct))
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_text = pc.list_parent_indices(lines).to_numpy()
    coded = lines.flatten().dictionary_encode()
    filled = pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)).to_numpy() > 0
    line = coded.indices.to_numpy()
    full = filled[line] if len(line) else np.zeros(0, bool)
    line, line_text = line[full], line_text[full]
    _, new = _pairs(line_text, line)
    n_lines = np.bincount(line_text, minlength=len(texts))
    first_lines = np.bincount(np.sort(line_text)[new], minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": count_by_text(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": count_by_text(SYMBOLS[data], offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - first_lines,
        "n_repeat_words": np.diff(np.searchsorted(np.flatnonzero(covered), words.first)),
    }


def ledger(documents: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add to ``documents(text, ...)`` the measurements and ``failed_rules``, bit ``i`` for rule ``i``."""
    measured = with_columns_from_text(documents, "text", _measure, MEASURES)
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules or standard_rules()):
        bits = bits.bitwiseOR(F.when(rule.fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_rules", bits)


def policy_mask(policy: Policy, rules: Sequence[Rule] | None = None) -> int:
    """The bits of the rules that a policy enforces; an unknown name is an error."""
    names = [rule.name for rule in rules or standard_rules()]
    return sum(1 << names.index(name) for name in policy.rules)


def passes(policy: Policy, rules: Sequence[Rule] | None = None) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablation(stored: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] | None = None) -> DataFrame:
    """What each rule costs: per policy and rule, the documents failing it and those failing it alone.

    The ledger is first counted by distinct bit pattern, of which there are few.
    """
    rules = list(rules or standard_rules())
    patterns = stored.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    cases = [
        F.struct(F.lit(p.version).alias("version"), F.lit(r.name).alias("rule"),
                 F.lit(policy_mask(p, rules)).cast("long").alias("mask"), F.lit(1 << i).cast("long").alias("bit"))
        for p in policies for i, r in enumerate(rules) if r.name in p.rules
    ]
    failed = F.col("failed_rules").bitwiseAND(F.col("case.mask"))
    return (
        patterns.withColumn("case", F.explode(F.array(*cases)))
        .groupBy("case.version", "case.rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("case.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(failed == F.col("case.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, base verdict and verdict under the standard policy."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return ledger(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failed_rules",
    )
