"""Token counts under a tokenizer, without keeping token ids.

A tokenizer that drops white space treats every word between spaces by itself. So each distinct word
of a batch is tokenized once, and a document's count is the sum over its words of frequency times
pieces. Both sides of that join come from the same rows, so it is done inside the batch: joining
across the cluster would shuffle a row for every document and distinct word, more than the texts
themselves.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import split_words, with_columns_from_text
from tagloom.sources.tables import read_table

#: Words given to the tokenizer as one text, and such texts at a time.
WORDS_A_TEXT, TEXTS_A_CALL = 256, 64


class WordPieces:
    """Counts the pieces of single words with a ``tokenizers`` file that drops white space.

    Words are tokenized many at a time, parted by a special token. Special tokens written out in a
    word are counted as the library's default does, as one token.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = [(i, t.content) for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special]
        if not special or self._lengths([" ", "a b"]) != [0, sum(self._lengths(["a", "b"]))]:
            raise ValueError(f"{path} needs a special token and must drop white space")
        self._parting_id, self._parting = special[0]

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, words: pa.Array) -> np.ndarray:
        """The number of pieces of each word."""
        counts = np.zeros(len(words), np.int64)
        own = pc.match_substring(words, self._parting).to_numpy(zero_copy_only=False)
        counts[own] = self._lengths(words.filter(pa.array(own)).to_pylist())
        others = np.flatnonzero(~own)
        block = WORDS_A_TEXT * TEXTS_A_CALL
        for start in range(0, len(others), block):
            at = others[start : start + block]
            some = words.take(pa.array(at)).to_pylist()
            texts = [self._parting.join(some[i : i + WORDS_A_TEXT]) for i in range(0, len(some), WORDS_A_TEXT)]
            found = []
            for encoded in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                ids = np.array(encoded.ids)
                parts = np.flatnonzero(ids == self._parting_id)
                found.append(np.diff(np.concatenate([[-1], parts, [len(ids)]])) - 1)
            counts[at] = np.concatenate(found)
        return counts


@lru_cache(maxsize=1)
def _word_pieces(path: str) -> WordPieces:
    return WordPieces(path)


def with_token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` to ``documents(text, ...)``, counted over whole texts; a null text has none.

    No begin, end or padding tokens are counted. The file must be readable at this path on every
    executor.
    """

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        words = split_words(batch.column("text"))
        number, distinct = words.numbered()
        pieces = _word_pieces(tokenizer_path).counts(distinct.cast(pa.string()))
        return {"n_tokens": np.diff(np.concatenate([[0], np.cumsum(pieces[number])])[words.first])}

    return with_columns_from_text(documents, "text", count, "n_tokens long", max_bytes=24 << 20)


def document_tokens(
    spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048
) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds ``limit`` tokens.

    The tokenizer's file lies in the folder named by the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(documents, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
