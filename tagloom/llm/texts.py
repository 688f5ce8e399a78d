"""Splitting Arrow batches of texts into words with whole-array operations.

Words are maximal runs of bytes of a given class. All separators used here are ASCII, so
cutting UTF-8 text at bytes never splits a character. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_CODES = np.arange(256, dtype=np.uint8)

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~np.isin(_CODES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

#: ASCII letters and digits, and every byte of a character outside ASCII.
LETTERS = np.array([bytes([c]).isalnum() or c >= 0x80 for c in range(256)])

#: A-Z to lower case; other bytes stay.
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)


@dataclass(frozen=True)
class Words:
    """The words of several texts, one after another; text ``i`` has ``first[i]`` to ``first[i + 1]``."""

    words: pa.Array
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word as a number, and the distinct words in the order of these numbers."""
        encoded = self.words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins, with the end of the last."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    used = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return used, offsets - offsets[0]


def count_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged bytes lie in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Cut the texts into runs of ``word_bytes``, with A-Z lower-cased on demand."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    word_ends = np.concatenate([[0], np.cumsum(np.flatnonzero(ends) - starts + 1)]).astype(np.int32)
    kept = data[inside]
    if lower:
        kept = LOWER[kept]
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(word_ends), pa.py_buffer(np.ascontiguousarray(kept))]
    )
    return Words(words, np.searchsorted(starts, offsets))


def sized_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``max_bytes`` of text; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_columns_from_text(
    df: DataFrame,
    text: str,
    function: Callable[[pa.RecordBatch], dict[str, object]],
    added: str,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Add the columns that ``function`` computes from slices of rows; rows stay where they are.

    ``function`` gets a slice with all columns of ``df`` and returns the columns declared in
    ``added`` (a schema string), one value a row. A column of ``df`` with such a name is replaced.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [field for field in df.schema if field.name.lower() not in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sized_slices(batch, text, max_bytes):
                values = function(part)
                arrays = [part.column(field.name) for field in kept]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in (values[n] for n in new.names)]
                yield pa.RecordBatch.from_arrays(arrays, names=[field.name for field in kept] + new.names)

    return df.mapInArrow(run, StructType(kept + new.fields))
