"""Document collections and indexes kept as tables of JSON text.

A document is ``to_json`` of a struct: null fields are left out and string
values are kept unchanged. ``append_documents`` inserts without ids, so a
repeated write keeps duplicates. ``DocumentIndex`` holds one document per
id and replaces a document whole when its id is written again; it reports
how many documents a write delivered.

Delivery to a document database or search server is the same frame written
through its Spark connector (with the id column mapped to the document id).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagloom.sinks.keyed import VersionStore

log = logging.getLogger(__name__)


def to_document(columns: Sequence[str]) -> Column:
    """A JSON object of the non-null columns, with their values unchanged."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def append_documents(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Insert documents; earlier documents stay and duplicates are kept."""
    docs.write.mode("append").format(fmt).save(path)


class DocumentIndex:
    """A table of ``(doc_id, doc)`` with one document per id."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.store = VersionStore(spark, name, root, "doc_id string, doc string", "doc_id")

    @classmethod
    def open(cls, spark: SparkSession, name: str, root: str) -> "DocumentIndex":
        """Open the index, creating it empty when missing."""
        return cls(spark, name, root)

    def read(self) -> DataFrame:
        return self.store.read()

    def write(self, docs: DataFrame, writers: int | None = 10) -> int:
        """Write documents (one per id) over the index; returns how many were written.

        ``writers`` caps the parallel writers, to limit load on the index.
        """
        observation = Observation("indexed")
        counted = docs.select("doc_id", "doc").observe(observation, F.count(F.lit(1)).alias("docs"))
        self.store.put(counted, writers=writers)
        written = int(observation.get["docs"])
        log.info("indexed %d documents", written)
        return written
