"""Streaming delivery: link MACs to a topic and tag records into the document index.

* Every new link row with a present MAC becomes one keyless message. The
  file sink commits each micro-batch in its own log, so each input row is
  delivered exactly once across restarts. (Spark's Kafka sink gives
  at-least-once delivery; consumers then deduplicate on offsets.)
* Tag record versions may arrive in any order. The index keeps, per device,
  the version with the latest ``updated_at`` (ties to the greater document
  text); an older version arriving later changes nothing, and a replayed
  batch leaves the index as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import present_key
from tagloom.plans.documents import tag_documents
from tagloom.plans.stores import job_database
from tagloom.session import new_work_dir
from tagloom.sinks import topic
from tagloom.sinks.keyed import VersionStore, latest_per_key
from tagloom.streaming.runner import run_batches, table_stream, run_to_files


def stream_to_kafka(messages: DataFrame, checkpoint: str, options: dict[str, str], name: str):
    """Deliver a message stream to Kafka (``kafka.bootstrap.servers`` etc. in ``options``).

    Progress is kept in ``checkpoint``; Kafka delivery is at least once, so
    consumers deduplicate on the message offsets after a restart.
    """
    writer = messages.writeStream.queryName(name).format("kafka").option("checkpointLocation", checkpoint)
    return writer.options(**options).start()


def streaming_day_macs_topic(
    spark: SparkSession,
    tables_dir: str,
    topic_name: str = "device_mac",
    max_files_per_trigger: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish the MAC of every landed link row; returns the topic once all input is taken."""
    links = table_stream(spark, tables_dir, "device_ids", max_files_per_trigger)
    messages = topic.message_frame(links.where(present_key("mac")), topic_name, F.col("mac"))
    root = (store or new_work_dir(spark, f"stream-topic-{topic_name}")).rstrip("/")
    run_to_files(messages, f"{root}/topic", f"{root}/checkpoint", f"topic_{root.rsplit('-', 1)[-1]}")
    return topic.read_topic(spark, f"{root}/topic")


class VersionedIndex:
    """A document index that keeps the newest version of each document."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        schema = "doc_id string, doc string, updated_at timestamp"
        self.store = VersionStore(spark, name, root, schema, "doc_id", ["updated_at", "doc"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = tag_documents(batch).select(F.col("did").alias("doc_id"), "doc", "updated_at")
        self.store.put(latest_per_key(incoming, ["doc_id"], ["updated_at", "doc"]), batch_id)

    def read(self) -> DataFrame:
        return self.store.read().select("doc_id", "doc")


def streaming_index_upsert(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, store: str | None = None
) -> DataFrame:
    """Keep the tag document index current from a stream of record versions."""
    db, root = job_database(spark, "stream-index", store)
    index = VersionedIndex(spark, f"{db}.device_tags", f"{root}/device_tags")
    stream = table_stream(spark, tables_dir, "device_tags", max_files_per_trigger)
    run_batches(stream, index.process, f"{root}/checkpoint", f"index_{db}")
    return index.read()
