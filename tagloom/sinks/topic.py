"""Publishing rows as messages: ``topic, key, value``.

The message frame is the input shape of Spark's Kafka sink. ``publish``
counts the messages in the same pass that writes them (an observed metric,
not a second job) and reports the count only after the write succeeded.

With ``fmt="kafka"`` the frame goes to a broker through Spark's Kafka
connector (``kafka.bootstrap.servers`` and friends in ``options``); any
other format writes the messages as files under ``target``, which is how a
topic is kept in a folder for replay or tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tagloom.functions.common import col_of

log = logging.getLogger(__name__)

MESSAGE_SCHEMA = "topic string, key string, value string"


def message_frame(df: DataFrame, topic: str, value: str | Column, key: str | Column | None = None) -> DataFrame:
    """Shape rows into messages; without a key the messages are keyless."""
    k = col_of(key).cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), col_of(value).cast("string").alias("value"))


def publish(
    messages: DataFrame,
    target: str | None = None,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    writers: int | None = None,
) -> int:
    """Deliver every message and return how many were sent, after success.

    ``writers`` caps the number of parallel writers to limit load on the sink.
    """
    observation = Observation("published")
    observed = messages.observe(observation, F.count(F.lit(1)).alias("sent"))
    if writers:
        observed = observed.repartition(writers)
    writer = observed.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        if target is None:
            raise ValueError("a file-backed topic needs a target folder")
        writer.mode("append").format(fmt).save(target)
    sent = int(observation.get["sent"])
    log.info("published %d messages", sent)
    return sent


def read_topic(spark, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a file-backed topic back as a message frame."""
    return spark.read.format(fmt).schema(MESSAGE_SCHEMA).load(target)
