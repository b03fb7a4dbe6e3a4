"""Message streams from a broker, shaped like the message tables the jobs read.

``kafka_messages`` turns the columns Spark's Kafka source produces (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``, ``headers``)
into the topic-traffic columns, so every streaming job runs unchanged on a
broker. The send time comes from a producer header when there is one, else
the record timestamp is used for both times.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _header(name: str) -> Column:
    match = F.filter(F.col("headers"), lambda h: h.getField("key") == name)
    return F.when(F.size(match) > 0, match[0].getField("value").cast("string"))


def kafka_messages(df: DataFrame, sent_header: str | None = "sent_at") -> DataFrame:
    """Kafka source rows as ``topic, partition, offset, sent_at, received_at, payload``."""
    received = F.col("timestamp")
    sent = received
    if sent_header and "headers" in df.columns:
        sent = F.coalesce(_header(sent_header).try_cast("timestamp"), received)
    return df.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        sent.alias("sent_at"),
        received.alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def kafka_stream(spark: SparkSession, servers: str, topics: Iterable[str], options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` (needs the Kafka connector package on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("includeHeaders", "true")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_messages(reader.load())
