"""Publishing source rows without end, as they come in, on their topic and on their keyed stream.

Each source table is one query with its own checkpoint. Offline the messages go
to files, whose sink log makes a restart repeat and lose nothing. A broker gets
the messages of an interrupted batch again, so there delivery is at least once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators.envelopes import encode_keyed, encode_records
from postlytics.schemas import KEY_FIELDS, PARTITION_KEYS, STREAMS, TOPICS
from postlytics.streaming.sinks import with_trigger


def messages_for_both_routes(rows: DataFrame, feed: str) -> DataFrame:
    """Two messages per source row: (``route``, ``channel``, ``partition_key``, ``ind``, ``message``)."""
    topic = (F.lit("topic"), F.lit(TOPICS[feed]), F.lit(None).cast("string"), encode_records(rows))
    stream = (F.lit("stream"), F.lit(STREAMS[feed]), F.lit(PARTITION_KEYS[feed]), encode_keyed(rows))
    names = ("route", "channel", "partition_key", "message")
    both = F.array(*(F.struct(*(c.alias(n) for c, n in zip(route, names))) for route in (topic, stream)))
    sent = rows.select(F.col(KEY_FIELDS[feed]).cast("long").alias("ind"), F.explode(both).alias("m"))
    return sent.select("m.route", "m.channel", "m.partition_key", "ind", "m.message")


def start_publishing(
    messages: DataFrame,
    checkpoint: str,
    path: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Send a stream of messages to a broker, or append them to files under ``path``.

    On the broker a message goes to the topic that its ``channel`` names, with its
    partition key where it has one.
    """
    if kafka_options:
        messages = messages.select(
            F.col("channel").alias("topic"), F.col("partition_key").alias("key"), F.col("message").alias("value")
        )
        writer = messages.writeStream.format("kafka").options(**dict(kafka_options))
    elif path:
        writer = messages.writeStream.format("parquet").option("path", path)
    else:
        raise ValueError("name a path or a broker")
    return with_trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()
