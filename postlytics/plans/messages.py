"""Audits of topic and keyed-stream traffic: offsets, delays, retries and shard load.

All of them are plain aggregations on the message metadata; only
``redelivered_messages`` looks at payload text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions import utc_date, utc_hour_start
from postlytics.operators.envelopes import DECODE_TOPIC_MESSAGES_SQL, decode_keyed, decode_topic
from postlytics.schemas import TOPICS

LATE_AFTER_US = 60_000_000


def delay_us(sent: str = "sent_at", received: str = "received_at") -> Column:
    """Microseconds between sending and storing a message."""
    return F.unix_micros(F.col(received)) - F.unix_micros(F.col(sent))


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, first and last offset, and offsets in between that no message holds."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.countDistinct("offset")).alias("missing"),
    )


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", COUNT(*) AS messages, MIN("offset") AS first_offset, MAX("offset") AS last_offset,
  MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS missing
FROM topic_messages GROUP BY topic, "partition"
"""


def message_delay_profile(messages: DataFrame, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Per topic and UTC day of sending: messages, late messages and the largest delay."""
    d = delay_us()
    return messages.groupBy("topic", utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(d > late_after_us).alias("late"),
        F.max(d).alias("max_delay_us"),
    )


_DELAY_SQL = "(epoch_us(received_at) - epoch_us(sent_at))"

MESSAGE_DELAY_PROFILE_SQL = f"""
SELECT topic, CAST(sent_at AS DATE) AS day, COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE {_DELAY_SQL} > {LATE_AFTER_US}) AS late, MAX({_DELAY_SQL}) AS max_delay_us
FROM topic_messages GROUP BY 1, 2
"""


def late_message_report(messages: DataFrame, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Messages stored more than a minute after they were sent, with the delay in microseconds."""
    return messages.select("topic", "partition", "offset", delay_us().alias("delay_us")).where(
        F.col("delay_us") > late_after_us
    )


LATE_MESSAGE_REPORT_SQL = f"""
SELECT topic, "partition", "offset", {_DELAY_SQL} AS delay_us FROM topic_messages
WHERE {_DELAY_SQL} > {LATE_AFTER_US}
"""


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Per topic: distinct payload texts and the rows beyond the first copy of each."""
    # Digests stand for the texts, so the shuffle does not carry whole payloads. A NULL
    # payload is no text, but its topic still gets a row.
    per_payload = messages.groupBy("topic", F.sha2(F.col("payload").cast("binary"), 256).alias("_text")).agg(
        F.count("payload").alias("_n")
    )
    return per_payload.groupBy("topic").agg(
        F.count("_text").alias("distinct_payloads"),
        F.coalesce(F.sum(F.when(F.col("_text").isNotNull(), F.col("_n") - 1)), F.lit(0)).alias("repeated"),
    )


REDELIVERED_MESSAGES_SQL = """
SELECT topic, COUNT(DISTINCT payload) AS distinct_payloads, COUNT(payload) - COUNT(DISTINCT payload) AS repeated
FROM topic_messages GROUP BY topic
"""


def records_per_key(messages: DataFrame) -> DataFrame:
    """Records per stream, shard, UTC hour of arrival and partition key; small rows, on batch and streaming input."""
    hour = utc_hour_start("arrival_time").alias("hour_start")
    return messages.groupBy("stream_name", "shard_id", hour, "partition_key").agg(F.count(F.lit(1)).alias("records"))


def shard_load(per_key: DataFrame) -> DataFrame:
    """Records and distinct partition keys per stream, shard and hour, from ``records_per_key``."""
    return per_key.groupBy("stream_name", "shard_id", "hour_start").agg(
        F.sum("records").alias("records"), F.count("partition_key").alias("keys")
    )


def keyed_stream_shard_load(messages: DataFrame) -> DataFrame:
    """Records per stream, shard and UTC hour of arrival, with the distinct partition keys seen."""
    return shard_load(records_per_key(messages))


KEYED_STREAM_SHARD_LOAD_SQL = """
SELECT stream_name, shard_id, date_trunc('hour', arrival_time) AS hour_start, COUNT(*) AS records,
  COUNT(DISTINCT partition_key) AS keys
FROM stream_messages GROUP BY 1, 2, 3
"""


def hourly_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per topic in whole UTC hours of send time, late and corrupt ones included."""
    w = F.window("sent_at", "1 hour")
    return messages.groupBy("topic", w.alias("w")).agg(F.count(F.lit(1)).alias("messages")).select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )


HOURLY_MESSAGE_COUNTS_SQL = """
SELECT topic, date_trunc('hour', sent_at) AS window_start, date_trunc('hour', sent_at) + INTERVAL 1 HOUR AS window_end,
  COUNT(*) AS messages
FROM topic_messages GROUP BY 1, 2, 3
"""


def landed_vs_topic_reconciliation(messages: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Per topic and partition: good records in the topic traffic against rows of the landed feed.

    A shortfall points at records the sink lost or has not landed yet; an
    excess at landings the traffic does not explain (for example replays).
    ``landed`` maps feed names (``pin``, ``geo``, ``user``) to landed tables.
    """
    good = decode_topic(messages).where(~F.col("corrupt"))
    sent = good.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("topic_records"))
    parts = None
    for feed, df in landed.items():
        part = df.groupBy("partition").agg(F.count(F.lit(1)).alias("landed_rows")).select(
            F.lit(TOPICS[feed]).alias("topic"), "partition", "landed_rows"
        )
        parts = part if parts is None else parts.unionByName(part)
    both = sent.join(parts, ["topic", "partition"], "full_outer")
    return both.select(
        "topic",
        "partition",
        F.coalesce("topic_records", F.lit(0).cast("long")).alias("topic_records"),
        F.coalesce("landed_rows", F.lit(0).cast("long")).alias("landed_rows"),
        (F.coalesce("landed_rows", F.lit(0).cast("long")) - F.coalesce("topic_records", F.lit(0).cast("long"))).alias("difference"),
    )


LANDED_VS_TOPIC_RECONCILIATION_SQL = f"""
WITH d AS ({DECODE_TOPIC_MESSAGES_SQL.strip()}),
s AS (SELECT topic, "partition", COUNT(*) AS topic_records FROM d WHERE NOT corrupt GROUP BY 1, 2),
l AS (SELECT 'posts.pin' AS topic, "partition", COUNT(*) AS landed_rows FROM pin_landed GROUP BY 2
      UNION ALL SELECT 'posts.geo', "partition", COUNT(*) FROM geo_landed GROUP BY 2
      UNION ALL SELECT 'posts.user', "partition", COUNT(*) FROM user_landed GROUP BY 2)
SELECT coalesce(s.topic, l.topic) AS topic, coalesce(s."partition", l."partition") AS "partition",
  coalesce(topic_records, 0) AS topic_records, coalesce(landed_rows, 0) AS landed_rows,
  coalesce(landed_rows, 0) - coalesce(topic_records, 0) AS difference
FROM s FULL OUTER JOIN l ON s.topic = l.topic AND s."partition" = l."partition"
"""


def _field_types(record: Column, texts: Column) -> Column:
    """(field, type) of every field of a record, given as a variant and as a map of the fields' JSON texts.

    Only the text tells ``1.0`` from ``1``, since a variant drops the zeros.
    """
    fields = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))

    def described(entry: Column) -> Column:
        name, kind = entry.getField("key"), F.schema_of_variant(entry.getField("value"))
        number = F.when(F.element_at(texts, name).rlike("^-?[0-9]+$"), "integer").otherwise("decimal")
        named = F.when(entry.getField("value").isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string")
        named = named.when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
        return F.struct(name.alias("field"), named.when(kind.startswith("ARRAY"), "array").otherwise(number).alias("type"))

    return F.transform(fields, described)


def message_schema_profile(topic_messages: DataFrame, stream_messages: DataFrame) -> DataFrame:
    """How many good records of each topic and stream carry each field with each JSON type.

    Fields are whatever the records hold, not only the known columns. Type ``absent``
    counts the records without a field that others of their ``channel`` have.
    """
    row = "struct<value:map<string,string>>"
    several = F.from_json("payload", f"struct<records:array<{row}>>").getField("records")
    topic = decode_topic(topic_messages).where(~F.col("corrupt")).select(
        F.col("topic").alias("channel"), "value", F.get(several, F.col("record_no")).getField("value").alias("texts")
    )
    keyed = decode_keyed(stream_messages).where(~F.col("corrupt")).select(
        F.col("stream_name").alias("channel"), "value", F.from_json("data", row).getField("value").alias("texts")
    )
    # A record counts once for each field and once for itself, as the field NULL.
    itself = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type"))
    fields = _field_types(F.try_parse_json("value"), F.col("texts"))
    counts = topic.union(keyed).select("channel", F.inline(F.concat(F.array(itself), fields)))
    counts = counts.groupBy("channel", "field", "type").agg(F.count("*").alias("records"))
    present = counts.where(F.col("field").isNotNull())
    totals = counts.where(F.col("field").isNull()).select("channel", F.col("records").alias("all"))
    absent = present.groupBy("channel", "field").agg(F.sum("records").alias("present")).join(totals, "channel")
    absent = absent.select("channel", "field", F.lit("absent").alias("type"), (F.col("all") - F.col("present")).alias("records"))
    return present.union(absent.where("records > 0"))
