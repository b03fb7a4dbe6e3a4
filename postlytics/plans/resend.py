"""Messages to send again: source rows that never landed, and records of broken messages that can be recovered."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.envelopes import decode_keyed, decode_topic, one_json_value, publish_topic
from postlytics.schemas import KEY_FIELDS, TOPICS


def missing_records(sources: Mapping[str, DataFrame], landed: Mapping[str, DataFrame]) -> DataFrame:
    """A topic message (``topic``, ``ind``, ``payload``) for every source row whose post number its feed never landed."""
    parts = []
    for feed, rows in sources.items():
        key = KEY_FIELDS[feed]
        # Distinct first: a post number that landed very often is one row of the join.
        known = landed[feed].select(key).distinct()
        parts.append(publish_topic(rows.join(known, key, "left_anti").select(*rows.columns), feed, key))
    return reduce(DataFrame.unionByName, parts)


def broken_messages(topic_messages: DataFrame, stream_messages: DataFrame) -> DataFrame:
    """Every message of both feeds that does not decode, with its place, its text and the ``reason``.

    The reason is ``empty`` (NULL), ``not_json`` (not exactly one JSON value) or
    ``wrong_shape``. A topic message that carries its row as a keyed-stream message
    would, ``{"value":ROW}``, can be recovered: ``value`` is then the row's JSON text
    and ``ind`` its post number.
    """
    topic = decode_topic(topic_messages).where("corrupt").select(
        F.lit("topic").alias("feed"), F.col("topic").alias("channel"), F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("position"), F.col("payload").alias("raw"),
    )
    keyed = decode_keyed(stream_messages).where("corrupt").select(
        F.lit("stream").alias("feed"), F.col("stream_name").alias("channel"), F.col("shard_id").alias("partition"),
        F.col("sequence_number").alias("position"), F.col("data").alias("raw"),
    )
    reason = F.when(F.col("raw").isNull(), "empty").when(~one_json_value(F.col("raw")), "not_json").otherwise("wrong_shape")
    # Only a topic message can hold a row in the other feed's envelope, so those are decoded as if they were keyed.
    text = F.when((F.col("feed") == "topic") & (reason == "wrong_shape"), F.col("raw"))
    rows = topic.unionByName(keyed).select("*", reason.alias("reason"), text.alias("data"))
    keys = {name: KEY_FIELDS[feed] for feed, name in TOPICS.items()}
    named = rows.withColumn("stream_name", F.col("channel"))
    return decode_keyed(named, keys).select("feed", "channel", "partition", "position", "reason", "raw", "ind", "value")


def recovered_messages(broken: DataFrame) -> DataFrame:
    """Topic messages (``topic``, ``ind``, ``payload``) in the right envelope for the rows that can be recovered."""
    payload = F.concat(F.lit('{"records":[{"value":'), "value", F.lit("}]}"))
    return broken.where(F.col("value").isNotNull()).select(F.col("channel").alias("topic"), "ind", payload.alias("payload"))


MISSING_RECORDS_SQL = """
SELECT 'posts.pin' AS topic, "index" AS ind FROM pin_source WHERE "index" NOT IN (SELECT "index" FROM pin_landed)
UNION ALL SELECT 'posts.geo', ind FROM geo_source WHERE ind NOT IN (SELECT ind FROM geo_landed)
UNION ALL SELECT 'posts.user', ind FROM user_source WHERE ind NOT IN (SELECT ind FROM user_landed)
"""
