"""Message envelopes: encoding table rows as topic or keyed-stream messages, and decoding them.

Topic messages carry ``{"records":[{"value":ROW}]}``; keyed-stream messages
carry ``{"value":ROW}`` with a stream name and a partition key beside them.
Decoding never drops a message: a message that is NULL, cut short, not JSON
or of the wrong shape comes out as one row marked ``corrupt``. All of it is
projection and ``posexplode``, so it runs the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.schemas import (
    KEY_FIELDS,
    PARTITION_KEYS,
    STREAMS,
    TOPICS,
)

# Writer options: keep NULL fields as JSON null, write times with a space and microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _row(df: DataFrame, columns: list[str] | None) -> Column:
    return F.struct(*[F.col(c) for c in (columns or df.columns)])


def encode_records(df: DataFrame, columns: list[str] | None = None) -> Column:
    """``{"records":[{"value":ROW}]}`` JSON text of each row, one record per message."""
    envelope = F.struct(F.array(F.struct(_row(df, columns).alias("value"))).alias("records"))
    return F.to_json(envelope, JSON_OPTIONS)


def encode_keyed(df: DataFrame, columns: list[str] | None = None) -> Column:
    """``{"value":ROW}`` JSON text of each row, the data of a keyed-stream message."""
    return F.to_json(F.struct(_row(df, columns).alias("value")), JSON_OPTIONS)


def publish_topic(df: DataFrame, feed: str, key: str, topic: str | None = None) -> DataFrame:
    """Messages for one feed's topic: ``topic``, the post number ``ind`` and ``payload``."""
    return df.select(
        F.lit(topic or TOPICS[feed]).alias("topic"),
        F.col(key).cast("long").alias("ind"),
        encode_records(df).alias("payload"),
    )


def publish_keyed(
    df: DataFrame,
    feed: str,
    key: str,
    stream: str | None = None,
    partition_key: str | Column | None = None,
) -> DataFrame:
    """Messages for one feed's keyed stream: ``stream_name``, ``partition_key``, ``ind``, ``data``.

    The default partition key is the feed's constant, which sends a whole
    stream to one shard; pass a column (for example the post number as text)
    to spread the load.
    """
    if partition_key is None:
        pk = F.lit(PARTITION_KEYS[feed])
    elif isinstance(partition_key, str):
        pk = F.col(partition_key).cast("string")
    else:
        pk = partition_key.cast("string")
    return df.select(
        F.lit(stream or STREAMS[feed]).alias("stream_name"),
        pk.alias("partition_key"),
        F.col(key).cast("long").alias("ind"),
        encode_keyed(df).alias("data"),
    )


def one_json_value(text: Column) -> Column:
    """True where the whole text is one JSON value by the standard, with nothing before or behind it.

    Spark's parsers stop at the end of the first value. So the text must count as
    one element in brackets, which a comma or a value behind it would change, and as
    the first of two, which a closing bracket behind it would change.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed & F.try_parse_json(text).isNotNull(), F.lit(False))


def _is_object(value: Column) -> Column:
    """True where a variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _key_of(value: Column, selector: Column, by_name: Mapping[str, str]) -> Column:
    text = F.try_variant_get(value, "$.ind", "string")
    for name, field in by_name.items():
        text = F.when(selector == name, F.try_variant_get(value, f"$.{field}", "string")).otherwise(text)
    return text.try_cast("long")


def topic_key_fields() -> dict[str, str]:
    return {TOPICS[feed]: KEY_FIELDS[feed] for feed in TOPICS}


def stream_key_fields() -> dict[str, str]:
    return {STREAMS[feed]: KEY_FIELDS[feed] for feed in STREAMS}


def decode_topic(messages: DataFrame, key_fields: Mapping[str, str] | None = None) -> DataFrame:
    """One row per record of each good envelope, one ``corrupt`` row per other message.

    Keeps every message column and adds ``record_no`` (0-based position),
    ``ind`` (the record's post number), ``value`` (JSON text of the record) and
    ``corrupt``.
    """
    key_fields = dict(key_fields or topic_key_fields())
    records = F.try_variant_get(F.try_parse_json("payload"), "$.records", "array<variant>")
    values = F.transform(records, lambda r: F.try_variant_get(r, "$.value", "variant"))
    parsed = messages.select("*", values.alias("_values"))
    good = one_json_value(F.col("payload")) & (F.size("_values") > 0) & F.forall("_values", _is_object)
    parsed = parsed.select("*", F.coalesce(good, F.lit(False)).alias("_good"))
    placeholder = F.array(F.lit(None).cast("variant"))
    exploded = parsed.select(
        *messages.columns, "_good", F.posexplode(F.when(F.col("_good"), F.col("_values")).otherwise(placeholder)).alias("_pos", "_value")
    )
    return exploded.select(
        *messages.columns,
        F.when(F.col("_good"), F.col("_pos")).cast("int").alias("record_no"),
        _key_of(F.col("_value"), F.col("topic"), key_fields).alias("ind"),
        F.to_json("_value").alias("value"),
        (~F.col("_good")).alias("corrupt"),
    )


def decode_keyed(messages: DataFrame, key_fields: Mapping[str, str] | None = None) -> DataFrame:
    """Each keyed-stream message with ``ind``, ``value`` and ``corrupt`` added; none dropped."""
    key_fields = dict(key_fields or stream_key_fields())
    value = F.try_variant_get(F.try_parse_json("data"), "$.value", "variant")
    good = one_json_value(F.col("data")) & _is_object(value)
    parsed = messages.select("*", F.when(good, value).alias("_value"))
    return parsed.select(
        *messages.columns,
        _key_of(F.col("_value"), F.col("stream_name"), key_fields).alias("ind"),
        F.to_json("_value").alias("value"),
        F.col("_value").isNull().alias("corrupt"),
    )


def record_fields(decoded: DataFrame, schema: T.StructType, column: str = "value") -> DataFrame:
    """Typed fields of decoded records, parsed with a declared feed schema."""
    parsed = F.from_json(F.col(column), schema).alias("_row")
    others = [c for c in decoded.columns if c not in schema.fieldNames()]
    return decoded.select(*others, parsed).select(*others, "_row.*")


# Decoding of the message tables stated again in DuckDB SQL. Record
# values are JSON text; compare them parsed, since engines may escape
# characters differently.
DECODE_TOPIC_MESSAGES_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM topic_messages),
c AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.records') = 'ARRAY'
      AND json_array_length(j, '$.records') > 0
      AND list_bool_and(list_transform(json_extract(j, '$.records[*]'), lambda r: coalesce(json_type(r, '$.value') = 'OBJECT', false))), false) AS good
  FROM m),
g AS (
  SELECT topic, "partition", "offset", unnest(json_extract(j, '$.records[*].value')) AS v,
         unnest(generate_series(0, CAST(json_array_length(j, '$.records') AS BIGINT) - 1)) AS record_no
  FROM c WHERE good)
SELECT topic, "partition", "offset", CAST(record_no AS INTEGER) AS record_no,
  TRY_CAST(json_extract_string(v, CASE WHEN topic = 'posts.pin' THEN '$.index' ELSE '$.ind' END) AS BIGINT) AS ind,
  CAST(v AS VARCHAR) AS value, false AS corrupt
FROM g
UNION ALL
SELECT topic, "partition", "offset", NULL, NULL, NULL, true FROM c WHERE NOT good
"""

DECODE_KEYED_MESSAGES_SQL = """
WITH m AS (
  SELECT stream_name, shard_id, sequence_number, partition_key,
    CASE WHEN json_valid(data) THEN CAST(data AS JSON) END AS j
  FROM stream_messages),
c AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.value') = 'OBJECT', false) AS good FROM m)
SELECT stream_name, shard_id, sequence_number, partition_key,
  CASE WHEN good THEN TRY_CAST(json_extract_string(j, CASE WHEN stream_name = 'posts-pin' THEN '$.value.index' ELSE '$.value.ind' END) AS BIGINT) END AS ind,
  CASE WHEN good THEN CAST(json_extract(j, '$.value') AS VARCHAR) END AS value,
  NOT good AS corrupt
FROM c
"""
