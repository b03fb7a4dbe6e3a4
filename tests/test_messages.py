"""Envelope round trips, corrupt-message handling and the decode queries over the message tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from pyspark.sql import functions as F

from postlytics.operators import envelopes
from postlytics import jobs
from postlytics.operators.envelopes import decode_keyed, decode_topic, publish_keyed, publish_topic
from postlytics.plans.messages import message_schema_profile
from postlytics.schemas import PIN_RAW, TOPIC_MESSAGES

from conftest import data_dir


def test_topic_round_trip_keeps_nulls_quotes_and_unicode(spark):
    rows = [
        (1, "id-1", 'Say "hi"', None, "25k", "Zoë 李 🌿", "a,b", "image", None, 0, "Local save in /x", "art"),
        (2, None, None, "line\nbreak", None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, PIN_RAW)
    msgs = publish_topic(df, "pin", "index")
    payloads = [r["payload"] for r in msgs.collect()]
    assert json.loads(payloads[1])["records"][0]["value"]["title"] is None
    envelope = msgs.select(
        F.col("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("sent_at"), F.current_timestamp().alias("received_at"), "payload",
    )
    decoded = decode_topic(envelope).collect()
    assert [r["corrupt"] for r in decoded] == [False, False]
    assert sorted(r["ind"] for r in decoded) == [1, 2]
    back = sorted((json.loads(r["value"]) for r in decoded), key=lambda v: v["index"])
    assert back[0] == dict(zip(PIN_RAW.fieldNames(), rows[0]))
    assert back[1] == dict(zip(PIN_RAW.fieldNames(), rows[1]))


def test_decode_topic_marks_every_bad_shape(spark):
    # Made-up payloads for the test: good, two records, cut short, wrong shape, empty, null, not JSON.
    payloads = [
        '{"records":[{"value":{"ind":7,"country":"A"}}]}',
        '{"records":[{"value":{"ind":8}},{"value":{"ind":9}}]}',
        '{"records":[{"value":{"ind":10,"coun',
        '{"value":{"ind":11}}',
        '{"records":[]}',
        None,
        "plain text",
        '{"records":[{"value":{"ind":12}},{"other":1}]}',
    ]
    rows = [("posts.geo", 0, i, None, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, TOPIC_MESSAGES)
    out = sorted((r["offset"], r["record_no"], r["ind"], r["corrupt"]) for r in decode_topic(df).collect())
    assert out == [
        (0, 0, 7, False), (1, 0, 8, False), (1, 1, 9, False), (2, None, None, True), (3, None, None, True),
        (4, None, None, True), (5, None, None, True), (6, None, None, True), (7, None, None, True),
    ]


def test_keyed_round_trip_and_corrupt(spark):
    df = spark.createDataFrame([(5, "B", 1.5, None, "2020-01-01 00:00:00")], "ind bigint, country string, latitude double, longitude double, timestamp string")
    msgs = publish_keyed(df, "geo", "ind")
    row = msgs.first()
    assert row["stream_name"] == "posts-geo" and row["partition_key"] == "partition-2" and row["ind"] == 5
    # Made-up keyed messages for the test: one good, one cut short.
    stream = spark.createDataFrame(
        [("posts-geo", "s0", "1", None, "partition-2", row["data"]), ("posts-geo", "s0", "2", None, "partition-2", '{"value":{"ind"')],
        "stream_name string, shard_id string, sequence_number string, arrival_time timestamp, partition_key string, data string",
    )
    out = sorted((r["sequence_number"], r["ind"], r["corrupt"]) for r in decode_keyed(stream).collect())
    assert out == [("1", 5, False), ("2", None, True)]


def test_decode_topic_messages_covers_every_message(spark):
    root = data_dir("sf0.01")
    out = jobs.decode_topic_messages(spark, root)
    messages = spark.read.parquet(f"{root}/topic_messages.parquet")
    per_message = out.groupBy("topic", "partition", "offset").count()
    assert per_message.count() == messages.count()
    good = out.where(~F.col("corrupt"))
    assert good.where(F.col("value").isNull() | F.col("record_no").isNull()).count() == 0
    assert out.where(F.col("corrupt") & F.col("ind").isNotNull()).count() == 0


def test_topic_publish_decodes_back_to_sources(spark):
    root = data_dir("sf0.001")
    published = jobs.topic_publish(spark, root)
    msgs = published.select(
        "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("sent_at"), F.lit(None).cast("timestamp").alias("received_at"), "payload",
    )
    decoded = decode_topic(msgs).where((F.col("topic") == "posts.pin") & ~F.col("corrupt"))
    back = decoded.select(F.from_json("value", PIN_RAW).alias("r")).select("r.*")
    source = spark.read.schema(PIN_RAW).parquet(f"{root}/pin_source.parquet")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def _parsed(rows, value_at):
    return sorted(
        (tuple(json.loads(v) if i == value_at and v else v for i, v in enumerate(r)) for r in rows),
        key=lambda r: tuple(str(x) for x in r),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoders_match_duckdb(spark, duck, folder):
    from frames import duckdb_rows, spark_rows
    from postlytics.operators.envelopes import DECODE_KEYED_MESSAGES_SQL, DECODE_TOPIC_MESSAGES_SQL

    for run, sql, value_at in (
        (jobs.decode_topic_messages, DECODE_TOPIC_MESSAGES_SQL, 5),
        (jobs.decode_keyed_messages, DECODE_KEYED_MESSAGES_SQL, 5),
    ):
        cols, got = spark_rows(run(spark, data_dir(folder)))
        ecols, expected = duckdb_rows(duck(folder), sql)
        assert cols == ecols
        assert _parsed(got, value_at) == _parsed(expected, value_at)


def test_kafka_rows_become_topic_messages(spark):
    import datetime as dt

    from postlytics.sources.brokers import kafka_messages

    # Made-up broker rows with the Kafka source's columns.
    rows = [
        (None, bytearray(b'{"records":[{"value":{"ind":1}}]}'), "posts.geo", 2, 40, dt.datetime(2025, 3, 1, 0, 0, 5),
         [("sent_at", bytearray(b"2025-03-01 00:00:01"))]),
        (None, bytearray(b"not json"), "posts.geo", 2, 41, dt.datetime(2025, 3, 1, 0, 0, 6), []),
    ]
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "headers array<struct<key:string,value:binary>>")
    msgs = kafka_messages(spark.createDataFrame(rows, schema))
    got = [tuple(r) for r in msgs.collect()]
    assert got[0] == ("posts.geo", 2, 40, dt.datetime(2025, 3, 1, 0, 0, 1), dt.datetime(2025, 3, 1, 0, 0, 5),
                      '{"records":[{"value":{"ind":1}}]}')
    assert got[1][3] == got[1][4]
    decoded = [(r["ind"], r["corrupt"]) for r in decode_topic(msgs).collect()]
    assert decoded == [(1, False), (None, True)]


def test_encoders_and_decoders_accept_streams(spark, scratch):
    from postlytics.schemas import GEO_RAW, STREAM_MESSAGES

    root = data_dir("sf0.001")
    spark.read.parquet(f"{root}/geo_source.parquet").write.parquet(f"{scratch}/geo")
    spark.read.parquet(f"{root}/stream_messages.parquet").write.parquet(f"{scratch}/keyed")
    geo_stream = spark.readStream.schema(GEO_RAW).parquet(f"{scratch}/geo")
    keyed_stream = spark.readStream.schema(STREAM_MESSAGES).parquet(f"{scratch}/keyed")
    queries = [
        publish_topic(geo_stream, "geo", "ind").writeStream.format("memory").queryName("published_geo")
        .option("checkpointLocation", f"{scratch}/cp1").trigger(availableNow=True).start(),
        decode_keyed(keyed_stream).writeStream.format("memory").queryName("decoded_keyed")
        .option("checkpointLocation", f"{scratch}/cp2").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
    assert spark.table("published_geo").count() == spark.read.parquet(f"{root}/geo_source.parquet").count()
    assert spark.table("decoded_keyed").count() == spark.read.parquet(f"{root}/stream_messages.parquet").count()


# Made-up broken messages: each looks like an envelope at first sight.
BROKEN_VALUES = ['"{\\"ind\\":1}"', "[1]", "7", "null"]
# Text behind a whole message, which breaks it.
BEHIND = [" x", "]", "] x", ",", ",0]", ",0", "}", ']}{"', " 7"]


def test_only_whole_json_objects_are_good_messages(spark):
    topic = ['{"records":[{"value":%s}]}' % v for v in BROKEN_VALUES]
    topic += ['{"records":[{"value":{"ind":1}}]}' + behind for behind in BEHIND]
    topic += [ "{'records':[{'value':{'ind':1}}]}", '{"records":[]}', '{"value":{"ind":1}}', None]
    good = '{"records":[{"value":{"ind":1}},{"value":{"ind":2}}]}'
    rows = [("posts.geo", i, p) for i, p in enumerate([*topic, good])]
    decoded = envelopes.decode_topic(spark.createDataFrame(rows, "topic string, offset bigint, payload string"))
    assert {r["offset"] for r in decoded.where("corrupt").collect()} == set(range(len(topic)))
    assert [r["ind"] for r in decoded.where("not corrupt").orderBy("record_no").collect()] == [1, 2]
    keyed = ['{"value":%s}' % v for v in BROKEN_VALUES] + ["{'value':{'ind':1}}", None]
    keyed += ['{"value":{"ind":1}}' + behind for behind in BEHIND]
    rows = [("posts-geo", i, p) for i, p in enumerate([*keyed, '{"value":{"ind":1}}'])]
    decoded = envelopes.decode_keyed(spark.createDataFrame(rows, "stream_name string, offset bigint, data string"))
    assert [r["offset"] for r in decoded.where("not corrupt").collect()] == [len(keyed)]


def test_schema_profile_counts_fields_by_json_type(spark):
    # Made-up records with fields that no table has.
    records = [
        '{"ind":1,"a":1.0,"b":"1","\\u0063":true,"d":null}', '{"ind":2,"a":1,"b":{"x":1},"c":[1],"e.f":1e2}',
        '{"ind":-3,"a":123456789012345678901234567890123456789012,"B":0.10,"d":"null"}', "{}",
    ]
    want = Counter()
    for channel in ("posts.geo", "posts-geo"):
        rows = [json.loads(r, parse_int=lambda _: 1, parse_float=lambda _: 0.5) for r in records]
        for field in {f for row in rows for f in row}:
            for row in rows:
                kinds = {int: "integer", float: "decimal", str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
                want[channel, field, kinds[type(row[field])] if field in row else "absent"] += 1
    topic = ['{"records":[{"value":%s},{"value":%s}]}' % tuple(records[i:i + 2]) for i in (0, 2)] + ['{"records":[{"value":{"z":1}}']
    messages = spark.createDataFrame([("posts.geo", m) for m in topic], "topic string, payload string")
    stream = spark.createDataFrame([("posts-geo", '{"value":%s}' % r) for r in records], "stream_name string, data string")
    got = message_schema_profile(messages, stream).collect()
    assert {(r.channel, r.field, r.type): r.records for r in got} == want and len(got) == len(want)
