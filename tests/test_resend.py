"""Messages sent again: missing source rows, and broken messages with their reasons."""

from __future__ import annotations

import json

from postlytics import jobs
from postlytics.operators.envelopes import decode_topic, record_fields
from postlytics.plans import resend
from postlytics.schemas import LANDED, RAW
from postlytics.sources.tables import read_landed, read_source

from conftest import data_dir
from frames import duckdb_rows


def test_backfill_sends_what_is_missing_and_nothing_after_it_landed(spark, duck):
    root = data_dir("odd")
    sent = jobs.backfill_missing_records(spark, root)
    assert sorted((r.topic, r.ind) for r in sent.collect()) == sorted(duckdb_rows(duck("odd"), resend.MISSING_RECORDS_SQL)[1])
    sources = {feed: read_source(spark, root, feed) for feed in RAW}
    # Land the messages, then look again.
    landed = {}
    for feed, topic in (("pin", "posts.pin"), ("geo", "posts.geo"), ("user", "posts.user")):
        records = record_fields(decode_topic(sent.where(sent.topic == topic)).select("value"), RAW[feed]).drop("value")
        key = RAW[feed].fieldNames()[0]
        whole = sources[feed].join(records.select(key), key, "left_semi").select(*records.columns)
        assert records.exceptAll(whole).count() == whole.exceptAll(records).count() == 0
        landed[feed] = read_landed(spark, root, feed).unionByName(records, allowMissingColumns=True)
        assert landed[feed].schema.fieldNames() == LANDED[feed].fieldNames()
    assert resend.missing_records(sources, landed).count() == 0


def test_every_broken_message_has_a_reason_and_whole_rows_are_recovered(spark):
    # Made-up messages, broken on purpose.
    row = '{"index": 7, "title": "caf\\u00e9", "ind": 8}'
    topic = {
        None: ("empty", None), "": ("not_json", None), "  ": ("not_json", None), '{"records":[{"value"': ("not_json", None),
        '{"records":[{"value":{"index":1}}]}]': ("not_json", None), "{'value':{'index':1}}": ("not_json", None),
        '{"value":%s} x' % row: ("not_json", None), '{"value":%s}]' % row: ("not_json", None),
        '{"records":[]}': ("wrong_shape", None), "[1]": ("wrong_shape", None), "null": ("wrong_shape", None), "7": ("wrong_shape", None),
        '{"value":[1]}': ("wrong_shape", None), '{"value":"{}"}': ("wrong_shape", None), '{"value":null}': ("wrong_shape", None),
        '{"value":%s}' % row: ("wrong_shape", json.loads(row)), '[{"value":%s}]' % row: ("wrong_shape", None),
        ' {"value":{}, "records":7}\n': ("wrong_shape", {}),
    }
    rows = [("posts.pin", 0, i, text) for i, text in enumerate([*topic, '{"records":[{"value":{}}]}'])]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, payload string")
    keyed = {'{"records":[{"value":{"ind":1}}]}': "wrong_shape", None: "empty", '{"value":{"ind":1}': "not_json"}
    rows = [("posts-geo", "s", str(i), text) for i, text in enumerate([*keyed, '{"value":{"ind":1}}'])]
    stream = spark.createDataFrame(rows, "stream_name string, shard_id string, sequence_number string, data string")
    broken = resend.broken_messages(messages, stream)
    found = broken.collect()
    got = {r.raw: (r.reason, r.value and json.loads(r.value)) for r in found if r.feed == "topic"}
    assert got == topic and len(found) == len(topic) + len(keyed)
    assert {r.raw: r.reason for r in found if r.feed == "stream"} == keyed
    assert all(r.value is None and r.ind is None for r in found if r.feed == "stream")
    again = decode_topic(resend.recovered_messages(broken)).orderBy("ind").collect()
    assert [(r.ind, r.corrupt) for r in again] == [(None, False), (7, False)]
