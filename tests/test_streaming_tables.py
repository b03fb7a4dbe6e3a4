"""Tables that streams fill: merged profiles, clean tables and published messages, through batches, replays and restarts."""

from __future__ import annotations

import json
import os
import shutil

from pyspark.sql import functions as F

from postlytics import jobs
from postlytics.operators.cleaning import CLEANERS
from postlytics.operators.envelopes import decode_keyed, decode_topic, record_fields
from postlytics.schemas import FEEDS, KEY_FIELDS, RAW, STREAMS, TOPICS
from postlytics.sources.tables import message_stream, read_messages, read_source, source_stream
from postlytics.streaming import landing, profiles, publishing
from postlytics.streaming.sinks import UpdateLog

from conftest import data_dir


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profiles_hold_the_latest_version_of_each_part(spark):
    root = data_dir("odd")
    latest = {}
    for feed in FEEDS:
        source = read_source(spark, root, feed)
        for key, row in zip([r[0] for r in source.select(KEY_FIELDS[feed]).collect()], CLEANERS[feed](source).collect()):
            latest[feed, key] = ((), None, row)
        good = decode_topic(read_messages(spark, root)).where((F.col("topic") == TOPICS[feed]) & ~F.col("corrupt"))
        good = good.where(F.col("ind").isNotNull()).coalesce(1).persist()
        places = good.select("received_at", "partition", "offset", "record_no", "ind").collect()
        for place, row in zip(places, CLEANERS[feed](record_fields(good.select("value"), RAW[feed])).collect()):
            order = tuple(place)[:4]
            if (feed, place.ind) not in latest or order > latest[feed, place.ind][0]:
                latest[feed, place.ind] = (order, place.received_at, row)
    got = {r.ind: r for r in jobs.current_post_profiles(spark, root).collect()}
    assert set(got) == {key for _, key in latest}
    assert sum(r.updated_at is not None for r in got.values()) > 100
    for ind, row in got.items():
        parts = {feed: latest.get((feed, ind), (None, None, None)) for feed in FEEDS}
        assert row.updated_at == max((p[1] for p in parts.values() if p[1]), default=None)
        pin, geo, user = (p[2] for p in parts.values())
        place = list(geo.coordinates) if geo else [None, None]
        want = (
            *((pin.poster_name, pin.category, pin.follower_count, pin.tag_list) if pin else [None] * 4),
            geo and geo.country, *place, geo and geo.timestamp,
            *((user.user_name, user.age, user.date_joined) if user else [None] * 3),
        )
        assert repr(tuple(row)[1:-1]) == repr(want)  # as text, so that NaN equals NaN


def test_profiles_do_not_depend_on_batches_and_replays(spark, scratch):
    root = data_dir("sf0.001")
    sources = {feed: read_source(spark, root, feed) for feed in FEEDS}
    parts = profiles.arriving_parts(read_messages(spark, root))
    halves = parts.randomSplit([0.5, 0.5], seed=3)
    tables = []
    for name, batches in {"whole": [parts], "halves": [halves[1], halves[0], halves[1]]}.items():
        path = f"{scratch}/{name}"
        profiles.load_sources(sources, path)
        for number, batch in enumerate(batches):
            UpdateLog(path).write_batch(profiles.latest_parts(batch), number % 2)  # the third repeats a batch number
        tables.append(profiles.current_profiles(spark, path))
    assert same(*tables)
    UpdateLog(path).compact(spark, ["topic", "ind"], order=profiles.ORDER)
    assert same(tables[0], profiles.current_profiles(spark, path))


def test_keyed_streams_fill_three_clean_tables_once(spark, scratch):
    root = data_dir("odd")
    for _ in range(2):  # the second run restarts on the same checkpoints
        streams = landing.clean_keyed_streams(message_stream(spark, root, keyed=True), scratch, f"{scratch}/cp", available_now=True)
        landing.await_all(streams)
    rows = landing.read_clean_keyed_tables(spark, scratch)
    decoded = decode_keyed(read_messages(spark, root, keyed=True))
    for feed, stream in STREAMS.items():
        good = decoded.where((F.col("stream_name") == stream) & ~F.col("corrupt")).select("value")
        want = CLEANERS[feed](record_fields(good, RAW[feed]))
        if feed == "geo":
            want = want.select("ind", "country", F.col("coordinates")[0].alias("latitude"), F.col("coordinates")[1].alias("longitude"), "timestamp")
        got = rows.where(F.col("stream_name") == stream)
        assert same(got.select(*want.columns), want)
        others = [c for c in rows.columns[3:] if c not in want.columns]
        assert got.where(F.coalesce(*(F.col(c).cast("string") for c in others)).isNotNull()).count() == 0
    assert rows.select("shard_id", "sequence_number").distinct().count() == rows.count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == decoded.where("corrupt").count() > 0


def test_publishing_goes_on_where_it_stopped(spark, scratch):
    table = f"{scratch}/pin_source.parquet"
    os.makedirs(table)
    rows = read_source(spark, data_dir("sf0.001"), "pin").repartition(4)
    rows.write.mode("append").parquet(f"{scratch}/all")
    files = sorted(f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    for arrived in (2, 2, 4):  # new files between the first runs and the last, none before the second
        for name in files[:arrived]:
            if not os.path.exists(f"{table}/{name}"):
                shutil.copy(f"{scratch}/all/{name}", table)
        stream = source_stream(spark, scratch, "pin", max_files_per_trigger=1)
        sent = publishing.messages_for_both_routes(stream, "pin")
        landing.await_all(publishing.start_publishing(sent, f"{scratch}/cp", f"{scratch}/sent", available_now=True))
    messages = spark.read.parquet(f"{scratch}/sent").collect()
    want = {r["index"]: r.asDict() for r in rows.collect()}
    topic = {m.ind: json.loads(m.message)["records"] for m in messages if m.route == "topic"}
    stream = {m.ind: json.loads(m.message) for m in messages if m.route == "stream"}
    assert len(messages) == 2 * len(want)
    assert topic == {i: [{"value": row}] for i, row in want.items()} and stream == {i: {"value": row} for i, row in want.items()}
    assert {(m.route, m.channel, m.partition_key) for m in messages} == {("topic", "posts.pin", None), ("stream", "posts-pin", "partition-1")}
