"""Streaming jobs: restarts, replays and agreement with the batch definitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlytics import jobs
from postlytics.operators.envelopes import decode_topic
from postlytics.sources.tables import message_stream, read_messages
from postlytics.operators.envelopes import record_fields
from postlytics.schemas import GEO_RAW
from postlytics.streaming import aggregates, landing, merge
from postlytics.streaming.records import clean_post_records
from postlytics.streaming.sinks import UpdateLog

from conftest import data_dir


def test_land_topic_restart_adds_nothing(spark, scratch):
    root = data_dir("sf0.001")
    out, cp = f"{scratch}/landed", f"{scratch}/cp"
    topics = ["posts.pin", "posts.geo"]
    landing.await_all(landing.land_topics(message_stream(spark, root), out, cp, topics, available_now=True))
    first = {t: spark.read.text(f"{out}/{t}").count() for t in topics}
    landing.await_all(landing.land_topics(message_stream(spark, root), out, cp, topics, available_now=True))
    second = {t: spark.read.text(f"{out}/{t}").count() for t in topics}
    assert first == second
    decoded = decode_topic(read_messages(spark, root)).where(~F.col("corrupt"))
    for t in topics:
        assert first[t] == decoded.where(F.col("topic") == t).count()


def test_json_scan_equals_good_geo_records(spark):
    root = data_dir("sf0.01")
    scanned = jobs.json_scan(spark, root)
    decoded = decode_topic(read_messages(spark, root)).where(~F.col("corrupt") & (F.col("topic") == "posts.geo"))
    typed = record_fields(decoded.select("partition", "value"), GEO_RAW).select(scanned.columns)
    assert scanned.exceptAll(typed).count() == 0 and typed.exceptAll(scanned).count() == 0


def test_streaming_clean_posts_equals_batch(spark):
    root = data_dir("sf0.01")
    streamed = jobs.streaming_clean_posts(spark, root)
    batch = clean_post_records(read_messages(spark, root))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_update_log_replay_is_idempotent(spark, scratch):
    log = UpdateLog(f"{scratch}/log")
    df1 = spark.createDataFrame([("a", 1), (None, 2)], "k string, n long")
    df2 = spark.createDataFrame([("a", 5)], "k string, n long")
    log.write_batch(df1, 0)
    log.write_batch(df2, 1)
    log.write_batch(df2, 1)
    assert {tuple(r) for r in log.current(spark, ["k"]).collect()} == {("a", 5), (None, 2)}


def test_streaming_counts_equal_batch_counts(spark):
    root = data_dir("sf0.01")
    streamed = {tuple(r) for r in jobs.streaming_category_counts(spark, root).collect()}
    batch = {tuple(r) for r in aggregates.category_counts(read_messages(spark, root)).collect()}
    assert streamed == batch
    firsts = jobs.streaming_dedup_records(spark, root)
    assert firsts.count() == aggregates.first_deliveries(read_messages(spark, root)).count()


def test_upsert_is_independent_of_batching(spark, scratch):
    root = data_dir("sf0.01")
    changes = merge.post_changes(read_messages(spark, root))
    whole = merge.latest_per_post(changes)
    # Apply the same records in two batches, the later half first, and replay one batch.
    path = f"{scratch}/posts"
    log = UpdateLog(path)
    halves = changes.randomSplit([0.5, 0.5], seed=3)
    log.write_batch(merge.latest_per_post(halves[1]), 0)
    log.write_batch(merge.latest_per_post(halves[0]), 1)
    log.write_batch(merge.latest_per_post(halves[0]), 1)
    merged = merge.current_posts(spark, path)
    expected = whole.select(*merged.columns)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    assert merge.compact(spark, path) == 1
    compacted = merge.current_posts(spark, path)
    assert compacted.exceptAll(expected).count() == 0 and expected.exceptAll(compacted).count() == 0
    streamed = jobs.upsert_posts_from_topic(spark, root)
    assert streamed.exceptAll(expected).count() == 0 and streamed.count() == expected.count()


def test_stream_join_pairs_records_up_to_ten_minutes_apart(spark):
    from postlytics.streaming.joins import pairs_within

    # Post 1 is sent all the time; exactly ten minutes still pair, one microsecond more does not.
    times = ["00:00:00", "00:05:00", "00:14:59.999999", "00:15:00", "00:15:00.000001", "09:00:00"]
    rows = [("posts.pin", 1, 0, i, 0, f"2025-03-01 {t}") for i, t in enumerate(["00:05:00", "00:20:00", "08:50:00", "08:49:59.999999"])]
    rows += [("posts.geo", 1, 1, i, 0, f"2025-03-01 {t}") for i, t in enumerate(times)]
    rows += [("posts.geo", 2, 1, 9, 0, "2025-03-01 00:05:00"), ("posts.geo", 1, 1, 1, 1, "2025-03-01 00:05:00")]
    records = spark.createDataFrame(rows, "topic string, ind long, partition int, offset long, record_no int, t string")
    pairs = pairs_within(records.withColumn("received_at", F.to_timestamp("t")).drop("t"))
    got = sorted((r.pin_offset, r.geo_offset, r.geo_record_no) for r in pairs.collect())
    assert got == [(0, 0, 0), (0, 1, 0), (0, 1, 1), (0, 2, 0), (0, 3, 0), (1, 2, 0), (1, 3, 0), (1, 4, 0), (2, 5, 0)]


def test_stream_join_finds_every_pair_of_the_topics(spark):
    root = data_dir("sf0.01")
    by_post = {}
    for r in decode_topic(read_messages(spark, root)).where("not corrupt and ind is not null").collect():
        by_post.setdefault(r.ind, {}).setdefault(r.topic, []).append(r)
    want = {
        (ind, p.partition, p.offset, p.record_no, g.partition, g.offset, g.record_no)
        for ind, topics in by_post.items()
        for p in topics.get("posts.pin", [])
        for g in topics.get("posts.geo", [])
        if abs((p.received_at - g.received_at).total_seconds()) <= 600
    }
    got = jobs.stream_join_post_geo(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_poster_sessions_split_on_gaps(spark):
    rows = [("p", "2025-03-01 00:00:00"), ("p", "2025-03-01 00:29:59"), ("p", "2025-03-01 00:59:59"),
            ("p", "2025-03-01 01:29:59"), (None, "2025-03-01 00:00:00"), ("q", "2025-03-01 05:00:00")]
    df = spark.createDataFrame(rows, "poster_name string, t string").select(
        "poster_name", F.to_timestamp("t").alias("sent_at")
    )
    got = sorted((r[0], str(r[1]), str(r[2]), r[3]) for r in aggregates.poster_sessions(df).collect())
    assert got == [
        ("p", "2025-03-01 00:00:00", "2025-03-01 00:59:59", 2),
        ("p", "2025-03-01 00:59:59", "2025-03-01 01:29:59", 1),
        ("p", "2025-03-01 01:29:59", "2025-03-01 01:59:59", 1),
        ("q", "2025-03-01 05:00:00", "2025-03-01 05:30:00", 1),
    ]


def test_poster_sessions_match_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(4)
    base = dt.datetime(2025, 3, 1)
    rows = [(rng.choice(["a", "b", "c"]), base + dt.timedelta(seconds=rng.choice([0, 1799, 1800, 1801]) * i // 3 + rng.randint(0, 900)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "poster_name string, sent_at timestamp")
    got = sorted((r[0], r[1], r[2], r[3]) for r in aggregates.poster_sessions(df).collect())
    chunked = sorted((r[0], r[1], r[2], r[3]) for r in aggregates.sessions_by_gap(df, chunk_minutes=7).collect())
    expected = []
    gap = dt.timedelta(minutes=30)
    for name in sorted({n for n, _ in rows}):
        times = sorted(t for n, t in rows if n == name)
        start, last, count = times[0], times[0], 1
        for t in times[1:]:
            if t - last < gap:
                last, count = t, count + 1
            else:
                expected.append((name, start, last + gap, count))
                start, last, count = t, t, 1
        expected.append((name, start, last + gap, count))
    assert got == sorted(expected)
    assert chunked == sorted(expected)


def _arrive(spark, root, folder, part):
    """Write one half of the topic traffic as a new file in ``folder`` (a new arrival for the stream)."""
    msgs = read_messages(spark, root).where(F.pmod(F.col("offset"), F.lit(2)) == part)
    msgs.coalesce(1).write.mode("append").parquet(folder)


def test_restarts_with_new_arrivals_neither_repeat_nor_lose(spark, scratch):
    root = data_dir("sf0.01")
    incoming, out = f"{scratch}/incoming", f"{scratch}/out"
    from postlytics import schemas as S

    def stream():
        return spark.readStream.schema(S.TOPIC_MESSAGES).parquet(incoming)

    log = UpdateLog(f"{out}/counts")
    _arrive(spark, root, incoming, 0)
    landing.await_all(landing.land_topics(stream(), f"{out}/landed", f"{out}/cp_land", ["posts.pin"], available_now=True))
    landing.await_all(log.start(aggregates.category_counts(stream()), f"{out}/cp_counts", available_now=True))
    _arrive(spark, root, incoming, 1)
    for _ in range(2):
        landing.await_all(
            landing.land_topics(stream(), f"{out}/landed", f"{out}/cp_land", ["posts.pin"], available_now=True)
        )
        landing.await_all(log.start(aggregates.category_counts(stream()), f"{out}/cp_counts", available_now=True))
    batch = read_messages(spark, root)
    good_pins = decode_topic(batch).where(~F.col("corrupt") & (F.col("topic") == "posts.pin"))
    assert spark.read.text(f"{out}/landed/posts.pin").count() == good_pins.count()
    expected = {tuple(r) for r in aggregates.category_counts(batch).collect()}
    assert {tuple(r) for r in log.current(spark, ["category"]).collect()} == expected


def test_chunked_sessions_equal_session_windows_on_traffic(spark):
    root = data_dir("sf0.01")
    times = aggregates.poster_send_times(read_messages(spark, root))
    a = aggregates.sessions_by_gap(times)
    b = aggregates.poster_sessions(times)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert jobs.poster_sessions(spark, root).exceptAll(a).count() == 0


def test_watermarked_counts_drop_messages_after_their_window_closed(spark, scratch):
    import datetime as dt

    from postlytics import schemas as S

    incoming, out = f"{scratch}/incoming", f"{scratch}/out"

    def arrive(*times):
        rows = [("t", 0, i, dt.datetime(2025, 3, 1, h, m), dt.datetime(2025, 3, 1, h, m), "{}") for i, (h, m) in enumerate(times)]
        spark.createDataFrame(rows, S.TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(incoming)

    def run():
        stream = spark.readStream.schema(S.TOPIC_MESSAGES).parquet(incoming)
        counts = aggregates.watermarked_hourly_counts(stream)
        landing.await_all(aggregates.start_append(counts, f"{out}/counts", f"{out}/cp", available_now=True))

    arrive((9, 30), (10, 30), (12, 10))   # watermark moves to 10:10
    run()
    arrive((9, 45), (10, 20))             # 09:45 is behind the watermark and is dropped
    run()
    arrive((14, 0))                       # watermark moves to 12:00, closing the 10:00 window
    run()
    rows = {(r["window_start"].hour, r["messages"]) for r in spark.read.parquet(f"{out}/counts").collect()}
    assert rows == {(9, 1), (10, 2)}


def test_dedup_and_enrichment_streams_equal_batch(spark):
    from postlytics.sources.tables import read_source
    from postlytics.streaming.joins import enrich_country

    root = data_dir("sf0.01")
    firsts = jobs.streaming_dedup_records(spark, root)
    batch = aggregates.first_deliveries(read_messages(spark, root))
    assert firsts.exceptAll(batch).count() == 0 and batch.exceptAll(firsts).count() == 0
    enriched = jobs.stream_enrich_country(spark, root)
    batch = enrich_country(read_messages(spark, root), read_source(spark, root, "geo"))
    assert enriched.exceptAll(batch).count() == 0 and batch.exceptAll(enriched).count() == 0


def test_upsert_into_an_existing_table_replaces_and_keeps(spark, scratch):
    from postlytics.schemas import PIN_CLEAN

    root = data_dir("sf0.01")
    changes = merge.post_changes(read_messages(spark, root))
    path = f"{scratch}/posts"
    UpdateLog(path).write_batch(merge.latest_per_post(changes), 0)
    topic_ind = {r[0] for r in changes.select("ind").distinct().collect() if r[0] is not None}
    some = sorted(topic_ind)[0]
    base = spark.createDataFrame(
        [(some, "old", None, None, 1, None, None, None, None, None, None),
         (-5, "kept", None, None, 2, None, None, None, None, None, None)],
        PIN_CLEAN,
    )
    merged = {r["ind"]: r for r in merge.current_posts(spark, path, base=base).collect()}
    assert merged[-5]["unique_id"] == "kept"
    assert merged[some]["unique_id"] != "old"
    assert set(merged) == topic_ind | {-5}


def test_drop_redeliveries_passes_each_record_once(spark, scratch):
    root = data_dir("sf0.01")
    out = f"{scratch}/once"
    once = aggregates.drop_redeliveries(message_stream(spark, root))
    landing.await_all(aggregates.start_append(once.drop("value"), out, f"{scratch}/cp", available_now=True))
    got = spark.read.parquet(out)
    assert got.count() == got.select("topic", "ind").distinct().count()
    expected = aggregates.first_deliveries(read_messages(spark, root)).count()
    assert got.count() == expected


def test_location_and_user_records_clean_like_landed_rows(spark):
    from postlytics.operators.cleaning import clean_geo, clean_users
    from postlytics.operators.envelopes import record_fields
    from postlytics.schemas import GEO_RAW, USER_RAW
    from postlytics.streaming.records import clean_feed_records, good_records

    msgs = read_messages(spark, data_dir("sf0.01"))
    for feed, schema, cleaner in (("geo", GEO_RAW, clean_geo), ("user", USER_RAW, clean_users)):
        got = clean_feed_records(msgs, feed)
        raw = record_fields(good_records(msgs, f"posts.{feed}").select("value"), schema)
        expected = cleaner(raw)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
        assert got.count() > 0


def test_update_log_compaction_reads_only_newer_batches(spark, scratch):
    log = UpdateLog(f"{scratch}/log")
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [(None, 7)]]):
        log.write_batch(spark.createDataFrame(rows, "k string, n long"), batch_id)
    assert log.compact(spark, ["k"]) == 2
    log.write_batch(spark.createDataFrame([("b", 9)], "k string, n long"), 3)
    # A stray folder behind the snapshot is never read again.
    log.write_batch(spark.createDataFrame([("a", 100)], "k string, n long"), 1)
    assert {tuple(r) for r in log.current(spark, ["k"]).collect()} == {("a", 2), ("b", 9), (None, 7)}
    assert log.compact(spark, ["k"]) == 3
    assert {tuple(r) for r in log.current(spark, ["k"]).collect()} == {("a", 2), ("b", 9), (None, 7)}


def test_update_log_compacts_on_its_own(spark, scratch):
    log = UpdateLog(f"{scratch}/log", keys=["k"], compact_every=2)
    for batch_id in range(5):
        log.write_batch(spark.createDataFrame([("a", batch_id), (f"b{batch_id}", 1)], "k string, n long"), batch_id)
    snaps = spark.read.parquet(f"{scratch}/log/snapshots").select("upto").distinct().collect()
    assert sorted(r[0] for r in snaps) == [1, 3]
    current = {tuple(r) for r in log.current(spark, ["k"]).collect()}
    assert current == {("a", 4)} | {(f"b{i}", 1) for i in range(5)}


def test_streaming_sessions_are_written_when_the_watermark_passes(spark, scratch):
    import datetime as dt

    incoming, out = f"{scratch}/incoming", f"{scratch}/out"

    def arrive(*rows):
        df = spark.createDataFrame(
            [(name, dt.datetime(2025, 3, 1, h, m)) for name, h, m in rows], "poster_name string, sent_at timestamp"
        )
        df.coalesce(1).write.mode("append").parquet(incoming)

    def run():
        stream = spark.readStream.schema("poster_name string, sent_at timestamp").parquet(incoming)
        sessions = aggregates.poster_sessions(stream.withWatermark("sent_at", "1 hour"))
        landing.await_all(aggregates.start_append(sessions, f"{out}/sessions", f"{out}/cp", available_now=True))

    arrive(("p", 0, 0), ("p", 0, 20), ("q", 0, 5))
    run()
    arrive(("p", 0, 40), ("p", 3, 0))      # extends p's first session; watermark moves to 02:00
    run()
    arrive(("q", 6, 0))                    # watermark moves to 05:00, closing p's 03:00 session
    run()
    got = sorted((r[0], r[1].strftime("%H:%M"), r[2].strftime("%H:%M"), r[3])
                 for r in spark.read.parquet(f"{out}/sessions").collect())
    assert got == [("p", "00:00", "01:10", 3), ("p", "03:00", "03:30", 1), ("q", "00:05", "00:35", 1)]


def test_shard_load_stream_equals_batch(spark):
    from postlytics.plans import messages as traffic

    root = data_dir("sf0.01")
    streamed = jobs.keyed_stream_shard_load(spark, root)
    batch = traffic.keyed_stream_shard_load(read_messages(spark, root, keyed=True))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_active_posters_by_hour_is_close_to_exact_for_closed_hours(spark):
    from postlytics.functions import utc_hour_start

    root = data_dir("sf0.01")
    got = {r["hour_start"]: r["posters"] for r in jobs.active_posters_by_hour(spark, root).collect()}
    times = aggregates.poster_send_times(read_messages(spark, root)).where(F.col("poster_name").isNotNull())
    exact = times.groupBy(utc_hour_start("sent_at").alias("h")).agg(F.countDistinct("poster_name").alias("n"))
    exact = {r["h"]: r["n"] for r in exact.collect()}
    assert got and set(got) <= set(exact)
    latest = max(exact)
    assert len(got) >= len([h for h in exact if h < latest]) - 3
    for hour, n in got.items():
        assert abs(n - exact[hour]) <= max(1, 0.1 * exact[hour])
