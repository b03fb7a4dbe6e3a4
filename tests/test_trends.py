"""Trending tags and profile histories against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from postlytics import jobs
from postlytics.schemas import TOPICS
from postlytics.sources.tables import message_stream, read_messages
from postlytics.streaming import aggregates, history, trends
from postlytics.streaming.profiles import arriving_parts
from postlytics.streaming.records import clean_post_records
from postlytics.streaming.sinks import UpdateLog

from conftest import data_dir

HOUR = dt.timedelta(hours=1)


def best_tags(records) -> dict:
    posts = defaultdict(set)
    for r in records:
        first = r.sent_at.replace(minute=0, second=0, microsecond=0)
        for tag in (r.tag_list or "").split(","):
            for back in range(24):
                if tag.strip():
                    posts[first - back * HOUR, tag.strip()].add(r.ind)
    windows = defaultdict(list)
    for (start, tag), users in posts.items():
        windows[start].append((-len(users), tag))
    return {start: [(tag, -n) for n, tag in sorted(tags)[:10]] for start, tags in windows.items()}


def test_trending_tags_through_restarts(spark, scratch):
    root = data_dir("odd")
    records = clean_post_records(read_messages(spark, root), keep=("sent_at",)).where("ind IS NOT NULL")
    want = best_tags(records.select("sent_at", "ind", "tag_list").collect())
    for _ in range(2):  # the second run restarts on the same checkpoint
        uses = trends.tag_uses(message_stream(spark, root))
        aggregates.start_append(uses, f"{scratch}/uses", f"{scratch}/cp", available_now=True).awaitTermination()
    landed = spark.read.parquet(f"{scratch}/uses")
    assert landed.count() == trends.tag_uses(read_messages(spark, root)).count()
    got = defaultdict(list)
    for r in trends.trending_tags(landed).orderBy("window_start", "rank").collect():
        got[r.window_start].append((r.tag, r.posts))
        assert r.rank == len(got[r.window_start])
    assert got == want
    last = sorted(want)[-30]
    recent = trends.trending_tags(landed, since=last)
    assert {r.window_start for r in recent.collect()} == {start for start in want if start >= last}
    assert recent.exceptAll(trends.trending_tags(landed)).count() == 0


def replayed(parts) -> list[tuple]:
    """All states of all posts, one record after the other."""
    posts = defaultdict(list)
    for r in parts:
        posts[r.ind].append(r)
    rows = []
    for ind, records in posts.items():
        now, states = dict.fromkeys(history.COLUMNS), []
        for r in sorted(records, key=lambda r: (r.received_at, r.partition, r.offset, r.record_no)):
            feed = next(f for f, topic in TOPICS.items() if topic == r.topic)
            now = now | {c: r[c] for c in history.STATE[feed]}
            if states and states[-1][0] == r.received_at:
                states.pop()
            states.append((r.received_at, tuple(now.values())))
        kept = [s for i, s in enumerate(states) if i == 0 or s[1] != states[i - 1][1]]
        ends = [start for start, _ in kept[1:]] + [None]
        rows += [(ind, start, end, *state) for (start, state), end in zip(kept, ends)]
    return rows


def test_profile_history_replays_every_record(spark):
    root = data_dir("odd")
    want = replayed(arriving_parts(read_messages(spark, root)).collect())
    got = jobs.post_profile_history(spark, root).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert any(row[2] for row in want)


def test_profile_history_of_made_up_changes(spark, scratch):
    # Made up: a post renamed and named back, one that says nothing new, and equal times on two topics.
    def part(topic, minute, offset, **values):
        row = dict.fromkeys(history.COLUMNS) | values
        place = (TOPICS[topic], 1, dt.datetime(2025, 3, 1, 23, minute) + dt.timedelta(hours=offset // 10), 0, offset, 0)
        return (*place, *row.values())

    rows = [
        part("geo", 0, 0), part("pin", 1, 1, poster_name="a"), part("pin", 2, 2, poster_name="b"), part("pin", 2, 3, poster_name="a"),
        part("user", 2, 4, age=30), part("pin", 3, 5, poster_name="c"), part("pin", 4, 6, poster_name="a"),
        part("pin", 5, 12, poster_name="a"), part("user", 5, 13), part("pin", 6, 14, poster_name=None), part("pin", 7, 15, poster_name=None),
    ]
    types = {"follower_count": "int", "age": "int", "timestamp": "timestamp", "date_joined": "timestamp"}
    columns = ", ".join(f"{c} {types.get(c, 'string')}" for c in history.COLUMNS)
    parts = spark.createDataFrame(rows, f"topic string, ind int, received_at timestamp, partition int, offset long, record_no int, {columns}")
    want = sorted(map(repr, replayed(parts.collect())))
    assert len(want) == 7
    halves = [parts.where(F.col("offset") % 2 == i) for i in (0, 1)]
    for name, batches in {"whole": [parts], "mixed": [halves[1], halves[0], halves[1]]}.items():
        log = UpdateLog(f"{scratch}/{name}")
        for number, batch in enumerate(batches):
            log.write_batch(history.dated_parts(batch), number % 2)  # the third repeats a batch number
        assert sorted(repr(tuple(r)) for r in history.profile_history(spark, log.path).collect()) == want
    log.compact(spark, history.KEYS, order=history.PLACE)
    assert sorted(repr(tuple(r)) for r in history.profile_history(spark, log.path).collect()) == want
