"""Streaming aggregations over the topic and keyed-stream traffic.

Running counts use update mode into an ``UpdateLog``; windowed counts with a
watermark use append mode, so a window is written once, when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.plans.messages import hourly_message_counts, keyed_stream_shard_load
from postlytics.schemas import TOPICS
from postlytics.streaming.records import clean_post_records, good_records
from postlytics.streaming.sinks import UpdateLog, with_trigger


def category_counts(messages: DataFrame) -> DataFrame:
    """Records per category value of good post records (exact text, NULL a group)."""
    posts = good_records(messages, TOPICS["pin"])
    category = F.get_json_object("value", "$.category").alias("category")
    return posts.groupBy(category).agg(F.count(F.lit(1)).alias("records"))


def first_deliveries(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per topic and post number: earliest ``received_at`` of its good records and their number.

    With ``watermark`` the state of a post is dropped once the stream has
    moved that far past it; later redeliveries then start a new count.
    """
    records = good_records(messages).where(F.col("ind").isNotNull())
    if watermark:
        records = records.withWatermark("received_at", watermark)
    return records.groupBy("topic", "ind").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries")
    )


def drop_redeliveries(messages: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Good records passed on once per (topic, post number); later deliveries are dropped.

    For appending de-duplicated records downstream. A post number's state is
    kept until the watermark on ``received_at`` passes its first delivery by
    ``watermark``, so redeliveries within that delay are caught and state
    stays bounded.
    """
    records = good_records(messages).where(F.col("ind").isNotNull()).withWatermark("received_at", watermark)
    return records.dropDuplicatesWithinWatermark(["topic", "ind"])


def active_posters_by_hour(messages: DataFrame, delay: str = "2 hours", rsd: float = 0.02) -> DataFrame:
    """Estimated distinct posters (names cleaned as in the post table) per UTC hour of send time.

    Each hour keeps a HyperLogLog++ sketch as its state, so memory per hour
    stays fixed however many posters are active; an hour is written once the
    watermark on ``sent_at`` passes its end by ``delay``.
    """
    posters = poster_send_times(messages).where(F.col("poster_name").isNotNull())
    hours = posters.withWatermark("sent_at", delay).groupBy(F.window("sent_at", "1 hour").alias("w"))
    return hours.agg(F.approx_count_distinct("poster_name", rsd).alias("posters")).select(
        F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "posters"
    )


def watermarked_hourly_counts(messages: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly message counts per topic that close a window once the watermark passes it.

    Messages arriving after their window closed are dropped from the counts.
    """
    return hourly_message_counts(messages.withWatermark("sent_at", delay))


def start_update_log(
    aggregated: DataFrame, log_path: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Run an update-mode aggregation into an ``UpdateLog`` at ``log_path``."""
    return UpdateLog(log_path).start(aggregated, checkpoint, available_now, interval)


def start_append(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = False, interval: str | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append a streaming result to a file table; the sink's log makes it exactly-once."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start(path)


def poster_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of posts per poster: runs whose consecutive send times are less than the gap apart.

    ``records`` holds ``poster_name`` and ``sent_at``; NULL names drop. A
    session ends at its last send time plus the gap. Works on a batch
    DataFrame or, with a watermark on ``sent_at``, on a stream in append mode,
    where a session is written once the watermark passes its end.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    # Spark joins events up to and including one gap apart; a gap one
    # microsecond shorter makes "less than the gap" exact for microsecond times.
    window = F.session_window("sent_at", f"{gap_us - 1} microseconds")
    named = records.where(F.col("poster_name").isNotNull())
    sessions = named.groupBy("poster_name", window.alias("s")).agg(F.count(F.lit(1)).alias("records"))
    return sessions.select(
        "poster_name",
        F.col("s.start").alias("session_start"),
        (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "records",
    )


def sessions_by_gap(
    records: DataFrame,
    key: str = "poster_name",
    ts: str = "sent_at",
    gap_minutes: int = 30,
    chunk_minutes: int = 60,
) -> DataFrame:
    """Batch sessionization that spreads one busy key over many tasks.

    Sessions are first cut inside each (key, time chunk) in parallel and
    summarised as (first, last, records). The summaries are then stitched in
    time order: consecutive summaries join when the next starts less than the
    gap after the previous one ends. Within a chunk, a key's sessions are at
    least the gap apart, so the stitching window holds at most about
    span / gap + span / chunk rows for a key active over ``span``, however
    many rows the key has. Output equals ``poster_sessions``.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    chunk_us = chunk_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(ts))
    rows = records.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key), F.col(ts), micros.alias("_us"), F.floor(micros / chunk_us).alias("_chunk")
    )
    local = Window.partitionBy(key, "_chunk").orderBy("_us")
    rows = rows.withColumn(
        "_new", F.coalesce((F.col("_us") - F.lag("_us").over(local)) >= gap_us, F.lit(True)).cast("int")
    ).withColumn("_local", F.sum("_new").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parts = rows.groupBy(key, "_chunk", "_local").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    ordered = Window.partitionBy(key).orderBy("_first")
    parts = parts.withColumn(
        "_new", F.coalesce((F.col("_first") - F.lag("_last").over(ordered)) >= gap_us, F.lit(True)).cast("int")
    ).withColumn("_session", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = parts.groupBy(key, "_session").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"), F.sum("_n").alias("records")
    )
    return sessions.select(
        key,
        F.timestamp_micros(F.col("_start")).alias("session_start"),
        F.timestamp_micros(F.col("_end") + F.lit(gap_us)).alias("session_end"),
        F.col("records").cast("long").alias("records"),
    )


def poster_send_times(messages: DataFrame) -> DataFrame:
    """Poster name (cleaned as in the post table) and send time of every good post record."""
    return clean_post_records(messages, keep=("sent_at",)).select("poster_name", "sent_at")


__all__ = [
    "active_posters_by_hour",
    "category_counts",
    "drop_redeliveries",
    "first_deliveries",
    "hourly_message_counts",
    "keyed_stream_shard_load",
    "poster_send_times",
    "poster_sessions",
    "sessions_by_gap",
    "start_append",
    "start_update_log",
    "watermarked_hourly_counts",
]
