"""One current row per post, merged from the source tables and every record that arrives later.

A post has three parts: the post itself, its location and its user. Each part has a
latest version of its own, decided by when its record was received, not by when it
was merged. So any split into batches and any replay give the same table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators.cleaning import CLEAN_COLUMNS
from postlytics.operators.envelopes import record_fields
from postlytics.schemas import FEEDS, KEY_FIELDS, RAW, TOPICS
from postlytics.streaming.merge import ORDER
from postlytics.streaming.records import good_records
from postlytics.streaming.sinks import UpdateLog, with_trigger

#: The fields of all feeds together. They share ``ind`` only.
ALL_FIELDS = T.StructType(list({f.name: f for feed in FEEDS for f in RAW[feed].fields}.values()))
PROFILE = (
    "poster_name", "category", "follower_count", "tag_list", "country", "latitude", "longitude", "timestamp",
    "user_name", "age", "date_joined",
)


def clean_parts(rows: DataFrame, *keep: Column | str) -> DataFrame:
    """``keep`` and the columns of ``PROFILE``, cleaned as in the clean tables, of rows with ``ALL_FIELDS``.

    Columns of other feeds than the row's are NULL.
    """
    columns = [c for feed in FEEDS for c in CLEAN_COLUMNS[feed]()[1:]]  # the first one is the post number
    cleaned = rows.select(*keep, *columns)
    place = {name: F.get("coordinates", F.lit(i)) for i, name in enumerate(("latitude", "longitude"))}
    return cleaned.withColumns(place).select(*cleaned.columns[: len(keep)], *PROFILE)


def arriving_parts(messages: DataFrame) -> DataFrame:
    """The good records of all three topics that have a post number: (``topic``, ``ind``), their order, and clean columns."""
    records = good_records(messages).where(F.col("ind").isNotNull() & F.col("topic").isin(*TOPICS.values()))
    kept = records.select("topic", F.col("ind").alias("post"), *ORDER, "value")
    typed = record_fields(kept, ALL_FIELDS)
    return clean_parts(typed, "topic", F.col("post").alias("ind"), *ORDER)


def source_parts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of the source tables in the same columns; they are older than any record."""
    parts = []
    for feed, rows in sources.items():
        missing = {f.name: F.lit(None).cast(f.dataType) for f in ALL_FIELDS if f.name not in rows.columns}
        parts.append(
            clean_parts(rows.withColumns(missing), F.lit(TOPICS[feed]).alias("topic"), F.col(KEY_FIELDS[feed]).alias("ind"))
        )
    times = dict(received_at="timestamp", partition="int", offset="long", record_no="int")
    none = {name: F.lit(None).cast(kind) for name, kind in times.items()}
    return reduce(DataFrame.unionByName, parts).withColumns(none).select("topic", "ind", *ORDER, *PROFILE)


def latest_parts(parts: DataFrame) -> DataFrame:
    """The latest row of each part of each post."""
    values = [c for c in parts.columns if c not in ("topic", "ind")]
    latest = parts.groupBy("topic", "ind").agg(F.max_by(F.struct(*values), F.struct(*ORDER)).alias("r"))
    return latest.select("topic", "ind", "r.*")


def load_sources(sources: Mapping[str, DataFrame], table_path: str) -> None:
    """Start the table at ``table_path`` with the rows of the source tables."""
    UpdateLog(table_path).write_batch(source_parts(sources), -1)


def start_merging(messages: DataFrame, table_path: str, checkpoint: str, available_now: bool = False,
                  interval: str | None = None, compact_every: int | None = 100) -> StreamingQuery:
    """Continuously merge the records of all three topics into the table at ``table_path``."""
    log = UpdateLog(table_path, keys=["topic", "ind"], order=ORDER, compact_every=compact_every)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(latest_parts(batch), batch_id)

    writer = arriving_parts(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return with_trigger(writer, available_now, interval).start()


def current_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per post number: the latest version of each part, and when the latest of their records was received."""
    parts = UpdateLog(table_path).current(spark, ["topic", "ind"], order=ORDER)
    # A post has one row per part, and a column is filled in one of them at most.
    return parts.groupBy("ind").agg(
        *(F.max(c).alias(c) for c in PROFILE), F.max("received_at").alias("updated_at")
    )
