"""Merging post records from the topic into a post table keyed by post number.

Each micro-batch reduces its records to the latest one per post number and
appends them to an ``UpdateLog``. The table is the latest record per post
number across the log, latest meaning largest (received_at, partition,
offset, record_no). Because that order, not the batch number, decides, the
result is the same for any split into batches, and a replayed batch only
appends identical rows. ``compact`` appends a snapshot so reads skip older
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.schemas import PIN_CLEAN
from postlytics.streaming.records import clean_post_records
from postlytics.streaming.sinks import UpdateLog, with_trigger

ORDER = ("received_at", "partition", "offset", "record_no")


def latest_per_post(records: DataFrame) -> DataFrame:
    """The latest record of each non-NULL post number, by ``ORDER``."""
    order = F.struct(*[F.col(c) for c in ORDER])
    values = F.struct(*[F.col(c) for c in PIN_CLEAN.fieldNames() + list(ORDER)])
    latest = records.where(F.col("ind").isNotNull()).groupBy("ind").agg(F.max_by(values, order).alias("_r"))
    return latest.select("_r.*")


def post_changes(messages: DataFrame) -> DataFrame:
    """Cleaned post records with the columns that order them."""
    return clean_post_records(messages, keep=ORDER)


def start_upsert(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    compact_every: int | None = 100,
) -> StreamingQuery:
    """Continuously merge post records from the topic into the table at ``table_path``.

    Every ``compact_every`` micro-batches a snapshot of the table is appended,
    so reads stay bounded as the stream runs.
    """
    log = UpdateLog(table_path, keys=["ind"], order=ORDER, compact_every=compact_every)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(latest_per_post(batch), batch_id)

    writer = post_changes(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return with_trigger(writer, available_now, interval).start()


def current_posts(spark: SparkSession, table_path: str, base: DataFrame | None = None) -> DataFrame:
    """The merged post table: one row per post number, its latest record.

    ``base`` is an existing post table (for example the last full refresh) the
    topic records merge into: its rows count as older than any topic record,
    so a post number from the topic replaces them and the rest are kept.
    """
    older = None
    if base is not None:
        older = base.select(
            *PIN_CLEAN.fieldNames(),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            F.lit(None).cast("int").alias("record_no"),
        )
    merged = UpdateLog(table_path).current(spark, ["ind"], order=ORDER, older=older)
    return merged.where(F.col("ind").isNotNull()).select(*PIN_CLEAN.fieldNames())


def compact(spark: SparkSession, table_path: str) -> int | None:
    """Append a snapshot of the merged table so later reads skip the batches before it."""
    return UpdateLog(table_path).compact(spark, ["ind"], order=ORDER)
