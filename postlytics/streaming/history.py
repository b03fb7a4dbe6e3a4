"""Every state a post's profile went through, so that a report can be repeated as of any past time.

The stream merges into a table what each topic said about a post at each time. The
history follows from that table alone, whatever the batches and replays that filled it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.schemas import TOPICS
from postlytics.streaming.merge import ORDER
from postlytics.streaming.profiles import arriving_parts
from postlytics.streaming.sinks import UpdateLog, with_trigger

#: The columns of a state, by the feed that sets them.
STATE = {
    "pin": ("poster_name", "category", "follower_count", "tag_list"),
    "geo": ("country", "timestamp"),
    "user": ("user_name", "age", "date_joined"),
}
COLUMNS = [c for columns in STATE.values() for c in columns]
KEYS = ("topic", "ind", "received_at")
#: Of records received at the same time, the last in this order counts.
PLACE = ORDER[1:]


def dated_parts(parts: DataFrame) -> DataFrame:
    """The last record of each topic, post and time."""
    values = F.struct(*PLACE, *COLUMNS)
    return parts.groupBy(*KEYS).agg(F.max_by(values, F.struct(*PLACE)).alias("r")).select(*KEYS, "r.*")


def start_recording(messages: DataFrame, table_path: str, checkpoint: str, available_now: bool = False,
                    interval: str | None = None, compact_every: int | None = 100) -> StreamingQuery:
    """Continuously merge the records of all three topics into the table at ``table_path``."""
    log = UpdateLog(table_path, keys=KEYS, order=PLACE, compact_every=compact_every)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(dated_parts(batch), batch_id)

    writer = arriving_parts(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return with_trigger(writer, available_now, interval).start()


def profile_history(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per state of each post: ``valid_from``, ``valid_to`` (NULL in the last) and the columns of ``STATE``."""
    return states(UpdateLog(table_path).current(spark, KEYS, order=PLACE))


def states(parts: DataFrame) -> DataFrame:
    """The history that dated parts (one per topic, post and time) make.

    Parts that repeat the one before them are dropped day by day first. So a post
    that is sent over and over brings few rows to the task that puts its history together.
    """
    day = F.to_date("received_at")
    before = Window.partitionBy("topic", "ind", day).orderBy("received_at")
    part = F.struct(*COLUMNS)
    news = parts.withColumn("same", part.eqNullSafe(F.lag(part).over(before))).where(~F.col("same"))
    moments = news.groupBy("ind", "received_at").agg(
        *(F.max(F.when(F.col("topic") == TOPICS[feed], F.struct(*columns))).alias(feed) for feed, columns in STATE.items())
    )
    time = Window.partitionBy("ind").orderBy("received_at")
    known = moments.select("ind", "received_at", *(F.last(feed, ignorenulls=True).over(time).alias(feed) for feed in STATE))
    state = known.select("ind", "received_at", F.struct(*(F.col(f"{f}.{c}") for f, columns in STATE.items() for c in columns)).alias("state"))
    changed = state.withColumn("same", F.col("state").eqNullSafe(F.lag("state").over(time))).where(~F.col("same"))
    return changed.select(
        "ind", F.col("received_at").alias("valid_from"), F.lead("received_at").over(time).alias("valid_to"), "state.*"
    )
