"""Stream-stream and stream-table joins of the topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.schemas import TOPICS
from postlytics.streaming.records import good_records


def post_and_geo_records(messages: DataFrame) -> DataFrame:
    """Good post and location records with a post number: what the pairing by time needs of them."""
    return good_records(messages).where(
        F.col("topic").isin(TOPICS["pin"], TOPICS["geo"]) & F.col("ind").isNotNull()
    ).select("topic", "ind", "partition", "offset", "record_no", "received_at")


def pairs_within(records: DataFrame, minutes: int = 10) -> DataFrame:
    """Pairs of post and location records of one post number stored at most ``minutes`` apart.

    Repeated records pair separately. Records meet only in spans of ``minutes``, each
    location also in the spans beside its own, so a post number that is sent all the time
    does not pair across its whole history, and its spans spread over tasks.
    """
    length = minutes * 60_000_000

    def side(feed: str, prefix: str) -> DataFrame:
        rows = records.where(F.col("topic") == TOPICS[feed]).drop("topic")
        rows = rows.select("ind", *(F.col(c).alias(f"{prefix}_{c}") for c in rows.columns if c != "ind"))
        return rows.withColumn("span", F.floor(F.unix_micros(f"{prefix}_received_at") / length))

    near = side("geo", "geo").withColumn("span", F.explode(F.array(*(F.col("span") + i for i in (-1, 0, 1)))))
    apart = F.unix_micros("geo_received_at") - F.unix_micros("pin_received_at")
    return side("pin", "pin").join(near, ["ind", "span"]).where(F.abs(apart) <= length).select(
        "ind", "pin_partition", "pin_offset", "pin_record_no", "geo_partition", "geo_offset", "geo_record_no"
    )


def enrich_country(messages: DataFrame, geo_source: DataFrame) -> DataFrame:
    """Good post records with the country of their post number from the location table.

    A stream-static inner join: records without a location drop. The table
    side is re-read for each micro-batch, so updates to it are picked up.
    """
    posts = good_records(messages, TOPICS["pin"]).select("partition", "offset", "record_no", "ind")
    places = geo_source.select("ind", "country")
    return posts.join(places, "ind", "inner").select("partition", "offset", "record_no", "ind", "country")
