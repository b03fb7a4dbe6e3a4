"""Tags that many posts use at the moment, from the post stream.

The stream lands which post used which tag in which hour. The figures are taken from
everything that has landed, so a record counts in its hour however late it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.streaming.records import clean_post_records

HOUR = 3600


def tag_uses(messages: DataFrame) -> DataFrame:
    """(``hour``, ``ind``, ``tag``) of good post records: the UTC hour of sending and the tags, trimmed, none empty."""
    posts = clean_post_records(messages, keep=("sent_at",)).where(F.col("ind").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_micros("sent_at") / (HOUR * 1_000_000)) * HOUR)
    tags = F.transform(F.split("tag_list", ","), lambda t: F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))
    rows = posts.select(hour.alias("hour"), "ind", F.explode(F.array_distinct(tags)).alias("tag"))
    return rows.where(F.col("tag") != "")


def trending_tags(uses: DataFrame, k: int = 10, hours: int = 24, since: dt.datetime | None = None) -> DataFrame:
    """The ``k`` tags that most posts used, for every window of ``hours`` hours that starts at a whole hour.

    Of equally frequent tags the first in code point order comes first. With ``since``
    only windows that start then or later are built, so an hourly run reads one window's rows.
    """
    if since is not None:
        uses = uses.where(F.col("hour") >= F.lit(since))
    # The windows of a post and tag are put together before they are counted, so each counts a post once.
    start = F.unix_seconds("hour")
    windows = F.sequence(start - (hours - 1) * HOUR, start, F.lit(HOUR))
    used = uses.select("ind", "tag", "hour").distinct().groupBy("ind", "tag").agg(F.collect_list(windows).alias("windows"))
    counts = used.select("tag", F.explode(F.array_distinct(F.flatten("windows"))).alias("start"))
    counts = counts.groupBy("start", "tag").agg(F.count("*").alias("posts"))
    if since is not None:
        counts = counts.where(F.timestamp_seconds("start") >= F.lit(since))
    first = Window.partitionBy("start").orderBy(F.col("posts").desc(), "tag")
    ranked = counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return ranked.select(F.timestamp_seconds("start").alias("window_start"), "rank", "tag", "posts")
