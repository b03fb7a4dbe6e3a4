"""Ingestion: extracting the service database, publishing messages, refreshing clean tables.

``full_refresh`` is the daily job: it re-reads every landed record of the
three feeds with declared schemas, cleans them and replaces the three clean
tables. Each step is a narrow projection, so the job scans each feed once and
writes without a shuffle.
"""

from __future__ import annotations

import inspect
import time
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.operators.cleaning import CLEANERS
from postlytics.operators.envelopes import publish_keyed, publish_topic
from postlytics.operators.relational import slice_by_key
from postlytics.schemas import CLEAN_TABLES, FEEDS, KEY_FIELDS
from postlytics.sources.catalog import save_table
from postlytics.sources.jdbc import read_jdbc


def run_with_retries(job: Callable[[], DataFrame], retries: int = 2, wait_s: float = 120.0) -> DataFrame:
    """Run ``job``; on failure run the whole job again, up to ``retries`` more times, ``wait_s`` apart.

    What Spark rejects before it runs, such as a misspelt path, fails at once.
    """
    for attempt in range(retries + 1):
        try:
            return job()
        except AnalysisException:
            raise
        except Exception:
            if attempt == retries:
                raise
            time.sleep(wait_s)
    raise RuntimeError("unreachable")


# Within each written file, rows are ordered by the column the reports filter
# or join on, so Parquet row-group statistics let range filters skip data.
# The sort is per partition: no shuffle is added.
SORT_KEYS = {"pin": ("ind",), "geo": ("timestamp",), "user": ("date_joined",)}


def full_refresh(spark: SparkSession, landed: Mapping[str, DataFrame], table_root: str) -> DataFrame:
    """Clean the landed feeds and replace ``pin_clean``, ``geo_clean`` and ``user_clean`` under ``table_root``.

    Returns one row per table with the rows written. Timestamps are stored as
    microsecond instants (UTC), so readers get row-group statistics on them.
    Running it twice on the same input writes identical tables.
    """
    key = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        counts = []
        for feed in FEEDS:
            name = CLEAN_TABLES[feed]
            path = f"{table_root.rstrip('/')}/{name}"
            cleaned = CLEANERS[feed](landed[feed]).sortWithinPartitions(*SORT_KEYS[feed])
            save_table(cleaned, name, path)
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def read_clean_tables(spark: SparkSession, table_root: str) -> dict[str, DataFrame]:
    """The three clean tables written by ``full_refresh``."""
    return {feed: spark.read.parquet(f"{table_root.rstrip('/')}/{CLEAN_TABLES[feed]}") for feed in FEEDS}


def extract_jdbc(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read the three source tables of the service database in parallel post-number ranges."""
    return {
        feed: read_jdbc(spark, url, table, KEY_FIELDS[feed], partitions, properties=properties)
        for feed, table in tables.items()
    }


def topic_messages_of(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One unkeyed topic message per source row of every feed."""
    parts = [publish_topic(sources[feed], feed, KEY_FIELDS[feed]) for feed in FEEDS if feed in sources]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def keyed_messages_of(sources: Mapping[str, DataFrame], key_column: str | None = None) -> DataFrame:
    """One keyed-stream message per source row of every feed."""
    parts = [
        publish_keyed(sources[feed], feed, KEY_FIELDS[feed], partition_key=key_column)
        for feed in FEEDS
        if feed in sources
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_messages(messages: DataFrame, path: str, by: str, kafka_options: Mapping[str, str] | None = None) -> None:
    """Send messages to a broker when ``kafka_options`` are given, else write them offline.

    Topic messages go out without a key, keyed-stream messages with their partition key.

    Offline, messages go to Parquet files partitioned by ``by`` (topic or stream)
    in a folder that must not exist yet.
    """
    if kafka_options:
        keyed = "partition_key" in messages.columns
        key = [F.col("partition_key").alias("key")] if keyed else []
        (
            messages.select(F.col(by).alias("topic"), *key, F.col("data" if keyed else "payload").alias("value"))
            .write.format("kafka")
            .options(**dict(kafka_options))
            .save()
        )
        return
    messages.write.partitionBy(by).parquet(path)


def send_messages(messages: DataFrame, sender: Callable[[Iterable[Row]], None]) -> None:
    """Hand each partition's messages to ``sender`` on the executors (for example an HTTP client).

    Every task sends its own rows, so sending scales with the cluster. A task
    that fails is retried and sends its rows again: delivery is at least once.
    """
    messages.foreachPartition(sender)


def topic_partition_scan(pin_landed: DataFrame, partitions: list[int] | None = None) -> DataFrame:
    """Landed post records of the chosen topic partitions only (all by default)."""
    if partitions is None:
        return pin_landed
    return pin_landed.where(F.col("partition").isin([int(p) for p in partitions]))


def post_page_slice(pin_source: DataFrame, offset: int = 0, n: int = 1000) -> DataFrame:
    """Rows ``offset+1`` to ``offset+n`` of the source posts in post-number order."""
    return slice_by_key(pin_source.select("index", "title", "poster_name"), "index", offset, n)


POST_PAGE_SLICE_SQL = """
SELECT "index", title, poster_name FROM pin_source ORDER BY "index" LIMIT 1000 OFFSET 0
"""


def report_on_clean_tables(spark: SparkSession, table_root: str, report: Callable[..., DataFrame], **options) -> DataFrame:
    """Run a report function on the clean tables ``full_refresh`` wrote under ``table_root``.

    The report's ``posts``, ``geo`` and ``users`` parameters are filled with the
    stored tables, so the daily refresh pays for parsing once and the reports
    read typed columns, with row-group statistics for their filters.
    """
    tables = read_clean_tables(spark, table_root)
    by_name = {"posts": tables["pin"], "geo": tables["geo"], "users": tables["user"]}
    params = inspect.signature(report).parameters
    args = {name: by_name[name] for name in params if name in by_name}
    return report(**args, **options)
