"""Landing topic and keyed-stream records as JSON-lines files, restartable from checkpoints.

Each good record is written as the compact JSON text of its value object
(parsing it gives back the record as sent), one line per record, under
``<root>/<topic>/partition=<n>/`` (or ``<root>/<stream>/``).
The file sink keeps a log of committed files next to the data, so a restart
on the same checkpoint lands nothing twice, and readers of the folder see
only committed files. Corrupt messages go to their own quarantine sink.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators.cleaning import CLEAN_COLUMNS
from postlytics.operators.envelopes import decode_keyed, decode_topic, record_fields
from postlytics.schemas import CLEAN, CLEAN_TABLES, RAW, STREAMS
from postlytics.streaming.sinks import with_trigger


def land_topic(
    decoded: DataFrame,
    root: str,
    topic: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Continuously append the good records of ``topic`` under ``<root>/<topic>/partition=<n>/``."""
    good = decoded.where(~F.col("corrupt") & (F.col("topic") == topic)).select("value", "partition")
    writer = (
        good.writeStream.format("text")
        .partitionBy("partition")
        .option("checkpointLocation", checkpoint)
        .queryName(f"land_{topic}")
    )
    return with_trigger(writer, available_now, interval).start(f"{root.rstrip('/')}/{topic}")


def quarantine(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Continuously append corrupt messages, with all their metadata, to a Parquet table."""
    bad = decoded.where(F.col("corrupt")).drop("value", "ind", "record_no", "corrupt")
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start(path)


def land_topics(
    messages: DataFrame,
    root: str,
    checkpoint_root: str,
    topics: Iterable[str],
    quarantine_path: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start one landing query per topic and one quarantine query over the message stream.

    Against a broker each query subscribes to its own topic only; the topic
    filter does the same over a shared message folder.
    """
    decoded = decode_topic(messages)
    cp = checkpoint_root.rstrip("/")
    queries = [land_topic(decoded, root, t, f"{cp}/{t}", available_now, interval) for t in topics]
    if quarantine_path:
        queries.append(quarantine(decoded, quarantine_path, f"{cp}/_quarantine", available_now, interval))
    return queries


def land_keyed_streams(
    messages: DataFrame,
    root: str,
    checkpoint_root: str,
    streams: Iterable[str],
    quarantine_path: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start one landing query per keyed stream (``<root>/<stream>/``) and one quarantine query."""
    decoded = decode_keyed(messages)
    cp = checkpoint_root.rstrip("/")
    queries = []
    for stream in streams:
        good = decoded.where(~F.col("corrupt") & (F.col("stream_name") == stream)).select("value")
        writer = good.writeStream.format("text").option("checkpointLocation", f"{cp}/{stream}")
        queries.append(with_trigger(writer, available_now, interval).start(f"{root.rstrip('/')}/{stream}"))
    if quarantine_path:
        bad = decoded.where(F.col("corrupt")).drop("value", "ind", "corrupt")
        writer = bad.writeStream.format("parquet").option("checkpointLocation", f"{cp}/_quarantine")
        queries.append(with_trigger(writer, available_now, interval).start(quarantine_path))
    return queries


def keyed_clean_records(messages: DataFrame, feed: str) -> DataFrame:
    """Good records of one feed's keyed stream, cleaned as landed rows are, with their place in the stream."""
    place = ["stream_name", "shard_id", "sequence_number"]
    records = decode_keyed(messages.where(F.col("stream_name") == STREAMS[feed])).where(~F.col("corrupt"))
    return record_fields(records.select(*place, "value"), RAW[feed]).select(*place, *CLEAN_COLUMNS[feed]())


def clean_keyed_streams(
    messages: DataFrame,
    root: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start one query per keyed stream that appends its clean records to the clean table under ``root``.

    A fourth query sets corrupt messages aside in ``<root>/quarantine``. Each sink logs
    its committed files, so a restart repeats and loses nothing in any of the tables.
    """
    tables = {CLEAN_TABLES[feed]: keyed_clean_records(messages, feed) for feed in STREAMS}
    tables["quarantine"] = decode_keyed(messages).where(F.col("corrupt")).drop("value", "ind", "corrupt")
    queries = []
    for name, rows in tables.items():
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
        queries.append(with_trigger(writer, available_now, interval).start(f"{root.rstrip('/')}/{name}"))
    return queries


def read_clean_keyed_tables(spark: SparkSession, root: str) -> DataFrame:
    """The clean tables that ``clean_keyed_streams`` fills, in one: columns of other tables than the row's are NULL."""
    place = T.StructType([T.StructField(c, T.StringType()) for c in ("stream_name", "shard_id", "sequence_number")])
    parts = []
    for feed, table in CLEAN_TABLES.items():
        rows = spark.read.schema(T.StructType(place.fields + CLEAN[feed].fields)).parquet(f"{root.rstrip('/')}/{table}")
        if feed == "geo":
            pair = [F.get("coordinates", F.lit(i)).alias(name) for i, name in enumerate(("latitude", "longitude"))]
            rows = rows.select(*place.names, "ind", "country", *pair, "timestamp")
        parts.append(rows)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def await_all(queries: Iterable[StreamingQuery] | StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for every query to finish (for ``availableNow`` runs), raising the first failure."""
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    for q in queries:
        if timeout_s is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()
