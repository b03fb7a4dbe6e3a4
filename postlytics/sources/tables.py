"""Reading the service's tables from a folder of Parquet tables.

A folder holds one table per name, ``<name>.parquet`` (a file or a folder of
files). Every read passes a declared schema, so no inference pass runs and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postlytics import schemas as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_source(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The service database table of one feed (``pin``, ``geo`` or ``user``)."""
    return read_table(spark, root, f"{feed}_source", S.RAW[feed])


def read_landed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Landed records of one feed, with the topic partition they came from."""
    return read_table(spark, root, f"{feed}_landed", S.LANDED[feed])


def read_messages(spark: SparkSession, root: str, keyed: bool = False) -> DataFrame:
    """Topic traffic, or keyed-stream traffic when ``keyed``, as a batch table."""
    if keyed:
        return read_table(spark, root, "stream_messages", S.STREAM_MESSAGES)
    return read_table(spark, root, "topic_messages", S.TOPIC_MESSAGES)


def table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table as a streaming DataFrame over its files.

    New files under the table's path arrive as new micro-batches, and the
    query's checkpoint records which files were read, so a restart resumes
    where it stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_file(spark, path):
        # A table stored as one file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def message_stream(
    spark: SparkSession,
    root: str,
    keyed: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic or keyed-stream traffic as a streaming DataFrame; the table's files stand in for the broker."""
    if keyed:
        return table_stream(spark, root, "stream_messages", S.STREAM_MESSAGES, max_files_per_trigger)
    return table_stream(spark, root, "topic_messages", S.TOPIC_MESSAGES, max_files_per_trigger)


def source_stream(spark: SparkSession, root: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of one source table as they come in."""
    return table_stream(spark, root, f"{feed}_source", S.RAW[feed], max_files_per_trigger)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder of files."""
    files = spark.read.format("binaryFile").load(path).select("path").inputFiles()
    target = path.rstrip("/")
    return len(files) == 1 and files[0].rstrip("/").endswith(target.split(":", 1)[-1])
