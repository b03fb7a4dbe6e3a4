"""Landed JSON-lines files and tables in a caller-named format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    corrupt_column: str | None = None,
) -> DataFrame:
    """All JSON-lines files matching ``path`` (a folder or a glob) as one table.

    Pass ``schema`` in production: without it Spark reads every file once more
    to infer types, and a field can change type with the files read. With
    ``corrupt_column`` a malformed line stays visible as a row holding its text.
    """
    reader = spark.read
    if schema is not None:
        if corrupt_column:
            schema = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.schema(schema)
    if corrupt_column:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def read_topic(
    spark: SparkSession,
    root: str,
    topic: str,
    schema: T.StructType,
    partitions: Iterable[int] | None = None,
) -> DataFrame:
    """Landed records of one topic from ``<root>/<topic>/partition=<n>/``.

    ``partition`` comes from the folder names. ``partitions`` limits the read to
    those topic partitions; the filter prunes whole folders before any file is
    opened. The default reads every partition.
    """
    if "partition" not in schema.fieldNames():
        schema = T.StructType(list(schema.fields) + [T.StructField("partition", T.IntegerType())])
    path = f"{root.rstrip('/')}/{topic}"
    df = spark.read.schema(schema).option("basePath", path).json(path)
    if partitions is not None:
        df = df.where(F.col("partition").isin([int(p) for p in partitions]))
    return df


def read_named_format(
    spark: SparkSession,
    path: str,
    fmt: str,
    options: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A stored table in the format the caller names (``parquet``, ``orc``, ``json``, ``delta``...).

    Versioned formats return their latest version unless ``options`` ask for
    another. A format whose package is not on the classpath raises Spark's own
    error naming the missing source.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**dict(options))
    return reader.load(path)
