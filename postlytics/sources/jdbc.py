"""Parallel reads of the service database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    bounds: tuple[int, int] | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every row and column of ``table`` in ``partitions`` parallel key ranges.

    Spark splits ``[lower, upper]`` of ``key`` into equal strides, one query per
    task; the first and last strides are open-ended, so rows outside the bounds
    and gaps in the key are still read exactly once. Without ``bounds`` a single
    small query fetches the key's minimum and maximum first.
    """
    props = dict(properties or {})
    if bounds is None:
        # Quoted as the database at hand wants it; ``index`` is a reserved word in some.
        name = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(key)
        probe = f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) key_bounds"
        row = spark.read.jdbc(url, probe, properties=props).first()
        lo, hi = (row["lo"], row["hi"]) if row is not None else (None, None)
        bounds = (int(lo or 0), int(hi or 0))
    lower, upper = bounds
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=max(upper, lower + 1),
        numPartitions=max(1, partitions),
        properties=props,
    )
