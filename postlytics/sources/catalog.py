"""Naming tables for SQL and replacing stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a session view under its key, for ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Replace the data and schema of an unpartitioned table stored at ``path``.

    The table is also registered in the session catalog under ``name``. An
    explicit location keeps the data where the caller wants it and lets a
    later session overwrite it again.
    """
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("path", path)
        .saveAsTable(name)
    )


def load_tables(spark, names, database: str | None = None) -> dict[str, DataFrame]:
    """Read catalog tables by name (optionally qualified by ``database``)."""
    prefix = f"{database}." if database else ""
    return {name: spark.table(prefix + name) for name in names}
