"""Intermediate results that several steps read, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlytics.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    The files lie in a new folder under the cluster's shared checkpoint folder,
    so they survive lost executors, later steps do not compute ``df`` again, and
    the planner knows the table's true size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
