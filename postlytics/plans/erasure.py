"""Erasing posters who ask for it from the landed tables.

A post belongs to a poster if any source or landed row of its number carries their
name. All its landed rows go, its location and user included; other rows stay as
they are. The clean tables lose the posts with their next refresh.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.schemas import KEY_FIELDS

#: What the poster name holds where the service did not know it.
NO_NAME = "User Info Error"


def trimmed(text: Column | str) -> Column:
    """Text without Unicode white space at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _named(posts: DataFrame) -> DataFrame:
    rows = posts.select(F.col(KEY_FIELDS["pin"]).alias("ind"), trimmed("poster_name").alias("name"))
    return rows.where(F.col("name") != NO_NAME)


def busiest_poster(posts: DataFrame) -> DataFrame:
    """The one ``name`` with the most rows; of several, the first in code point order."""
    counts = _named(posts).groupBy("name").agg(F.count("*").alias("rows"))
    return counts.orderBy(F.col("rows").desc(), "name").limit(1).select("name")


def posts_of(names: DataFrame | Iterable[str], *posts: DataFrame) -> DataFrame:
    """The distinct post numbers (``ind``) that any row of ``posts`` gives to one of the ``names``."""
    rows = reduce(DataFrame.union, (_named(p) for p in posts))
    if not isinstance(names, DataFrame):
        names = rows.sparkSession.createDataFrame([(n,) for n in names], "name string")
    wanted = names.select(trimmed("name").alias("name"))
    return rows.join(wanted, "name", "left_semi").select("ind").distinct()


def without_posts(landed: Mapping[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The landed tables without the rows of the ``erased`` post numbers."""
    return {
        feed: rows.join(erased.withColumnRenamed("ind", KEY_FIELDS[feed]), KEY_FIELDS[feed], "left_anti").select(*rows.columns)
        for feed, rows in landed.items()
    }


def removed_rows(landed: Mapping[str, DataFrame], erased: DataFrame) -> DataFrame:
    """How many rows each erased post number had in each landed table; numbers without any are left out."""
    counts = [
        rows.groupBy(F.col(KEY_FIELDS[feed]).alias("ind")).agg(F.count("*").alias(f"{feed}_rows")).join(erased, "ind", "left_semi")
        for feed, rows in landed.items()
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return together.groupBy("ind").agg(
        *(F.coalesce(F.sum(f"{feed}_rows"), F.lit(0)).alias(f"{feed}_rows") for feed in landed)
    )


ERASE_BUSIEST_POSTER_SQL = """
WITH n AS (
  SELECT "index" AS ind, regexp_replace(poster_name, '^\\s+|\\s+$', '', 'g') AS name, true AS landed FROM pin_landed
  UNION ALL SELECT "index", regexp_replace(poster_name, '^\\s+|\\s+$', '', 'g'), false FROM pin_source),
b AS (SELECT name FROM n WHERE landed AND name <> 'User Info Error' GROUP BY name ORDER BY COUNT(*) DESC, name LIMIT 1),
e AS (SELECT DISTINCT ind FROM n JOIN b USING (name)),
r AS (SELECT "index" AS ind, 1 AS p, 0 AS g, 0 AS u FROM pin_landed
  UNION ALL SELECT ind, 0, 1, 0 FROM geo_landed UNION ALL SELECT ind, 0, 0, 1 FROM user_landed)
SELECT ind, CAST(SUM(p) AS BIGINT) AS pin_rows, CAST(SUM(g) AS BIGINT) AS geo_rows, CAST(SUM(u) AS BIGINT) AS user_rows
FROM r JOIN e USING (ind) GROUP BY ind
"""
