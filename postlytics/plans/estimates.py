"""Reports answered with mergeable sketches: distinct counts, quantiles and heavy hitters.

Each sketch is built per task and merged in a small shuffle, so the cost of a
group does not depend on how many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.cleaning import CLEAN_TABLES_SQL
from postlytics.operators.quantiles import approx_quantiles


def approx_distinct_posters_by_country(posts: DataFrame, geo: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL poster names per country of joined posts (HyperLogLog++).

    Distinct counts ignore multiplicity, so both sides are reduced to distinct
    (post, poster) and (post, country) pairs before the join.
    """
    names = posts.select("ind", "poster_name").dropDuplicates()
    places = geo.select("ind", "country").dropDuplicates()
    return names.join(places, "ind").groupBy("country").agg(
        F.approx_count_distinct("poster_name", rsd).alias("posters")
    )


def approx_follower_quartiles_by_category(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate first, second and third quartile of follower counts per category."""
    return approx_quantiles(posts, ["category"], "follower_count", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, accuracy)


def approx_median_followers_by_category(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median follower count per category; rank error at most ``n / accuracy``."""
    return approx_quantiles(posts, ["category"], "follower_count", {"median": 0.5}, accuracy)


def _rank_value_sql(q: float) -> str:
    return f"MIN(follower_count) FILTER (WHERE r = CAST(CEIL(n * {q}) AS BIGINT))"


APPROX_MEDIAN_FOLLOWERS_BY_CATEGORY_SQL = f"""{CLEAN_TABLES_SQL},
v AS (SELECT category, follower_count, ROW_NUMBER() OVER (PARTITION BY category ORDER BY follower_count) AS r,
        COUNT(follower_count) OVER (PARTITION BY category) AS n FROM posts)
SELECT category, {_rank_value_sql(0.5)} AS median FROM v GROUP BY category
"""

APPROX_FOLLOWER_QUARTILES_BY_CATEGORY_SQL = f"""{CLEAN_TABLES_SQL},
v AS (SELECT category, follower_count, ROW_NUMBER() OVER (PARTITION BY category ORDER BY follower_count) AS r,
        COUNT(follower_count) OVER (PARTITION BY category) AS n FROM posts)
SELECT category, {_rank_value_sql(0.25)} AS q1, {_rank_value_sql(0.5)} AS q2, {_rank_value_sql(0.75)} AS q3
FROM v GROUP BY category
"""


def approx_top_posters(posts: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Up to ``k`` posters with the most rows, estimated in one pass that tracks ``tracked`` names per task."""
    top = posts.where(F.col("poster_name").isNotNull()).agg(F.expr(f"approx_top_k(poster_name, {k}, {tracked})").alias("top"))
    rows = top.select(F.inline("top")).toDF("poster_name", "rows")
    return rows.orderBy(F.col("rows").desc(), F.col("poster_name").asc())
