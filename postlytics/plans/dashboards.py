"""Figures that feed dashboards: the report cube, poster retention, growth by market, related posts.

Repeated deliveries are reduced to distinct values before any join, unless a
report counts joined rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import age_group, utc_month_start, utc_year
from postlytics.operators.cleaning import CLEAN_TABLES_SQL
from postlytics.operators.nearest import nearest_on_sphere
from postlytics.operators.relational import bag_join_count
from postlytics.operators.similar_sets import most_similar
from postlytics.plans.reports import AGE_GROUP_SQL

CUBE = ("country", "category", "age_group", "post_year")
#: In place of a subset's number: the row counts in every subset.
EVERY = -1


def _inside(number: int) -> Column:
    """Whether the subset of a row includes dimension ``number``: one bit stands for each."""
    return F.col("subset").bitwiseAND(F.lit(1 << number)) != 0


def _in_subsets(cells: DataFrame, dims: Sequence[str], subsets: Column) -> DataFrame:
    """Each row once per number in ``subsets``, without the values of dimensions outside that subset."""
    rows = cells.withColumn("subset", F.explode(subsets))
    return rows.withColumns({d: F.when(_inside(i), F.col(d)) for i, d in enumerate(dims)})


def _all_subsets(dims: Sequence[str]) -> Column:
    return F.array(*(F.lit(n) for n in range(2 ** len(dims))))


def _counted_by_subset(rows: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Distinct posts and posters and most followers per group of every subset of ``dims``.

    A post or poster with one cell of the cube counts once in all of that cell's groups, so it
    stays under ``EVERY``. Only those with several cells are spread over the subsets,
    where their groups may coincide. None has more rows than the cube has cells.
    """
    # Nearly every post has one row and a poster. It is counted in that poster's row, so it need not be shuffled by itself.
    along = F.col("poster_name").isNotNull() & (F.count("*").over(Window.partitionBy("ind")) == 1)
    rows = rows.withColumn("posts", along.cast("int"))
    # Any other post gets a row of its own, with no poster, beside the row of its poster.
    own = F.when(F.col("posts") == 1, F.array(F.lit(None))).otherwise(F.array(F.lit(None), "ind"))
    rows = rows.withColumn("post", F.explode(own)).withColumn("poster", F.when(F.col("post").isNull(), F.col("poster_name")))
    rows = rows.where(F.col("post").isNotNull() | F.col("poster").isNotNull())
    cells = rows.groupBy("post", "poster", *dims).agg(F.sum("posts").alias("posts"), F.max("followers").alias("followers"))
    cells = cells.withColumn("cells", F.count("*").over(Window.partitionBy("post", "poster")))
    subsets = F.when(F.col("cells") == 1, F.array(F.lit(EVERY))).otherwise(_all_subsets(dims))
    group = Window.partitionBy("post", "poster", "subset", *dims).orderBy("subset")
    groups = _in_subsets(cells, dims, subsets).withColumn("first", F.row_number().over(group) == 1)
    return groups.groupBy("subset", *dims).agg(
        (F.sum("posts") + F.count(F.when(F.col("first"), F.col("post")))).alias("posts"),
        F.count(F.when(F.col("first"), F.col("poster"))).alias("posters"), F.max("followers").alias("max_followers"),
    )


def post_report_cube(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct posts and posters and the largest follower count for every subset of the dimensions in ``CUBE``.

    ``grouped_by`` names the subset, empty for the grand total. Dimensions outside it are
    NULL, and so is the group of rows whose value is NULL. All three records of a post must exist.
    """
    named = posts.groupBy("ind", "category", "poster_name").agg(F.max("follower_count").alias("followers"))
    places = geo.select("ind", "country", utc_year("timestamp").alias("post_year")).distinct()
    ages = users.select("ind", age_group("age").alias("age_group")).distinct()
    counts = _counted_by_subset(named.join(places, "ind").join(ages, "ind"), CUBE)
    subsets = F.when(F.col("subset") == EVERY, _all_subsets(CUBE)).otherwise(F.array("subset"))
    cube = _in_subsets(counts, CUBE, subsets).groupBy("subset", *CUBE).agg(
        F.sum("posts").alias("posts"), F.sum("posters").alias("posters"), F.max("max_followers").alias("max_followers")
    )
    names = F.concat_ws(",", *(F.when(_inside(i), F.lit(d)) for i, d in enumerate(CUBE)))
    return cube.select(names.alias("grouped_by"), *CUBE, "posts", "posters", "max_followers")


POST_REPORT_CUBE_SQL = f"""{CLEAN_TABLES_SQL},
j AS (SELECT p.ind, p.poster_name, p.follower_count, g.country, p.category, {AGE_GROUP_SQL} AS age_group,
        CAST(year(g."timestamp") AS INTEGER) AS post_year
      FROM posts p JOIN geo g ON p.ind = g.ind JOIN users u ON p.ind = u.ind)
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(age_group) = 0 THEN 'age_group' END, CASE WHEN grouping(post_year) = 0 THEN 'post_year' END) AS grouped_by,
  country, category, age_group, post_year,
  COUNT(DISTINCT ind) AS posts, COUNT(DISTINCT poster_name) AS posters, MAX(follower_count) AS max_followers
FROM j GROUP BY CUBE (country, category, age_group, post_year) HAVING COUNT(*) > 0
"""


def poster_retention_cohorts(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Posters of each first posting month that post again so many months later, and their share of the cohort.

    Months are UTC calendar months; posts without a poster or a time drop.
    """
    named = posts.where(F.col("poster_name").isNotNull()).select("ind", "poster_name").distinct()
    months = geo.where(F.col("timestamp").isNotNull()).select("ind", utc_month_start("timestamp").alias("month")).distinct()
    # A poster's distinct months are few, however many posts they have.
    active = named.join(months, "ind").groupBy("poster_name").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")
    )
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", later.cast("int").alias("months_since")
    ).agg(F.count("*").alias("posters"))
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("posters").alias("size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "posters", (F.col("posters") / F.col("size")).alias("share")
    )


POSTER_RETENTION_COHORTS_SQL = f"""{CLEAN_TABLES_SQL},
m AS (SELECT DISTINCT p.poster_name, CAST(date_trunc('month', g."timestamp") AS DATE) AS month
      FROM posts p JOIN geo g ON p.ind = g.ind WHERE p.poster_name IS NOT NULL AND g."timestamp" IS NOT NULL),
f AS (SELECT poster_name, MIN(month) AS cohort_month FROM m GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, COUNT(*) AS posters,
  COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM f AS whole WHERE whole.cohort_month = f.cohort_month) AS share
FROM m JOIN f USING (poster_name) GROUP BY 1, 2
"""


def category_growth_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined posts per country, category and UTC post year, with the calendar year before and the change."""
    years = geo.where(F.col("timestamp").isNotNull()).select("ind", "country", utc_year("timestamp").alias("post_year"))
    counts = bag_join_count(posts, years, left_by=["category"], right_by=["country", "post_year"], name="posts")
    # Each count also goes to the year after as its previous one, so no join has to match NULLs.
    none = F.lit(0).cast("long")
    before = counts.select("country", "category", F.col("post_year") + 1, none, F.col("posts"), F.lit(False))
    both = counts.select("country", "category", "post_year", "posts", none.alias("previous_posts"), F.lit(True).alias("own"))
    both = both.union(before).groupBy("country", "category", "post_year").agg(
        F.sum("posts").alias("posts"), F.sum("previous_posts").alias("previous_posts"), F.bool_or("own").alias("own")
    )
    return both.where("own").drop("own").withColumn("change", F.col("posts") - F.col("previous_posts"))


CATEGORY_GROWTH_BY_COUNTRY_SQL = f"""{CLEAN_TABLES_SQL},
c AS (SELECT g.country, p.category, CAST(year(g."timestamp") AS INTEGER) AS post_year, COUNT(*) AS posts
      FROM posts p JOIN geo g ON p.ind = g.ind WHERE g."timestamp" IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.*, coalesce(b.posts, 0) AS previous_posts, c.posts - coalesce(b.posts, 0) AS change
FROM c LEFT JOIN c AS b ON b.country IS NOT DISTINCT FROM c.country AND b.category IS NOT DISTINCT FROM c.category
  AND b.post_year = c.post_year - 1
"""


def related_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` other posts for every post, chosen for the tags they share.

    ``similarity`` is the number of tags two posts share by the number of different tags
    they have together. Rows of one post number are one post with the tags of all of them.
    """
    tag = F.explode(F.split("tag_list", ","))
    tags = posts.where(F.col("ind").isNotNull()).select("ind", "tag_list").distinct().select("ind", tag.alias("tag"))
    tags = tags.select("ind", F.regexp_replace("tag", r"(?U)^\s+|\s+$", "").alias("tag")).where(F.col("tag") != "")
    sets = tags.groupBy("ind").agg(F.collect_set("tag").alias("tags"))
    return most_similar(sets, "ind", "tags", k).withColumnRenamed("related", "related_ind")


def nearby_posts(geo: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other posts made nearest to every post, from landed location rows, with the great-circle distance."""
    return nearest_on_sphere(geo, "ind", k).withColumnRenamed("near", "near_ind")
