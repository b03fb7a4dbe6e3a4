"""Reports over the clean post, location and user tables.

Every function takes clean DataFrames (``posts``, ``geo``, ``users``) and
returns a lazy DataFrame. Joins keep bag semantics: a post delivered m times
on one side and n times on the other weighs m*n. The bag joins aggregate each
side per post number before joining (see ``operators.relational``), so no
report ever materialises those m*n rows, and a hot grouping key (a country or
poster with a large share of the rows) is absorbed by partial aggregation.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the landed
tables, as an independent check of the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import (
    age_group,
    follower_tier,
    in_years,
    iso_day_of_week,
    utc_hour,
    utc_month_start,
    utc_year,
)
from postlytics.operators.cleaning import CLEAN_TABLES_SQL
from postlytics.operators.quantiles import lower_quantile
from postlytics.operators.relational import (
    bag_join_count,
    bag_join_max,
    bag_join_values,
    dense_rank_within,
    top_k,
    top_per_group,
)
from postlytics.session import checkpoint_root


def _with_age_group(users: DataFrame) -> DataFrame:
    return users.select("ind", age_group("age").alias("age_group"))


# ---------------------------------------------------------------- categories


def top_country_categories(posts: DataFrame, geo: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (country, category) pairs over all joined posts.

    ``most_pop_cat`` counts joined rows with a non-NULL category, so a NULL
    category group counts 0. Ties are broken by country, then category,
    ascending with NULLs last.
    """
    counts = bag_join_count(
        posts, geo, left_by=["category"], right_by=["country"], left_weight="category", name="most_pop_cat"
    )
    order = [F.col("most_pop_cat").desc(), F.col("country").asc_nulls_last(), F.col("category").asc_nulls_last()]
    return top_k(counts, order, k).select("category", "country", "most_pop_cat")


TOP_COUNTRY_CATEGORIES_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p.category, g.country, COUNT(p.category) AS most_pop_cat
FROM posts p JOIN geo g ON p.ind = g.ind
GROUP BY g.country, p.category
ORDER BY most_pop_cat DESC, g.country ASC NULLS LAST, p.category ASC NULLS LAST
LIMIT 10
"""


def category_counts_by_year(posts: DataFrame, geo: DataFrame, first: int = 2018, last: int = 2023) -> DataFrame:
    """Joined posts with a category per category and UTC post year within ``[first, last]``."""
    years = geo.where(in_years("timestamp", first, last)).select("ind", utc_year("timestamp").alias("post_year"))
    counts = bag_join_count(
        posts, years, left_by=["category"], right_by=["post_year"], left_weight="category", name="yearly_post"
    )
    return counts.select("category", "post_year", "yearly_post").orderBy(
        F.col("yearly_post").desc(), F.col("post_year").desc()
    )


CATEGORY_COUNTS_BY_YEAR_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p.category, CAST(year(g."timestamp") AS INTEGER) AS post_year, COUNT(p.category) AS yearly_post
FROM posts p JOIN geo g ON p.ind = g.ind
WHERE year(g."timestamp") BETWEEN 2018 AND 2023
GROUP BY p.category, year(g."timestamp")
ORDER BY yearly_post DESC, post_year DESC
"""


def top_category_per_age_group(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Most frequent category per user age group, ties kept; ``rank`` is always 1.

    A NULL category counts 0 and so wins only in a group without categories.
    """
    counts = bag_join_count(
        posts, _with_age_group(users), left_by=["category"], right_by=["age_group"],
        left_weight="category", name="cat_count",
    )
    best = top_per_group(counts, ["age_group"], "cat_count")
    return best.select("age_group", "category", "cat_count", F.lit(1).alias("rank"))


AGE_GROUP_SQL = """CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 35 THEN '25-35'
  WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age > 50 THEN '50+' END"""

TOP_CATEGORY_PER_AGE_GROUP_SQL = f"""{CLEAN_TABLES_SQL},
counts AS (
  SELECT {AGE_GROUP_SQL} AS age_group, p.category, COUNT(p.category) AS cat_count
  FROM users u JOIN posts p ON u.ind = p.ind
  GROUP BY 1, 2),
ranked AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY age_group ORDER BY cat_count DESC) AS r FROM counts)
SELECT age_group, category, cat_count, CAST(1 AS INTEGER) AS rank FROM ranked WHERE r = 1
"""


def top_category_per_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Per country, every non-NULL category with the country's largest joined row count."""
    counts = bag_join_count(
        posts.where(F.col("category").isNotNull()), geo, left_by=["category"], right_by=["country"], name="cat_count"
    )
    return top_per_group(counts, ["country"], "cat_count").select("country", "category", "cat_count")


TOP_CATEGORY_PER_COUNTRY_SQL = f"""{CLEAN_TABLES_SQL},
counts AS (
  SELECT g.country, p.category, COUNT(*) AS cat_count
  FROM posts p JOIN geo g ON p.ind = g.ind WHERE p.category IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, RANK() OVER (PARTITION BY country ORDER BY cat_count DESC) AS r FROM counts)
SELECT country, category, cat_count FROM ranked WHERE r = 1
"""


def category_share_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined rows per (country, category) and their share of the country's rows; NULL countries drop."""
    counts = bag_join_count(
        posts, geo.where(F.col("country").isNotNull()), left_by=["category"], right_by=["country"], name="posts"
    )
    totals = counts.groupBy("country").agg(F.sum("posts").alias("_total"))
    return counts.join(totals, "country").select(
        "country", "category", "posts", (F.col("posts") / F.col("_total")).alias("share")
    )


CATEGORY_SHARE_BY_COUNTRY_SQL = f"""{CLEAN_TABLES_SQL},
counts AS (
  SELECT g.country, p.category, COUNT(*) AS posts
  FROM posts p JOIN geo g ON p.ind = g.ind WHERE g.country IS NOT NULL GROUP BY 1, 2)
SELECT country, category, posts, posts / SUM(posts) OVER (PARTITION BY country) AS share FROM counts
"""


def media_mix_by_category(posts: DataFrame) -> DataFrame:
    """Share of each media kind (image, video, story) within each category; NULLs form groups."""
    counts = posts.groupBy("category", "is_image_or_video").agg(F.count(F.lit(1)).alias("posts"))
    totals = counts.groupBy(F.col("category").alias("_c")).agg(F.sum("posts").alias("_total"))
    return counts.join(totals, F.col("category").eqNullSafe(F.col("_c"))).select(
        "category", "is_image_or_video", "posts", (F.col("posts") / F.col("_total")).alias("share")
    )


MEDIA_MIX_BY_CATEGORY_SQL = f"""{CLEAN_TABLES_SQL},
counts AS (SELECT category, is_image_or_video, COUNT(*) AS posts FROM posts GROUP BY 1, 2)
SELECT category, is_image_or_video, posts, posts / SUM(posts) OVER (PARTITION BY category) AS share FROM counts
"""


def follower_tier_distribution(posts: DataFrame) -> DataFrame:
    """Posts per follower tier within each category."""
    return posts.groupBy("category", follower_tier("follower_count").alias("tier")).agg(
        F.count(F.lit(1)).alias("posts")
    )


FOLLOWER_TIER_DISTRIBUTION_SQL = f"""{CLEAN_TABLES_SQL}
SELECT category,
  CASE WHEN follower_count IS NULL THEN 'unknown' WHEN follower_count < 1000 THEN 'small'
       WHEN follower_count < 100000 THEN 'medium' WHEN follower_count < 1000000 THEN 'large' ELSE 'huge' END AS tier,
  COUNT(*) AS posts
FROM posts GROUP BY 1, 2
"""


def tag_counts_by_category(posts: DataFrame) -> DataFrame:
    """Uses of each tag within each category; tags are the trimmed, non-empty comma-separated parts."""
    tags = posts.where(F.col("tag_list").isNotNull()).select(
        "category", F.explode(F.split("tag_list", ",")).alias("_raw")
    )
    tags = tags.select("category", F.regexp_replace("_raw", r"(?U)^\s+|\s+$", "").alias("tag")).where(F.col("tag") != "")
    return tags.groupBy("category", "tag").agg(F.count(F.lit(1)).alias("uses"))


TAG_COUNTS_BY_CATEGORY_SQL = f"""{CLEAN_TABLES_SQL},
parts AS (SELECT category, regexp_replace(unnest(string_split(tag_list, ',')), '^\\s+|\\s+$', '', 'g') AS tag
          FROM posts WHERE tag_list IS NOT NULL)
SELECT category, tag, COUNT(*) AS uses FROM parts WHERE tag <> '' GROUP BY 1, 2
"""


# ---------------------------------------------------------------- posters


def poster_followers_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Largest follower count of each (poster, country), most followed first, NULLs last."""
    best = bag_join_max(
        posts, geo, "follower_count", left_by=["poster_name"], right_by=["country"], name="total_followers"
    )
    return best.select("poster_name", "total_followers", "country").orderBy(F.col("total_followers").desc_nulls_last())


POSTER_FOLLOWERS_BY_COUNTRY_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p.poster_name, MAX(p.follower_count) AS total_followers, g.country
FROM posts p JOIN geo g ON p.ind = g.ind
GROUP BY p.poster_name, g.country
ORDER BY total_followers DESC NULLS LAST
"""


def top_poster_per_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """The most followed poster(s) of each country, ties kept; a country with only NULLs keeps them."""
    per_poster = bag_join_max(
        posts, geo, "follower_count", left_by=["poster_name"], right_by=["country"], name="total_followers"
    )
    best = top_per_group(per_poster, ["country"], "total_followers")
    return best.select("country", "poster_name", F.col("total_followers").alias("follower_count"))


TOP_POSTER_PER_COUNTRY_SQL = f"""{CLEAN_TABLES_SQL},
q AS (SELECT p.poster_name, MAX(p.follower_count) AS total_followers, g.country
      FROM posts p JOIN geo g ON p.ind = g.ind GROUP BY p.poster_name, g.country),
m AS (SELECT country, MAX(total_followers) AS best FROM q GROUP BY country)
SELECT q.country, q.poster_name, q.total_followers AS follower_count
FROM q JOIN m ON q.country IS NOT DISTINCT FROM m.country AND q.total_followers IS NOT DISTINCT FROM m.best
"""


def top_country_by_followers(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """One row: the country and follower count of the single most followed poster."""
    per_poster = bag_join_max(
        posts, geo, "follower_count", left_by=["poster_name"], right_by=["country"], name="total_followers"
    )
    order = [F.col("total_followers").desc_nulls_last(), F.col("country").asc_nulls_last()]
    return top_k(per_poster, order, 1).select("country", "total_followers")


TOP_COUNTRY_BY_FOLLOWERS_SQL = f"""{CLEAN_TABLES_SQL},
q AS (SELECT p.poster_name, MAX(p.follower_count) AS total_followers, g.country
      FROM posts p JOIN geo g ON p.ind = g.ind GROUP BY p.poster_name, g.country)
SELECT country, total_followers FROM q ORDER BY total_followers DESC NULLS LAST, country ASC NULLS LAST LIMIT 1
"""


def rank_posters_by_followers(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Dense rank of every poster within their country by largest follower count."""
    per_poster = bag_join_max(
        posts, geo, "follower_count", left_by=["poster_name"], right_by=["country"], name="total_followers"
    )
    ranked = dense_rank_within(per_poster, ["country"], "total_followers")
    return ranked.select("country", "poster_name", "total_followers", "rank")


RANK_POSTERS_BY_FOLLOWERS_SQL = f"""{CLEAN_TABLES_SQL},
q AS (SELECT p.poster_name, MAX(p.follower_count) AS total_followers, g.country
      FROM posts p JOIN geo g ON p.ind = g.ind GROUP BY p.poster_name, g.country)
SELECT country, poster_name, total_followers,
  CAST(DENSE_RANK() OVER (PARTITION BY country ORDER BY total_followers DESC NULLS LAST) AS INTEGER) AS rank
FROM q
"""


def poster_yearly_peak_followers(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Largest follower count of each poster per UTC post year (NULL poster and year are groups)."""
    years = geo.select("ind", utc_year("timestamp").alias("post_year"))
    return bag_join_max(
        posts, years, "follower_count", left_by=["poster_name"], right_by=["post_year"], name="max_followers"
    ).select("poster_name", "post_year", "max_followers")


POSTER_YEARLY_PEAK_FOLLOWERS_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p.poster_name, CAST(year(g."timestamp") AS INTEGER) AS post_year, MAX(p.follower_count) AS max_followers
FROM posts p JOIN geo g ON p.ind = g.ind GROUP BY 1, 2
"""


def poster_activity_summary(posts: DataFrame) -> DataFrame:
    """Per poster: landed rows, distinct posts, peak followers and distinct categories."""
    return posts.groupBy("poster_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ind").alias("posts"),
        F.max("follower_count").alias("max_followers"),
        F.countDistinct("category").alias("categories"),
    )


POSTER_ACTIVITY_SUMMARY_SQL = f"""{CLEAN_TABLES_SQL}
SELECT poster_name, COUNT(*) AS "rows", COUNT(DISTINCT ind) AS posts, MAX(follower_count) AS max_followers,
  COUNT(DISTINCT category) AS categories
FROM posts GROUP BY poster_name
"""


# ---------------------------------------------------------------- medians


def median_followers_by_age_group(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Median follower count of joined rows per user age group, age group ascending (NULL first).

    The median is the lower median, found exactly over the bag-join weights.
    """
    weighted = bag_join_values(posts, _with_age_group(users), "follower_count", right_by=["age_group"])
    median = lower_quantile(weighted, ["age_group"], "follower_count", 0.5, weight="weight", name="median")
    return median.orderBy(F.col("age_group").asc_nulls_first())


def _lower_median_sql(select_groups: str, source: str, groups: str, name: str, order: str = "") -> str:
    return f"""{CLEAN_TABLES_SQL},
j AS ({source}),
v AS (SELECT {groups}, follower_count,
        ROW_NUMBER() OVER (PARTITION BY {groups} ORDER BY follower_count) AS r,
        COUNT(*) OVER (PARTITION BY {groups}) AS n
      FROM j WHERE follower_count IS NOT NULL),
m AS (SELECT {groups}, MIN(follower_count) AS med FROM v WHERE r = CAST(CEIL(n / 2.0) AS BIGINT) GROUP BY {groups}),
g AS (SELECT DISTINCT {groups} FROM j)
SELECT {select_groups}, m.med AS {name}
FROM g LEFT JOIN m ON {" AND ".join(f"g.{c} IS NOT DISTINCT FROM m.{c}" for c in groups.split(", "))}
{order}
"""


MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = _lower_median_sql(
    "g.age_group",
    f"SELECT {AGE_GROUP_SQL} AS age_group, p.follower_count FROM users u JOIN posts p ON u.ind = p.ind",
    "age_group",
    "median",
    "ORDER BY g.age_group ASC NULLS FIRST",
)


def exact_median_followers_by_age_group(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Exact lower median (rank ``ceil(n/2)``) of follower counts per user age group."""
    weighted = bag_join_values(posts, _with_age_group(users), "follower_count", right_by=["age_group"])
    return lower_quantile(weighted, ["age_group"], "follower_count", 0.5, weight="weight", name="median")


EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL


def median_followers_by_join_year(posts: DataFrame, users: DataFrame, first: int = 2015, last: int = 2020) -> DataFrame:
    """Median follower count per UTC year users joined, within ``[first, last]``."""
    years = users.where(in_years("date_joined", first, last)).select(
        "ind", utc_year("date_joined").alias("post_year")
    )
    weighted = bag_join_values(posts, years, "follower_count", right_by=["post_year"])
    return lower_quantile(weighted, ["post_year"], "follower_count", 0.5, weight="weight", name="median_follower_count")


MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL = _lower_median_sql(
    "g.post_year",
    "SELECT CAST(year(u.date_joined) AS INTEGER) AS post_year, p.follower_count FROM users u JOIN posts p "
    "ON u.ind = p.ind WHERE year(u.date_joined) BETWEEN 2015 AND 2020",
    "post_year",
    "median_follower_count",
)


def median_followers_by_age_and_join_year(
    posts: DataFrame, users: DataFrame, first: int = 2015, last: int = 2020
) -> DataFrame:
    """Median follower count per age group and joining year; age group ascending, year descending."""
    groups = users.where(in_years("date_joined", first, last)).select(
        "ind", age_group("age").alias("age_group"), utc_year("date_joined").alias("post_year")
    )
    weighted = bag_join_values(posts, groups, "follower_count", right_by=["age_group", "post_year"])
    median = lower_quantile(
        weighted, ["age_group", "post_year"], "follower_count", 0.5, weight="weight", name="median_follower_count"
    )
    return median.orderBy(F.col("age_group").asc_nulls_first(), F.col("post_year").desc())


MEDIAN_FOLLOWERS_BY_AGE_AND_JOIN_YEAR_SQL = _lower_median_sql(
    "g.age_group, g.post_year",
    f"SELECT {AGE_GROUP_SQL} AS age_group, CAST(year(u.date_joined) AS INTEGER) AS post_year, p.follower_count "
    "FROM users u JOIN posts p ON u.ind = p.ind WHERE year(u.date_joined) BETWEEN 2015 AND 2020",
    "age_group, post_year",
    "median_follower_count",
    "ORDER BY g.age_group ASC NULLS FIRST, g.post_year DESC",
)


def median_followers_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Median follower count of joined rows per country (NULL country a group)."""
    weighted = bag_join_values(posts, geo, "follower_count", right_by=["country"])
    return lower_quantile(weighted, ["country"], "follower_count", 0.5, weight="weight", name="median")


MEDIAN_FOLLOWERS_BY_COUNTRY_SQL = _lower_median_sql(
    "g.country",
    "SELECT g.country, p.follower_count FROM posts p JOIN geo g ON p.ind = g.ind",
    "country",
    "median",
)


# ---------------------------------------------------------------- time


def users_joined_by_year(users: DataFrame, first: int = 2015, last: int = 2020) -> DataFrame:
    """User rows per UTC year of joining within ``[first, last]``, latest year first; no join."""
    return (
        users.where(in_years("date_joined", first, last))
        .groupBy(utc_year("date_joined").alias("post_year"))
        .agg(F.count(F.lit(1)).alias("number_users_joined"))
        .orderBy(F.col("post_year").desc())
    )


USERS_JOINED_BY_YEAR_SQL = f"""{CLEAN_TABLES_SQL}
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, COUNT(*) AS number_users_joined
FROM users WHERE year(date_joined) BETWEEN 2015 AND 2020
GROUP BY 1 ORDER BY post_year DESC
"""


def join_cohort_monthly(users: DataFrame) -> DataFrame:
    """User rows per first day of the UTC month of joining; NULL times drop."""
    return (
        users.where(F.col("date_joined").isNotNull())
        .groupBy(utc_month_start("date_joined").alias("month"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


JOIN_COHORT_MONTHLY_SQL = f"""{CLEAN_TABLES_SQL}
SELECT CAST(date_trunc('month', date_joined) AS DATE) AS month, COUNT(*) AS users
FROM users WHERE date_joined IS NOT NULL GROUP BY 1
"""


def posts_by_country_and_year(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined post rows per country and UTC post year (NULLs are groups)."""
    years = geo.select("ind", "country", utc_year("timestamp").alias("post_year"))
    return bag_join_count(posts, years, right_by=["country", "post_year"], name="posts")


POSTS_BY_COUNTRY_AND_YEAR_SQL = f"""{CLEAN_TABLES_SQL}
SELECT g.country, CAST(year(g."timestamp") AS INTEGER) AS post_year, COUNT(*) AS posts
FROM posts p JOIN geo g ON p.ind = g.ind GROUP BY 1, 2
"""


def age_group_by_post_year(geo: DataFrame, users: DataFrame) -> DataFrame:
    """Joined location and user rows per user age group and UTC post year."""
    years = geo.select("ind", utc_year("timestamp").alias("post_year"))
    return bag_join_count(_with_age_group(users), years, left_by=["age_group"], right_by=["post_year"], name="rows")


AGE_GROUP_BY_POST_YEAR_SQL = f"""{CLEAN_TABLES_SQL}
SELECT {AGE_GROUP_SQL} AS age_group, CAST(year(g."timestamp") AS INTEGER) AS post_year, COUNT(*) AS "rows"
FROM geo g JOIN users u ON g.ind = u.ind GROUP BY 1, 2
"""


def posting_hour_profile(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined posts per ISO day of week and UTC hour of the post time; NULL times drop."""
    slots = geo.where(F.col("timestamp").isNotNull()).select(
        "ind", iso_day_of_week("timestamp").alias("day_of_week"), utc_hour("timestamp").alias("hour")
    )
    return bag_join_count(posts, slots, right_by=["day_of_week", "hour"], name="posts")


POSTING_HOUR_PROFILE_SQL = f"""{CLEAN_TABLES_SQL}
SELECT CAST(isodow(g."timestamp") AS INTEGER) AS day_of_week, CAST(hour(g."timestamp") AS INTEGER) AS hour,
  COUNT(*) AS posts
FROM posts p JOIN geo g ON p.ind = g.ind WHERE g."timestamp" IS NOT NULL GROUP BY 1, 2
"""


def post_profile_wide(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """One wide row per matching post, location and user record (a*b*c rows per post number).

    This report's output is the product itself, so it is a plain three-way
    join; both joins share the post-number partitioning, so each input is
    shuffled once.
    """
    p = posts.select("ind", "poster_name", "category", "follower_count")
    g = geo.select(
        "ind",
        "country",
        F.col("coordinates")[0].alias("latitude"),
        F.col("coordinates")[1].alias("longitude"),
        "timestamp",
    )
    u = users.select("ind", "user_name", "age", "date_joined")
    return p.join(g, "ind").join(u, "ind").select(
        "ind", "poster_name", "category", "follower_count", "country", "latitude", "longitude",
        "timestamp", "user_name", "age", "date_joined",
    )


POST_PROFILE_WIDE_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p.ind, p.poster_name, p.category, p.follower_count, g.country, g.coordinates[1] AS latitude,
  g.coordinates[2] AS longitude, g."timestamp", u.user_name, u.age, u.date_joined
FROM posts p JOIN geo g ON p.ind = g.ind JOIN users u ON p.ind = u.ind
"""


# ---------------------------------------------------------------- further reports


def distinct_top_country_categories(posts: DataFrame, geo: DataFrame, k: int = 10) -> DataFrame:
    """``top_country_categories`` over exact-distinct post and location records.

    Redeliveries multiply in a bag join (m copies on each side count m*m);
    dropping exact copies first shows the counts one delivery of each record
    would give.
    """
    return top_country_categories(posts.dropDuplicates(), geo.dropDuplicates(), k)


DISTINCT_TOP_COUNTRY_CATEGORIES_SQL = f"""{CLEAN_TABLES_SQL},
dp AS (SELECT DISTINCT * FROM posts), dg AS (SELECT DISTINCT * FROM geo)
SELECT p.category, g.country, COUNT(p.category) AS most_pop_cat
FROM dp p JOIN dg g ON p.ind = g.ind
GROUP BY g.country, p.category
ORDER BY most_pop_cat DESC, g.country ASC NULLS LAST, p.category ASC NULLS LAST
LIMIT 10
"""


def category_trend_by_year(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined posts per category and UTC post year, with the previous year's count and the change.

    The previous year is the calendar year before (NULL when that year has no
    posts of the category). The window runs per category over its years only.
    """
    years = geo.where(F.col("timestamp").isNotNull()).select("ind", utc_year("timestamp").alias("post_year"))
    counts = bag_join_count(posts, years, left_by=["category"], right_by=["post_year"], name="posts")
    by_year = Window.partitionBy("category").orderBy("post_year")
    prev_year = F.lag("post_year").over(by_year)
    prev = F.when(prev_year == F.col("post_year") - 1, F.lag("posts").over(by_year))
    return counts.select(
        "category", "post_year", "posts", prev.alias("previous_posts"),
        (F.col("posts") - prev).alias("change"),
    )


CATEGORY_TREND_BY_YEAR_SQL = f"""{CLEAN_TABLES_SQL},
c AS (SELECT p.category, CAST(year(g."timestamp") AS INTEGER) AS post_year, COUNT(*) AS posts
      FROM posts p JOIN geo g ON p.ind = g.ind WHERE g."timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT c.category, c.post_year, c.posts, q.posts AS previous_posts, c.posts - q.posts AS change
FROM c LEFT JOIN c q ON q.category IS NOT DISTINCT FROM c.category AND q.post_year = c.post_year - 1
"""


def poster_follower_history(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Per poster: first and last post time, followers at each, and the change between them.

    Only joined rows with both a follower count and a post time count. Where
    several posts share the first or last time, the largest follower count
    among them is taken. So of a post only its first and last time and a
    poster's largest count on it matter, and each side is one row per post
    (and poster) before the join.
    """
    names = posts.where(F.col("follower_count").isNotNull() & F.col("poster_name").isNotNull())
    names = names.groupBy("ind", "poster_name").agg(F.max("follower_count").alias("f"))
    times = geo.where(F.col("timestamp").isNotNull()).groupBy("ind").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    history = names.join(times, "ind").groupBy("poster_name").agg(
        F.min("first").alias("first_post"),
        F.max("last").alias("last_post"),
        F.min_by("f", F.struct("first", -F.col("f"))).alias("first_followers"),
        F.max_by("f", F.struct("last", "f")).alias("last_followers"),
    )
    return history.withColumn("change", F.col("last_followers").cast("long") - F.col("first_followers").cast("long"))


POSTER_FOLLOWER_HISTORY_SQL = f"""{CLEAN_TABLES_SQL},
j AS (SELECT DISTINCT p.ind, p.poster_name, p.follower_count, g."timestamp"
      FROM (SELECT DISTINCT ind, poster_name, follower_count FROM posts
            WHERE follower_count IS NOT NULL AND poster_name IS NOT NULL) p
      JOIN (SELECT DISTINCT ind, "timestamp" FROM geo WHERE "timestamp" IS NOT NULL) g ON p.ind = g.ind),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY poster_name ORDER BY "timestamp", follower_count DESC) AS a,
        ROW_NUMBER() OVER (PARTITION BY poster_name ORDER BY "timestamp" DESC, follower_count DESC) AS b FROM j)
SELECT poster_name, MIN("timestamp") AS first_post, MAX("timestamp") AS last_post,
  MAX(follower_count) FILTER (WHERE a = 1) AS first_followers,
  MAX(follower_count) FILTER (WHERE b = 1) AS last_followers,
  CAST(MAX(follower_count) FILTER (WHERE b = 1) AS BIGINT) - CAST(MAX(follower_count) FILTER (WHERE a = 1) AS BIGINT) AS change
FROM r GROUP BY poster_name
"""


def follower_concentration_by_country(posts: DataFrame, geo: DataFrame, q: float = 0.99) -> DataFrame:
    """How concentrated reach is in each country.

    Per (poster, country) the peak follower count is taken, as in
    ``poster_followers_by_country``. ``threshold`` is the country's peak at
    rank ``ceil(q * n)`` of its n non-NULL peaks in ascending order (found
    with the distributed exact quantile, so a large country is not gathered
    in one task); ``top_posters`` have a peak of at least the threshold, and
    ``top_share`` is their share of the country's summed peaks. Posters are
    counted per country and peak once, and both steps read those counts.
    """
    peaks = bag_join_max(posts, geo, "follower_count", left_by=["poster_name"], right_by=["country"], name="peak")
    checkpoint_root(posts.sparkSession)
    peaks = peaks.groupBy("country", "peak").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    threshold = lower_quantile(peaks, ["country"], "peak", q, weight="n", name="threshold")
    joined = peaks.join(
        threshold.select(F.col("country").alias("_c"), "threshold"), F.col("country").eqNullSafe(F.col("_c"))
    )
    top = F.col("peak") >= F.col("threshold")
    return joined.groupBy("country").agg(
        F.coalesce(F.sum(F.when(F.col("peak").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("posters"),
        F.first("threshold").alias("threshold"),
        F.coalesce(F.sum(F.when(top, F.col("n"))), F.lit(0)).cast("long").alias("top_posters"),
        (F.sum(F.when(top, F.col("peak") * F.col("n"))) / F.sum(F.col("peak") * F.col("n"))).alias("top_share"),
    )


FOLLOWER_CONCENTRATION_BY_COUNTRY_SQL = f"""{CLEAN_TABLES_SQL},
q AS (SELECT g.country, p.poster_name, MAX(p.follower_count) AS peak
      FROM posts p JOIN geo g ON p.ind = g.ind GROUP BY g.country, p.poster_name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY peak) AS rn,
        COUNT(peak) OVER (PARTITION BY country) AS n FROM q),
t AS (SELECT country, MIN(peak) FILTER (WHERE rn = CAST(CEIL(n * 0.99) AS BIGINT) AND peak IS NOT NULL) AS threshold
      FROM r GROUP BY country)
SELECT q.country, COUNT(q.peak) AS posters, t.threshold,
  COUNT(*) FILTER (WHERE q.peak >= t.threshold) AS top_posters,
  CAST(SUM(q.peak) FILTER (WHERE q.peak >= t.threshold) AS DOUBLE) / SUM(q.peak) AS top_share
FROM q JOIN t ON q.country IS NOT DISTINCT FROM t.country
GROUP BY q.country, t.threshold
"""


def median_followers_by_country_and_year(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Lower median follower count of joined rows per country and UTC post year (NULLs are groups)."""
    places = geo.select("ind", "country", utc_year("timestamp").alias("post_year"))
    weighted = bag_join_values(posts, places, "follower_count", right_by=["country", "post_year"])
    return lower_quantile(weighted, ["country", "post_year"], "follower_count", 0.5, weight="weight", name="median")


MEDIAN_FOLLOWERS_BY_COUNTRY_AND_YEAR_SQL = _lower_median_sql(
    "g.country, g.post_year",
    'SELECT g.country, CAST(year(g."timestamp") AS INTEGER) AS post_year, p.follower_count '
    "FROM posts p JOIN geo g ON p.ind = g.ind",
    "country, post_year",
    "median",
)
