"""Report semantics on small tables built here: ties, bounds, NULL groups and repeats."""

from __future__ import annotations

import datetime as dt

from postlytics.operators.cleaning import cast_columns
from postlytics.operators.relational import aligned_sample
from postlytics.plans import reports

POSTS = "ind int, category string, poster_name string, follower_count int"
GEO = "ind int, country string, coordinates array<double>, timestamp timestamp"
USERS = "ind int, user_name string, age int, date_joined timestamp"


def ts(year, month=6, day=1):
    return dt.datetime(year, month, day, 12, 0, 0)


def test_cast_columns_gives_null_for_unfit_text(spark):
    df = spark.createDataFrame([("12",), ("abc",), ("7.25",), ("4000000000",)], "x string")
    assert [r[0] for r in cast_columns(df, {"x": "int"}).collect()] == [12, None, None, None]


def test_top_ten_breaks_ties_by_country_then_category(spark):
    posts = spark.createDataFrame([(i, f"c{i % 2}", "p", 1) for i in range(11)], POSTS)
    geo = spark.createDataFrame([(i, f"k{10 - i:02d}", None, None) for i in range(11)], GEO)
    rows = [tuple(r) for r in reports.top_country_categories(posts, geo).collect()]
    assert len(rows) == 10
    assert [r[1] for r in rows] == [f"k{i:02d}" for i in range(10)]


def test_category_years_are_inclusive_bounds(spark):
    posts = spark.createDataFrame([(i, "art", "p", 1) for i in range(4)], POSTS)
    geo = spark.createDataFrame([(i, "K", None, ts(y)) for i, y in enumerate([2017, 2018, 2023, 2024])], GEO)
    rows = [tuple(r) for r in reports.category_counts_by_year(posts, geo).collect()]
    assert rows == [("art", 2023, 1), ("art", 2018, 1)]


def test_users_joined_by_year_orders_latest_first(spark):
    users = spark.createDataFrame([(i, "u", 30, ts(y)) for i, y in enumerate([2014, 2015, 2020, 2021, 2020])], USERS)
    assert [tuple(r) for r in reports.users_joined_by_year(users).collect()] == [(2020, 2), (2015, 1)]


def test_repeats_weigh_in_medians_and_null_groups_stay(spark):
    # Post 1 lands twice and its user twice: its value weighs 4 against post 2's 1.
    posts = spark.createDataFrame([(1, "a", "p", 10), (1, "a", "p", 10), (2, "a", "q", 99), (3, "a", "r", None)], POSTS)
    users = spark.createDataFrame([(1, "u", 20, ts(2016)), (1, "u", 20, ts(2016)), (2, "v", 21, ts(2016)), (3, "w", 12, ts(2016))], USERS)
    rows = {r[0]: r[1] for r in reports.median_followers_by_age_group(posts, users).collect()}
    assert rows == {"18-24": 10, None: None}


def test_top_category_per_age_group_keeps_ties_and_null_only_groups(spark):
    posts = spark.createDataFrame([(1, "a", "p", 1), (2, "b", "p", 1), (3, None, "p", 1)], POSTS)
    users = spark.createDataFrame([(1, "u", 20, None), (2, "u", 22, None), (3, "u", 60, None)], USERS)
    rows = {tuple(r) for r in reports.top_category_per_age_group(posts, users).collect()}
    assert rows == {("18-24", "a", 1, 1), ("18-24", "b", 1, 1), ("50+", None, 0, 1)}


def test_aligned_sample_ignores_partitioning(spark):
    pin = spark.createDataFrame([(k, "t") for k in range(0, 400, 3)], "index bigint, title string")
    geo = spark.createDataFrame([(k, "C") for k in range(0, 400, 6)], "ind bigint, country string")
    user = spark.createDataFrame([(k, 1) for k in range(0, 400, 9)], "ind bigint, age bigint")
    a = aligned_sample(pin, geo, user, n=500, seed=7).draws
    b = aligned_sample(pin.repartition(7), geo.repartition(3), user.repartition(5), n=500, seed=7).draws
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_hot_post_number_is_counted_without_materialising_the_product(spark):
    # One post lands 2,000 times in each feed: 4,000,000 joined rows for one key.
    hot = 2000
    posts = spark.range(hot).selectExpr("1 AS ind", "'art' AS category", "'star Studio' AS poster_name", "id AS follower_count")
    posts = posts.unionByName(spark.createDataFrame([(2, "food", "p", 5)], POSTS))
    geo = spark.range(hot).selectExpr("1 AS ind", "'K' AS country", "CAST(NULL AS array<double>) AS coordinates",
                                      "CAST('2020-01-01 00:00:00' AS TIMESTAMP) AS timestamp")
    geo = geo.unionByName(spark.createDataFrame([(2, "L", None, ts(2020))], GEO))
    rows = {tuple(r) for r in reports.top_country_categories(posts, geo).collect()}
    assert rows == {("art", "K", hot * hot), ("food", "L", 1)}
    medians = {r[0]: r[1] for r in reports.median_followers_by_country(posts, geo).collect()}
    assert medians == {"K": (hot - 1) // 2, "L": 5}
    peak = {(r[0], r[2]): r[1] for r in reports.poster_followers_by_country(posts, geo).collect()}
    assert peak[("star Studio", "K")] == hot - 1
