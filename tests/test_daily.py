"""The daily reports job and the erasure of posters."""

from __future__ import annotations

import pytest

from postlytics import jobs
from postlytics.plans import daily, erasure
from postlytics.schemas import CLEAN_TABLES, FEEDS, KEY_FIELDS
from postlytics.sources.tables import read_landed, read_source

from conftest import data_dir
from frames import assert_same_rows, duckdb_rows, spark_rows


def test_daily_reports_are_stored_and_a_rerun_stores_the_same(spark, duck, scratch):
    root = data_dir("odd")
    want = duckdb_rows(duck("odd"), daily.DAILY_REPORTS_SQL)
    for _ in range(2):
        assert_same_rows(spark_rows(jobs.daily_reports(spark, root, scratch)), want)
    ages = spark.read.parquet(f"{scratch}/reports/median_followers_by_age_group")
    assert ages.columns == ["age_group", "median"]
    assert spark.read.parquet(f"{scratch}/{CLEAN_TABLES['geo']}").count() == read_landed(spark, root, "geo").count()


def test_a_report_without_rows_is_an_empty_table(spark, scratch):
    landed = {feed: read_landed(spark, data_dir("sf0.001"), feed).limit(0) for feed in FEEDS}
    assert daily.refresh_and_report(spark, landed, scratch).count() == 0
    stored = spark.read.parquet(f"{scratch}/reports/users_joined_by_year")
    assert stored.columns == ["post_year", "number_users_joined"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasing_the_busiest_poster(spark, duck, folder):
    removed = jobs.erase_posters(spark, data_dir(folder))
    assert_same_rows(spark_rows(removed), duckdb_rows(duck(folder), erasure.ERASE_BUSIEST_POSTER_SQL))


def test_erasing_leaves_every_other_row_and_happens_once(spark):
    root = data_dir("odd")
    landed = {feed: read_landed(spark, root, feed) for feed in FEEDS}
    source = read_source(spark, root, "pin")
    (name,) = erasure.busiest_poster(landed["pin"]).first()
    erased = erasure.posts_of([f"\u2003{name} ", "nobody"], source, landed["pin"])
    gone = {r.ind for r in erased.collect()}
    left = erasure.without_posts(landed, erased)
    for feed, rows in landed.items():
        want = [r for r in map(tuple, rows.collect()) if r[rows.columns.index(KEY_FIELDS[feed])] not in gone]
        assert sorted(map(repr, map(tuple, left[feed].collect()))) == sorted(map(repr, want))
        assert len(want) < rows.count()
    assert erasure.removed_rows(left, erasure.posts_of([name], source, left["pin"])).count() == 0


def test_names_that_are_none_erase_nothing(spark):
    # Made-up rows; the first poster asked to be erased in another spelling.
    rows = [(1, "ann"), (2, "User Info Error "), (3, None), (4, "User Info Error"), (5, " Ann ")]
    posts = spark.createDataFrame(rows, "index long, poster_name string")
    assert [r.ind for r in erasure.posts_of(["Ann", "User Info Error"], posts).collect()] == [5]
    assert erasure.busiest_poster(posts).first().name == "Ann"
