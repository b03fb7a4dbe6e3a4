"""Column functions on hand-made inputs with hand-written answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlytics.functions import (
    age_group,
    age_status,
    coordinates,
    follower_tier,
    full_name,
    in_years,
    iso_day_of_week,
    parse_count,
    parse_timestamp,
    strip_text,
    utc_hour,
    utc_hour_start,
    utc_month_start,
    utc_year,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("412", 412), ("25k", 25000), ("3M", 3_000_000), ("0", 0),
        ("1.5k", 1500), ("2.25M", 2_250_000), ("1.2349k", 1234), ("007k", 7000),
        ("2147483647", 2147483647), ("2147483648", None), ("3000M", None), ("99999999999k", None),
        ("5K", None), ("5m", None), ("3.2m", None), ("1,204", None), (" 12k", None), ("12k ", None),
        ("-", None), ("-5", None), ("", None), ("User Info Error", None), ("1.k", None), (".5k", None),
        (None, None),
    ],
)
def test_parse_count(spark, text, expected):
    assert one_column(spark, [text], parse_count) == [expected]


def test_parse_timestamp_forms(spark):
    texts = [
        "2020-02-03 04:05:06", "2020-02-03T04:05:06", "2020-02-03T04:05:06Z",
        "2020-02-03 04:05:06.123456", "2020-02-03T09:35:06+05:30", "2020-02-02T23:05:06-05:00",
        "2020-02-30 00:00:00", "unknown", "", "0000-00-00 00:00:00", "31/12/2019 08:15", "N/A",
        "2020-02-03 04:05:06.1234567", "2020-02-03", "2020-02-03 24:00:00", None,
    ]
    got = one_column(spark, texts, parse_timestamp)
    base = dt.datetime(2020, 2, 3, 4, 5, 6)
    assert got[:3] == [base, base, base]
    assert got[3] == dt.datetime(2020, 2, 3, 4, 5, 6, 123456)
    assert got[4] == base and got[5] == dt.datetime(2020, 2, 3, 4, 5, 6)
    assert got[6:] == [None] * 10


def test_offset_can_change_the_year(spark):
    ts = one_column(spark, ["2017-12-31T23:30:00-05:00"], lambda c: utc_year(parse_timestamp(c)))
    assert ts == [2018]


def test_strip_full_name_coordinates(spark):
    assert one_column(spark, ["Local save in /a", "/a", "x Local save in /a", None], strip_text) == [
        "/a", "/a", "x /a", None,
    ]
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, "B")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["A B", None, None]
    df = spark.createDataFrame([(1.0, None), (None, None)], "a double, b double")
    assert [r[0] for r in df.select(coordinates("a", "b")).collect()] == [[1.0, None], [None, None]]


def test_age_group_edges(spark):
    ages = [17, 18, 24, 25, 35, 36, 50, 51, None, 0]
    assert one_column(spark, ages, age_group, "int") == [
        None, "18-24", "18-24", "25-35", "25-35", "36-50", "36-50", "50+", None, None,
    ]


def test_status_and_tier_labels(spark):
    assert one_column(spark, [None, 0, 1, 17, 18, 110, 111, -3], age_status, "bigint") == [
        "missing", "implausible", "under_18", "under_18", "ok", "ok", "implausible", "implausible",
    ]
    assert one_column(spark, [None, 999, 1000, 99_999, 100_000, 999_999, 1_000_000], follower_tier, "int") == [
        "unknown", "small", "medium", "medium", "large", "large", "huge",
    ]


def test_utc_calendar_fields_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-03-01T01:30:00Z",)], "t string").select(parse_timestamp("t").alias("ts"))
        row = df.select(
            utc_year("ts"), utc_hour("ts"), iso_day_of_week("ts"), utc_month_start("ts"),
            F.unix_micros(utc_hour_start("ts")),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == 2020 and row[1] == 1 and row[2] == 7
    assert row[3] == dt.date(2020, 3, 1)
    assert row[4] == int(dt.datetime(2020, 3, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_in_years_is_inclusive_and_drops_null(spark):
    texts = ["2014-12-31 23:59:59", "2015-01-01 00:00:00", "2020-12-31 23:59:59.999999", "2021-01-01 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").alias("ts"))
    kept = [r[0] for r in df.where(in_years("ts", 2015, 2020)).select(utc_year("ts")).collect()]
    assert kept == [2015, 2020]


def test_sizing_scales_partitions_with_input():
    from postlytics.session import sizing

    small = sizing(10 * 1024**2, cores=8)
    big = sizing(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)


def test_checkpoint_root_needs_a_shared_folder_on_a_cluster():
    from types import SimpleNamespace

    from postlytics.session import checkpoint_root, work_dir

    def session(master, configured=None):
        sc = SimpleNamespace(master=master, getCheckpointDir=lambda: configured, setCheckpointDir=lambda p: None)
        conf = SimpleNamespace(get=lambda key, default=None: default)
        return SimpleNamespace(sparkContext=sc, conf=conf)

    with pytest.raises(RuntimeError):
        checkpoint_root(session("spark://cluster:7077"))
    assert checkpoint_root(session("yarn", "hdfs://shared/ckpt")) == "hdfs://shared/ckpt"
    first, second = work_dir(session("yarn", "hdfs://shared/ckpt"), "job"), work_dir(session("yarn", "hdfs://shared/ckpt"), "job")
    assert first.startswith("hdfs://shared/ckpt/postlytics/job/") and first != second


def test_time_text_with_a_line_break_is_rejected(spark):
    from postlytics.functions import parse_timestamp

    rows = spark.createDataFrame([("2020-01-01 00:00:00\n",), ("2020-01-01 00:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [True, False]
