"""Operators on small inputs built here, checked by hand or against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlytics.operators import relational
from postlytics.operators.cleaning import clean_posts, null_placeholders
from postlytics.operators.quantiles import approx_quantiles, lower_quantile
from postlytics.operators.relational import (
    aligned_sample,
    bag_join_count,
    bag_join_max,
    bag_join_values,
    dense_rank_within,
    slice_rows,
    top_k,
    top_per_group,
)
from postlytics.schemas import PIN_RAW, PLACEHOLDERS


def test_null_placeholders_only_whole_string_values(spark):
    rows = [(p, 1) for p in PLACEHOLDERS] + [("", 2), ("user info error", 3), ("Image src error", 4)]
    df = spark.createDataFrame(rows, "t string, n bigint")
    out = [tuple(r) for r in null_placeholders(df).collect()]
    assert out[: len(PLACEHOLDERS)] == [(None, 1)] * len(PLACEHOLDERS)
    assert out[len(PLACEHOLDERS):] == [("", 2), ("user info error", 3), ("Image src error", 4)]


def test_clean_posts_keeps_rows_and_needs_no_shuffle(spark):
    raw = spark.createDataFrame(
        [(1, "u", "No Title Data Available", "d", "User Info Error", "User Info Error", "a,b", "image", "x",
          1, "Local save in /data/x", "travel")] * 3,
        PIN_RAW,
    )
    out = clean_posts(raw)
    rows = out.collect()
    assert len(rows) == 3
    assert rows[0]["title"] is None and rows[0]["follower_count"] is None and rows[0]["poster_name"] is None
    assert rows[0]["save_location"] == "/data/x"
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_bag_join_multiplies_repeats_and_drops_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "b")], "ind int, category string")
    right = spark.createDataFrame([(1, "X"), (1, "X"), (None, "X"), (3, "Y")], "ind int, country string")
    rows = {tuple(r) for r in bag_join_count(left, right, left_by=["category"], right_by=["country"]).collect()}
    assert rows == {("a", "X", 4)}


def test_bag_join_count_with_weight_keeps_null_group_at_zero(spark):
    left = spark.createDataFrame([(1, None), (1, "a")], "ind int, category string")
    right = spark.createDataFrame([(1, "X")], "ind int, country string")
    out = bag_join_count(left, right, left_by=["category"], right_by=["country"], left_weight="category")
    assert {tuple(r) for r in out.collect()} == {(None, "X", 0), ("a", "X", 1)}


def test_bag_join_max_and_values(spark):
    left = spark.createDataFrame([(1, "p", 5), (1, "p", 9), (2, "p", None)], "ind int, poster string, f int")
    right = spark.createDataFrame([(1, "X"), (1, "X"), (2, "Y")], "ind int, country string")
    mx = {tuple(r) for r in bag_join_max(left, right, "f", left_by=["poster"], right_by=["country"]).collect()}
    assert mx == {("p", "X", 9), ("p", "Y", None)}
    vals = {tuple(r) for r in bag_join_values(left, right, "f", right_by=["country"]).collect()}
    assert vals == {("X", 5, 2), ("X", 9, 2), ("Y", None, 1)}


def test_top_per_group_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame(
        [("X", "a", 3), ("X", "b", 3), ("X", "c", 1), (None, "d", 2), ("Z", "e", None), ("Z", "f", None)],
        "g string, item string, v int",
    )
    rows = {tuple(r) for r in top_per_group(df, ["g"], "v").collect()}
    assert rows == {("X", "a", 3), ("X", "b", 3), (None, "d", 2), ("Z", "e", None), ("Z", "f", None)}


def test_dense_rank_within(spark):
    df = spark.createDataFrame(
        [("X", "a", 9), ("X", "b", 9), ("X", "c", 4), ("X", "d", None), (None, "e", 1)], "g string, p string, v int"
    )
    ranks = {r["p"]: r["rank"] for r in dense_rank_within(df, ["g"], "v").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 2, "d": 3, "e": 1}


def test_top_k_and_slice(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert [r[0] for r in top_k(df, [F.col("k").desc()], 3).collect()] == [99, 98, 97]
    assert [r[0] for r in slice_rows(df, [F.col("k").asc()], 95, 10).collect()] == [95, 96, 97, 98, 99]


@pytest.mark.parametrize("spread", [1, 7, 10**12])
def test_slice_by_key_returns_the_page_at_any_depth(spark, spread):
    keys = [(k * 3 + k % 7 - 6000) * spread for k in range(5000)]
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "index bigint, title string").repartition(5)
    keys.sort()
    for offset, n in ((0, 10), (0, 5000), (0, 100_001), (1234, 50), (4990, 50), (5000, 5), (6000, 5), (3, 0)):
        got = [r["index"] for r in relational.slice_by_key(df, "index", offset, n).collect()]
        assert got == keys[offset:offset + n]


def _brute_lower_quantile(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[max(1, math.ceil(q * len(vals))) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lower_quantile_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g in ["a", "b", None, "c"]:
        n = rng.randint(1, 300)
        for _ in range(n):
            v = rng.choice([None, rng.randint(-2**31, 2**31 - 1), rng.randint(0, 70000), rng.randint(0, 5)])
            rows.append((g, v, rng.randint(1, 4)))
    rows.append(("only_null", None, 1))
    df = spark.createDataFrame(rows, "g string, v int, w long")
    for q in (0.5, 0.25, 0.9):
        got = {r[0]: r[1] for r in lower_quantile(df, ["g"], "v", q, weight="w", name="m").collect()}
        expanded = {}
        for g, v, w in rows:
            expanded.setdefault(g, []).extend([v] * w)
        assert got == {g: _brute_lower_quantile(vs, q) for g, vs in expanded.items()}


def test_lower_quantile_median_of_four(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    assert [tuple(r) for r in lower_quantile(df, [], "v", 0.5, name="m").collect()] == [(2,)]


@pytest.mark.parametrize("n,parts", [(6000, 1), (6000, 9), (8000, 4), (9999, 3), (9999, 16), (20000, 4)])
def test_approx_quantiles_rank_bound(spark, n, parts):
    values = random.Random(n + parts).sample(range(10**6), n)
    df = spark.createDataFrame([("g", v) for v in values], "g string, v int").repartition(parts)
    got = approx_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, 10000).first()
    ordered = sorted(values)
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        assert abs(ordered.index(got[name]) + 1 - math.ceil(p * n)) <= n / 10000


def test_aligned_sample_matches_brute_force(spark):
    pin = spark.createDataFrame([(k, f"t{k}") for k in [3, 4, 6, 9, 10]], "index bigint, title string")
    geo = spark.createDataFrame([(k, "C") for k in [3, 6, 10]], "ind bigint, country string")
    user = spark.createDataFrame([(k, 30) for k in [4, 6]], "ind bigint, age bigint")
    sample = aligned_sample(pin, geo, user, n=200, seed=42)
    got = sorted(tuple(r) for r in sample.draws.collect())
    expected = []
    for i in range(200):
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        key = 3 + h % (10 - 3 + 1)
        if key in {3, 4, 6, 9, 10}:
            expected.append((i, key, key in {3, 6, 10}, key in {4, 6}))
    assert got == sorted(expected)
    assert sample.pin.count() == len(expected)
    assert sample.geo.count() == sum(1 for e in expected if e[2])
    assert sorted(r["draw"] for r in sample.user.collect()) == sorted(e[0] for e in expected if e[3])
