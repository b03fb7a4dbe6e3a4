"""Dashboard figures on small made-up rows, where repeats, NULLs and ties matter."""

from __future__ import annotations

import random
import time
from collections import defaultdict

from postlytics.operators import similar_sets
from postlytics.plans import dashboards, quality


def similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def best_sums(sets: dict[int, set], k: int) -> dict[int, list[float]]:
    """The similarities of the ``k`` most similar others of every set, comparing all pairs."""
    return {
        i: sorted((s for j, b in sets.items() if j != i and (s := similarity(a, b))), reverse=True)[:k] for i, a in sets.items()
    }


def checked(df, sets: dict[int, set], k: int) -> dict[int, list[float]]:
    """The similarities that a result gives, after checking every row of it."""
    found = defaultdict(list)
    rows = df.collect()
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    for one, other, score in rows:
        assert one != other and score == similarity(sets[one], sets[other]) > 0
        found[one].append(score)
    assert all(len(scores) <= k for scores in found.values())
    return {i: sorted(found[i], reverse=True) for i in sets}


def test_related_posts_are_the_most_similar_ones(spark):
    chance = random.Random(2)
    # A third of the posts has the tag "all" alone, and it is common among the others too.
    tags = {i: {"all"} if i % 3 == 0 else set(chance.choices(["all", *"abcdefghijklmnop"], k=chance.randint(1, 6))) for i in range(400)}
    tags[400] = {"nobody else's"}
    rows = [(i, " , ".join(sorted(t)) + ",　,") for i, t in tags.items()]
    rows += rows[:50] + [(1, " b,b"), (None, "a"), (401, None), (402, " , ")]
    tags[1] |= {"b"}
    posts = spark.createDataFrame(rows, "ind int, tag_list string").repartition(3)
    for k in (3, 10):
        assert checked(dashboards.related_posts(posts, k), tags, k) == best_sums(tags, k)


def test_long_sets_find_nearly_the_most_similar_ones(spark):
    chance = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    sets = {}
    for i in range(200):
        near = sets[i - 1] if i % 4 else set(chance.sample(words, 25))
        sets[i] = set(chance.sample(sorted(near), len(near) - 2)) | set(chance.sample(words, 2))
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id int, words array<string>")
    found = checked(similar_sets.most_similar(df, "id", "words", 3), sets, 3)
    assert sum(map(sum, found.values())) >= 0.9 * sum(map(sum, best_sums(sets, 3).values()))


def test_profile_of_columns_with_ties_and_odd_numbers(spark):
    rows = [("b", 0.0, 1), ("a", -0.0, 1), ("a", float("nan"), None), ("b", float("nan"), 2), ("", None, 2), (None, float("nan"), 3)]
    table = spark.createDataFrame(rows, "text string, number double, id long")
    empty = table.limit(0).select("text")
    got = {tuple(r) for r in quality.column_profile({"t": table}).collect()}
    assert got == {("t", "text", 6, 1, 3, "a", 2), ("t", "number", 6, 1, 2, None, 3), ("t", "id", 6, 1, 3, None, 2)}
    only_nulls = spark.createDataFrame([(None,)], "text string")
    assert [tuple(r) for r in quality.column_profile({"n": only_nulls}).collect()] == [("n", "text", 1, 1, 0, None, 0)]
    assert quality.column_profile({"e": empty}).columns[0] == "table_name"


def test_cube_reads_every_table_once(spark):
    posts = spark.range(9).selectExpr("int(id) AS ind", "'a' AS category", "'b' AS poster_name", "1 AS follower_count")
    geo = spark.range(9).selectExpr("int(id) AS ind", "'c' AS country", "timestamp'2020-05-01' AS timestamp")
    cube = dashboards.post_report_cube(posts, geo, spark.range(9).selectExpr("int(id) AS ind", "30 AS age"))
    assert cube._jdf.queryExecution().executedPlan().toString().count("Range (") == 3


def test_cube_of_posts_with_several_cells_and_posters(spark):
    rng = random.Random(4)
    # Few values each, so that posts repeat, change their poster or cell, and lack any of them.
    posts = [(rng.choice([*range(40), None]), rng.choice(["x", "y", None]), rng.choice(["a", "b", "c", None]), rng.choice([1, 5, None]))
             for _ in range(60)]
    geo = [(rng.choice([*range(40), None]), rng.choice(["P", "Q", None]), rng.choice([2019, 2020, None])) for _ in range(60)]
    users = [(rng.choice([*range(40), None]), rng.choice([20, 30, 31, None])) for _ in range(60)]
    ages = {20: "18-24", 30: "25-35", 31: "25-35", None: None}
    groups = defaultdict(list)
    for ind, category, poster, followers in posts:
        for place in geo:
            for user in users:
                if ind is not None and ind == place[0] == user[0]:
                    cell = dict(zip(dashboards.CUBE, (place[1], category, ages[user[1]], place[2])))
                    for n in range(16):
                        names = [d for i, d in enumerate(dashboards.CUBE) if n >> i & 1]
                        key = (",".join(names), *(cell[d] if d in names else None for d in dashboards.CUBE))
                        groups[key].append((ind, poster, followers))
    want = {
        key: (len({r[0] for r in rows}), len({r[1] for r in rows} - {None}), max((r[2] for r in rows if r[2]), default=None))
        for key, rows in groups.items()
    }
    found = dashboards.post_report_cube(
        spark.createDataFrame(posts, "ind int, category string, poster_name string, follower_count int"),
        spark.createDataFrame(geo, "ind int, country string, year int").selectExpr(
            "ind", "country", "CAST(make_date(year, 6, 1) AS timestamp) AS timestamp"),
        spark.createDataFrame(users, "ind int, age int"),
    ).collect()
    assert len(found) == len(want) > 100
    assert {tuple(r[:5]): tuple(r[5:]) for r in found} == want


def test_cube_of_a_poster_with_a_cell_per_post(spark):
    n = 8000
    ids = spark.range(n).selectExpr("int(id) AS ind", "string(id % 100) AS country", "string(id div 100) AS category")
    posts = ids.selectExpr("ind", "category", "'busy' AS poster_name", "ind AS follower_count")
    geo = ids.selectExpr("ind", "country", "timestamp'2020-05-01' AS timestamp")
    began = time.monotonic()
    rows = dashboards.post_report_cube(posts, geo, ids.selectExpr("ind", "30 AS age")).collect()
    # Comparing all groups of the poster with each other takes minutes.
    assert time.monotonic() - began < 60
    assert len(rows) == (1 + 100) * (1 + 80) * 4
    assert {r.posters for r in rows} == {1}
    found = {(r.grouped_by, r.country, r.category): (r.posts, r.max_followers) for r in rows}
    assert found["", None, None] == (n, n - 1)
    assert found["country", "7", None] == (80, 7907)
    assert found["country,category,age_group,post_year", "7", "3"] == (1, 307)
