"""Nearest neighbours on a sphere against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from postlytics.operators import nearest
from postlytics.plans import dashboards
from postlytics.sources.tables import read_landed

from conftest import data_dir


def distances(rows: list[tuple]) -> tuple[list[int], np.ndarray]:
    """The keys with a possible position and the smallest distance in km between any two of them."""
    good = sorted({r for r in rows if None not in r and abs(r[1]) <= 90 and abs(r[2]) <= 180})
    ids = sorted({r[0] for r in good})
    lat, lon = np.radians([r[1] for r in good]), np.radians([r[2] for r in good])
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    km = 2 * 6371 * np.arctan2(np.sqrt(half), np.sqrt(np.maximum(1 - half, 0)))
    place = np.searchsorted(ids, [r[0] for r in good])
    least = np.full((len(ids), len(ids)), np.inf)
    np.minimum.at(least, (place[:, None], place[None]), km)
    np.fill_diagonal(least, np.inf)
    return ids, least


def check(found: list, rows: list[tuple], k: int) -> None:
    ids, least = distances(rows)
    count = min(k, len(ids) - 1)
    want = np.sort(least, axis=1)[:, :count]
    got = np.full_like(want, np.nan)
    assert len(found) == want.size == len({(r[0], r[2]) for r in found})
    for ind, rank, near, km in found:
        i = ids.index(ind)
        got[i, rank - 1] = km
        assert math.isclose(least[i, ids.index(near)], km, abs_tol=1e-6)
    assert np.allclose(got, want, rtol=0, atol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearby_posts_of_the_tables(spark, folder):
    geo = read_landed(spark, data_dir(folder), "geo")
    rows = [tuple(r) for r in geo.select("ind", "latitude", "longitude").collect()]
    check(dashboards.nearby_posts(geo).collect(), rows, 10)


def test_borders_crowds_and_lonely_points(spark, monkeypatch):
    rng = np.random.default_rng(5)
    crowd = [(i, 48.0 + a, 11.0 + b) for i, (a, b) in enumerate(rng.normal(0, 1e-5, (150, 2)).tolist())]
    same = [(200 + i, -7.0, 110.0) for i in range(9)]
    edges = [(300, 90.0, 5.0), (301, 90.0, -170.0), (302, 0.0, 180.0), (303, 0.0, -180.0), (304, 0.1, -179.9), (305, -90.0, 0.0)]
    several = [(300, 48.0, 11.0), (0, -7.0, 110.0), (0, -7.0, 110.0), (400, -0.0, 0.0), (400, 0.0, -0.0)]
    bad = [(500, None, 1.0), (501, float("nan"), 1.0), (502, 91.0, 0.0), (503, 0.0, 180.5), (None, 1.0, 1.0)]
    rows = crowd + same + edges + several + bad
    monkeypatch.setattr(nearest, "CROWDED", 8)
    points = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    check(nearest.nearest_on_sphere(points, "id", 4).collect(), rows, 4)
    few = points.where("id IN (302, 303, 305)")
    check(nearest.nearest_on_sphere(few, "id", 4).collect(), [r for r in rows if r[0] in (302, 303, 305)], 4)
    assert nearest.nearest_on_sphere(points.where("id = 305"), "id", 4).count() == 0
    assert nearest.nearest_on_sphere(points.limit(0), "id", 4).count() == 0


def test_points_travel_to_few_cells_however_unevenly_they_lie(spark, monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(nearest, "CROWDED", 64)
    at = np.concatenate([rng.normal(0, 1, (2000, 3)), [1, 0, 0] + rng.normal(0, 1e-7, (2000, 3))])
    at /= np.linalg.norm(at, axis=1)[:, None]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(at.tolist())], "id long, x double, y double, z double")
    cells = nearest._in_cells(points).checkpoint()
    assert cells.groupBy("cell").count().agg({"count": "max"}).first()[0] < 4 * 64
    assert len(at) <= nearest._visitors(cells, 10).count() < 4 * len(at)
    rows = [(i, *p) for i, p in enumerate(np.degrees([np.arcsin(at[:, 2]), np.arctan2(at[:, 1], at[:, 0])]).T.tolist())]
    found = nearest.nearest_on_sphere(spark.createDataFrame(rows, "id long, latitude double, longitude double"), "id", 10)
    check(found.collect(), rows, 10)


def test_all_that_is_found_for_a_key_meets_in_one_shuffle(spark):
    points = spark.range(50).selectExpr("id", "double(id) AS latitude", "0D AS longitude")
    plan = nearest.nearest_on_sphere(points, "id", 3)._jdf.queryExecution().executedPlan().toString()
    assert plan[:plan.index("FlatMapGroupsInPandas")].count("Exchange") == 1


def test_a_key_with_a_fifth_of_all_positions_takes_few_others_from_each_cell(spark, monkeypatch):
    rng = np.random.default_rng(8)
    monkeypatch.setattr(nearest, "CROWDED", 64)
    spread = np.column_stack([rng.uniform(-60, 60, 1500), rng.uniform(-180, 180, 1500)]).tolist()
    rows = [(0 if i % 5 == 0 else i, *at) for i, at in enumerate(spread)]
    # Three places with more keys than are asked for, of which the last ones are at all three.
    rows += [(i, float(lat), 7.0) for lat in (10, 20, 30) for i in [*range(2000 + lat * 10, 2006 + lat * 10), 3000, 3001]]
    rows += rows[:100] + [(None, 10.0, 7.0), (1, None, 7.0)]
    points = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    check(nearest.nearest_on_sphere(points, "id", 4).collect(), rows, 4)
    cell = pd.DataFrame({"id": [0] * 30 + list(range(1, 31)), "x": 1.0, "y": np.linspace(0, 1e-3, 60), "z": 0.0})
    found = nearest._found(4)(cell.assign(cell=0, reach=2.0, home=True))
    assert found.groupby("id").size().max() == 4
    assert set(found["near"][found["id"] == 0]) == {1, 2, 3, 4}


def test_places_with_just_enough_keys_and_one_more(spark):
    rows = [(100 * n + i, 10.0 * n, 5.0) for n in (3, 4, 5, 6) for i in range(n)]
    points = spark.createDataFrame(rows + rows[:9], "id long, latitude double, longitude double")
    check(nearest.nearest_on_sphere(points, "id", 4).collect(), rows, 4)
