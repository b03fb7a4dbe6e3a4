"""Hard negatives against a full comparison, on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from postlytics.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, target int"


def brute(rows: list[tuple]) -> set[tuple]:
    """What the definition gives for every fifth id, comparing all pairs."""
    good = {i: (label, np.floor(256 * np.array(v, dtype=float))) for i, v, label in rows}
    out = set()
    for a in (i for i in good if i % 5 == 0):
        score = {i: int(v @ good[a][1]) for i, (_, v) in good.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if good[i][0] == good[a][0]][:5]:
            fit = [i for i in best if good[i][0] != good[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fit, 1)}
    return out


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(negatives, "GROUP", 20)  # several groups of anchors
    monkeypatch.setattr(negatives, "DEPTH", 3)
    chance = np.random.default_rng(4)
    centers = chance.normal(size=(6, 8))
    points = [(centers[i % 6] + chance.normal(size=8) * 0.6).astype(np.float32) for i in range(400)]
    points[100:200] = [points[7]] * 100  # many equal vectors: ties go to the smaller id
    rows = [(i, p.tolist(), int(chance.integers(3))) for i, p in enumerate(points)]
    odd = [
        (1000, None, 1), (1005, [None] * 8, 1), (1010, [float("nan")] * 8, 2), (1015, [float("inf")] * 8, 0),
        (1020, [1e30] * 8, 0), (1025, points[0].tolist(), None), (None, points[0].tolist(), 0),
    ]
    repeated = rows[50:60]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + repeated], SCHEMA).repartition(4)
    got = negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    want = brute(rows)
    assert len(want) > 500
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_large_and_short_vectors_are_compared_exactly(spark):
    # The second component decides, and only in exact arithmetic.
    rows = [(0, [900_000.0, 0.01], 0), (1, [900_000.0, 1.0], 0), (2, [900_000.0], 0), (3, [600_000.0], 1)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = negatives.hard_negatives(df, F.col("vec_id") == 0).orderBy("positive_id").collect()
    first = (900_000 * 256) ** 2
    assert [(r.positive_id, r.negative_id, r.positive_score) for r in got] == [(1, 3, first + 2 * 256), (2, 3, first)]


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, F.col("vec_id") == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 0, "x", 1)], SCHEMA)
    assert negatives.hard_negatives(alone, F.col("vec_id") == 0).count() == 0
