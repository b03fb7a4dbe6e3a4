"""The nearest neighbours of every point on a sphere, exact, without comparing all pairs.

Points are unit vectors, so neither a pole nor a meridian is a border. Space is cut
into cells of about as many points each. A point's own cell tells how far its
neighbours are at most, and only the cells within that reach are searched for it.
So every point travels to the few cells around it, however unevenly they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.session import checkpoint_root

RADIUS_KM = 6371.0
#: Points per cell, about.
CROWDED = 512
#: Points per cell that decide where space is cut. All points are searched, whatever the cuts.
DRAWN = 16
#: Distances held at once.
AT_ONCE = 2**18
AXES = ["x", "y", "z"]


def _cuts(drawn: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and place of each cut of a binary tree: the middle of its points where they spread most."""
    axis, cut = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    parts = {0: drawn}
    for node in range(len(cut)):
        part = parts.pop(node)
        if len(part):
            axis[node] = np.ptp(part, axis=0).argmax()
            cut[node] = np.median(part[:, axis[node]])
        right = part[:, axis[node]] >= cut[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]
    return axis, cut


def _in_cells(points: DataFrame) -> DataFrame:
    """``points`` (x, y, z) with the number of their ``cell``."""
    depth = max(0, int(np.ceil(np.log2(max(points.count(), 1) / CROWDED))))
    drawn = points.select(*AXES).sample(min(1.0, DRAWN / CROWDED), seed=1).toPandas() if depth else pd.DataFrame(columns=AXES)
    axis, cut = _cuts(drawn.to_numpy(float), depth)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, node = batch[AXES].to_numpy(), np.zeros(len(batch), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (at[np.arange(len(at)), axis[node]] >= cut[node])
            yield batch.assign(cell=node)

    return points.mapInPandas(placed, points.selectExpr("*", "0L as cell").schema)


def _arcs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The angle between each vector of ``a`` and each of ``b``, exact for near and for opposite ones."""
    apart = np.sqrt(sum((a[:, i, None] - b[:, i]) ** 2 for i in range(3)))
    arcs = 2 * np.arcsin(np.minimum(apart / 2, 1))
    if apart.max(initial=0) > 1.4:
        across = np.sqrt(sum((a[:, i, None] + b[:, i]) ** 2 for i in range(3)))
        arcs = np.where(apart > 1.4, np.pi - 2 * np.arcsin(np.minimum(across / 2, 1)), arcs)
    return arcs


def _nearest_others(looking: pd.DataFrame, cell: pd.DataFrame, k: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """By slices of ``looking``: ids and angles of the ``k`` nearest others in ``cell``. Infinite angles stand for none."""
    cell = cell.sort_values("id")
    ids, first = np.unique(cell["id"].to_numpy(), return_index=True)
    own, a, b = looking["id"].to_numpy(), looking[AXES].to_numpy(), cell[AXES].to_numpy()
    step, count = max(1, AT_ONCE // len(b)), min(k, len(ids))
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        arcs = _arcs(a[part], b)
        if len(ids) < len(b):
            arcs = np.minimum.reduceat(arcs, first, axis=1)
        place = np.minimum(np.searchsorted(ids, own[part]), len(ids) - 1)
        itself = np.flatnonzero(ids[place] == own[part])
        arcs[itself, place[itself]] = np.inf
        best = np.argpartition(arcs, count - 1, axis=1)[:, :count]
        yield part, ids[best], np.take_along_axis(arcs, best, axis=1)


def _visits(boxes: pd.DataFrame, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the points of one cell: every cell that may hold one of their ``k`` nearest others, and how far those are at most."""
    cells = boxes["cell"].to_numpy()
    low, high = boxes[[f"low_{a}" for a in AXES]].to_numpy(), boxes[[f"high_{a}" for a in AXES]].to_numpy()
    full = boxes["ids"].to_numpy() > k

    def visits(cell: pd.DataFrame) -> pd.DataFrame:
        at, reach = cell[AXES].to_numpy(), np.full(len(cell), np.inf)
        for part, _, arcs in _nearest_others(cell, cell, k):
            if arcs.shape[1] == k:
                reach[part] = arcs.max(axis=1)
        chord = np.where(np.isinf(reach), 2.0, 2 * np.sin(np.minimum(reach, np.pi) / 2))
        for i in np.flatnonzero(np.isinf(reach)) if full.any() else ():
            # Any cell with enough others has them no farther than its farthest corner.
            corner = np.maximum(abs(at[i] - low[full]), abs(at[i] - high[full]))
            chord[i] = min(2.0, np.sqrt((corner**2).sum(axis=1).min()))
        chord = chord * (1 + 1e-9) + 1e-12
        gap = np.maximum(np.maximum(low - at.max(axis=0), at.min(axis=0) - high), 0)
        near = np.flatnonzero((gap**2).sum(axis=1) <= chord.max() ** 2)
        out, step = [], max(1, AT_ONCE // len(near))
        for start in range(0, len(at), step):
            p = at[start:start + step]
            gaps = sum(np.maximum(np.maximum(low[near, i] - p[:, i, None], p[:, i, None] - high[near, i]), 0) ** 2 for i in range(3))
            who, where = np.nonzero(gaps <= chord[start:start + step, None] ** 2)
            to = cells[near[where]]
            visitors = cell.iloc[start + who]
            out.append(visitors.assign(cell=to, reach=chord[start + who], home=visitors["cell"].to_numpy() == to))
        return pd.concat(out)

    return visits


def _visitors(cells: DataFrame, k: int) -> DataFrame:
    """Every point once per cell that it has to be compared with, from ``cells`` (id, x, y, z, cell).

    ``home`` marks the visit to its own cell, so the visitors of a cell include all of its points.
    """
    edges = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    # A set of the few ids of a cell, unlike a distinct count, does not shuffle the edges once per id.
    boxes = cells.groupBy("cell").agg(F.size(F.collect_set("id")).alias("ids"), *edges).toPandas()
    return cells.groupBy("cell").applyInPandas(_visits(boxes, k), cells.selectExpr("*", "0D as reach", "true as home").schema)


def _found(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """(id, near, distance_km): up to ``k`` nearest others within reach that a cell holds for each id that visits it."""

    def found(visitors: pd.DataFrame) -> pd.DataFrame:
        out = []
        own, reach = visitors["id"].to_numpy(), 2 * np.arcsin(np.minimum(visitors["reach"].to_numpy() / 2, 1))
        reach = np.where(visitors["reach"] >= 2, np.inf, reach * (1 + 1e-9))
        for part, ids, arcs in _nearest_others(visitors, visitors[visitors["home"]], k):
            who, which = np.nonzero((arcs <= reach[part, None]) & np.isfinite(arcs))
            out.append(pd.DataFrame({"id": own[part][who], "near": ids[who, which], "distance_km": RADIUS_KM * arcs[who, which]}))
        pairs = pd.concat(out)
        if visitors["id"].is_unique:
            return pairs
        return pairs.sort_values("distance_km").drop_duplicates(["id", "near"]).groupby("id").head(k)

    return found


def nearest_on_sphere(points: DataFrame, key: str, k: int, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """(key, rank, near, distance_km): the ``k`` nearest others of every key, all others if there are fewer.

    A key may have several positions; the distance of two keys is the smallest between
    theirs. Repeated rows change nothing, and rows without a possible position or a key
    drop. Which of equally distant keys come last is left open.
    """
    checkpoint_root(points.sparkSession)
    possible = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180) & F.col(key).isNotNull()
    at = F.struct(F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
    rows = points.where(possible).select(F.col(key).alias("id"), at.alias("at")).distinct()
    place = Window.partitionBy("at").orderBy("id")
    here = F.count("*").over(place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = rows.select("*", F.row_number().over(place).alias("n"), here.alias("here")).checkpoint()
    # Of many keys at one place any k + 1 will do, since one of them may be the key that looks.
    north, east = F.radians("at.lat"), F.radians("at.lon")
    some = rows.where(F.col("n") <= k + 1).select(
        "id", (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z")
    )
    cells = _in_cells(some).checkpoint()
    pairs = rows.selectExpr("id", "id as near", "0D as distance_km")
    found = _visitors(cells, k).groupBy("cell").applyInPandas(_found(k), pairs.schema)
    # The other keys of such a place have the first k of it at no distance. One such place is enough for a key.
    first = rows.where((F.col("n") <= k) & (F.col("here") > k + 1)).select("at", F.col("id").alias("near"))
    crowded = rows.where(F.col("n") > k + 1).dropDuplicates(["id"])
    same = crowded.join(first, "at").select("id", "near", F.lit(0.0).alias("distance_km"))
    # No cell or place gives a key more than k others, so all that was found for it can meet in one shuffle.
    closest = F.row_number().over(Window.partitionBy("id", "near").orderBy("distance_km"))
    least = found.union(same).repartition("id").withColumn("nth", closest).where(F.col("nth") == 1)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance_km"))
    return least.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("id").alias(key), "rank", "near", "distance_km")
