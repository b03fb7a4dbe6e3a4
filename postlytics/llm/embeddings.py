"""Near-duplicate vectors: spherical k-means cells, compared block by block.

Every distinct vector goes to the cell of its nearest centroid and visits the
other cells whose border lies within ``MARGIN`` of it. A cell's own vectors and its
visitors are dealt into blocks of bounded size. Each pair of blocks, but for two of
visitors, is one matrix product in a task of its own, however many vectors a cell
holds, so a visitor is copied once per block of own vectors. A product yields link
counts and a few links that connect what it connects, not its list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.components import connected_components
from postlytics.llm.storage import stored

#: Distinct vectors that the centroids are fitted on at most, drawn by a hash.
SAMPLE = 20_000
#: Vectors per cell to aim at, and the largest number of cells.
CELL, CELLS = 1_000, 512
#: Vectors of one block.
BLOCK = 1_500
#: Distance from a cell's border up to which a vector is compared beyond it. Two vectors with a
#: cosine of 0.95 lie 0.316 apart; across one given border a third of that covers nearly all pairs.
MARGIN = 0.12


def centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means over unit vectors, started from evenly spaced rows."""
    centers = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(sizes > 0, sums / np.where(sizes > 0, sizes, 1), centers)
    return centers


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spanning(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """Links from every id to the smallest one that the links (i, j) connect it with."""
    low = np.arange(len(ids))
    while True:
        before = low.copy()
        both = np.minimum(low[i], low[j])
        np.minimum.at(low, i, both)
        np.minimum.at(low, j, both)
        low = low[low]
        if (low == before).all():
            break
    moved = np.flatnonzero(low != np.arange(len(ids)))
    return pd.DataFrame({"id": ids[moved], "linked": 0, "to": ids[low[moved]]})


def compare_blocks(least: float):
    """A function for ``applyInPandas`` that links the vectors of two blocks of a cell (or of one with itself)."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        left = np.flatnonzero(rows["block"] == key[1])
        right = np.flatnonzero(rows["block"] == key[2])
        unit, ids = _unit(rows["vector"]), rows["id"].to_numpy()
        i, j = np.nonzero(unit[left] @ unit[right].T >= least)
        i, j = left[i], right[j]
        if key[1] == key[2]:
            i, j = i[i < j], j[i < j]
        copies = rows["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = np.flatnonzero(links)
        counts = pd.DataFrame({"id": ids[some], "linked": links[some].astype(np.int64), "to": ids[some]})
        return pd.concat([counts, _spanning(i, j, ids)])

    return compare


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``least`` or more. ``component_id`` is the smallest
    id reachable over links, and the row with that id is kept. Vectors that are
    NULL or zero, or hold NULL or non-finite components, link with nothing. Equal
    vectors are compared once. A shorter vector counts as if it ended in zeros. Rows
    should have one id each; other columns are left out.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    distinct = stored(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "embeddings")
    total, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if total:
        short = F.size("vector") < width
        filled = F.when(short, F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector")))).otherwise(F.col("vector"))
        links = stored(_compared(distinct.withColumn("vector", filled), total, least), "embeddings")
        counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
        groups = connected_components(links.where("id != to").select("id", "to")).withColumnRenamed("node", "id")
        placed = stored(
            distinct.join(counts, "id", "left").join(groups, "id", "left").select(
                "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"),
            ), "embeddings",
        )
        alone = good.join(placed, "vector").select("id", "n_links", "component_id").union(alone)
    return alone.select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _compared(distinct: DataFrame, total: int, least: float) -> DataFrame:
    """(id, linked, to) rows: counts of linked rows, and links that connect the groups."""
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toPandas()
    centers = centroids(_unit(sample["vector"]), min(CELLS, -(-total // CELL)))
    gaps = np.linalg.norm(centers[:, None] - centers[None], axis=2)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = _unit(batch["vector"]) @ centers.T
            own = near.argmax(axis=1)
            beyond = near[np.arange(len(own)), own][:, None] - near
            # Of two cells the later one's vectors visit, so a pair meets once.
            visits = (beyond <= MARGIN * gaps[own]) & (np.arange(len(centers)) < own[:, None])
            visits[np.arange(len(own)), own] = True
            row, cell = np.nonzero(visits)
            out = batch.iloc[row].reset_index(drop=True)
            yield out.assign(cell=cell.astype(np.int32), home=cell == own[row])

    cells = stored(
        distinct.mapInPandas(placed, "vector array<double>, id long, copies long, cell int, home boolean"), "embeddings"
    )
    # A cell's own vectors and its visitors lie in separate blocks, since two visitors need not meet here.
    blocks = cells.groupBy("cell").agg(
        *(F.ceil(F.count_if(who) / BLOCK).cast("int").alias(name) for name, who in (("own", F.col("home")), ("visiting", ~F.col("home"))))
    )
    dealt = cells.join(F.broadcast(blocks), "cell").withColumn(
        "block", F.when(F.col("home"), F.pmod(F.hash("id"), F.col("own"))).otherwise(F.col("own") + F.pmod(F.hash("id"), F.col("visiting")))
    )
    met = F.when(F.col("home"), F.col("own") + F.col("visiting")).otherwise(F.col("own"))
    pairs = dealt.where(met > 0).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1))).select(
        "cell", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"),
        "block", "id", "copies", "vector",
    )
    return pairs.groupBy("cell", "p", "q").applyInPandas(compare_blocks(least), "id long, linked long, to long")
