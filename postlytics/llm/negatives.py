"""Hard negatives for contrastive training: vectors of another label that lie close to an anchor, but not too close.

Anchors are searched in groups of bounded size. The anchors of a group form a
spanning tree in which each hangs on a near one. If a candidate's score at the
parent is known up to an interval, its score at the child lies within the edge's
length times the candidate's norm of it. Most candidates are thus known to lie
outside the wanted range of scores, or behind better ones, and only the rest are
scored again.

Every task reads its part of the candidates once per group and keeps only the
best of them for each anchor, so no candidate is shuffled and any number of
equal vectors, or of vectors with one label, spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.storage import stored

#: Anchors of one group. They are sent to every task: 8 MB for 64 components.
GROUP = 16_384
#: Edges between an anchor and the root of its tree at most; bounds of one path are held at a time.
DEPTH = 32
#: Components are compared as whole numbers, in steps of one part in this many.
STEPS = 256
#: Largest size of a component. Up to it the scores of vectors with a hundred components fit a long.
LARGEST = 2.0**20
#: Scores between which any score lies.
ANY = (-(2**62), 2**62)


@dataclass(frozen=True)
class Tree:
    """Anchors in an order where each follows its parent, and what is looked for at each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    depth: np.ndarray
    edge: np.ndarray
    #: Per anchor its (target, low, high): the range of scores wanted for each target.
    ranges: list[list[tuple[int, int, int]]]


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, depth, edge): hang every vector on the nearest one before it, and list parents before children."""
    squares = (vectors**2).sum(axis=1)
    parent, depth = np.full(len(vectors), -1), np.zeros(len(vectors), dtype=int)
    for i in range(1, len(vectors)):
        gaps = squares[:i] - 2 * (vectors[:i] @ vectors[i])
        parent[i] = np.where(depth[:i] < DEPTH, gaps, np.inf).argmin()
        depth[i] = depth[parent[i]] + 1
    children: dict[int, list[int]] = {}
    for i, p in enumerate(parent):
        children.setdefault(int(p), []).append(i)
    order, waiting = [], list(children.get(-1, []))
    while waiting:
        order.append(waiting.pop())
        waiting += children.get(order[-1], [])
    order = np.array(order, dtype=int)
    return order, depth[order], np.linalg.norm(vectors[order] - vectors[parent[order]], axis=1)


def _matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Whole-number rows of ``width`` components (as many as the longest has); shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), max(map(len, vectors), default=0) if width is None else width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector[: len(row)]
    return np.floor(rows * STEPS)


def _scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products, as whole numbers."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor)
    if largest < 2.0**53:
        return (rows @ anchor).astype(np.int64)
    return rows.astype(np.int64) @ anchor.astype(np.int64)


class Best:
    """The ``count`` highest scores seen so far in one range; ties go to smaller ids."""

    def __init__(self, count: int) -> None:
        self.count, self.ids, self.scores = count, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self, low: int) -> int:
        """The least score that can still matter."""
        return max(low, int(self.scores[-1])) if len(self.scores) == self.count else low

    def add(self, ids: np.ndarray, scores: np.ndarray, unique: bool) -> None:
        """Take in rows in the order of their ids; rows of equal id and score count once."""
        if unique and len(ids) > self.count:
            bound = np.partition(scores, -self.count)[-self.count]
            few = np.r_[np.flatnonzero(scores > bound), np.flatnonzero(scores == bound)[: self.count]]
            ids, scores = ids[few], scores[few]
        if len(ids):
            pairs = sorted(set(zip((-self.scores).tolist(), self.ids.tolist())) | set(zip((-scores).tolist(), ids.tolist())))
            best = np.array(pairs[: self.count], dtype=np.int64)
            self.scores, self.ids = -best[:, 0], best[:, 1]


def search(tree: Tree, same_label: bool, count: int):
    """A function for ``mapInPandas``: the best ``count`` candidates of a task in every range of every anchor."""

    def scored(rows: pd.DataFrame, best: list[list[Best]]) -> None:
        matrix = _matrix(rows["vector"], tree.vectors.shape[1])
        ids, labels, unique = rows["id"].to_numpy(), rows["label"].to_numpy(), rows["id"].is_unique
        norms = np.linalg.norm(matrix, axis=1) * (1 + 1e-9)
        path: list[tuple[np.ndarray, np.ndarray]] = []  # least and largest possible scores, from the root down
        for n, anchor in enumerate(tree.vectors):
            del path[tree.depth[n] :]
            if path:
                reach = tree.edge[n] * norms + 1
                low, high = path[-1][0] - reach, path[-1][1] + reach
            else:
                low = _scores(matrix, anchor).astype(np.float64)
                high = low.copy()
            ranges = [(b, b.least(lo), hi) for b, (_, lo, hi) in zip(best[n], tree.ranges[n])]
            wanted = np.zeros(len(ids), dtype=bool)
            for _, lo, hi in ranges:
                wanted |= (high >= lo) & (low <= hi)
            wanted &= ((labels == tree.labels[n]) == same_label) & (ids != tree.ids[n])
            again = np.flatnonzero(wanted)
            exact = _scores(matrix[again], anchor)
            low[again] = high[again] = exact
            for b, lo, hi in ranges:
                inside = (exact >= lo) & (exact <= hi)
                b.add(ids[again[inside]], exact[inside], unique)
            path.append((low, high))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[Best(count) for _ in ranges] for ranges in tree.ranges]
        for batch in batches:
            scored(batch.sort_values("id", ignore_index=True), best)
        for n, ranges in enumerate(tree.ranges):
            out = [pd.DataFrame({"target": t, "id": b.ids, "score": b.scores}) for b, (t, *_) in zip(best[n], ranges)]
            if out:
                yield pd.concat(out).assign(anchor=tree.ids[n])[["anchor", "target", "id", "score"]]

    return found


def _first(rows: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of what all tasks found, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return rows.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors``.

    A score is the inner product of two vectors in whole steps. The positives of an
    anchor are the ``positives`` best other rows of its label. For each of them come
    the ``negatives`` best rows of other labels whose score is at least the first and
    at most the second ``percent`` of the positive's. Ties go to the smaller id.

    Rows with a NULL id, label or vector, or with a component that is NULL, not finite
    or beyond ``LARGEST``, take no part. A shorter vector counts as if it ended in
    zeros. Of anchors with one id, one is used; other repeated rows count once. An
    anchor without positives or negatives gives no row. Other columns are left out.
    """
    fits = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = vectors.where(fits & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    candidates = rows.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    anchors = rows.where(is_anchor).select(
        F.col(id_col).alias("id"), F.struct(F.col(label_col), F.col(vector_col).cast("array<double>")).alias("row")
    )
    anchors = stored(anchors.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").toDF(*candidates.columns), "negatives")
    groups = max(1, -(-anchors.count() // GROUP))
    parts = []
    for group in range(groups):
        members = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toPandas()
        parts.append(_of_group(candidates, members, positives, negatives, percent))
    return reduce(DataFrame.union, parts)


def _of_group(candidates: DataFrame, members: pd.DataFrame, positives: int, negatives: int,
              percent: tuple[int, int]) -> DataFrame:
    vectors = _matrix(members["vector"])
    order, depth, edge = spanning_tree(vectors)
    ids, labels = members["id"].to_numpy()[order], members["label"].to_numpy()[order]
    found = "anchor long, target long, id long, score long"
    tree = Tree(ids, labels, vectors[order], depth, edge, [[(0, *ANY)] for _ in ids])
    near = _first(candidates.mapInPandas(search(tree, True, positives), found), positives)
    near = stored(near.select("anchor", F.col("id").alias("target"), F.col("score").alias("positive_score")), "negatives")
    ranges: dict[int, list[tuple[int, int, int]]] = {}
    for anchor, target, score in near.toPandas().itertuples(index=False):  # at most GROUP times ``positives`` rows
        ranges.setdefault(anchor, []).append((target, -(-percent[0] * score // 100), percent[1] * score // 100))
    tree = Tree(ids, labels, vectors[order], depth, edge, [ranges.get(i, []) for i in ids])
    far = _first(candidates.mapInPandas(search(tree, False, negatives), found), negatives)
    return far.join(near, ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), F.col("target").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
