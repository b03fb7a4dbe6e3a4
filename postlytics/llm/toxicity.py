"""Probabilities that a text is unfit for training, by a chain of linear classifiers.

Categories are learned in order. The model of a later category sees, beside the
words of the text, the probabilities that the earlier models give. For training
these come from models that did not see the row (out of fold), so a later model
learns to trust them as far as they deserve on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.shingles import words
from postlytics.llm.storage import stored

#: Labelled documents to learn from at most, drawn by a hash of their id. One task holds their features.
TRAINING_ROWS = 20_000
#: Training documents that a word must occur in to serve as a feature.
SEEN_IN = 5
FOLDS = 3
#: Letters of a stem.
STEM = 4
#: Numbers that words and stems are hashed to.
BUCKETS = 2**20

# Training: passes over the rows at least, steps at least, rows of one step, size of the first steps, and how much a
# weight must matter to be kept.
PASSES, STEPS, ROWS, STEP, LEAST = 5, 500, 128, 1.0, 3.0


def _features(text: Column) -> Column:
    """The distinct words of a text and their stems, hashed. Through the stems unseen endings of a known word still count."""
    known = F.array_distinct(words(F.coalesce(text, F.lit(""))))
    stems = F.transform(F.filter(known, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("-")))
    return F.array_distinct(F.transform(F.concat(known, stems), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def _flat(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all rows in one array, and the row of each."""
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    return np.concatenate([np.empty(0, np.int64), *features]).astype(np.int64), rows


def probabilities(weights: np.ndarray, features: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
    """What a model gives for rows with these features and these probabilities of earlier categories.

    ``weights`` holds one weight per bucket, one per earlier category, and the constant.
    """
    held, row = _flat(features)
    score = np.bincount(row, weights[held], len(features)) + earlier @ weights[BUCKETS:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def learn(features: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression that drops what hardly helps (follow the regularised leader, step by step).

    Every weight has a step size of its own, which shrinks as its feature is seen, so rare words learn fast.
    """
    count = np.bincount(_flat(features)[0], minlength=BUCKETS)
    telling = (count >= SEEN_IN) & (count < len(features))  # what every text holds tells nothing
    features = [f[telling[f]] for f in features]
    always = np.arange(BUCKETS, BUCKETS + earlier.shape[1] + 1)
    pull, seen = np.zeros(always[-1] + 1), np.zeros(always[-1] + 1)
    order = np.random.default_rng(0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        kept = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - LEAST, 0)
        return -kept * STEP / (1 + np.sqrt(seen[at]))

    parts = -(-len(labels) // ROWS)
    for _ in range(max(PASSES, -(-STEPS // parts))):
        for some in np.array_split(order.permutation(len(labels)), parts):
            held, row = _flat([features[i] for i in some])
            places, where = np.unique(held, return_inverse=True)
            dense = np.c_[earlier[some], np.ones(len(some))]
            now, now_always = weights(places), weights(always)
            score = np.bincount(row, now[where], len(some)) + dense @ now_always
            error = 1 / (1 + np.exp(-np.clip(score, -500, 500))) - labels[some]
            steps = ((places, np.bincount(where, error[row], len(places)), now), (always, error @ dense, now_always))
            for at, slope, weight in steps:
                more = seen[at] + slope**2
                pull[at] += slope - (np.sqrt(more) - np.sqrt(seen[at])) / STEP * weight
                seen[at] = more
    return weights(slice(None))


@dataclass(frozen=True)
class Chain:
    """Models by category, in the order of the chain; none if there was nothing to learn from."""

    categories: list[str]
    #: Per model the places of its weights other than 0, and these weights.
    models: list[tuple[np.ndarray, np.ndarray]]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with a column ``p_<category>`` for every category."""
        names = [f"p_{c}" for c in self.categories]
        if not self.models:
            return docs.withColumns({name: F.lit(0.0) for name in names})
        models = self.models

        @F.pandas_udf("array<double>")
        def scored(features: pd.Series) -> pd.Series:
            rows, found = features.tolist(), np.zeros((len(features), 0))
            for places, values in models:
                weights = np.zeros(BUCKETS + found.shape[1] + 1)
                weights[places] = values
                found = np.c_[found, probabilities(weights, rows, found)]
            return pd.Series(list(found))

        rows = docs.select("*", scored(_features(F.col(text_col))).alias("_p"))
        return rows.select(*(F.col(f"`{c}`") for c in docs.columns), *(F.col("_p")[i].alias(n) for i, n in enumerate(names)))


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Learn a chain over 0/1 columns ``categories`` of ``labels`` (one row per document id).

    Uses ``TRAINING_ROWS`` labelled documents at most. Rows with a NULL id or a
    NULL label are left out. Without a labelled text that has words, or with only
    one class in some category, there is nothing to learn and every score is 0.
    """
    known = labels.select(F.col(id_col).alias("id"), *categories).dropna().dropDuplicates(["id"])
    known = stored(known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS), "toxicity")
    # At most TRAINING_ROWS ids and labels, so every task can hold them and no text is shuffled.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")).join(F.broadcast(known), "id")
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold")
    rows = stored(rows.select("id", fold, *categories, _features(F.col("_text")).alias("features")), "toxicity")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pd.concat([pd.DataFrame(columns=["id", "fold", "features", *categories]), *batches])
        known = known[known["features"].map(len) > 0].sort_values("id", kind="stable", ignore_index=True)
        if any(known[c].nunique() < 2 for c in categories):
            return
        features, folds = known["features"].tolist(), known["fold"].to_numpy()
        earlier = np.zeros((len(known), 0))
        for i, category in enumerate(categories):
            truth = known[category].to_numpy(dtype=float)
            weights = learn(features, earlier, truth)
            places = np.flatnonzero(weights)
            yield pd.DataFrame({"model": i, "place": places, "weight": weights[places]})
            if i + 1 == len(categories):
                return
            unseen = np.zeros(len(known))
            for fold in range(FOLDS):
                rest, part = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
                if len(rest) and len(part):
                    unaware = learn([features[j] for j in rest], earlier[rest], truth[rest])
                    unseen[part] = probabilities(unaware, [features[j] for j in part], earlier[part])
            earlier = np.c_[earlier, unseen]

    # The rows are limited, so one task fits all models.
    weights = rows.coalesce(1).mapInPandas(fitted, "model int, place int, weight double").toPandas()
    if weights.empty:
        return Chain(categories, [])
    models = [weights[weights["model"] == i] for i in range(len(categories))]
    return Chain(categories, [(m["place"].to_numpy(), m["weight"].to_numpy()) for m in models])


def without_category(docs: DataFrame, chain: Chain, category: str, text_col: str = "text", at_most: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose probability of ``category`` is below ``at_most``."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))
    return chain.score(rows, "_text").where(F.col(f"p_{category}") < at_most).select("_row.*")
