"""Masked pseudo-likelihood of texts under a small bidirectional network.

The network predicts every token from the ``REACH`` tokens on each side of it;
the token itself is never an input. A frequent word is a token of its own, and
other words share tokens. A word's probability is that of its token, given the
surroundings, times the word's share of all the token's occurrences. A text's
score is the sum of the log-probabilities of all its words, so fluent texts score
higher per token.

The vocabulary is every word of the corpus, with its count. The counts reach the
texts by blocks: a block of texts numbers its words, looks each of them up once,
and its texts refer to them by number.

Training runs where the data lies: in every round each partition starts from the
shared weights, learns from the places of its texts whose turn it is, and returns
its weights, which are averaged in a tree so that no task receives more than
``FAN_IN`` of them. All rounds together predict every place once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.storage import stored

#: Frequent words with a token of their own; all others share ``ENDINGS`` tokens by how they end.
FREQUENT, ENDINGS = 191, 64
#: Tokens, and the id that stands for places before and after the text.
TOKENS = FREQUENT + ENDINGS
OUTSIDE = TOKENS
#: Tokens seen on each side, and the width of the hidden layer.
REACH, WIDTH = 3, 16
#: Rounds that the places of every text are dealt to, places per step, step size.
ROUNDS, PLACES, RATE = 2, 64, 0.5
#: Weights averaged by one task.
FAN_IN = 32
#: Texts and places scored at once: few enough for the scores of all their tokens to stay in a core's cache.
TEXTS, STEP = 256, 512

OFFSETS = np.array([o for o in range(-REACH, REACH + 1) if o])
#: The first row of each offset among all rows of ``inputs``.
FIRST = np.arange(len(OFFSETS))[:, None] * (TOKENS + 1)
#: Weights by name; the last row of ``outputs`` is the bias.
SHAPES = {"inputs": (len(OFFSETS) * (TOKENS + 1), WIDTH), "hidden": (WIDTH,), "outputs": (WIDTH + 1, TOKENS)}
#: Adds up the rows of a matrix over all tokens by a product, which is faster than a sum.
ONES = np.ones(TOKENS, np.float32)
#: Where the pairs of numbers of each row of ``inputs`` stand.
PAIRS = np.arange(SHAPES["inputs"][0] * WIDTH // 2).reshape(-1, WIDTH // 2)


def unpacked(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of one flat weight vector by name."""
    out, start = {}, 0
    for name, shape in SHAPES.items():
        out[name] = flat[start:start + int(np.prod(shape))].reshape(shape)
        start += out[name].size
    return out


def first_weights(counts: np.ndarray) -> np.ndarray:
    """Small random weights, with the output bias at the tokens' overall frequencies."""
    size = sum(int(np.prod(s)) for s in SHAPES.values())
    flat = np.random.default_rng(7).normal(0, 0.1, size).astype(np.float32)
    unpacked(flat)["outputs"][-1] = np.log((counts + 1) / (counts + 1).sum())
    return flat


def predicted(w: dict[str, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer with a last column of ones, and scores of all tokens, whose exponentials are in proportion to how likely they are.

    ``rows`` has the rows of ``inputs`` that the surroundings of each place choose, one line per offset.
    """
    total = np.add.reduce(w["inputs"].take(rows, axis=0).reshape(len(rows), -1)).reshape(-1, WIDTH)
    total += w["hidden"]
    hidden = np.empty((len(total), WIDTH + 1), np.float32)
    hidden[:, :WIDTH] = np.tanh(total, out=total)
    hidden[:, WIDTH] = 1
    logits = hidden @ w["outputs"]
    # Exponentials overflow from 88 on, and vanish below -87.
    if max(np.maximum.reduce(logits, axis=None), -np.minimum.reduce(logits, axis=None)) > 80:
        logits -= logits.max(axis=1, keepdims=True)
    return hidden, logits


def framed(tokens: np.ndarray) -> np.ndarray:
    """Tokens with ``REACH`` places outside the text on each side."""
    return np.pad(tokens.astype(np.int64), REACH, constant_values=OUTSIDE)


def learn(w: dict[str, np.ndarray], near: np.ndarray, target: np.ndarray) -> None:
    """One step of gradient descent on masked places, in place."""
    rows = near.T + FIRST
    hidden, logits = predicted(w, rows)
    off = np.exp(logits, out=logits)
    total = off @ ONES
    off.reshape(-1)[np.arange(0, off.size, TOKENS) + target] -= total
    hidden_step = hidden * (RATE / len(target) / total)[:, None]
    back = off @ w["outputs"][:WIDTH].T
    back *= hidden_step[:, WIDTH:] - hidden_step[:, :WIDTH] * hidden[:, :WIDTH]
    w["outputs"] -= (off.T @ hidden_step).T
    w["hidden"] -= np.add.reduce(back)
    # By pairs of numbers, which numpy scatters much faster than rows.
    pairs = np.concatenate([back.view(np.complex64).ravel()] * len(rows))
    np.subtract.at(w["inputs"].view(np.complex64).reshape(-1), PAIRS.take(rows, axis=0).ravel(), pairs)


def log_likelihoods(w: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """For each text, the sum over all tokens of the log-probability that their surroundings give them."""
    frame = np.concatenate([framed(t) for t in texts])
    places = np.flatnonzero(frame != OUTSIDE)
    log_p = np.empty(len(places))
    for start in range(0, len(places), STEP):
        place = places[start:start + STEP]
        _, logits = predicted(w, frame[place + OFFSETS[:, None]] + FIRST)
        own = logits[np.arange(len(place)), frame[place]]
        log_p[start:start + STEP] = own - np.log(np.exp(logits, out=logits) @ ONES)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return np.bincount(text, log_p, len(texts))


def log_likelihood(w: dict[str, np.ndarray], tokens: np.ndarray) -> float:
    """The log-likelihood of a single text."""
    return float(log_likelihoods(w, [tokens])[0])


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
    """The lower-cased words of all ``texts`` in a row, each distinct one held once, and how many each text has."""
    joined, lengths = [], []
    for text in texts.to_pylist():
        words = (text or "").lower().split()
        lengths.append(len(words))
        if words:
            joined.append(" ".join(words))
    return pc.split_pattern(pa.array(joined, pa.large_string()), " ").flatten().dictionary_encode(), lengths


def _shared(word: str) -> int:
    """The token of a word that is not frequent, by how it ends."""
    return FREQUENT + sum(map(ord, word[-2:])) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often every word occurs in column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = _words(batch["text"])
            n = np.bincount(words.indices, minlength=len(words.dictionary))
            yield pa.RecordBatch.from_pydict({"word": words.dictionary.cast(pa.string()), "n": n})

    return texts.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def token_counts(counts: DataFrame, frequent: list[str]) -> np.ndarray:
    """How often every token occurs, from the ``counts`` (word, n) of all words."""
    known = {word: i for i, word in enumerate(frequent)}

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(TOKENS, np.int64)
        for batch in batches:
            np.add.at(total, [known[w] if w in known else _shared(w) for w in batch["word"]], batch["n"])
        yield pd.DataFrame({"token": np.arange(TOKENS), "n": total})

    total = np.zeros(TOKENS, np.int64)
    for row in counts.mapInPandas(summed, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        total[row.token] = row.n
    return total


def tokenized(rows: DataFrame, frequent: list[str]) -> DataFrame:
    """``rows`` (id, text) as (id, tokens, block, others, words).

    ``tokens`` has two bytes per token. ``others`` has four bytes for every word that
    is not frequent: its place in ``words``, which the first row of each block holds.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, known = TaskContext.get().partitionId() << 32, pa.array(frequent, pa.large_string())
        for block, batch in enumerate(batches, first):
            words, lengths = _words(batch["text"])
            found = pc.index_in(words.dictionary, known)
            other = found.is_null().to_numpy(zero_copy_only=False)
            others = words.dictionary.filter(other).to_pylist()
            token, place = found.fill_null(0).to_numpy().astype(np.uint16), (np.cumsum(other) - 1).astype(np.uint32)
            token[other] = [_shared(word) for word in others]
            texts = np.split(words.indices.to_numpy(), np.cumsum(lengths, dtype=np.int64)[:-1])[:len(lengths)]
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array([token[t].tobytes() for t in texts], pa.binary()), pa.array([block] * len(texts), pa.int64()),
                pa.array([place[t[other[t]]].tobytes() for t in texts], pa.binary()),
                pa.array([others, *[None] * (len(texts) - 1)][:len(texts)], pa.list_(pa.string())),
            ], ["id", "tokens", "block", "others", "words"])

    made = "cast('' as binary) as tokens", "0L as block", "cast('' as binary) as others", "cast(null as array<string>) as words"
    return rows.mapInArrow(cut, rows.selectExpr("id", *made).schema)


def _with_word_counts(scored: DataFrame, looked_up: DataFrame) -> DataFrame:
    """``scored`` (block, others, id, n_tokens, log_likelihood) plus the logarithms of the counts of all ``others``.

    ``looked_up`` has the count ``n`` of every word of a ``block``, by its place ``at``.
    """

    def added(texts: pa.Table, words: pa.Table) -> pa.Table:
        log_n = np.zeros(words.num_rows)
        log_n[words["at"].to_numpy()] = np.log(words["n"].to_numpy())
        more = [log_n[np.frombuffer(o.as_py(), np.uint32)].sum() for o in texts["others"]]
        total = pa.array(texts["log_likelihood"].to_numpy() + np.array(more), pa.float64())
        return texts.select(["id", "n_tokens"]).append_column("log_likelihood", total)

    schema = scored.select("id", "n_tokens", "log_likelihood").schema
    return scored.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(added, schema)


def train(tokens: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Weights learned from all rows of ``tokens`` (tokens), where every token occurs ``counts`` times."""
    flat = first_weights(counts)
    for number in range(ROUNDS):
        part = tokens.mapInPandas(_learner(flat, number), "weights binary, seen double")
        flat = _mean(part, len(flat))
    return flat


def _learner(start: np.ndarray, number: int):
    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flat, seen = start.copy(), 0
        w, chance = unpacked(flat), np.random.default_rng(number)
        for batch in batches:
            frames = [framed(np.frombuffer(t, np.uint16)) for t in batch["tokens"]]
            frame, turn = np.concatenate(frames), np.concatenate([np.arange(len(f)) % ROUNDS for f in frames])
            masked = np.flatnonzero((frame != OUTSIDE) & (turn == number))
            chance.shuffle(masked)
            # The surroundings of many steps are gathered at once.
            for first in range(0, len(masked), 64 * PLACES):
                place = masked[first:first + 64 * PLACES]
                near, target = frame[place[:, None] + OFFSETS], frame[place]
                for i in range(0, len(place), PLACES):
                    learn(w, near[i:i + PLACES], target[i:i + PLACES])
            seen += len(masked)
        yield pd.DataFrame({"weights": [flat.tobytes()], "seen": [float(seen)]})

    return learned


def _mean(parts: DataFrame, size: int) -> np.ndarray:
    """The mean of weight vectors, each counted by what it has seen, averaged in a tree."""

    def averaged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = np.zeros(size), 0.0
        for batch in batches:
            for weights, n in zip(batch["weights"], batch["seen"]):
                total += np.frombuffer(weights, np.float32) * n
                seen += n
        yield pd.DataFrame({"weights": [(total / max(seen, 1)).astype(np.float32).tobytes()], "seen": [seen]})

    parts = stored(parts, "masked_lm")
    count = parts.count()
    while count > 1:
        count = -(-count // FAN_IN)
        parts = parts.repartition(count).mapInPandas(averaged, parts.schema)
    row = parts.where("seen > 0").first()
    return np.frombuffer(row.weights, np.float32) if row else np.zeros(size, np.float32)


def scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, ``log_likelihood`` and ``per_token``.

    The network is trained on the same documents. A text without words, or NULL,
    has likelihood 0 and a NULL ``per_token``. Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = stored(word_counts(rows), "masked_lm")
    frequent = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    tokens = stored(tokenized(rows, frequent), "masked_lm")
    total = token_counts(counts, frequent)
    flat = train(tokens.select("tokens"), total)
    # A frequent word is all there is of its token.
    log_total = np.where(np.arange(TOKENS) < FREQUENT, 0, np.log(np.maximum(total, 1)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = unpacked(flat)
        for batch in batches:
            ids = [np.frombuffer(t, np.uint16) for t in batch["tokens"].to_pylist()]
            found = [x for i in range(0, len(ids), TEXTS) for x in log_likelihoods(w, ids[i:i + TEXTS])]
            yield pa.RecordBatch.from_arrays([
                batch["block"], batch["others"], batch["id"], pa.array(map(len, ids), pa.int64()),
                pa.array([x - log_total[t].sum() for x, t in zip(found, ids)], pa.float64()),
            ], ["block", "others", "id", "n_tokens", "log_likelihood"])

    made = "block", "others", "id", "0L as n_tokens", "0D as log_likelihood"
    out = tokens.select("block", "others", "id", "tokens").mapInArrow(scored, tokens.selectExpr(*made).schema)
    words = tokens.where("words is not null").select("block", F.posexplode("words").alias("at", "word"))
    out = _with_word_counts(out, words.join(counts, "word").select("block", "at", "n"))
    per_token = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    return out.withColumn("per_token", per_token).withColumnRenamed("id", id_col)
