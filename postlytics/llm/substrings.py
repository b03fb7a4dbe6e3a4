"""Passages that occur more than once in a corpus, found by factoring documents against each other.

The reference that documents are parsed against is the corpus itself, cut into
blocks where its content says so: every window of ``length`` words picks the
smallest hash among its short word sequences as its anchor, and a block is a run
of windows with one anchor. Equal passages pick equal anchors wherever they
stand, so blocks can be indexed by hash instead of comparing all texts.

A document is factored greedily: each of its blocks that the index holds
elsewhere as a whole extends the current factor. A factor ends in a block of
which only the anchor occurs elsewhere; there its windows are looked up one by
one, which puts the factor's end at the exact word. Runs of covered words are the
duplicate spans. Blocks are about 14 windows long, so the shuffles carry a few
rows per hundred words, and no group of copies is ever brought together.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.storage import stored

#: Words of an anchor.
ANCHOR = 8
#: Multiplier of the rolling hash, odd so that it can be divided out, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Low bits that hold a position while anchors are chosen.
PLACE = np.uint64((1 << 28) - 1)
WORD = re.compile(rb"[^\x20\x09-\x0D]+\s*")


class Sequences:
    """Hashes of any run of words of one text, from running sums of a polynomial."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        powers, self.back = (
            np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, dtype=np.uint64))) for base in (BASE, INVERSE)
        )
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1]))

    def hash(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """A well-mixed 64-bit hash of ``size`` words from each ``start``."""
        h = (self.sums[start + size] - self.sums[start]) * self.back[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbouring ones."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def blocks(text: str | None, length: int) -> dict[str, np.ndarray] | None:
    """The blocks of a text: first window, number of windows, anchor hash and block hash."""
    words = (text or "").encode().split()
    if len(words) < length:
        return None
    size = min(ANCHOR, length)
    seq = Sequences(words)
    place = np.arange(len(words) - size + 1)
    # The hash decides, then the leftmost place, so equal windows choose alike.
    order = (seq.hash(place, size) & ~PLACE) | place.astype(np.uint64)
    anchor = (window_minimum(order, length - size + 1) & PLACE).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(start, append=len(anchor))
    return {
        "start": start.astype(np.int32), "n": count.astype(np.int32),
        "anchor": seq.hash(anchor[start], size).view(np.int64),
        "block": seq.hash(start, count + length - 1).view(np.int64),
    }


def _lists(found: list[dict[str, np.ndarray] | None], fields: dict[str, pa.DataType]) -> pa.Array:
    """An Arrow array of lists of structs from one dictionary of columns per row."""
    ends = np.cumsum([0, *(len(f["start"]) if f else 0 for f in found)]).astype(np.int32)
    full = [f for f in found if f]
    columns = [pa.array(np.concatenate([f[k] for f in full]) if full else [], t) for k, t in fields.items()]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, list(fields)))


def _blocks(text: Column, length: int) -> Column:
    @F.arrow_udf("array<struct<start:int,n:int,anchor:bigint,block:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        fields = {"start": pa.int32(), "n": pa.int32(), "anchor": pa.int64(), "block": pa.int64()}
        return _lists([blocks(t.as_py(), length) for t in texts], fields)

    return cut(text)


def _windows(text: Column, wanted: Column, length: int) -> Column:
    """Every window of the wanted blocks (structs of start, n and anchor) with its hash."""

    @F.arrow_udf("array<struct<start:int,anchor:bigint,hash:bigint>>")
    def hashed(texts: pa.Array, lists: pa.Array) -> pa.Array:
        found = []
        for text, rows in zip(texts, lists):
            start, n, anchor = (rows.values.field(k).to_numpy() for k in ("start", "n", "anchor"))
            first = np.cumsum(n) - n
            at = np.repeat(start - first, n) + np.arange(n.sum())
            hashes = Sequences(text.as_py().encode().split()).hash(at, length).view(np.int64)
            found.append({"start": at.astype(np.int32), "anchor": np.repeat(anchor, n), "hash": hashes})
        return _lists(found, {"start": pa.int32(), "anchor": pa.int64(), "hash": pa.int64()})

    return hashed(text, wanted)


def remove_words(text: str | None, spans: list[dict] | None, length: int) -> tuple[int, int, str | None]:
    """Words, removed words and the text that stays, given (start, n) runs of repeated windows."""
    raw = (text or "").encode()
    if not spans:
        return len(raw.split()), 0, text
    parts = WORD.findall(raw)
    change = np.zeros(len(parts) + 1, dtype=np.int64)
    for span in spans:
        change[span["start"]] += 1
        change[span["start"] + span["n"] + length - 1] -= 1
    stays = np.cumsum(change)[:-1] == 0
    kept = b"".join(part for part, stay in zip(parts, stays) if stay)
    return len(parts), int((~stays).sum()), kept.decode()


def _removed(text: Column, spans: Column, length: int) -> Column:
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = [remove_words(t.as_py(), s.as_py(), length) for t, s in zip(texts, lists)]
        columns = zip(*rows) if rows else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_words", "n_removed", "text"])

    return cut(text, spans)


def repeated_windows(rows: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """(id, digest, start, n): runs of windows of ``rows`` (id, digest, text) that also start elsewhere.

    With ``keep_first`` the place with the smallest id, digest and start is left out.
    """
    key = ["id", "digest"]
    place = F.struct(*key, "start")
    cut = stored(rows.select(*key, F.inline(_blocks(F.col("text"), length))), "substrings")
    # Anchors that occur once rule out all windows of their block.
    anchors = cut.groupBy("anchor").agg(
        F.count("*").alias("uses"), (F.min("block") != F.max("block")).alias("differ")
    ).where("uses > 1")
    shared = stored(cut.join(stored(anchors.select("anchor", "differ"), "substrings"), "anchor"), "substrings")
    distinct = stored(
        shared.groupBy("anchor", "block", "differ").agg(
            F.count("*").alias("uses"), F.min(F.struct(*key, "start", "n")).alias("one")
        ), "substrings",
    )
    first = F.struct("one.id", "one.digest", "one.start").alias("first")
    whole = shared.join(distinct.where("uses > 1").select("anchor", "block", first), ["anchor", "block"])
    whole = (whole.where(place != F.col("first")) if keep_first else whole).select(*key, "start", "n")
    # Blocks under one anchor that differ may still share windows. One place of each is enough to tell.
    ends = distinct.where("differ").select("one.*", "anchor").groupBy(*key).agg(
        F.collect_list(F.struct("start", "n", "anchor")).alias("wanted")
    )
    windows = stored(
        _joined(rows, ends).dropDuplicates(key)
        .select(*key, F.inline(_windows(F.col("text"), F.col("wanted"), length))), "substrings",
    )
    again = windows.groupBy("anchor", "hash").agg(F.count("*").alias("count"), F.min(place).alias("first"))
    single = windows.join(stored(again.where("count > 1"), "substrings"), ["anchor", "hash"])
    single = single.where(place != F.col("first")) if keep_first else single
    return whole.union(single.select(*key, "start", F.lit(1).alias("n")))


def _joined(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with what was found for their id and text; NULL ids match each other."""
    found = found.withColumnsRenamed({"id": "_id", "digest": "_digest"})
    return rows.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), how)


def _cut(docs: DataFrame, id_col: str, text_col: str, length: int, keep_first: bool = False) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``cut``: its words, removed words and the text that stays."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), F.col(text_col).alias("text"), F.struct("*").alias("row")
    )
    spans = repeated_windows(rows, length, keep_first).groupBy("id", "digest").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return _joined(rows.drop("text"), stored(spans, "substrings"), "left").select(
        "row", _removed(F.col("row").getField(text_col), F.col("spans"), length).alias("cut")
    )


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and the ``text`` that stays.

    A word goes if it lies in a window of ``length`` words that also starts
    anywhere else in the input, the same document included. Words are runs of
    characters between ASCII white space. A text without such windows stays as
    it is; a NULL text has no words and stays NULL. Repeated rows repeat each
    other. Other columns are left out.
    """
    cut = _cut(docs.select(id_col, text_col), id_col, text_col, length)
    return cut.select(f"row.{id_col}", "cut.n_words", "cut.n_removed", F.col("cut.text").alias(text_col))


def with_repeats_removed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """``docs`` with the same rows and columns, repeated passages cut from ``text_col`` but for their first copy.

    The first copy is the one in the document with the smallest id.
    """
    cut = _cut(docs, id_col, text_col, length, keep_first=True)
    return cut.select(*(F.col("cut.text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
