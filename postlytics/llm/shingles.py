"""Word shingles as rows, with built-in functions only, and the exact containment test on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.storage import stored

#: Words of a shingle; a text with fewer words is one shingle.
WORDS = 5
#: Share of an item's distinct shingles, in percent, that a document must hold.
PERCENT = 80


def words(text: Column) -> Column:
    """Lower-cased words of a text: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(rows: DataFrame, size: int, *columns: Column | str) -> DataFrame:
    """One row per shingle of ``size`` words of array column ``words``: ``columns``, its place ``at`` and ``shingle``."""
    placed = rows.where(F.size("words") >= size).select(
        *columns, "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at")
    )
    parts = [F.get("words", F.col("at") + i) for i in range(size)]
    return placed.select(*columns, "at", F.concat_ws(" ", *parts).alias("shingle"))


def item_shingles(items: DataFrame) -> DataFrame:
    """(item, size, shingle, hash, n): the distinct shingles of small texts (item, text), n of them in each.

    Items without words are left out. Rows that share an item name pool their shingles by text.
    """
    cut = items.select("item", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    rows = None
    for size in range(1, WORDS + 1):
        fits = cut.where(F.size("words") >= WORDS if size == WORDS else F.size("words") == size)
        part = shingles(fits, size, "item").select("item", F.lit(size).alias("size"), "shingle").distinct()
        rows = part if rows is None else rows.union(part)
    sizes = rows.groupBy("item").agg(F.count("*").alias("n"))
    return stored(rows.join(sizes, "item").withColumn("hash", F.xxhash64("shingle")), "shingles")


def sizes_of(items: DataFrame) -> list[int]:
    """The shingle lengths that occur among items, at most ``WORDS`` of them."""
    return sorted(r[0] for r in items.select("size").distinct().collect())


def contained(docs: DataFrame, candidates: DataFrame, items: DataFrame) -> DataFrame:
    """(id, digest, item, share) for the candidate pairs (id, item) whose document holds enough of the item's shingles.

    Shingles are compared as text. ``docs`` has columns id and text; rows with one id are judged one by one,
    and ``digest``, the text's xxhash64, tells which of them holds the item.
    """
    ids = candidates.select(F.col("id").alias("_id")).distinct()
    cut = docs.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi").select(
        "id", F.xxhash64("text").alias("digest"), words(F.col("text")).alias("words")
    )
    found = None
    for size in sizes_of(items):
        part = shingles(cut, size, "id", "digest").join(items.where(F.col("size") == size), "shingle")
        part = part.select("id", "digest", "item", "n", "hash")
        found = part if found is None else found.union(part)
    if found is None:
        return candidates.select("id", F.lit(0).cast("long").alias("digest"), "item", F.lit(0.0).alias("share")).limit(0)
    held = found.groupBy("id", "digest", "item", "n").agg(F.countDistinct("hash").alias("held"))
    held = held.where(F.col("held") * 100 >= F.col("n") * PERCENT)
    pairs = candidates.select(F.col("id").alias("_id"), F.col("item").alias("_item"))
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("item").eqNullSafe(F.col("_item"))
    return held.join(pairs, same, "left_semi").select("id", "digest", "item", (F.col("held") / F.col("n")).alias("share"))
