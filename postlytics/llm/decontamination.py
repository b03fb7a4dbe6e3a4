"""Documents that hold items of a benchmark, however long the documents are.

A short item inside a long document makes up too little of it for a MinHash
signature of the document to show. So only the items are sketched: items are
partitioned by size, and an item of n distinct shingles is represented by as many
of its smallest shingle hashes as it may miss, plus one. A document that holds
enough of the item must hold one of these, so a join of all document shingles
with the sketches misses nothing. Candidates are verified by exact containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.shingles import PERCENT, contained, item_shingles, shingles, sizes_of, words
from postlytics.llm.storage import stored


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(document id, item id, ``share``): documents that hold 80 % or more of an item's distinct shingles.

    Shingles have five words, compared without case and punctuation; an item of
    fewer words is one shingle. Texts without words, or NULL, match nothing.
    Repeated rows give one pair. Other columns are left out. The sketches are
    broadcast where their stored size is below Spark's threshold and joined by
    shuffle beyond it.
    """
    found = _leaks(docs, benchmark, id_col, text_col, item_col, item_text_col)
    found = found.groupBy("id", F.col("item.id").alias("item")).agg(F.max("share").alias("share"))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose own text holds no item, whatever rows share their id."""
    found = _leaks(docs, benchmark, id_col, text_col, item_col, item_text_col)
    found = stored(found.select(F.col("id").alias("leaking"), "digest").distinct(), "decontamination")
    # Whole rows in one column, so that no name among them can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    same = rows["id"].eqNullSafe(found["leaking"]) & (rows["digest"] == found["digest"])
    return rows.join(found, same, "left_anti").select("row.*")


def _leaks(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """(id, digest, item, share): documents, told apart by id and text, and the items they hold."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Items are told apart by id and text, so one without an id or with another's id is searched for like any other.
    text = F.col(item_text_col)
    item = F.struct(F.col(item_col).alias("id"), F.xxhash64(text).alias("digest"))
    items = item_shingles(benchmark.select(item.alias("item"), text.alias("text")))
    smallest = Window.partitionBy("item").orderBy("hash")
    may_miss = F.floor(F.col("n") * (100 - PERCENT) / 100)
    sketches = stored(
        items.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= may_miss + 1)
        .select("hash", "item", "size"), "decontamination",
    )
    cut = docs.select("id", words(F.col("text")).alias("words"))
    found = None
    for size in sizes_of(items):
        rows = shingles(cut, size, "id").select("id", F.xxhash64("shingle").alias("hash"))
        part = rows.join(sketches.where(F.col("size") == size), "hash").select("id", "item")
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.limit(0).select("id", F.lit(None).cast(items.schema["item"].dataType).alias("item"))
    candidates = stored(found.distinct(), "decontamination")
    return contained(docs, candidates, items)
