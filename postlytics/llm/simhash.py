"""Near-duplicate documents by SimHash fingerprints at most two bits apart.

A 64-bit fingerprint is cut into two halves. Of two differing bits at most one
falls into some half, so every linked pair agrees on one half up to one bit.
Each half is indexed once per bit with that bit left out; an equality join on
these variants finds all candidates, and counting the differing bits verifies
them. Fingerprints are compared once each, however many documents share them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.components import connected_components
from postlytics.llm.storage import stored

#: Seed of the shingle hash.
SEED = 42
#: Variant buckets with more fingerprints than this are linked through a second set of variants.
PAIRED = 32
#: Words hashed at a time, so that memory does not follow a document's length.
STEP = 200_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number; zero if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    votes, total = np.zeros(64, dtype=np.int64), len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, STEP):
        part = words[start:start + STEP + size - 1]
        line = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        starts = [0, *ends.tolist()]
        hashes = np.array([digest(line[a:b - 1], SEED) for a, b in zip(starts, starts[size:])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column: ASCII letters lower-cased, words between ASCII white space, repeats counted."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(text)


def _differ(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _half(fp: str, which: Column) -> Column:
    """The lower (0) or upper (1) half of a fingerprint."""
    low = F.lit(0xFFFFFFFF)
    return F.when(which == 0, F.col(fp).bitwiseAND(low)).otherwise(F.shiftrightunsigned(fp, 32))


def _without(value: Column, bit: str) -> Column:
    """``value`` with one bit cleared; ``bit`` is an SQL expression."""
    return value.bitwiseAND(F.bitwise_not(F.expr(f"shiftleft(1L, cast({bit} as int))")))


def _hung(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Links from every fingerprint of a group to the group's smallest, where all lie within two bits."""
    low = groups.groupBy(*keys).agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    return groups.join(low, keys).where("fp != a").select("a", F.col("fp").alias("b"))


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all distinct values of column ``fp`` at most two bits apart.

    Small buckets give their verified pairs. In a bucket of more than ``PAIRED``
    fingerprints the other half is indexed with left-out bits as well; then all
    members of a finer bucket are linked, and hanging them on the smallest one
    loses no connection and lists no pairs.
    """
    # The numbers alone are few bytes, so the table they come from has few partitions.
    spread = fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    variants = spread.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("v")).select(
        "fp", (_without(_half("fp", F.floor(F.col("v") / 32)), "v % 32") + F.expr("shiftleft(cast(v as bigint), 32)")).alias("key")
    )
    # All variants are shuffled once, here; those that no other fingerprint shares go.
    sharing = F.count("*").over(Window.partitionBy("key"))
    members = stored(variants.withColumn("n", sharing).where("n > 1"), "simhash")
    few = members.where(F.col("n") <= PAIRED)
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").where(
        (F.col("a") < F.col("b")) & (_differ("a", "b") <= 2)
    ).select("a", "b").distinct()
    many = members.where(F.col("n") > PAIRED).withColumn("half", F.shiftrightunsigned("key", 37))
    other = _half("fp", 1 - F.col("half"))
    bits = F.sequence(F.lit(0), F.lit(31))
    one_each = many.select("fp", "key", other.alias("rest"), F.explode(bits).alias("j")).select(
        "fp", "key", "j", _without(F.col("rest"), "j").alias("rest")
    )
    both_in_rest = (
        many.select("fp", "half", _half("fp", F.col("half")).alias("same"), other.alias("rest")).distinct()
        .withColumn("j", F.explode(bits)).withColumn("k", F.explode(bits)).where("j < k")
        .select("fp", "half", "same", "j", "k", _without(_without(F.col("rest"), "j"), "k").alias("rest"))
    )
    return pairs.union(_hung(one_each, ["key", "j", "rest"])).union(
        _hung(both_in_rest, ["half", "same", "j", "k", "rest"])
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over
    fingerprints at most two bits apart, the document itself included. A text
    without words (or NULL) has fingerprint zero and links like any other. Rows
    with a NULL id keep their row and take no part in the smallest id; a group
    of only such rows has a NULL component. Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fp"))
    return _grouped(rows).select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` (id, fp and others) with the ``component_id`` of their fingerprints."""
    rows = stored(rows, "simhash")
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "simhash")
    groups = connected_components(fingerprint_links(distinct.select("fp")))
    placed = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = stored(placed.join(lowest, "component").select("fp", "component_id"), "simhash")
    return rows.join(placed, "fp")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that have the smallest id of their near-duplicate group.

    Of rows that repeat an id one stays, unless all of them are near-duplicates of
    smaller ids. Rows with a NULL id cannot be told apart and stay.
    """
    # Whole rows in one column, so that no name among them can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    found = _grouped(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), fingerprints(F.col(text_col), shingle).alias("fp")
    ))
    gone = stored(found.where(F.col("id") != F.col("component_id")).select("id", "digest").distinct(), "simhash")
    again = stored(found.groupBy("id").count().where("count > 1 and id is not null").select("id"), "simhash")
    kept = rows.join(gone, ["id", "digest"], "left_anti")
    once = kept.join(again, "id", "left_semi").dropDuplicates(["id"])
    return kept.join(again, "id", "left_anti").select("row.*").union(once.select("row.*"))
