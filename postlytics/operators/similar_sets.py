"""The most similar sets of a table of small sets, without comparing all pairs.

Two sets are as similar as the number of elements they share, divided by the
number they have together. Every set is listed under each of its subsets. Among
the sets listed under one subset the smallest are at least as similar to any set
that holds the subset as the others are through it, so ``k + 1`` of them are all
that a list needs. An element that a third of all sets hold thus has a list as
short as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Elements of a set up to which it is listed under all its subsets.
ALL_SUBSETS = 8


def subset_keys(elements: Column) -> Column:
    """Hashes of the non-empty subsets of a set whose elements are in an order common to all sets.

    Of a set with more than ``ALL_SUBSETS`` elements these are the subsets of the first
    ones, each other element alone, and the whole set.
    """
    few = F.slice(elements, 1, ALL_SUBSETS)
    choices = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(few)).cast("int") - 1)
    subsets = F.transform(choices, lambda bits: F.xxhash64(F.filter(few, lambda _, i: F.getbit(bits, i) == 1)))
    alone = F.transform(F.slice(elements, ALL_SUBSETS + 1, F.greatest(F.size(elements), F.lit(1))), lambda e: F.xxhash64(F.array(e)))
    longer = F.concat(subsets, alone, F.array(F.xxhash64(elements)))
    return F.when(F.size(elements) > ALL_SUBSETS, longer).otherwise(subsets)


def most_similar(sets: DataFrame, key: str, elements: str, k: int) -> DataFrame:
    """(key, related, similarity): up to ``k`` other sets for each set, the most similar first to be chosen.

    ``sets`` has one row per ``key``, which is not NULL, and an array of distinct
    non-NULL strings. Related sets share an element at least. For sets of up to
    ``ALL_SUBSETS`` elements no choice is more similar; between longer ones a more
    similar set may be missed. ``similarity`` is exact always. Empty sets give no row.
    """
    # In the order of their hashes, so that long sets that share much share their first elements too.
    ordered = F.transform(
        F.array_sort(F.transform(elements, lambda e: F.struct(F.xxhash64(e), e.alias("e")))), lambda s: s.getField("e")
    )
    rows = sets.where(F.size(elements) > 0).select(F.col(key).alias("id"), ordered.alias("set"))
    listed = rows.select("id", "set", F.explode(subset_keys(F.col("set"))).alias("subset"))
    smallest = Window.partitionBy("subset").orderBy(F.size("set"), "id")
    lists = listed.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    lists = lists.groupBy("subset").agg(F.collect_list(F.struct("id", "set")).alias("members"))
    # Equal sets have the same answer, so each distinct one is looked up once.
    distinct = rows.select("set").distinct()
    found = distinct.select("set", F.explode(subset_keys(F.col("set"))).alias("subset")).join(lists, "subset")
    found = found.groupBy("set").agg(F.array_distinct(F.flatten(F.collect_list("members"))).alias("members"))

    def scored(member: Column) -> Column:
        shared = F.size(F.array_intersect(member.getField("set"), F.col("set")))
        together = F.size("set") + F.size(member.getField("set")) - shared
        return F.struct((-(shared / together)).alias("order"), member.getField("id").alias("id"))

    best = found.select("set", F.slice(F.array_sort(F.transform("members", scored)), 1, k + 1).alias("best"))
    others = F.slice(F.filter("best", lambda b: b.getField("id") != F.col("id")), 1, k)
    return rows.join(best, "set").select("id", F.explode(others).alias("other")).select(
        F.col("id").alias(key), F.col("other.id").alias("related"), (-F.col("other.order")).alias("similarity")
    )
