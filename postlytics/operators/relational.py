"""Joins, group tops, ranks, slices and aligned samples.

The feeds are bags: a post delivered m times on one side and n times on the
other joins to m*n rows. Reports that only count or take maxima never need
those rows themselves, so the bag joins here aggregate each side per join
key first and multiply counts after the join. A post number that holds a
large share of one feed then shrinks to a handful of rows before the join,
and the join's output stays proportional to distinct keys, not to m*n.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _renamed(keys: Sequence[str], prefix: str) -> list[Column]:
    return [F.col(k).alias(prefix + k) for k in keys]


def _null_safe(keys: Sequence[str], prefix: str) -> list[Column]:
    return [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys]


def bag_join_count(
    left: DataFrame,
    right: DataFrame,
    on: str = "ind",
    left_by: Sequence[str] = (),
    right_by: Sequence[str] = (),
    left_weight: str | None = None,
    name: str = "rows",
) -> DataFrame:
    """Rows of ``left ⋈ right`` on ``on`` per ``left_by + right_by`` groups.

    With ``left_weight`` only left rows where that column is not NULL count, as
    ``COUNT(column)`` over the joined rows would. NULL join keys match nothing.
    """
    lw = F.count(F.col(left_weight)) if left_weight else F.count(F.lit(1))
    lhs = left.groupBy(on, *left_by).agg(lw.alias("_lw"))
    rhs = right.groupBy(on, *right_by).agg(F.count(F.lit(1)).alias("_rw"))
    joined = lhs.join(rhs, on=on, how="inner")
    return joined.groupBy(*left_by, *right_by).agg(F.sum(F.col("_lw") * F.col("_rw")).alias(name))


def bag_join_max(
    left: DataFrame,
    right: DataFrame,
    value: str,
    on: str = "ind",
    left_by: Sequence[str] = (),
    right_by: Sequence[str] = (),
    name: str | None = None,
) -> DataFrame:
    """Largest ``value`` of ``left ⋈ right`` per group; repeats cannot change a maximum."""
    lhs = left.groupBy(on, *left_by).agg(F.max(value).alias("_v"))
    rhs = right.select(on, *right_by).dropDuplicates()
    joined = lhs.join(rhs, on=on, how="inner")
    return joined.groupBy(*left_by, *right_by).agg(F.max("_v").alias(name or value))


def bag_join_values(
    left: DataFrame,
    right: DataFrame,
    value: str,
    on: str = "ind",
    left_by: Sequence[str] = (),
    right_by: Sequence[str] = (),
    weight: str = "weight",
) -> DataFrame:
    """Distinct ``value`` per group of ``left ⋈ right`` with how many joined rows hold it.

    The weights are exact multiplicities of the bag join, ready for a weighted
    quantile; a NULL value keeps its group present.
    """
    lhs = left.groupBy(on, *left_by, value).agg(F.count(F.lit(1)).alias("_lw"))
    rhs = right.groupBy(on, *right_by).agg(F.count(F.lit(1)).alias("_rw"))
    joined = lhs.join(rhs, on=on, how="inner")
    return joined.groupBy(*left_by, *right_by, value).agg(F.sum(F.col("_lw") * F.col("_rw")).alias(weight))


def top_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` is the largest of their group, ties kept.

    NULL keys form a group. When every value of a group is NULL its NULL rows
    are kept. Built as an aggregate and a join rather than a window, so a group
    that holds a third of the rows is still spread over many tasks.
    """
    keys = list(keys)
    best = df.groupBy(*keys).agg(F.max(value).alias("_best")).select(*_renamed(keys, "_g_"), "_best")
    cond = _null_safe(keys, "_g_") + [F.col(value).eqNullSafe(F.col("_best"))]
    return df.join(best, cond, "inner").select(*df.columns)


def dense_rank_within(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Dense rank of ``value`` within each group; NULL values rank after all numbers.

    Ranks are computed over the distinct values of each group only and joined
    back, so the window never holds more rows than a group has distinct values.
    """
    keys = list(keys)
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    distinct_values = df.select(*keys, value).dropDuplicates()
    ranked = distinct_values.withColumn(name, F.dense_rank().over(Window.partitionBy(*keys).orderBy(order)))
    ranked = ranked.select(*_renamed(keys, "_g_"), F.col(value).alias("_v"), name)
    cond = _null_safe(keys, "_g_") + [F.col(value).eqNullSafe(F.col("_v"))]
    return df.join(ranked, cond, "inner").select(*df.columns, F.col(name).cast("int").alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a global order; each task keeps only its own best ``k``."""
    return df.orderBy(*order).limit(k)


#: Ranges that one pass of ``key_at_rank`` counts.
RANGES = 65_536


def slice_rows(df: DataFrame, order: Sequence[Column], offset: int, n: int) -> DataFrame:
    """Rows ``offset+1`` to ``offset+n`` of a global order (an order is required).

    Each task keeps only its best ``offset + n`` rows, so this suits shallow
    pages; use ``slice_by_key`` for deep pages over a unique integer key.
    """
    return df.orderBy(*order).offset(offset).limit(n)


def key_at_rank(df: DataFrame, key: str, rank: int) -> int | None:
    """The ``rank``-th smallest value (1-based) of an integer ``key``; None if there are fewer.

    Each pass counts the keys in about ``RANGES`` equal ranges and goes on in the
    range that holds the rank, so bigint keys take at most four passes and no
    task sees more than the counts of one pass.
    """
    lo, hi, n = df.agg(F.min(key), F.max(key), F.count(key)).first()
    if rank > n:
        return None
    while lo < hi:
        width = (hi - lo) // RANGES + 1
        counts = df.where(F.col(key).between(lo, hi)).groupBy(F.expr(f"`{key}` div {width}L").alias("range")).count()
        upto = counts.withColumn("upto", F.sum("count").over(Window.orderBy("range")))
        at, count, total = upto.where(F.col("upto") >= rank).orderBy("range").select("range", "count", "upto").first()
        rank -= total - count
        # Division rounds towards zero, so the range around zero is twice as wide.
        lo = max(lo, at * width if at > 0 else at * width - width + 1)
        hi = min(hi, at * width + width - 1 if at >= 0 else at * width)
    return lo


def slice_by_key(df: DataFrame, key: str, offset: int, n: int) -> DataFrame:
    """Rows ``offset+1`` to ``offset+n`` in ascending order of a unique, non-NULL integer ``key``.

    The keys at both ends of the page are found by rank; the page is the range
    between them, so only its own rows are sorted, however deep or large it is.
    """
    if n <= 0:
        return df.limit(0)
    first, last = key_at_rank(df, key, offset + 1), key_at_rank(df, key, offset + n)
    if first is None:
        return df.limit(0)
    page = df.where(F.col(key) >= first)
    return (page if last is None else page.where(F.col(key) <= last)).orderBy(F.col(key).asc())


@dataclass
class AlignedSample:
    """Draw numbers with their post number, plus the drawn rows of each source table."""

    draws: DataFrame
    pin: DataFrame
    geo: DataFrame
    user: DataFrame


def drawn_key(draw: Column, seed: int, lo: int, hi: int) -> Column:
    """Key of one draw: the first eight hex digits of md5 of ``seed:draw``, folded into ``[lo, hi]``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), draw.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))


def aligned_sample(pin: DataFrame, geo: DataFrame, user: DataFrame, n: int = 11001, seed: int = 42) -> AlignedSample:
    """Seeded draws with replacement that take the same post from every source table.

    Draw ``i`` hashes ``seed:i``, so the draws do not depend on partitioning or
    on the order of rows, and each table can be joined to them independently.
    A draw whose key is a gap in the post numbers yields no row.
    """
    spark = pin.sparkSession
    bounds = pin.agg(F.min("index").alias("lo"), F.max("index").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        empty = spark.range(0).select(F.col("id").alias("draw"), F.col("id").alias("ind"))
        draws = empty.withColumn("has_geo", F.lit(False)).withColumn("has_user", F.lit(False))
        return AlignedSample(draws, pin.limit(0), geo.limit(0), user.limit(0))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    keys = spark.range(n).select(F.col("id").alias("draw"))
    keys = keys.withColumn("ind", drawn_key(F.col("draw"), seed, lo, hi))
    # The few draws are joined to each large table first, so that side can be broadcast.
    hits = keys.join(pin.select(F.col("index").alias("ind")), "ind")
    drawn = hits.select("ind").distinct()
    geo_keys = drawn.join(geo.select("ind"), "ind").withColumn("has_geo", F.lit(True))
    user_keys = drawn.join(user.select("ind"), "ind").withColumn("has_user", F.lit(True))
    draws = (
        hits.join(geo_keys, "ind", "left")
        .join(user_keys, "ind", "left")
        .select(
            "draw",
            "ind",
            F.coalesce("has_geo", F.lit(False)).alias("has_geo"),
            F.coalesce("has_user", F.lit(False)).alias("has_user"),
        )
    )
    return AlignedSample(
        draws=draws,
        pin=hits.join(pin.withColumnRenamed("index", "ind"), "ind").withColumnRenamed("ind", "index"),
        geo=hits.join(geo, "ind"),
        user=hits.join(user, "ind"),
    )
