"""Per-group quantiles: exact and weighted by radix refinement, or approximate by sketch.

``lower_quantile`` finds the value at 1-based rank ``ceil(q * n)`` of each
group exactly, with integer weights, without ever collecting a group's values
in one place. The input is first reduced to distinct (group, value, weight)
rows and checkpointed, so the source plan runs once. Values are split into a
high and a low 16-bit half. A first aggregation sums weights per (group, high half); a running sum over at most
65,536 rows per group finds the half that holds the target rank. A second pass
does the same for the low half inside that bucket. Every step is a partial
aggregation or a bounded window, so a group holding a third of all rows costs
no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.session import checkpoint_root

_OFFSET = 2**31
_HALF = 16
_MASK = (1 << _HALF) - 1


def _target_rank(n: Column, q: float) -> Column:
    # ceil(q * n) in exact decimal arithmetic, at least 1.
    exact = F.ceil(n.cast("decimal(38,0)") * F.lit(Decimal(str(q))).cast("decimal(20,10)"))
    return F.greatest(exact.cast("long"), F.lit(1).cast("long"))


def lower_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float = 0.5,
    weight: str | None = None,
    name: str = "quantile",
    rank: int | None = None,
) -> DataFrame:
    """One row per group of ``keys``: the value at rank ``ceil(q * n)`` of its non-NULL values.

    ``value`` must be an integer column (int range). ``weight`` counts each row
    that many times. With ``rank`` the fixed 1-based rank is used instead of
    ``q`` (NULL where a group has fewer values). Groups whose values are all
    NULL get NULL. NULL keys form a group.
    """
    keys = list(keys)
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    # Distinct values per group with their total weight: the only input the
    # search needs. It is read three times below, so it is written once to the
    # shared checkpoint folder instead of being recomputed from the source.
    base = df.groupBy(*keys, value).agg(F.sum(w).alias("_w"))
    checkpoint_root(df.sparkSession)
    base = base.checkpoint(eager=True)
    u = F.col(value).cast("long") + F.lit(_OFFSET)
    vals = base.where(F.col(value).isNotNull()).select(
        *keys,
        F.shiftright(u, _HALF).alias("_hi"),
        u.bitwiseAND(F.lit(_MASK)).alias("_lo"),
        "_w",
    )

    group = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    level1 = vals.groupBy(*keys, "_hi").agg(F.sum("_w").alias("_w"))
    level1 = level1.withColumn("_cum", F.sum("_w").over(running.orderBy("_hi"))).withColumn(
        "_n", F.sum("_w").over(group)
    )
    k = _target_rank(F.col("_n"), q) if rank is None else F.lit(int(rank)).cast("long")
    bucket = level1.where((F.col("_cum") - F.col("_w") < k) & (k <= F.col("_cum"))).select(
        *[F.col(c).alias("_g_" + c) for c in keys],
        F.col("_hi").alias("_bhi"),
        (k - (F.col("_cum") - F.col("_w"))).alias("_k2"),
    )
    inside = vals.join(
        bucket,
        [F.col(c).eqNullSafe(F.col("_g_" + c)) for c in keys] + [F.col("_hi") == F.col("_bhi")],
        "inner",
    )
    level2 = inside.groupBy(*keys, "_hi", "_k2", "_lo").agg(F.sum("_w").alias("_w"))
    level2 = level2.withColumn("_cum", F.sum("_w").over(running.orderBy("_lo")))
    found = level2.where(
        (F.col("_cum") - F.col("_w") < F.col("_k2")) & (F.col("_k2") <= F.col("_cum"))
    ).select(
        *[F.col(c).alias("_g_" + c) for c in keys],
        (F.col("_hi") * (1 << _HALF) + F.col("_lo") - F.lit(_OFFSET)).cast("int").alias(name),
    )
    groups = base.select(*keys).dropDuplicates()
    out = groups.join(found, [F.col(c).eqNullSafe(F.col("_g_" + c)) for c in keys], "left").select(*keys, name)
    return out.drop("_all") if keys == ["_all"] else out


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group from one mergeable sketch per group and task.

    Each result is one of the group's values whose rank is within
    ``n / accuracy`` of the exact rank. NULL values are skipped. The sketch is
    asked for four times that accuracy, since merging sketches costs some.
    """
    probs = list(quantiles.values())
    sketch = F.percentile_approx(value, probs, 4 * accuracy).alias("_q")
    out = df.groupBy(*keys).agg(sketch)
    return out.select(*keys, *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(quantiles)])
