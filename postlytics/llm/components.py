"""Connected components of large graphs by stars that shrink towards their smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two bigint columns); component is its smallest node.

    Every round hangs each node's larger neighbours on its smallest neighbour,
    then each node and its smaller neighbours on the smallest of them, until all
    links point at their component's smallest node. Rounds grow with the
    logarithm of the longest chain. A round's result is written to the shared
    checkpoint folder; minima are aggregated before they are joined, and the
    join reads stored tables, so a node with many links is split over tasks.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    )
    pairs = stored(pairs.distinct(), "components")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs
        before = state
        pairs = stored(_hang(_hang(pairs, larger=True), larger=False).distinct(), "components")


def _hang(pairs: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node beside each node: its larger ones, or itself and its smaller ones."""
    ends = pairs.select(F.col("node").alias("at"), F.col("component").alias("to"))
    if larger:
        ends = ends.union(ends.select("to", "at"))
    lowest = stored(
        ends.groupBy("at").agg(F.min("to").alias("low")).select("at", F.least("at", "low").alias("low")), "components"
    )
    hung = ends.join(lowest, "at")
    if larger:
        return hung.where(F.col("to") > F.col("at")).select(F.col("to").alias("node"), F.col("low").alias("component"))
    own = lowest.select(F.col("at").alias("node"), F.col("low").alias("component"))
    return hung.where(F.col("to") != F.col("low")).select(
        F.col("to").alias("node"), F.col("low").alias("component")
    ).union(own)
