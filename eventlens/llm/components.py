"""Connected components of an edge table by alternating large-star and small-star steps.

Each step points nodes at the smallest id around them with one partial aggregation and one join,
so no component is ever gathered in a task; long chains shrink in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.stored import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it (or itself)."""
    least = edges.groupBy(F.col("node").alias("low")).agg(F.min("low").alias("least"))
    return edges.join(least, "low", "left").select("node", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    others = edges.join(least, "node").where("low > least").select(
        F.col("low").alias("node"), F.col("least").alias("low"))
    return others.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, low)`` with ``low`` the smallest id that ``node`` reaches, for every node that is
    not itself the smallest. ``edges`` has the columns ``node`` and ``low`` with node > low; loops
    and nulls must be gone, repeated edges may stay."""
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if now == state:
            return edges
        state = now
