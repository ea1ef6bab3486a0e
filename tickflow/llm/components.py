"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of ``edges``.

    ``edges`` has ``a`` and ``b`` in any order, repeats and loops included. In each round every node
    hands its larger neighbours, and then its smaller ones, to the smallest neighbour it knows,
    until only stars are left; the number of rounds grows with the logarithm of the longest path.
    Neighbours are never gathered in one row, so a node may have any number of them. The result
    has no row for the smallest node of a component.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = scratch.save(links, f"{name}-0")
    before = None
    for turn in range(1, max_rounds + 1):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        # Larger neighbours of each node go to the smallest node of its surroundings.
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least")).select("of", F.least("of", "least").alias("least"))
        outward = links.join(least, F.col("low") == F.col("of")).select("high", F.col("least").alias("low"))
        inward = least.where("least < of").select(F.col("of").alias("high"), F.col("least").alias("low"))
        large = scratch.save(outward.unionByName(inward).distinct(), f"{name}-{turn}-large")
        # Smaller neighbours of each node go to the smallest of them.
        least = large.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        moved = large.join(least, F.col("high") == F.col("of")).where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = scratch.save(moved.unionByName(least.select(F.col("of").alias("high"), F.col("least").alias("low"))).distinct(), f"{name}-{turn}")
        scratch.discard(f"{name}-{turn - 1}", f"{name}-{turn}-large")
    raise RuntimeError(f"components are not settled after {max_rounds} rounds")
