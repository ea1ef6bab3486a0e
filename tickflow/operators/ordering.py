"""Exact row positions in a global order without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.joins import materialize

# monotonically_increasing_id keeps the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in ``order``, which must be total.

    Rows are dealt into ranges of the whole sort order, so no task's share depends
    on how many rows fall into one minute or one key. The sorted ranges are written
    once; each row's position is its place in its range plus the rows of all earlier
    ranges, a sum over one row per range.
    """
    # Range partitioning reads its input twice, first for the bounds, so it gets saved rows.
    ranged = materialize(df).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranged.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_place", PLACE_BITS))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place") - F.shiftleft("_range", PLACE_BITS)
    numbered = placed.join(F.broadcast(offsets), "_range")  # one row per range
    return numbered.withColumn(name, F.col("_before") + place + 1).drop("_range", "_place", "_before")
