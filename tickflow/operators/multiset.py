"""Multiset helpers: condense exact repeats to counts, and expand counts back to rows.

Exact repeats of one row can be arbitrarily many. Grouping them into
``(row, count)`` uses partial aggregation, so a hot group of copies never
lands in one task; expanding counts again splits large counts into chunks
that are spread over tasks before the rows are generated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT = "_copies"
# Counts above this are generated in chunks spread over tasks.
DEFAULT_CHUNK = 1_000_000


def condense(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``df`` with their multiplicity in ``_copies``."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COUNT))


def expand(df: DataFrame, count: str = COUNT, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times (rows with count 0 vanish); ``count`` is dropped.

    Rows whose count exceeds ``chunk`` are first split into chunk rows and
    redistributed, so generating them is spread over many tasks.
    """
    cols = [c for c in df.columns if c != count]
    small = df.where(F.col(count) <= chunk)
    large = df.where(F.col(count) > chunk)
    pieces = F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count) / chunk).cast("long") - 1)
    large = (
        large.withColumn("_piece", F.explode(pieces))
        .withColumn(count, F.least(F.col(count) - F.col("_piece") * chunk, F.lit(chunk)))
        .repartition(F.hash(*cols, "_piece"))
        .drop("_piece")
    )
    both = small.unionByName(large)
    return both.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col(count).cast("int"))).alias("_r")).drop("_r")
