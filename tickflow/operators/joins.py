"""Joins against derived lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickflow.sources.workspace import fresh_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and cut its lineage.

    The folder named by ``spark.checkpoint.dir`` is shared storage on a
    cluster, so a lost executor does not force the rows to be rebuilt, and
    later readers of ``df`` do not recompute it.
    """
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's checkpoint folder as Parquet and read back.

    Later readers take only the columns that they need, and Spark knows the size before it plans a join.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_lookup(big: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``big`` to a derived ``lookup`` table that is computed once.

    The lookup is written to shared storage and read back, so Spark knows its
    size before it plans the join: it broadcasts a lookup below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one.
    """
    return big.join(write_once(lookup, "lookup"), list(on), how)
