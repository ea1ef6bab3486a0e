"""The staging area: common events split by record type into T, Q and B folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schema import EVENT_COLUMNS, EVENT_SCHEMA


def write_staged(events: DataFrame, root: str) -> None:
    """Replace the whole staging area with ``events``, one folder per partition value.

    An overwrite of the root removes everything staged before, so a rerun
    after a stop leaves exactly one staged row per input line.
    """
    events.select(*EVENT_COLUMNS).write.mode("overwrite").partitionBy("partition").parquet(root)


def read_staged(spark: SparkSession, root: str, rec_type: str | None = None) -> DataFrame:
    """Staged events, all or of one record type; a type with no folder reads as empty.

    The root is always read (never a leaf folder), so ``partition`` stays a
    column and the type filter prunes folders instead of failing on a missing one.
    """
    df = spark.read.schema(EVENT_SCHEMA).parquet(root)
    if rec_type is not None:
        df = df.where(F.col("partition") == rec_type)
    return df.select(*EVENT_COLUMNS)
