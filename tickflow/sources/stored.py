"""Stored daily tables and the report: Parquet folders partitioned by trade_dt.

Writes replace only the dates present in what is written (dynamic partition
overwrite), so other dates are never touched. New content that is computed from
the store itself is first written whole below ``<root>/_pending``, which readers
skip. If a job stops while it replaces date folders, ``finish_writes`` completes
the replacement from there, so no stored row is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_dated(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All dates of a store; ``trade_dt`` comes from the folder names and prunes on filters.

    A store that does not exist yet reads as empty.
    """
    cols = [f.name for f in schema.fields]
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(*cols)


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the Hadoop file system that serves it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    p, files = hadoop_path(spark, path)
    return files.exists(p)


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Put an empty file into ``folder``; readers skip names that begin with an underscore."""
    p, files = hadoop_path(spark, f"{folder}/{name}")
    files.create(p).close()


def _write_by_date(rows: DataFrame, root: str, mode: str, order: list | None = None) -> None:
    """Write date folders: rows of a date meet in one task, and only large dates are split over several."""
    dealt = rows.hint("rebalance", F.col("trade_dt")).sortWithinPartitions("trade_dt", *(order or []))
    dealt.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("trade_dt").parquet(root)


def replace_dates(rows: DataFrame, root: str, order: list | None = None) -> None:
    """Replace the dates present in ``rows`` under ``root``; ``rows`` must not be computed from ``root``."""
    _write_by_date(rows, root, "overwrite", order)


def overwrite_dates(rows: DataFrame, root: str, derive: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Replace the dates present in ``rows``, which may be computed from ``root`` itself.

    ``derive`` gets the new content of those dates and brings tables made from the store up to date.
    It runs again if the job stops before the end, so it must be repeatable.
    Returns the row count ``n`` of each date written (one row per calendar day).
    """
    spark = rows.sparkSession
    pending = f"{root}/_pending/{uuid.uuid4().hex}"
    rows.write.parquet(pending)
    mark(spark, pending, "_complete")
    written = spark.read.schema(rows.schema).parquet(pending)
    replace_dates(written, root)
    if derive:
        derive(written)
    counts = written.groupBy("trade_dt").agg(F.count(F.lit(1)).alias("n")).collect()
    path, files = hadoop_path(spark, pending)
    files.delete(path, True)
    return spark.createDataFrame(counts, "trade_dt date, n long")


def finish_writes(spark: SparkSession, root: str, schema: T.StructType, derive: Callable[[DataFrame], None] | None = None) -> None:
    """Complete a replacement of dates that an earlier job left half done; call it before reading to write.

    A folder that was never written whole is skipped: its job had replaced nothing yet.
    Folders of earlier jobs are marked as applied, not removed.
    """
    path, files = hadoop_path(spark, f"{root}/_pending")
    if not files.exists(path):
        return
    for status in files.listStatus(path):
        pending = status.getPath().toString()
        if exists(spark, f"{pending}/_complete") and not exists(spark, f"{pending}/_applied"):
            rows = spark.read.schema(schema).parquet(pending)
            replace_dates(rows, root)
            if derive:
                derive(rows)
            mark(spark, pending, "_applied")


def append_dates(rows: DataFrame, root: str) -> None:
    """Append rows under their date folders (the legacy end-of-day load)."""
    _write_by_date(rows, root, "append")


def adopt(rows: DataFrame, root: str) -> None:
    """Write an existing table as a new store partitioned by trade_dt (one-time layout change)."""
    _write_by_date(rows, root, "errorifexists")


def dates_in(df: DataFrame) -> DataFrame:
    """Distinct trade dates with their yyyy-MM-dd text."""
    return df.select("trade_dt").distinct().select("trade_dt", F.date_format("trade_dt", "yyyy-MM-dd").alias("date_text"))
