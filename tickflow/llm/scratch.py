"""Intermediate tables in the session's shared checkpoint folder.

A job that reads an intermediate result twice, or that needs its true size before Spark
plans a join, writes it as Parquet below ``spark.checkpoint.dir``: every executor can read
it again after another one is lost, and lineage ends there. Each job has a folder of its
own, which Hadoop deletes when the application ends; tables that the final result does
not read are deleted as soon as they have served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.workspace import fresh_folder


#: Rows of ids and a few numbers or short lists, well under 100 MB, that every executor can hold.
BROADCAST_ROWS = 1_000_000


def lookup(table: DataFrame) -> DataFrame:
    """A narrow saved table as the small side of a join: copied to all executors if its counted rows allow, else shuffled."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


class Scratch:
    """A new folder of named Parquet tables for one run of one job."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_folder(spark, name)
        self._folder("").getFileSystem(self._conf()).deleteOnExit(self._folder(""))

    def _conf(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    def _folder(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}".rstrip("/"))

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back."""
        path = f"{self.root}/{name}"
        schema = df.schema
        df.write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def discard(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            path = self._folder(name)
            path.getFileSystem(self._conf()).delete(path, True)
