"""Streaming queries: each runs its stream over the table as arriving files, then reads the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickflow import streaming as stm
from tickflow.queries.eod import fresh_layout, stored_form
from tickflow.queries.tables import SCHEMAS
from tickflow.schema import CORRECTED_EVENT_COLUMNS, EVENT_SCHEMA
from tickflow.sources.staging import read_staged
from tickflow.sources.stored import hadoop_path, read_dated
from tickflow.sources.workspace import fresh_folder

# Files are taken by volume, however many there are: every micro-batch has a fixed cost, and a merge rewrites whole dates.
BYTES_PER_TRIGGER = 1 << 30


def _stream(spark, tables_dir, name):
    """A table's files as a stream, whether the table is one Parquet file or a folder of them."""
    path, files = hadoop_path(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
    folder, glob = (path.toString(), None) if files.getFileStatus(path).isDirectory() else (tables_dir, path.getName())
    return stm.file_stream(spark, folder, SCHEMAS[name], glob=glob, bytes_per_trigger=BYTES_PER_TRIGGER)


def streaming_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing-area lines through ingest into a staging area; the staged rows."""
    root = fresh_folder(spark, "stream-ingest")
    q = stm.run_feed_ingest(_stream(spark, tables_dir, "feed_lines"), f"{root}/staging", f"{root}/checkpoint")
    q.awaitTermination()
    return read_staged(spark, f"{root}/staging")


def streaming_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-batch line and row counts after the whole landing area streamed in."""
    root = fresh_folder(spark, "stream-counts")
    q = stm.run_ingest_counts(_stream(spark, tables_dir, "feed_lines"), f"{root}/counts", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/counts").select("batch", "lines", "trades", "quotes", "bad")


def streaming_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every staged event after the staged table streamed in."""
    root = fresh_folder(spark, "stream-latest")
    q = stm.run_latest_versions(_stream(spark, tables_dir, "tick_events"), f"{root}/latest", f"{root}/checkpoint")
    q.awaitTermination()
    schema = T.StructType([f for f in EVENT_SCHEMA.fields if f.name in CORRECTED_EVENT_COLUMNS])
    return read_dated(spark, f"{root}/latest", schema).select(*CORRECTED_EVENT_COLUMNS)


def streaming_eod_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables after the staged table streamed in and merged micro-batch by micro-batch."""
    layout = fresh_layout(spark, tables_dir, "stream-eod")
    root = fresh_folder(spark, "stream-eod-checkpoint")
    q = stm.run_eod_merge(_stream(spark, tables_dir, "tick_events"), layout, root)
    q.awaitTermination()
    return stored_form(spark, layout)
