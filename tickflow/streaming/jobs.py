"""Streaming jobs.

* ``run_feed_ingest``: feed lines -> staged events, appended to a file sink
  split by record type. The sink's commit log makes each micro-batch's files
  visible exactly once.
* ``run_ingest_counts``: running per-batch counts of lines and of trade,
  quote and bad rows, held in the streaming state store (complete mode) and
  rewritten after every micro-batch.
* ``run_latest_versions``: staged events -> a table of the latest version of
  each event, upserted per micro-batch.
* ``run_eod_merge``: staged events -> the stored trade and quote tables,
  merged per micro-batch with audit rows.

Upserts and merges are idempotent (the kept version of an event does not
depend on how rows were grouped), so a micro-batch replayed after a failure
leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.paths import batch_name
from tickflow.operators import merge as mg
from tickflow.plans import jobs
from tickflow.schema import EVENT_COLUMNS
from tickflow.sources.feeds import ingest_lines
from tickflow.sources.stored import finish_writes, overwrite_dates, read_dated


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    glob: str | None = None,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream (optionally only names matching ``glob``).

    A micro-batch takes as many files as fit ``files_per_trigger`` or ``bytes_per_trigger``,
    at least one. Only one of the two can be given.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def run_feed_ingest(lines: DataFrame, staging_root: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Parse each arriving line and append it to the staging area by record type."""
    events = ingest_lines(lines).select(*EVENT_COLUMNS)
    writer = (
        events.writeStream.format("parquet")
        .partitionBy("partition")
        .option("path", staging_root)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, once).start()


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Per feed batch: lines, trades, quotes and bad rows (a streaming aggregation)."""
    ev = ingest_lines(lines, keep=["file_path"])
    return ev.groupBy(batch_name(F.col("file_path")).alias("batch")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("partition") == "T").alias("trades"),
        F.count_if(F.col("partition") == "Q").alias("quotes"),
        F.count_if(F.col("partition") == "B").alias("bad"),
    )


def run_ingest_counts(lines: DataFrame, out_root: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Keep per-batch counts in the state store and rewrite them to ``out_root`` after each micro-batch."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(out_root)

    writer = (
        ingest_counts(lines).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, once).start()


def run_latest_versions(staged: DataFrame, table_root: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into a date-partitioned table of latest event versions."""
    spark = staged.sparkSession
    schema = T.StructType([f for f in staged.schema.fields if f.name in mg.EVENTS.columns])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = mg.batch_rows(batch, mg.EVENTS)
        finish_writes(spark, table_root, schema)
        stored = read_dated(spark, table_root, schema)
        overwrite_dates(mg.merged_dates(rows, stored, mg.EVENTS), table_root)

    writer = staged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, once).start()


def run_eod_merge(staged: DataFrame, layout: jobs.Layout, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the stored trade and quote tables, with audit rows."""
    spark = staged.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Trades and quotes both read the micro-batch; keep it for the handler only.
        batch = batch.persist()
        try:
            jobs.eod_load_job(spark, batch, layout)
        finally:
            batch.unpersist()

    writer = staged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, once).start()
