"""Streams over arriving files: restarts neither lose nor repeat, and end equal to the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tests.compare import rows_of
from tickflow import streaming as stm
from tickflow.operators.corrections import apply_latest
from tickflow.operators.merge import EVENTS
from tickflow.plans import jobs
from tickflow.queries import streams
from tickflow.queries.tables import SCHEMAS, table
from tickflow.schema import CORRECTED_EVENT_COLUMNS, EVENT_SCHEMA
from tickflow.sources.feeds import ingest_lines, reconciliation
from tickflow.sources.staging import read_staged
from tickflow.sources.stored import adopt, read_dated


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files landing one after another."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, c in enumerate(chunks):
        c.coalesce(1).write.parquet(os.path.join(folder, f"landing-{i}"))
    return [os.path.join(folder, f"landing-{i}") for i in range(parts)]


def land(src_dirs, into):
    os.makedirs(into, exist_ok=True)
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(into, f"{os.path.basename(d)}-{name}"))


def test_feed_ingest_restart(spark, data_root, scratch):
    lines = table(spark, f"{data_root}/sf0.001", "feed_lines")
    parts = split_into_files(lines, os.path.join(scratch, "parts"), 4)
    landing = os.path.join(scratch, "landing")
    land(parts[:2], landing)
    src = stm.file_stream(spark, landing, SCHEMAS["feed_lines"], files_per_trigger=1)
    stm.run_feed_ingest(src, f"{scratch}/staging", f"{scratch}/ckpt").awaitTermination()
    land(parts[2:], landing)  # more files arrive, then the stream restarts
    src = stm.file_stream(spark, landing, SCHEMAS["feed_lines"], files_per_trigger=1)
    stm.run_feed_ingest(src, f"{scratch}/staging", f"{scratch}/ckpt").awaitTermination()
    assert rows_of(read_staged(spark, f"{scratch}/staging").collect()) == rows_of(ingest_lines(lines).collect())


def test_ingest_counts_restart(spark, data_root, scratch):
    lines = table(spark, f"{data_root}/sf0.001", "feed_lines")
    parts = split_into_files(lines, os.path.join(scratch, "parts"), 3)
    landing = os.path.join(scratch, "landing")
    land(parts[:1], landing)
    for _ in range(2):
        src = stm.file_stream(spark, landing, SCHEMAS["feed_lines"], files_per_trigger=1)
        stm.run_ingest_counts(src, f"{scratch}/counts", f"{scratch}/ckpt").awaitTermination()
        land(parts[1:], landing) if len(os.listdir(landing)) == 1 else None
    src = stm.file_stream(spark, landing, SCHEMAS["feed_lines"], files_per_trigger=1)
    stm.run_ingest_counts(src, f"{scratch}/counts", f"{scratch}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{scratch}/counts").select("batch", "lines", "trades", "quotes", "bad")
    assert rows_of(got.collect()) == rows_of(reconciliation(lines).collect())


def test_latest_versions_any_order(spark, data_root, scratch):
    staged = table(spark, f"{data_root}/sf0.001", "tick_events")
    parts = split_into_files(staged, os.path.join(scratch, "parts"), 5)
    landing = os.path.join(scratch, "landing")
    land(list(reversed(parts)), landing)
    src = stm.file_stream(spark, landing, EVENT_SCHEMA, files_per_trigger=1)
    stm.run_latest_versions(src, f"{scratch}/latest", f"{scratch}/ckpt").awaitTermination()
    schema = T.StructType([f for f in EVENT_SCHEMA.fields if f.name in EVENTS.columns])
    got = read_dated(spark, f"{scratch}/latest", schema).select(*CORRECTED_EVENT_COLUMNS)
    assert rows_of(got.collect()) == rows_of(apply_latest(staged).collect())


def test_eod_merge_by_micro_batch_equals_one_merge(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    staged = table(spark, folder, "tick_events")
    parts = split_into_files(staged, os.path.join(scratch, "parts"), 3)
    landing = os.path.join(scratch, "landing")
    land(parts, landing)
    streamed = jobs.Layout.under(os.path.join(scratch, "streamed"))
    batch = jobs.Layout.under(os.path.join(scratch, "batch"))
    for lay in (streamed, batch):
        adopt(table(spark, folder, "eod_trades"), lay.trades)
        adopt(table(spark, folder, "eod_quotes"), lay.quotes)
    src = stm.file_stream(spark, landing, EVENT_SCHEMA, files_per_trigger=1)
    stm.run_eod_merge(src, streamed, f"{scratch}/ckpt").awaitTermination()
    jobs.eod_load_job(spark, staged, batch)
    for i in range(2):
        a = jobs.stored_tables(spark, streamed)[i]
        b = jobs.stored_tables(spark, batch)[i]
        assert rows_of(a.collect()) == rows_of(b.collect())


def test_queries_read_a_table_of_one_file_or_of_several(spark, scratch):
    quote = "2020-08-05,2020-08-05 20:00:00.0,Q,AAA,2020-08-05 09:30:00.000,1,NYSE,9.90,100,10.10,200"  # made up for the test
    rows = [(f"csv/2020-08-0{i % 2 + 5}/NYSE/p.txt", i, quote if i % 3 else "") for i in range(12)]
    lines = spark.createDataFrame(rows, SCHEMAS["feed_lines"])
    lines.repartition(3).write.parquet(f"{scratch}/several/feed_lines.parquet")
    lines.coalesce(1).write.parquet(f"{scratch}/part")
    os.makedirs(f"{scratch}/one")
    part = next(name for name in os.listdir(f"{scratch}/part") if name.endswith(".parquet"))
    os.link(f"{scratch}/part/{part}", f"{scratch}/one/feed_lines.parquet")
    for folder in ("several", "one"):
        counts = streams.streaming_ingest_counts(spark, f"{scratch}/{folder}").collect()
        assert rows_of(counts) == [("csv_2020-08-05", 6, 0, 4, 2), ("csv_2020-08-06", 6, 0, 4, 2)]
        assert streams.streaming_feed_ingest(spark, f"{scratch}/{folder}").count() == 12
