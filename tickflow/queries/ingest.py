"""Queries over the landing area (feed_lines) and the staged events (tick_events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import corrections as corr
from tickflow.operators.bars import daily_bars
from tickflow.queries.tables import table
from tickflow.sources import feeds
from tickflow.sources.staging import read_staged, write_staged
from tickflow.sources.workspace import fresh_folder


def _lines(spark, tables_dir):
    return table(spark, tables_dir, "feed_lines")


def _staged(spark, tables_dir):
    return table(spark, tables_dir, "tick_events")


def feed_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every feed file, blank lines and repeats included, with its file."""
    return feeds.feed_text_scan(_lines(spark, tables_dir))


def ingest_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV feed as typed events, one per line, bad lines quarantined."""
    return feeds.parse_csv(feeds.csv_lines(_lines(spark, tables_dir)))


def ingest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON-lines feed as typed events, one per line, bad lines quarantined."""
    return feeds.parse_json(feeds.json_lines(_lines(spark, tables_dir)))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line that fails parsing, with its file, line number and raw text."""
    return feeds.quarantine(_lines(spark, tables_dir))


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The good trade and quote rows of both feeds in the common 15-column shape."""
    return feeds.ingest_lines(_lines(spark, tables_dir)).where(F.col("partition").isin("T", "Q"))


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' events concatenated, bad rows and duplicates kept."""
    return feeds.ingest_lines(_lines(spark, tables_dir))


def source_batch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct feed batches present in the landing area."""
    return feeds.batch_inventory(_lines(spark, tables_dir))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed batch: lines and the trade, quote and bad rows made of them."""
    return feeds.reconciliation(_lines(spark, tables_dir))


def quarantine_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed batch, how many quarantined lines failed on which field."""
    return feeds.diagnosis(_lines(spark, tables_dir))


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per record type."""
    return _staged(spark, tables_dir).groupBy("partition").agg(F.count(F.lit(1)).alias("row_count"))


def stage_by_record_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the events into a fresh staging area split by type, then read them back."""
    root = fresh_folder(spark, "staging")
    write_staged(_staged(spark, tables_dir), root)
    return read_staged(spark, root)


def staged_partition_scan(spark: SparkSession, tables_dir: str, t: str = "T") -> DataFrame:
    """The staged events of one record type, empty when the type has none."""
    return _staged(spark, tables_dir).where(F.col("partition") == t)


def trade_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trades cut to the seven stored trade columns."""
    return corr.trade_projection(_staged(spark, tables_dir))


def quote_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged quotes cut to the ten stored quote columns."""
    return corr.quote_projection(_staged(spark, tables_dir))


def apply_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latest-arriving version of each staged trade and quote."""
    return corr.apply_latest(_staged(spark, tables_dir))


def apply_latest_keep_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row at the latest arrival of its event, ties and repeats kept."""
    return corr.apply_latest(_staged(spark, tables_dir), ties="keep")


def daily_trade_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low, close, volume and volume-weighted price from corrected trades."""
    return daily_bars(corr.apply_latest(_staged(spark, tables_dir)).where(F.col("rec_type") == "T"))


def distinct_trade_dates(spark: SparkSession, tables_dir: str, t: str = "T") -> DataFrame:
    """Trade dates present among staged rows of one type, as dates and as text."""
    s = _staged(spark, tables_dir)
    days = s.where((F.col("partition") == t) & F.col("trade_dt").isNotNull()).select("trade_dt").distinct()
    return days.select("trade_dt", F.date_format("trade_dt", "yyyy-MM-dd").alias("date_text"))
