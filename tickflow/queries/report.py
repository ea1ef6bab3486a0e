"""Queries over the stored trade and quote tables: the report and its parts.

Stored tables may hold repeated loads and older versions; every query that
says "corrected" first keeps the latest version of each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import closes as cl
from tickflow.operators import report as rpt
from tickflow.operators import sequence as seq
from tickflow.operators.corrections import correct_quotes, correct_trades
from tickflow.operators.ordering import positions
from tickflow.plans import jobs
from tickflow.queries.tables import table
from tickflow.sources.workspace import fresh_folder

KEY = ["symbol", "exchange"]
DEFAULT_DATE = "2025-03-27"


def _trades(spark, tables_dir):
    return table(spark, tables_dir, "eod_trades")


def _quotes(spark, tables_dir):
    return table(spark, tables_dir, "eod_quotes")


def _report(spark, tables_dir):
    return rpt.quote_report(_trades(spark, tables_dir), _quotes(spark, tables_dir))


def quote_report(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Every stored quote with last trade, moving average and movement from the previous close.

    The report job: the rows are written by date to a new report folder, with one audit row per date.
    """
    layout = jobs.Layout.under(fresh_folder(spark, "report"))
    return jobs.report_job(spark, _trades(spark, tables_dir), _quotes(spark, tables_dir), layout, n=n)


def quote_report_window(
    spark: SparkSession, tables_dir: str, start: str = "2025-03-24", end: str = "2025-03-28"
) -> DataFrame:
    """The quote report for quotes of trade dates start..end (inclusive), using all earlier history.

    A backfill of several days: the rows equal the full report's rows of those
    dates. All trades are read, since earlier ones feed the averages and closes.
    """
    day = F.col("trade_dt")
    window = (day >= F.lit(start).cast("date")) & (day <= F.lit(end).cast("date"))
    return rpt.quote_report(_trades(spark, tables_dir), _quotes(spark, tables_dir), quote_filter=window)


def quote_report_as_written(spark: SparkSession, tables_dir: str, close_date: str = DEFAULT_DATE) -> DataFrame:
    """The report with the legacy choices: one day's earliest trade as close for all dates, inner join."""
    return rpt.quote_report(
        _trades(spark, tables_dir), _quotes(spark, tables_dir), pick="first", close_date=close_date, how="inner"
    )


def asof_quote_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corrected quote with the price and moving average of the latest trade at or before it."""
    return seq.asof_quote_trade(_trades(spark, tables_dir), _quotes(spark, tables_dir))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corrected trade and quote with the last trade price and moving average carried forward."""
    return seq.forward_fill(_trades(spark, tables_dir), _quotes(spark, tables_dir))


def filter_quote_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote rows of the filled timeline with their bid and ask columns."""
    return seq.filter_quote_rows(seq.fill(_trades(spark, tables_dir), _quotes(spark, tables_dir)))


def trade_moving_avg(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Each corrected trade with the mean price of itself and the n-1 trades before it."""
    return seq.trade_moving_avg(_trades(spark, tables_dir), n)


def _closing(spark, tables_dir, pick, d):
    out = cl.daily_closes(correct_trades(_trades(spark, tables_dir)), pick)
    if d is not None:
        out = out.where(F.col("trade_dt") == F.lit(str(d)).cast("date"))
    return out.select("trade_dt", *KEY, "closing_pr")


def closing_price(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """The close of every key on every date: the price of the day's last trade."""
    return _closing(spark, tables_dir, "last", d)


def closing_price_first(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """The legacy close: the day's earliest trade."""
    return _closing(spark, tables_dir, "first", d)


def previous_close_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each key and quote date: the latest earlier trading date of the key and its close."""
    days = correct_quotes(_quotes(spark, tables_dir)).select(*KEY, "trade_dt").distinct()
    closes = cl.daily_closes(correct_trades(_trades(spark, tables_dir)))
    return cl.previous_closes(days, closes).select(*KEY, "trade_dt", "close_dt", "closing_pr")


def broadcast_close_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corrected quote with its previous trading day's close, NULL when there is none."""
    return rpt.quotes_with_close(_trades(spark, tables_dir), _quotes(spark, tables_dir))


def close_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected quotes that have a previous close, with that close."""
    return rpt.quotes_with_close(_trades(spark, tables_dir), _quotes(spark, tables_dir), how="inner")


def close_join_fixed_date(spark: SparkSession, tables_dir: str, close_date: str = DEFAULT_DATE) -> DataFrame:
    """Corrected quotes of every date with one configured day's close of their key."""
    return rpt.quotes_with_close(_trades(spark, tables_dir), _quotes(spark, tables_dir), close_date=close_date)


def price_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed bid and ask movement of each corrected quote from the previous close."""
    return rpt.price_movement(rpt.quotes_with_close(_trades(spark, tables_dir), _quotes(spark, tables_dir)))


def quote_trade_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trades and quotes in one tagged shape, exact repeats removed, versions kept."""
    return seq.quote_trade_timeline(_trades(spark, tables_dir), _quotes(spark, tables_dir))


def event_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected trades numbered in event time order."""
    order = [F.col(c).asc() for c in ["event_tm", "event_seq_nb", "trade_dt", "symbol", "exchange"]]
    out = positions(correct_trades(_trades(spark, tables_dir)), order)
    return out.select("position", "trade_dt", *KEY, "event_tm", "event_seq_nb", "arrival_tm", "trade_pr")


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote report numbered in display order."""
    return rpt.report_order(_report(spark, tables_dir))


def report_top_n(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of the quote report in display order."""
    return rpt.report_top_n(_report(spark, tables_dir), n)


def report_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date: counts of quotes, of missing last trades and closes, and exact sums."""
    return rpt.report_quality_summary(_report(spark, tables_dir))


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored trades of all dates, date column kept."""
    return _trades(spark, tables_dir)


def single_date_scan(spark: SparkSession, tables_dir: str, d: str = DEFAULT_DATE) -> DataFrame:
    """The stored trades of one date (a filter that reaches the scan)."""
    return _trades(spark, tables_dir).where(F.col("trade_dt") == F.lit(str(d)).cast("date"))


def filter_trade_date(spark: SparkSession, tables_dir: str, s: str = DEFAULT_DATE) -> DataFrame:
    """The stored quotes of the date a 'YYYY-MM-DD' text names; empty if it names none."""
    day = F.try_to_date(F.lit(s), "yyyy-MM-dd")
    return _quotes(spark, tables_dir).where(F.col("trade_dt") == day)
