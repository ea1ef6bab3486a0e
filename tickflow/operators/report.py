"""The quote report: last trade, moving average and movement from the previous close.

For every corrected quote: the price of the latest trade of its key at or
before it, that trade's moving average, and the bid and ask minus a close --
by default the key's close on its latest trading date before the quote's date.
Legacy report choices stay available as options: ``pick='first'`` (the day's
earliest trade as close), ``close_date`` (one configured day's close for all
dates) and ``how='inner'`` (drop quotes without a close).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.closes import daily_closes, fixed_date_closes, previous_closes
from tickflow.operators.corrections import correct_quotes, correct_trades
from tickflow.operators.joins import join_lookup
from tickflow.operators.ordering import positions
from tickflow.operators.sequence import fill
from tickflow.schema import MOVEMENT, QUOTE_COLUMNS, REPORT_COLUMNS

KEY = ["symbol", "exchange"]


def _as_date(d) -> Column:
    if isinstance(d, (dt.date, str)):
        return F.lit(str(d)).cast("date")
    return d


def close_lookup(pick: str = "last", close_date=None):
    """How a quote date finds its close: a function of (quote days, closes) -> lookup."""
    if close_date is None:
        return previous_closes

    def on_date(days: DataFrame, closes: DataFrame) -> DataFrame:
        return fixed_date_closes(days, closes.where(F.col("trade_dt") == _as_date(close_date)))

    return on_date


def quote_report(
    trades: DataFrame,
    quotes: DataFrame,
    *,
    n: int = 2,
    pick: str = "last",
    close_date=None,
    how: str = "left",
    correct: bool = True,
    bucket_seconds: int | None = None,
    bucket_rows: int | None = None,
    quote_filter: Column | None = None,
) -> DataFrame:
    """One row per corrected quote with last trade, moving average and price movements.

    ``trades`` and ``quotes`` are the stored tables; they are corrected inside
    the same shuffle that orders each key's series (``correct=False`` when
    they are already corrected). ``quote_filter`` restricts the quotes
    reported (for example one date) while all earlier trades still count.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    out = fill(
        trades,
        quotes,
        n=n,
        correct=correct,
        bucket_seconds=bucket_seconds,
        bucket_rows=bucket_rows,
        close_lookup=close_lookup(pick, close_date),
        closes_from_trades=lambda t: daily_closes(t, pick),
        quote_filter=quote_filter,
    ).where(F.col("rec_type") == "Q")
    if how == "inner":
        out = out.where(F.col("closing_pr").isNotNull())
    return out.select(
        *REPORT_COLUMNS[:-2],
        (F.col("bid_pr") - F.col("closing_pr")).cast(MOVEMENT).alias("bid_pr_movement"),
        (F.col("ask_pr") - F.col("closing_pr")).cast(MOVEMENT).alias("ask_pr_movement"),
    )


def quotes_with_close(
    trades: DataFrame,
    quotes: DataFrame,
    *,
    pick: str = "last",
    close_date=None,
    how: str = "left",
) -> DataFrame:
    """Corrected quotes with ``closing_pr``: the previous trading day's close by default.

    The close table has one row per key and quote date. It is computed once and
    broadcast when its written size allows, so the quotes are not shuffled for the join.
    """
    t = correct_trades(trades)
    q = correct_quotes(quotes).drop("arrival_tm")
    days = q.select(*KEY, "trade_dt").distinct()
    lookup = close_lookup(pick, close_date)(days, daily_closes(t, pick)).select(*KEY, "trade_dt", "closing_pr")
    out = join_lookup(q, lookup, KEY + ["trade_dt"], "left")
    if how == "inner":
        out = out.where(F.col("closing_pr").isNotNull())
    return out.select(*[c for c in QUOTE_COLUMNS if c != "arrival_tm"], "closing_pr")


def price_movement(quotes_closed: DataFrame) -> DataFrame:
    """Signed bid and ask differences from ``closing_pr`` (not percentages), exact decimals."""
    return quotes_closed.select(
        *[c for c in ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "bid_pr", "ask_pr", "closing_pr"]],
        (F.col("bid_pr") - F.col("closing_pr")).cast(MOVEMENT).alias("bid_pr_movement"),
        (F.col("ask_pr") - F.col("closing_pr")).cast(MOVEMENT).alias("ask_pr_movement"),
    )


def report_sort() -> list[Column]:
    """Display order: newest date first, symbol, exchange, newest quote first, sequence number."""
    return [
        F.col("trade_dt").desc(),
        F.col("symbol").asc(),
        F.col("exchange").asc(),
        F.col("event_tm").desc(),
        F.col("event_seq_nb").asc(),
    ]


def report_order(report: DataFrame) -> DataFrame:
    """Report rows numbered in display order: newest date first, then symbol,
    exchange, newest quote first, then sequence number."""
    return positions(report, report_sort()).select("position", *REPORT_COLUMNS)


def report_top_n(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the report in display order (a distributed top-n)."""
    top = report.orderBy(*report_sort()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*report_sort())).cast("long").alias("position"), *REPORT_COLUMNS)


def report_quality_summary(report: DataFrame) -> DataFrame:
    """Per report date: quotes, quotes without last trade or close, and exact sums."""
    return report.groupBy("trade_dt").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(F.col("last_trade_pr").isNull()).alias("no_last_trade"),
        F.count_if(F.col("bid_pr_movement").isNull()).alias("no_close"),
        F.sum("last_trade_pr").alias("sum_last_trade_pr"),
        F.sum("last_moving_avg_pr").alias("sum_moving_avg_pr"),
        F.sum("bid_pr_movement").alias("sum_bid_movement"),
    )
