"""Daily closing prices and the previous trading day's close per quote date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["symbol", "exchange"]


def daily_closes(trades: DataFrame, pick: str = "last") -> DataFrame:
    """One close per (trade_dt, symbol, exchange) from corrected trades.

    ``pick='last'``: price of the trade with the greatest (event_tm, event_seq_nb).
    ``pick='first'``: the day's earliest trade, the greatest event_seq_nb among
    trades at that instant (the legacy report's close).
    A grouped max_by/min_by: partial aggregation keeps the shuffle at one row
    per key and day per map task.
    """
    if pick == "last":
        close = F.max_by("trade_pr", F.struct("event_tm", "event_seq_nb"))
    elif pick == "first":
        close = F.min_by("trade_pr", F.struct("event_tm", (-F.col("event_seq_nb").cast("long"))))
    else:
        raise ValueError(f"pick must be 'last' or 'first', not {pick!r}")
    return trades.groupBy("trade_dt", *KEY).agg(close.alias("closing_pr"))


def previous_closes(quote_days: DataFrame, closes: DataFrame) -> DataFrame:
    """For each (symbol, exchange, trade_dt) of ``quote_days``, the close of the key's
    latest trading date strictly before it (weekends and gaps skipped), or NULLs.

    A strict as-of join at day grain: quote days and close days of one key are
    interleaved by date, close rows after quote rows of the same date, and the
    last close seen is carried forward. Both inputs hold one row per key and
    day, so the per-key window stays small even for the busiest symbol.
    """
    q = quote_days.select(*KEY, "trade_dt", F.lit(0).alias("_side"), F.lit(None).cast("struct<close_dt:date,closing_pr:decimal(17,14)>").alias("_close"))
    # A close without a date precedes nothing.
    c = closes.where(F.col("trade_dt").isNotNull()).select(
        *KEY,
        "trade_dt",
        F.lit(1).alias("_side"),
        F.struct(F.col("trade_dt").alias("close_dt"), F.col("closing_pr").cast("decimal(17,14)").alias("closing_pr")).alias("_close"),
    )
    w = Window.partitionBy(*KEY).orderBy("trade_dt", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = q.unionByName(c).withColumn("_prev", F.last("_close", ignorenulls=True).over(w))
    return both.where(F.col("_side") == 0).select(
        *KEY, "trade_dt", F.col("_prev.close_dt").alias("close_dt"), F.col("_prev.closing_pr").alias("closing_pr")
    )


def fixed_date_closes(quote_days: DataFrame, closes_of_day: DataFrame) -> DataFrame:
    """One configured day's close per key, applied to quote days of every date."""
    day = closes_of_day.select(*KEY, F.col("trade_dt").alias("close_dt"), "closing_pr")
    cond = [quote_days[k].eqNullSafe(day[k]) for k in KEY]
    return quote_days.join(day, cond, "left").select(
        *[quote_days[k] for k in KEY], quote_days["trade_dt"], day["close_dt"], day["closing_pr"]
    )
