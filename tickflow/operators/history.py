"""A small stand-in for the trade history: each key's last trades of every day.

A quote needs few earlier trades: the last ones of its key, however long ago they
were, and the close of the key's latest earlier date. Both lie among the last trades
of each day. Kept as a stored table, they let a report of one date, or of a few, leave
all other trade folders unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.corrections import correct_trades
from tickflow.operators.merge import on_dates
from tickflow.operators.sequence import KEY, TRADE_ORDER

#: Trades kept per key and day, and so the longest moving average that they can give.
KEPT_TRADES = 8


def event_day() -> Column:
    """The calendar day on which an event took place; late and stray events lie in other dates' folders."""
    return F.to_date("event_tm")


def last_trades(trades: DataFrame, n: int = KEPT_TRADES) -> DataFrame:
    """The last ``n`` corrected trades of each key, trade date and day of the event, as trade rows.

    A trade date decides its own rows, so a merge renews the dates it wrote and no others. Spark
    keeps only ``n`` rows a group in each task before it shuffles them.
    """
    latest = Window.partitionBy("trade_dt", *KEY, event_day()).orderBy(*[F.col(c).desc_nulls_first() for c in TRADE_ORDER])
    return correct_trades(trades).withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= n).drop("_n")


def trades_for(quotes: DataFrame, trades: DataFrame, last: DataFrame) -> DataFrame:
    """Trades that give ``quotes`` the same last trades, averages and closes as all ``trades`` do.

    Whole days are read only where a quote's own event lies on them; ``last`` (see ``last_trades``)
    stands for all others and names the folders that hold trades of the quotes' days, usually just
    the one of the same date. The days are a list of calendar days.
    """
    days = [r.day for r in quotes.select(event_day().alias("day")).distinct().collect() if r.day]
    same_day = F.coalesce(event_day().isin(days), F.lit(False)) if days else F.lit(False)
    folders = [r.trade_dt for r in last.where(same_day).select("trade_dt").distinct().collect()]
    return on_dates(trades, folders).where(same_day).unionByName(last.where(~same_day))
