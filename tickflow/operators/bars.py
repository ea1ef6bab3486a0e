"""Daily price bars from corrected trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["trade_dt", "symbol", "exchange"]


def daily_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per date, symbol and exchange.

    ``trades`` holds each trade once. Trades with a NULL in a column used here are
    left out; the volume-weighted price is NULL where the volume is 0.
    """
    moment = F.struct("event_tm", "event_seq_nb")
    whole = trades.dropna(subset=[*KEY, "event_tm", "event_seq_nb", "trade_pr", "trade_size"])
    bars = whole.groupBy(*KEY).agg(
        F.min_by("trade_pr", moment).alias("open_pr"),
        F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"),
        F.max_by("trade_pr", moment).alias("close_pr"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("trade_size").alias("volume"),
        F.sum(F.col("trade_pr") * F.col("trade_size")).alias("_turnover"),
    )
    vwap = F.when(F.col("volume") != 0, F.col("_turnover").cast("double") / F.col("volume"))
    return bars.withColumn("vwap_pr", vwap).drop("_turnover")
