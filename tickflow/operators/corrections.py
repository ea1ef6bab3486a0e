"""Late corrections: keep the latest-arriving version of each event.

A later version of an event carries the same id and a later ``arrival_tm``.
The default keeps exactly one row per id, breaking ties on arrival by the
price and size columns; ``keep_ties`` keeps every row tied at the latest
arrival, repeats included (the legacy correction).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.multiset import condense, expand
from tickflow.schema import (
    CORRECTED_EVENT_COLUMNS,
    EVENT_TIE_COLUMNS,
    QUOTE_COLUMNS,
    QUOTE_TIE_COLUMNS,
    TRADE_COLUMNS,
    TRADE_TIE_COLUMNS,
)

EVENT_ID = ["rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
TABLE_ID = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]


def latest_versions(df: DataFrame, id_cols: Sequence[str], tie_cols: Sequence[str]) -> DataFrame:
    """One row per id: the greatest ``(arrival_tm, *tie_cols, *other columns)``.

    Written as a grouped ``max`` of one struct, so Spark runs it as a hash
    shuffle on the id with partial aggregation; exact repeats collapse on the
    map side. Including the remaining columns makes the pick deterministic.
    """
    rest = [c for c in df.columns if c not in id_cols and c != "arrival_tm" and c not in tie_cols]
    best = F.max(F.struct("arrival_tm", *tie_cols, *rest)).alias("_best")
    out = df.groupBy(*id_cols).agg(best)
    return out.select(*[F.col(c) if c in id_cols else F.col(f"_best.{c}").alias(c) for c in df.columns])


def latest_versions_keep_ties(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Every row whose ``arrival_tm`` equals the latest of its id; ties and repeats stay.

    Exact repeats are condensed to counts first (partial aggregation), the
    latest arrival per id is joined back on a struct key (NULL-safe, one
    shuffle of the condensed rows), and the counts are expanded again.
    """
    rows = condense(df).withColumn("_id", F.struct(*id_cols))
    latest = rows.groupBy("_id").agg(F.max("arrival_tm").alias("_latest"))
    kept = rows.join(latest, "_id").where(F.col("arrival_tm") == F.col("_latest"))
    return expand(kept.drop("_id", "_latest")).select(*df.columns)


def staged_good_rows(staged: DataFrame) -> DataFrame:
    """Trade and quote rows that can be corrected: good rows with an arrival time."""
    return staged.where(F.col("partition").isin("T", "Q") & F.col("arrival_tm").isNotNull())


def apply_latest(staged: DataFrame, ties: str = "one") -> DataFrame:
    """Corrected staged events (13 typed columns), one per (rec_type, id) by default."""
    rows = staged_good_rows(staged).select(*CORRECTED_EVENT_COLUMNS)
    if ties == "keep":
        return latest_versions_keep_ties(rows, EVENT_ID)
    return latest_versions(rows, EVENT_ID, EVENT_TIE_COLUMNS)


def trade_projection(staged: DataFrame) -> DataFrame:
    """Staged trade rows cut to the seven stored trade columns (all versions kept)."""
    return staged.where(F.col("partition") == "T").select(*TRADE_COLUMNS)


def quote_projection(staged: DataFrame) -> DataFrame:
    """Staged quote rows cut to the ten stored quote columns (all versions kept)."""
    return staged.where(F.col("partition") == "Q").select(*QUOTE_COLUMNS)


def correct_trades(trades: DataFrame, ties: str = "one") -> DataFrame:
    """Latest version of each stored trade; ties go to the greatest price."""
    trades = trades.select(*TRADE_COLUMNS)
    if ties == "keep":
        return latest_versions_keep_ties(trades, TABLE_ID)
    return latest_versions(trades, TABLE_ID, TRADE_TIE_COLUMNS)


def correct_quotes(quotes: DataFrame, ties: str = "one") -> DataFrame:
    """Latest version of each stored quote; ties go to bid price, bid size, ask price, ask size."""
    quotes = quotes.select(*QUOTE_COLUMNS)
    if ties == "keep":
        return latest_versions_keep_ties(quotes, TABLE_ID)
    return latest_versions(quotes, TABLE_ID, QUOTE_TIE_COLUMNS)
