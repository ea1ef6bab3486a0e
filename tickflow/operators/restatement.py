"""What a batch changes in a report that is already published.

A late trade changes quotes of other dates too: those that follow it until enough later trades have
pushed it out of their average, and those of the key's next trading date, whose close it may be. These
stretches are found by key and day from the batch's changes and the last trades of each day; the
old and the new report are then computed for their quotes alone and compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators import merge as mg
from tickflow.operators.history import event_day, last_trades, trades_for
from tickflow.operators.joins import write_once
from tickflow.operators.report import quote_report
from tickflow.operators.sequence import ID, KEY
from tickflow.schema import REPORT_COLUMNS

VALUES = [c for c in REPORT_COLUMNS if c not in ID]


@dataclass(frozen=True)
class State:
    """The stored tables at one time: trades, quotes, and the last trades of each day."""

    trades: DataFrame
    quotes: DataFrame
    last: DataFrame


def _merged(batch: DataFrame, stored: DataFrame, kind: mg.TableKind) -> tuple[DataFrame, list]:
    """The touched dates' rows after the merge, ``changed`` if they are new or have other values than before, and the dates.

    One grouping finds an event's latest version both with the batch and without it.
    """
    days = mg.touched_dates(batch)
    old = mg.on_dates(stored.select(*kind.columns), days).withColumn("stored", F.lit(True))
    versions = batch.select(*kind.columns, F.lit(False).alias("stored")).unionByName(old)
    version = F.struct("arrival_tm", *kind.ties)
    latest = versions.groupBy(*kind.id).agg(F.max(version).alias("after"), F.max(F.when(F.col("stored"), version)).alias("before"))
    same = reduce(and_, [F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}")) for c in kind.ties])
    rows = latest.select(*kind.id, "after.*", (F.col("before").isNull() | ~same).alias("changed"))
    return write_once(rows, f"merged-{kind.target}"), days


def _spot() -> Column:
    """Key, trade date and day of an event in one column, which equals another even where fields are NULL."""
    return F.struct(*KEY, "trade_dt", event_day().alias("day"))


def _matches(key: Column, other: Column) -> Column:
    """Whether two struct keys are equal. Their hashes lead the join's sort, as numbers compare faster than structs."""
    return (F.xxhash64(key) == F.xxhash64(other)) & (key == other)


def _affected(spots: DataFrame, last: DataFrame, changed: DataFrame, n: int) -> DataFrame:
    """Those of ``spots`` (key, trade_dt, day) whose quotes may see a changed trade as last trade, in an average or as close."""
    changed = changed.select(*KEY, "trade_dt", event_day().alias("day"), F.lit(True).alias("changed"), F.lit(0).alias("trades"))
    traded = last.select(*KEY, "trade_dt", event_day().alias("day"), F.lit(False).alias("changed"), F.lit(1).alias("trades")).unionByName(changed)

    # By day of the event: a changed trade counts until n trades lie on the days between it and the quote.
    days = traded.groupBy(*KEY, "day").agg(F.max("changed").alias("changed"), F.sum("trades").alias("trades"))
    quoted = spots.select(*KEY, "day").distinct().select("*", F.lit(False).alias("changed"), F.lit(0).alias("trades"), F.lit(1).alias("quoted"))
    timeline = days.withColumn("quoted", F.lit(0)).unionByName(quoted)
    so_far = Window.partitionBy(*KEY).orderBy("day", "quoted")
    timeline = timeline.withColumn("number", F.datediff("day", F.lit("1970-01-01").cast("date"))).withColumn("total", F.sum("trades").over(so_far))
    earlier = Window.partitionBy(*KEY).orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    timeline = timeline.withColumn("before", F.coalesce(F.sum("trades").over(earlier), F.lit(0)))
    timeline = timeline.withColumn("last_change", F.max(F.when(F.col("changed"), F.col("total"))).over(so_far))
    # On the day of the change itself, ``last_change`` counts that day's trades and exceeds ``before``.
    by_day = timeline.where("quoted = 1 and before - last_change < " + str(n)).select(F.struct(*KEY, "day").alias("hit"))

    # By trade date: the close of the key's latest earlier date.
    dates = traded.groupBy(*KEY, "trade_dt").agg(F.max("changed").alias("changed")).withColumn("quoted", F.lit(0))
    quoted = spots.select(*KEY, "trade_dt").distinct().select("*", F.lit(None).cast("boolean").alias("changed"), F.lit(-1).alias("quoted"))
    until = Window.partitionBy(*KEY).orderBy("trade_dt", "quoted")
    closes = dates.unionByName(quoted).withColumn("close_changed", F.last("changed", ignorenulls=True).over(until))
    by_date = closes.where("quoted = -1 and close_changed").select(F.struct(*KEY, "trade_dt").alias("hit"))

    seen = spots.join(by_day, F.struct(*KEY, "day") == F.col("hit"), "left_semi")
    return seen.unionByName(spots.join(by_date, F.struct(*KEY, "trade_dt") == F.col("hit"), "left_semi")).distinct()


def restatements(trade_batch: DataFrame, quote_batch: DataFrame, stored: State, n: int = 2) -> DataFrame:
    """Every report row that merging the batch adds (``change`` 'new') or alters ('changed'), with its old values.

    Rows are matched by event id. The columns hold the new values and ``old_<column>`` those before, NULL
    for new rows. Nothing is written to the stored tables.
    """
    trades, trade_days = _merged(trade_batch, stored.trades, mg.TRADES)
    quotes, quote_days = _merged(quote_batch, stored.quotes, mg.QUOTES)
    last = write_once(last_trades(trades), "last-trades")
    after = State(
        mg.on_dates(stored.trades, trade_days, keep=False).unionByName(trades.select(*stored.trades.columns)),
        mg.on_dates(stored.quotes, quote_days, keep=False).unionByName(quotes.select(*stored.quotes.columns)),
        mg.on_dates(stored.last, trade_days, keep=False).unionByName(last.select(*stored.last.columns)),
    )
    changed_trades = trades.where("changed")
    first = changed_trades.agg(F.min("trade_dt"), F.min(event_day())).first()
    spots = quotes.where("changed").select(*KEY, "trade_dt", event_day().alias("day")).distinct()
    if first[0] is not None or first[1] is not None:
        # Only later quotes can see a changed trade. Earlier folders are skipped by name, or by the times in their files' footers.
        start = min(day for day in first if day is not None)
        later = after.quotes.where(F.col("trade_dt") >= F.lit(start)).unionByName(
            after.quotes.where((F.col("trade_dt") < F.lit(start)) & (F.col("event_tm") >= F.lit(start).cast("timestamp_ntz")))
        )
        later = write_once(later.select(*KEY, "trade_dt", event_day().alias("day")).distinct(), "later-quotes")
        spots = spots.unionByName(_affected(later, after.last, changed_trades, n)).distinct()
    spots = write_once(spots, "affected")
    dates = mg.touched_dates(spots)
    keys = spots.select(F.struct(*KEY).alias("key")).distinct()
    spots = spots.select(F.struct(*KEY, "trade_dt", "day").alias("spot"))

    def report(state: State) -> DataFrame:
        # The report reads its inputs several times, so they are cut to the affected quotes and keys once.
        affected = write_once(mg.on_dates(state.quotes, dates).join(spots, _matches(_spot(), F.col("spot")), "left_semi"), "affected-quotes")
        trades = trades_for(affected, state.trades, state.last).join(keys, F.struct(*KEY) == F.col("key"), "left_semi")
        return quote_report(write_once(trades, "their-trades"), affected, n=n)

    new, old = report(after), report(stored)
    old = old.select(F.struct(*ID).alias("old_id"), F.struct(*VALUES).alias("old"))
    both = new.join(old, _matches(F.struct(*ID), F.col("old_id")), "left")
    both = both.where(F.col("old_id").isNull() | ~F.struct(*VALUES).eqNullSafe(F.col("old")))
    change = F.when(F.col("old_id").isNull(), "new").otherwise("changed")
    return both.select(*ID, change.alias("change"), *VALUES, *[F.col(f"old.{c}").alias(f"old_{c}") for c in VALUES])
