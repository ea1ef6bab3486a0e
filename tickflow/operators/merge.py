"""End-of-day merge of a staged batch into the stored trade and quote tables.

The batch's rows (good rows with an arrival time, cut to the stored columns)
are pooled with the stored rows of every date the batch touches; the pool
keeps one latest version per event id. Dates the batch does not touch stay
exactly as stored. Merging the same batch again changes nothing, because the
kept version of an event does not depend on how rows were grouped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.corrections import latest_versions, latest_versions_keep_ties
from tickflow.operators.multiset import COUNT, condense, expand
from tickflow.schema import (
    CORRECTED_EVENT_COLUMNS,
    EVENT_TIE_COLUMNS,
    QUOTE_COLUMNS,
    QUOTE_TIE_COLUMNS,
    STORED_COLUMNS,
    TRADE_COLUMNS,
    TRADE_TIE_COLUMNS,
)

TABLE_ID = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]


@dataclass(frozen=True)
class TableKind:
    """One stored table: its record type, columns and tie-break columns."""

    rec_type: str | None
    columns: list[str]
    ties: list[str]
    target: str
    id: tuple[str, ...] = tuple(TABLE_ID)


TRADES = TableKind("T", TRADE_COLUMNS, TRADE_TIE_COLUMNS, "trades")
QUOTES = TableKind("Q", QUOTE_COLUMNS, QUOTE_TIE_COLUMNS, "quotes")
# Corrected events of both types in one table, keyed by record type and id.
EVENTS = TableKind(None, CORRECTED_EVENT_COLUMNS, EVENT_TIE_COLUMNS, "events", ("rec_type", *TABLE_ID))


def batch_rows(staged: DataFrame, kind: TableKind) -> DataFrame:
    """The batch's rows of one type with an arrival time, cut to the stored columns."""
    types = [kind.rec_type] if kind.rec_type else ["T", "Q"]
    rows = staged.where(F.col("partition").isin(*types) & F.col("arrival_tm").isNotNull())
    return rows.select(*kind.columns)


def touched_dates(batch: DataFrame) -> list[dt.date | None]:
    """The distinct trade dates of a batch: days of the calendar, so few enough to hold in a list.

    Collected once per batch and table, and handed to every step that needs them.
    """
    return [r.trade_dt for r in batch.select("trade_dt").distinct().collect()]


def on_dates(stored: DataFrame, days: Sequence[dt.date | None], keep: bool = True) -> DataFrame:
    """Stored rows on (``keep``) or off the given dates.

    The dates become a literal IN filter on the partition column, so a date-partitioned
    store reads only the touched folders. Rows without a date share a folder, which counts
    as touched if the batch has such rows.
    """
    dated = [day for day in days if day is not None]
    on = F.col("trade_dt").isin(dated) if dated else F.lit(False)
    if len(dated) < len(days):
        on = on | F.col("trade_dt").isNull()
    return stored.where(on) if keep else stored.where(F.coalesce(~on, F.lit(True)))


def merged_dates(batch: DataFrame, stored: DataFrame, kind: TableKind, days: Sequence[dt.date | None] | None = None) -> DataFrame:
    """The new content of every touched date: one latest version per event id.

    ``days`` are the batch's dates where the caller has them already.
    """
    return latest_versions(pool(batch, stored, kind, days), list(kind.id), kind.ties)


def pool(batch: DataFrame, stored: DataFrame, kind: TableKind, days: Sequence[dt.date | None] | None = None) -> DataFrame:
    """Batch rows plus stored rows of the dates the batch touches."""
    days = touched_dates(batch) if days is None else days
    return batch.select(*kind.columns).unionByName(on_dates(stored.select(*kind.columns), days))


def merge(batch: DataFrame, stored: DataFrame, kind: TableKind) -> DataFrame:
    """The whole stored table after the merge: untouched dates as stored, touched dates merged."""
    days = touched_dates(batch)
    untouched = on_dates(stored.select(*kind.columns), days, keep=False)
    return untouched.unionByName(merged_dates(batch, stored, kind, days))


def batch_latest_keep_ties(batch: DataFrame, kind: TableKind) -> DataFrame:
    """The batch rows at the latest arrival of their id within the batch, ties and repeats kept."""
    return latest_versions_keep_ties(batch.select(*kind.columns), list(kind.id))


def append_batch(batch: DataFrame, stored: DataFrame, kind: TableKind) -> DataFrame:
    """Legacy append load: the batch's latest versions (ties and repeats kept) appended to the store."""
    return stored.select(*kind.columns).unionByName(batch_latest_keep_ties(batch, kind))


def to_stored_form(df: DataFrame, kind: TableKind) -> DataFrame:
    """Trades or quotes in the shared shape: rec_type, the stored columns, the other type's NULL."""
    cols = []
    for c in STORED_COLUMNS:
        if c == "rec_type":
            cols.append(F.lit(kind.rec_type).alias("rec_type"))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            dtype = "int" if c.endswith("_size") else "decimal(17,14)"
            cols.append(F.lit(None).cast(dtype).alias(c))
    return df.select(*cols)


def superseded(batch: DataFrame, stored: DataFrame, kind: TableKind) -> DataFrame:
    """Pooled rows the merge discards: the pool minus the kept rows, as multisets.

    Exact repeats are condensed first, so a hot group of copies costs one row
    per distinct version; the surplus copies are expanded again at the end.
    """
    rows = condense(pool(batch, stored, kind)).withColumn("_id", F.struct(*kind.id))
    payload = ["arrival_tm", *kind.ties] + [c for c in kind.columns if c not in kind.id and c != "arrival_tm" and c not in kind.ties]
    kept = rows.groupBy("_id").agg(F.max(F.struct(*payload)).alias("_kept"))
    out = rows.join(kept, "_id")
    is_kept = F.struct(*payload) == F.col("_kept")
    out = out.withColumn(COUNT, F.col(COUNT) - F.when(is_kept, 1).otherwise(0))
    return expand(out.drop("_id", "_kept").where(F.col(COUNT) > 0)).select(*kind.columns)


def merge_summary(batch: DataFrame, stored: DataFrame, kind: TableKind) -> DataFrame:
    """Per touched date: stored rows before and after, new events and corrected events.

    A corrected event had stored rows before, and its kept row equals none of
    them in every column. Decided on distinct rows (partial aggregation), then
    per event id, then per date.
    """
    days = touched_dates(batch)
    before = on_dates(stored.select(*kind.columns), days)
    kept = merged_dates(batch, stored, kind, days)
    tagged = kept.select(*kind.columns, F.lit(1).alias("_k"), F.lit(0).alias("_s")).unionByName(
        before.select(*kind.columns, F.lit(0).alias("_k"), F.lit(1).alias("_s"))
    )
    rows = tagged.groupBy(*kind.columns).agg(F.max("_k").alias("_k"), F.max("_s").alias("_s"))
    ids = rows.groupBy(*kind.id).agg(
        F.max("_k").alias("_k"), F.max("_s").alias("_s"), F.max(F.col("_k") * F.col("_s")).alias("_same")
    )
    per_id = ids.groupBy("trade_dt").agg(
        F.count_if(F.col("_k") == 1).alias("rows_after"),
        F.count_if((F.col("_k") == 1) & (F.col("_s") == 0)).alias("new_events"),
        F.count_if((F.col("_k") == 1) & (F.col("_s") == 1) & (F.col("_same") == 0)).alias("corrected_events"),
    )
    counts = before.groupBy("trade_dt").agg(F.count(F.lit(1)).alias("rows_before"))
    # NULL-safe joins of per-date tables: a batch row without a date touches the NULL date.
    dates = batch.sparkSession.createDataFrame([(day,) for day in days], "trade_dt date")
    out = dates.join(counts, dates["trade_dt"].eqNullSafe(counts["trade_dt"]), "left").select(dates["trade_dt"], "rows_before")
    out = out.join(per_id, out["trade_dt"].eqNullSafe(per_id["trade_dt"]), "left").drop(per_id["trade_dt"])
    return out.select(
        F.lit(kind.rec_type).alias("rec_type"),
        "trade_dt",
        F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
        F.coalesce("new_events", F.lit(0)).cast("long").alias("new_events"),
        F.coalesce("corrected_events", F.lit(0)).cast("long").alias("corrected_events"),
    )


def version_check(stored: DataFrame, kind: TableKind) -> DataFrame:
    """Per stored date: rows, distinct events, exact repeats, events held in several versions."""
    rows = condense(stored.select(*kind.columns))
    ids = rows.groupBy(*kind.id).agg(F.sum(COUNT).alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    out = ids.groupBy("trade_dt").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.sum("_versions").alias("_distinct_rows"),
        F.count_if(F.col("_versions") >= 2).alias("multi_version_events"),
    )
    return out.select(
        F.lit(kind.rec_type).alias("rec_type"),
        "trade_dt",
        F.col("rows").cast("long"),
        F.col("events").cast("long"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("multi_version_events").cast("long"),
    )
