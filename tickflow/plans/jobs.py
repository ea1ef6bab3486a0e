"""The three jobs and their chaining.

* ``ingest_job``: landing-area lines -> staged events split by record type
  (the staging area is replaced as a whole, so a restart is safe); one audit
  row per feed batch.
* ``eod_load_job``: staged batch -> stored trade and quote tables, merged
  per date (or appended, the legacy mode); one audit row per table
  and date.
* ``report_job``: stored tables -> quote report, written per date; one audit
  row per date. ``nightly_report`` merges a batch and reports one date from a
  small stored table of last trades instead of the whole history.

Every job records 'failed' for its targets and re-raises when a step fails,
so a chain stops at the first failed stage with the failure on record.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.paths import batch_name
from tickflow.operators import merge as mg
from tickflow.operators.history import KEPT_TRADES, last_trades, trades_for
from tickflow.operators.report import quote_report
from tickflow.operators.restatement import State, restatements
from tickflow.operators.status import DAILY_STAGES, dates_to_rerun
from tickflow.schema import QUOTE_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA, TRADE_SCHEMA
from tickflow.sources.audit import FAILED, SUCCEEDED, append_audit, audit_rows, read_audit
from tickflow.sources.feeds import ingest_lines
from tickflow.sources.staging import read_staged, write_staged
from tickflow.sources.stored import (
    append_dates, dates_in, exists, finish_writes, mark, overwrite_dates, read_dated, replace_dates,
)


@dataclass(frozen=True)
class Layout:
    """Where each dataset lives (any Hadoop-compatible URI)."""

    staging: str
    trades: str
    quotes: str
    report: str
    audit: str
    last_trades: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        root = root.rstrip("/")
        return cls(
            f"{root}/staging", f"{root}/trade", f"{root}/quote", f"{root}/report", f"{root}/job_log", f"{root}/last_trade"
        )


def _record(rows: DataFrame, layout: Layout) -> None:
    append_audit(rows, layout.audit)


def _dated_job(prefix: str) -> Column:
    """The job id of a row's ``date_text``; rows without a date share the id that ends in ``undated``."""
    return F.concat(F.lit(prefix), F.coalesce("date_text", F.lit("undated")))


def _record_failure(targets: DataFrame, prefix: str, job: Column, layout: Layout) -> None:
    """Record 'failed' for every target, or once without a date when the input that names them cannot be read."""
    try:
        _record(audit_rows(targets, FAILED, job), layout)
    except Exception:
        _record(audit_rows(targets.sparkSession.range(1), FAILED, F.lit(f"{prefix}undated")), layout)


def ingest_job(spark: SparkSession, lines: DataFrame, layout: Layout, files: DataFrame | None = None) -> DataFrame:
    """Parse every landing-area line into staged events and replace the staging area.

    ``lines`` has (file_path, line_no, line); audit ids are
    ``extract__<feed>_<folder>`` per batch. With ``files``, a listing of the feed files, the
    batches come from their names and the text is read once. Returns the staged events read back.
    """
    batches = (lines if files is None else files).select(batch_name(F.col("file_path")).alias("batch")).distinct()
    job = F.concat(F.lit("extract__"), F.col("batch"))
    try:
        write_staged(ingest_lines(lines), layout.staging)
    except Exception:
        _record_failure(batches, "extract__", job, layout)
        raise
    _record(audit_rows(batches, SUCCEEDED, job), layout)
    return read_staged(spark, layout.staging)


def keeps_last_trades(spark: SparkSession, layout: Layout) -> bool:
    """Whether the layout has a complete table of last trades, which every load then keeps up to date."""
    return exists(spark, f"{layout.last_trades}/_built")


def keep_last_trades(spark: SparkSession, layout: Layout) -> None:
    """Build the table of last trades from the stored trades, unless the layout has it. Reads the whole history once."""
    if keeps_last_trades(spark, layout):
        return
    finish_writes(spark, layout.trades, TRADE_SCHEMA)
    replace_dates(last_trades(read_dated(spark, layout.trades, TRADE_SCHEMA)), layout.last_trades)
    mark(spark, layout.last_trades, "_built")


def _load_one(spark: SparkSession, staged: DataFrame, kind: mg.TableKind, root: str, mode: str, layout: Layout) -> None:
    schema = TRADE_SCHEMA if kind is mg.TRADES else QUOTE_SCHEMA
    batch = mg.batch_rows(staged, kind)
    prefix = f"EOD_load_{kind.target}_"
    job = _dated_job(prefix)
    derive = None
    if kind is mg.TRADES and keeps_last_trades(spark, layout):
        derive = lambda rows: replace_dates(last_trades(rows), layout.last_trades)
    try:
        finish_writes(spark, root, schema, derive)
        stored = read_dated(spark, root, schema)
        if mode == "merge":
            counts = overwrite_dates(mg.merged_dates(batch, stored, kind), root, derive)
        elif mode == "append":
            append_dates(mg.batch_latest_keep_ties(batch, kind), root)
            after = mg.on_dates(read_dated(spark, root, schema), mg.touched_dates(batch))
            if derive:
                derive(after)
            counts = after.groupBy("trade_dt").agg(F.count(F.lit(1)).alias("n"))
        else:
            raise ValueError("mode must be 'merge' or 'append'")
    except Exception:
        _record_failure(dates_in(batch), prefix, job, layout)
        raise
    rows = counts.select("trade_dt", F.date_format("trade_dt", "yyyy-MM-dd").alias("date_text"), "n")
    _record(audit_rows(rows, SUCCEEDED, job, F.col("n")), layout)


def eod_load_job(spark: SparkSession, staged: DataFrame, layout: Layout, mode: str = "merge", tables=("trades", "quotes")) -> None:
    """Load a staged batch into the stored tables; ``mode='append'`` is the legacy append load.

    Trades and quotes are loaded separately, each with one partitioned write
    that rewrites only the dates the batch touches.
    """
    if "trades" in tables:
        _load_one(spark, staged, mg.TRADES, layout.trades, mode, layout)
    if "quotes" in tables:
        _load_one(spark, staged, mg.QUOTES, layout.quotes, mode, layout)


def repair_history(spark: SparkSession, root: str, kind: mg.TableKind) -> None:
    """Leave one latest version of every stored event, after double loads or appended corrections.

    Only dates that hold an event more than once are rewritten.
    """
    schema = TRADE_SCHEMA if kind is mg.TRADES else QUOTE_SCHEMA
    finish_writes(spark, root, schema)
    stored = read_dated(spark, root, schema)
    unclean = mg.version_check(stored, kind).where("rows > events")
    rows = mg.on_dates(stored, mg.touched_dates(unclean)).select(*kind.columns)
    overwrite_dates(mg.latest_versions(rows, list(kind.id), kind.ties), root)


def stored_tables(spark: SparkSession, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """The stored trade and quote tables of a layout."""
    return read_dated(spark, layout.trades, TRADE_SCHEMA), read_dated(spark, layout.quotes, QUOTE_SCHEMA)


def report_job(
    spark: SparkSession,
    trades: DataFrame,
    quotes: DataFrame,
    layout: Layout,
    *,
    quote_filter: Column | None = None,
    last: DataFrame | None = None,
    n: int = 2,
    **options,
) -> DataFrame:
    """Build the quote report and replace its dates in the report folder.

    ``quote_filter`` limits the quotes reported (one date, or dates from a
    first touched date on); earlier history still feeds every value. With
    ``last``, the stored last trades, that history comes from them, and only
    trades of the reported days are read. Returns the report rows of the
    reported quotes' dates, read back.
    """
    prefix = "analytical_ETL_report_"
    job = _dated_job(prefix)
    scope = quotes.where(quote_filter) if quote_filter is not None else quotes
    try:
        if last is not None:
            if n > KEPT_TRADES:
                raise ValueError(f"the stored last trades give averages of up to {KEPT_TRADES} trades, not {n}")
            trades = trades_for(scope, trades, last)
        report = quote_report(trades, quotes, quote_filter=quote_filter, n=n, **options)
        # Files keep the display order inside each date: symbol, exchange, newest quote first.
        order = ["symbol", "exchange", F.col("event_tm").desc(), "event_seq_nb"]
        replace_dates(report.select(*REPORT_COLUMNS), layout.report, order)
        written = mg.on_dates(read_dated(spark, layout.report, REPORT_SCHEMA), mg.touched_dates(scope))
    except Exception:
        _record_failure(dates_in(scope), prefix, job, layout)
        raise
    counts = written.groupBy("trade_dt").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select("trade_dt", F.date_format("trade_dt", "yyyy-MM-dd").alias("date_text"), "n")
    _record(audit_rows(rows, SUCCEEDED, job, F.col("n")), layout)
    return written


def report_stored(spark: SparkSession, layout: Layout, quote_filter: Column | None = None) -> DataFrame:
    """``report_job`` on the layout's own tables, through the last trades if it keeps them and ``quote_filter`` is given."""
    trades, quotes = stored_tables(spark, layout)
    last = None
    if quote_filter is not None and keeps_last_trades(spark, layout):
        last = read_dated(spark, layout.last_trades, TRADE_SCHEMA)
    return report_job(spark, trades, quotes, layout, quote_filter=quote_filter, last=last)


def first_touched_date(staged: DataFrame) -> dt.date | None:
    """The earliest trade date among a batch's loadable rows (one scalar)."""
    rows = staged.where(F.col("partition").isin("T", "Q") & F.col("arrival_tm").isNotNull())
    return rows.agg(F.min("trade_dt")).first()[0]


def staged_batch_report(spark: SparkSession, staged: DataFrame, layout: Layout, *, from_first_touched: bool = False) -> DataFrame:
    """Merge a staged batch into the stored tables, then rebuild the report on them.

    With ``from_first_touched`` only report dates from the batch's earliest
    trade date on are rebuilt, since a correction changes later days' values.
    """
    d0 = first_touched_date(staged) if from_first_touched else None
    eod_load_job(spark, staged, layout)
    if not from_first_touched:
        return report_stored(spark, layout)
    if d0 is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return report_stored(spark, layout, F.col("trade_dt") >= F.lit(d0))


def nightly_report(spark: SparkSession, staged: DataFrame, layout: Layout, day: dt.date | None = None) -> DataFrame:
    """Merge a day's batch, then report ``day`` alone: by default the latest trade date among the batch's quotes.

    The first run builds the table of last trades. Every merge then renews the dates it wrote in
    it, corrections of old trades included, so the report reads no earlier trade folder.
    """
    keep_last_trades(spark, layout)
    eod_load_job(spark, staged, layout)
    if day is None:
        day = mg.batch_rows(staged, mg.QUOTES).agg(F.max("trade_dt")).first()[0]
    if day is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return report_stored(spark, layout, F.col("trade_dt") == F.lit(day))


def report_restatements(spark: SparkSession, staged: DataFrame, layout: Layout) -> DataFrame:
    """The report rows that merging ``staged`` would add or change, with old and new values; the stores stay as they are."""
    keep_last_trades(spark, layout)
    stored = State(*stored_tables(spark, layout), read_dated(spark, layout.last_trades, TRADE_SCHEMA))
    return restatements(mg.batch_rows(staged, mg.TRADES), mg.batch_rows(staged, mg.QUOTES), stored)


def recover_failed_runs(spark: SparkSession, staged: DataFrame, layout: Layout) -> DataFrame:
    """Redo what the audit log says has failed: loads of single tables and dates, and reports.

    Of the batch, only rows whose table and date have failed to load are merged. Reports are rebuilt for
    the dates that failed and for all from the first reloaded date on, since those rows change later
    days' values. Failed ingests are not redone. Returns the rebuilt rows; a second run finds nothing to do.
    """
    failed = dates_to_rerun(read_audit(spark, layout.audit)).where(F.col("trade_dt").isNotNull())
    dates = {stage: [] for stage in DAILY_STAGES}
    for row in failed.where(F.col("stage").isin(list(dates))).select("stage", "trade_dt").collect():  # days of the calendar
        dates[row.stage].append(row.trade_dt)
    parts = {"T": dates["EOD_load_trades"], "Q": dates["EOD_load_quotes"]}
    batch = staged.where(reduce(or_, [(F.col("partition") == kind) & F.col("trade_dt").isin(days) for kind, days in parts.items()]))
    start = first_touched_date(batch) if any(parts.values()) else None
    if start is not None:
        tables = [kind.target for kind in (mg.TRADES, mg.QUOTES) if parts[kind.rec_type]]
        eod_load_job(spark, batch, layout, tables=tables)
    reports = dates["analytical_ETL_report"]
    if start is None and not reports:
        return spark.createDataFrame([], REPORT_SCHEMA)
    due = F.col("trade_dt").isin(reports)
    rebuilt = report_stored(spark, layout, due if start is None else due | (F.col("trade_dt") >= F.lit(start)))
    # A failed report of a date without quotes is done as well: it has no rows.
    empty = sorted(set(reports) - set(mg.touched_dates(rebuilt)))
    if empty:
        rows = spark.createDataFrame([(str(day),) for day in empty], "date_text string")
        _record(audit_rows(rows, SUCCEEDED, _dated_job("analytical_ETL_report_"), F.lit(0)), layout)
    return rebuilt


def daily_batch_run(spark: SparkSession, lines: DataFrame, layout: Layout, files: DataFrame | None = None) -> DataFrame:
    """Ingest the landing area, merge the staged batch, rebuild the report; stop at the first failure."""
    staged = ingest_job(spark, lines, layout, files)
    return staged_batch_report(spark, staged, layout)
