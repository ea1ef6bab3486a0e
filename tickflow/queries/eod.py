"""Queries for the end-of-day load, the audit log and the chained jobs.

Queries that load or write start from a fresh layout under the session's
checkpoint folder: the given stored tables are written there once as
date-partitioned stores, then the job runs against them and the result is
read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import merge as mg
from tickflow.operators import status as st
from tickflow.plans import jobs
from tickflow.queries.tables import table
from tickflow.schema import AUDIT_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from tickflow.sources.audit import append_audit, read_audit
from tickflow.sources.stored import adopt, read_dated
from tickflow.sources.workspace import fresh_folder

DEFAULT_DATE = "2025-03-27"


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def fresh_layout(spark: SparkSession, tables_dir: str, name: str, stores: bool = True) -> jobs.Layout:
    """A new layout whose stores hold the given eod_trades and eod_quotes tables."""
    layout = jobs.Layout.under(fresh_folder(spark, name))
    if stores:
        adopt(table(spark, tables_dir, "eod_trades"), layout.trades)
        adopt(table(spark, tables_dir, "eod_quotes"), layout.quotes)
    return layout


def stored_form(spark: SparkSession, layout: jobs.Layout) -> DataFrame:
    """Both stores read back in the shared shape (rec_type 'T' or 'Q')."""
    trades, quotes = jobs.stored_tables(spark, layout)
    return mg.to_stored_form(trades, mg.TRADES).unionByName(mg.to_stored_form(quotes, mg.QUOTES))


def eod_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staged batch into the stored tables; every stored row afterwards."""
    layout = fresh_layout(spark, tables_dir, "eod-load")
    jobs.eod_load_job(spark, table(spark, tables_dir, "tick_events"), layout)
    return stored_form(spark, layout)


def eod_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same staged batch twice; the second load changes nothing."""
    layout = fresh_layout(spark, tables_dir, "eod-rerun")
    staged = table(spark, tables_dir, "tick_events")
    jobs.eod_load_job(spark, staged, layout)
    jobs.eod_load_job(spark, staged, layout)
    return stored_form(spark, layout)


def eod_load_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy append load: the batch's latest versions appended, stored rows untouched."""
    layout = fresh_layout(spark, tables_dir, "eod-append")
    jobs.eod_load_job(spark, table(spark, tables_dir, "tick_events"), layout, mode="append")
    return stored_form(spark, layout)


def eod_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch's trades into the stored trade table and read it back."""
    layout = fresh_layout(spark, tables_dir, "eod-trades")
    jobs.eod_load_job(spark, table(spark, tables_dir, "tick_events"), layout, tables=("trades",))
    return jobs.stored_tables(spark, layout)[0]


def eod_quote_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch's quotes into the stored quote table and read it back."""
    layout = fresh_layout(spark, tables_dir, "eod-quotes")
    jobs.eod_load_job(spark, table(spark, tables_dir, "tick_events"), layout, tables=("quotes",))
    return jobs.stored_tables(spark, layout)[1]


def stored_history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both stored tables of repeats and older versions; every stored row afterwards."""
    layout = fresh_layout(spark, tables_dir, "repair")
    jobs.repair_history(spark, layout.trades, mg.TRADES)
    jobs.repair_history(spark, layout.quotes, mg.QUOTES)
    return stored_form(spark, layout)


def _per_kind(spark, tables_dir, fn):
    staged = table(spark, tables_dir, "tick_events")
    out = []
    for kind, name in ((mg.TRADES, "eod_trades"), (mg.QUOTES, "eod_quotes")):
        out.append(fn(mg.batch_rows(staged, kind), table(spark, tables_dir, name), kind))
    return _union(out)


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and touched date: rows before and after the merge, new and corrected events."""
    return _per_kind(spark, tables_dir, mg.merge_summary)


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and batch rows the merge discards: older versions, tied losers, repeats."""
    return _per_kind(spark, tables_dir, lambda b, s, k: mg.to_stored_form(mg.superseded(b, s, k), k))


def stored_version_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: rows, events, exact repeats and multi-version events."""
    t = mg.version_check(table(spark, tables_dir, "eod_trades"), mg.TRADES)
    q = mg.version_check(table(spark, tables_dir, "eod_quotes"), mg.QUOTES)
    return t.unionByName(q)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows an end-of-day load appends: one per table and date written, with row counts."""
    layout = fresh_layout(spark, tables_dir, "eod-audit")
    jobs.eod_load_job(spark, table(spark, tables_dir, "tick_events"), layout)
    return read_audit(spark, layout.audit).select(*AUDIT_COLUMNS)


def load_status_lookup(spark: SparkSession, tables_dir: str, j: str | None = None) -> DataFrame:
    """The current status of every job id, or of one."""
    return st.current_status(table(spark, tables_dir, "job_log"), j)


def load_status_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the current status of each of the five daily jobs."""
    return st.status_by_date(table(spark, tables_dir, "job_log"))


def dates_to_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose latest status is failed, with stage and date."""
    return st.dates_to_rerun(table(spark, tables_dir, "job_log"))


def report_overwrite_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quote report by date into a report folder and read back the dates written."""
    layout = fresh_layout(spark, tables_dir, "report-write", stores=False)
    trades, quotes = table(spark, tables_dir, "eod_trades"), table(spark, tables_dir, "eod_quotes")
    written = jobs.report_job(spark, trades, quotes, layout)
    back = read_dated(spark, layout.report, written.schema)
    return back.join(written.select("trade_dt").distinct(), "trade_dt", "left_semi").select(*REPORT_COLUMNS)


def report_date_rerun(spark: SparkSession, tables_dir: str, d: str = DEFAULT_DATE) -> DataFrame:
    """Rebuild the report of one date with all earlier history; other dates are untouched."""
    layout = fresh_layout(spark, tables_dir, "report-date", stores=False)
    trades, quotes = table(spark, tables_dir, "eod_trades"), table(spark, tables_dir, "eod_quotes")
    day = F.lit(d).cast("date")
    written = jobs.report_job(spark, trades, quotes, layout, quote_filter=F.col("trade_dt") == day)
    return read_dated(spark, layout.report, written.schema).where(F.col("trade_dt") == day).select(*REPORT_COLUMNS)


def staged_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly run from staged events: merge the batch, then rebuild the report."""
    layout = fresh_layout(spark, tables_dir, "nightly")
    jobs.staged_batch_report(spark, table(spark, tables_dir, "tick_events"), layout)
    return read_dated(spark, layout.report, REPORT_SCHEMA).select(*REPORT_COLUMNS)


def nightly_report(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """Merge the batch, then report only its newest trade date (or ``d``) from the stored last trades."""
    layout = fresh_layout(spark, tables_dir, "nightly-date")
    day = dt.date.fromisoformat(d) if d else None
    return jobs.nightly_report(spark, table(spark, tables_dir, "tick_events"), layout, day).select(*REPORT_COLUMNS)


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row that merging the batch adds or changes, with old and new values."""
    layout = fresh_layout(spark, tables_dir, "restatements")
    return jobs.report_restatements(spark, table(spark, tables_dir, "tick_events"), layout)


def failed_run_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the dates whose load failed, then rebuild the reports that failed or are out of date; their rows."""
    layout = fresh_layout(spark, tables_dir, "recovery")
    append_audit(table(spark, tables_dir, "job_log").withColumn("row_count", F.lit(None).cast("long")), layout.audit)
    return jobs.recover_failed_runs(spark, table(spark, tables_dir, "tick_events"), layout).select(*REPORT_COLUMNS)


def report_incremental_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch, then rebuild the report from its earliest touched date on."""
    layout = fresh_layout(spark, tables_dir, "rebuild")
    jobs.staged_batch_report(spark, table(spark, tables_dir, "tick_events"), layout, from_first_touched=True)
    return read_dated(spark, layout.report, REPORT_SCHEMA).select(*REPORT_COLUMNS)


def daily_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing area, merge it into the stored tables, rebuild the report."""
    layout = fresh_layout(spark, tables_dir, "daily")
    jobs.daily_batch_run(spark, table(spark, tables_dir, "feed_lines"), layout)
    return read_dated(spark, layout.report, REPORT_SCHEMA).select(*REPORT_COLUMNS)


def ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landing-area line into a fresh staging area and read it back."""
    layout = fresh_layout(spark, tables_dir, "ingest", stores=False)
    return jobs.ingest_job(spark, table(spark, tables_dir, "feed_lines"), layout)
