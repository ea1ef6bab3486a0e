"""Job failures are recorded and stop the chain; reruns only append audit rows."""

from __future__ import annotations

import os

import pytest
from tickflow.plans import jobs
from tickflow.queries.tables import table
from tickflow.sources.audit import read_audit


def test_report_failure_is_recorded_and_raised(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    layout = jobs.Layout.under(os.path.join(scratch, "lake"))
    os.makedirs(os.path.dirname(layout.report), exist_ok=True)
    with open(layout.report, "w") as f:  # a file where the report folder should be
        f.write("not a folder")
    with pytest.raises(Exception):
        jobs.report_job(spark, table(spark, folder, "eod_trades"), table(spark, folder, "eod_quotes"), layout)
    statuses = {r.job_status for r in read_audit(spark, layout.audit).collect()}
    assert statuses == {"failed"}


def test_audit_rows_with_a_fixed_clock(spark):
    from pyspark.sql import functions as F

    from tickflow.sources.audit import audit_rows

    ids = spark.createDataFrame([("2025-03-03", 5)], "date_text string, n long")
    job = F.concat(F.lit("EOD_load_trades_"), F.col("date_text"))
    row = audit_rows(ids, "succeeded", job, F.col("n"), at=F.lit("2025-03-04 01:02:03").cast("timestamp_ntz")).first()
    assert (row.job_id, row.job_status, str(row.execution_time), row.row_count) == (
        "EOD_load_trades_2025-03-03", "succeeded", "2025-03-04 01:02:03", 5)


def test_load_audit_counts_equal_rows_after_the_merge(spark, data_root):
    from tickflow.queries import eod

    folder = f"{data_root}/sf0.001"
    audit = {r.job_id: (r.job_status, r.row_count) for r in eod.load_audit(spark, folder).collect()}
    summary = eod.merge_summary(spark, folder).collect()
    expected = {
        f"EOD_load_{'trades' if r.rec_type == 'T' else 'quotes'}_{r.trade_dt.isoformat()}": ("succeeded", r.rows_after)
        for r in summary
    }
    assert audit == expected


def test_report_write_replaces_only_its_dates(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from tests.compare import rows_of
    from tickflow.schema import REPORT_SCHEMA
    from tickflow.sources.stored import read_dated

    folder = f"{data_root}/sf0.001"
    layout = jobs.Layout.under(os.path.join(scratch, "lake"))
    trades, quotes = table(spark, folder, "eod_trades"), table(spark, folder, "eod_quotes")
    full = jobs.report_job(spark, trades, quotes, layout)
    dates = sorted(r.trade_dt for r in full.select("trade_dt").distinct().collect())
    before = rows_of(read_dated(spark, layout.report, REPORT_SCHEMA).collect())
    one = F.col("trade_dt") == F.lit(dates[-1])
    written = jobs.report_job(spark, trades, quotes, layout, quote_filter=one)
    assert {r.trade_dt for r in written.select("trade_dt").distinct().collect()} == {dates[-1]}
    assert rows_of(read_dated(spark, layout.report, REPORT_SCHEMA).collect()) == before
    ids = [r.job_id for r in read_audit(spark, layout.audit).collect()]
    assert ids.count(f"analytical_ETL_report_{dates[-1].isoformat()}") == 2
    assert ids.count(f"analytical_ETL_report_{dates[0].isoformat()}") == 1


def test_unreadable_input_is_recorded_and_raised(spark, data_root, scratch):
    from pyspark.sql import functions as F

    layout = jobs.Layout.under(os.path.join(scratch, "lake"))
    unreadable = F.raise_error(F.lit("disk gone")).cast("string")
    lines = table(spark, f"{data_root}/sf0.001", "feed_lines").withColumn("file_path", unreadable)
    staged = table(spark, f"{data_root}/sf0.001", "tick_events").withColumn("trade_dt", unreadable.cast("date"))
    with pytest.raises(Exception, match="disk gone"):
        jobs.ingest_job(spark, lines, layout)
    with pytest.raises(Exception, match="disk gone"):
        jobs.eod_load_job(spark, staged, layout)
    log = {(r.job_id, r.job_status) for r in read_audit(spark, layout.audit).collect()}
    assert log == {("extract__undated", "failed"), ("EOD_load_trades_undated", "failed")}


def test_the_report_query_writes_its_dates_and_audits_them(spark, data_root, scratch, monkeypatch):
    from tests.compare import rows_of
    from tickflow.queries import report
    from tickflow.schema import REPORT_SCHEMA
    from tickflow.sources.stored import read_dated

    folder = os.path.join(scratch, "lake")
    monkeypatch.setattr(report, "fresh_folder", lambda spark, name: folder)
    rows = report.quote_report(spark, f"{data_root}/sf0.001")
    layout = jobs.Layout.under(folder)
    assert rows_of(rows.collect()) == rows_of(read_dated(spark, layout.report, REPORT_SCHEMA).collect())
    dates = {f"analytical_ETL_report_{r.trade_dt}" for r in rows.select("trade_dt").distinct().collect()}
    assert {(r.job_id, r.job_status) for r in read_audit(spark, layout.audit).collect()} == {(d, "succeeded") for d in dates}


def test_the_report_query_records_a_failure(spark, data_root, scratch, monkeypatch):
    from tickflow.queries import report

    folder = os.path.join(scratch, "lake")
    os.makedirs(folder)
    with open(os.path.join(folder, "report"), "w") as f:  # a file where the report folder should be
        f.write("not a folder")
    monkeypatch.setattr(report, "fresh_folder", lambda spark, name: folder)
    with pytest.raises(Exception):
        report.quote_report(spark, f"{data_root}/sf0.001")
    assert {r.job_status for r in read_audit(spark, jobs.Layout.under(folder).audit).collect()} == {"failed"}
