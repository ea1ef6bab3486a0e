"""A hand-written feed run through all three jobs, from text files to the report.

The feed is made up for the test: line 4 corrects line 3, line 5 is bad, and
the last CSV line repeats the one before it.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickflow.operators.corrections import apply_latest
from tickflow.operators.report import quote_report
from tickflow.plans import jobs
from tickflow.sources.audit import read_audit
from tickflow.sources.feeds import read_feed_files

CSV = {
    "2020-08-05": [
        "2020-08-05,2020-08-05 20:00:00.0,Q,AAA,2020-08-05 09:30:00.000,1,NYSE,9.90,100,10.10,200",
        "2020-08-05,2020-08-05 20:00:00.0,T,AAA,2020-08-05 09:31:00.000,2,NYSE,10.00,50",
        "2020-08-05,2020-08-05 20:00:00.0,T,AAA,2020-08-05 15:59:00.000,3,NYSE,11.00,60",
        "2020-08-05,2020-08-05 21:00:00.0,T,AAA,2020-08-05 15:59:00.000,3,NYSE,12.00,60",
        "2020-08-05,2020-08-05 20:00:00.0,X,AAA",
    ],
    "2020-08-06": [
        "2020-08-06,2020-08-06 20:00:00.0,Q,AAA,2020-08-06 09:30:00.000,1,NYSE,12.40,100,12.60,200",
        "2020-08-06,2020-08-06 20:00:00.0,T,AAA,2020-08-06 10:00:00.000,2,NYSE,13.00,70",
        "2020-08-06,2020-08-06 20:00:00.0,Q,AAA,2020-08-06 10:05:00.000,3,NYSE,12.90,100,13.10,200",
        "2020-08-06,2020-08-06 20:00:00.0,Q,AAA,2020-08-06 10:05:00.000,3,NYSE,12.90,100,13.10,200",
    ],
}
JSON = {
    "2020-08-06": [
        '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 20:00:00.0","event_type":"T","symbol":"BBB",'
        '"event_tm":"2020-08-06 09:45:00.000","event_seq_nb":1,"exchange":"NASDAQ","price":20.5,"size":10}',
        '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 20:00:00.0","event_type":"Q","symbol":"BBB",'
        '"event_tm":"2020-08-06 09:50:00.000","event_seq_nb":2,"exchange":"NASDAQ","bid_pr":20.25,"bid_size":5,'
        '"ask_pr":20.75,"ask_size":6}',
    ],
}


def write_feed(root: str) -> None:
    for feed, exch, days in (("csv", "NYSE", CSV), ("json", "NASDAQ", JSON)):
        for day, lines in days.items():
            folder = os.path.join(root, feed, day, exch)
            os.makedirs(folder)
            with open(os.path.join(folder, "part-000.txt"), "w") as f:
                f.write("\n".join(lines) + "\n")


@pytest.fixture
def landed(spark, scratch):
    root = os.path.join(scratch, "landing")
    write_feed(root)
    return read_feed_files(spark, root)


def D(x):
    return None if x is None else Decimal(x)


def test_line_numbers(landed):
    rows = {(r.file_path, r.line_no): r.line for r in landed.collect()}
    assert len(rows) == 11
    assert rows[("csv/2020-08-05/NYSE/part-000.txt", 5)] == CSV["2020-08-05"][4]
    assert rows[("json/2020-08-06/NASDAQ/part-000.txt", 2)] == JSON["2020-08-06"][1]


def test_three_jobs(spark, scratch, landed):
    layout = jobs.Layout.under(os.path.join(scratch, "lake"))
    staged = jobs.ingest_job(spark, landed, layout)
    counts = {r.partition: r["count"] for r in staged.groupBy("partition").count().collect()}
    assert counts == {"T": 5, "Q": 5, "B": 1}
    corrected = apply_latest(staged)
    assert corrected.where("rec_type = 'T'").count() == 4
    assert corrected.where("rec_type = 'Q'").count() == 4
    assert apply_latest(staged, ties="keep").where("rec_type = 'Q'").count() == 5

    report = jobs.staged_batch_report(spark, staged, layout)
    got = {(r.symbol, str(r.event_tm)): r for r in report.collect()}
    expected = {
        ("AAA", "2020-08-06 10:05:00"): ("13.00", "12.50", "0.90", "1.10"),
        ("AAA", "2020-08-06 09:30:00"): ("12.00", "11.00", "0.40", "0.60"),
        ("BBB", "2020-08-06 09:50:00"): ("20.50", "20.50", None, None),
        ("AAA", "2020-08-05 09:30:00"): (None, None, None, None),
    }
    assert set(got) == set(expected)
    for k, (last, avg, bid, ask) in expected.items():
        r = got[k]
        assert (r.last_trade_pr, r.last_moving_avg_pr) == (D(last), D(avg))
        assert (r.bid_pr_movement, r.ask_pr_movement) == (D(bid), D(ask))

    audit = {r.job_id: r.job_status for r in read_audit(spark, layout.audit).collect()}
    for job in ["extract__csv_2020-08-05", "extract__csv_2020-08-06", "extract__json_2020-08-06",
                "EOD_load_trades_2020-08-05", "EOD_load_quotes_2020-08-06", "analytical_ETL_report_2020-08-06"]:
        assert audit[job] == "succeeded"


def test_as_written_report(spark, scratch, landed):
    layout = jobs.Layout.under(os.path.join(scratch, "lake"))
    staged = jobs.ingest_job(spark, landed, layout)
    jobs.eod_load_job(spark, staged, layout)
    trades, quotes = jobs.stored_tables(spark, layout)
    out = quote_report(trades, quotes, pick="first", how="inner", close_date="2020-08-05")
    got = {(r.symbol, str(r.event_tm)): (r.bid_pr_movement, r.ask_pr_movement) for r in out.collect()}
    assert got == {
        ("AAA", "2020-08-06 10:05:00"): (D("2.90"), D("3.10")),
        ("AAA", "2020-08-06 09:30:00"): (D("2.40"), D("2.60")),
        ("AAA", "2020-08-05 09:30:00"): (D("-0.10"), D("0.10")),
    }


def test_reload_changes_nothing_and_late_correction_replaces(spark, scratch, landed):
    layout = jobs.Layout.under(os.path.join(scratch, "lake"))
    staged = jobs.ingest_job(spark, landed, layout)
    jobs.eod_load_job(spark, staged, layout)
    first = sorted(map(tuple, jobs.stored_tables(spark, layout)[0].collect()))
    jobs.eod_load_job(spark, staged, layout)
    assert sorted(map(tuple, jobs.stored_tables(spark, layout)[0].collect())) == first
    # A later batch corrects the 09:31 trade of 2020-08-05 (made-up correction).
    late = staged.where("rec_type = 'T' AND event_seq_nb = 2 AND trade_dt = DATE'2020-08-05'").withColumn(
        "arrival_tm", F.col("arrival_tm") + F.expr("INTERVAL 1 DAY")
    ).withColumn("trade_pr", F.lit(Decimal("10.50")).cast("decimal(17,14)"))
    jobs.eod_load_job(spark, late, layout)
    trades = jobs.stored_tables(spark, layout)[0]
    prices = [r.trade_pr for r in trades.where("trade_dt = DATE'2020-08-05' AND event_seq_nb = 2").collect()]
    assert prices == [Decimal("10.50")]
    assert trades.count() == len(first)
