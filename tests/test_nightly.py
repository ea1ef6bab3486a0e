"""The report of one date from stored last trades equals that date of the full report.

The trades and quotes below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.ticks import quote, staged, trade
from tickflow.operators.history import last_trades, trades_for
from tickflow.operators.report import quote_report
from tickflow.plans import jobs
from tickflow.queries import eod
from tickflow.queries.tables import table
from tickflow.schema import QUOTE_SCHEMA, REPORT_SCHEMA, TRADE_SCHEMA
from tickflow.sources.audit import read_audit
from tickflow.sources.stored import adopt, read_dated


# AA trades daily; BB traded twice long ago; CC has a trade whose event lies on a later day than its date.
TRADES = [
    trade(3, "AA", 9, 1, 10), trade(3, "AA", 10, 2, 11), trade(3, "BB", 9, 1, 20), trade(3, "BB", 11, 2, 22),
    trade(4, "AA", 9, 1, 12), trade(4, "AA", 9, 1, 13, arrival=21), trade(4, "CC", 9, 3, 31, event_day=6), trade(5, "CC", 8, 1, 30),
]
QUOTES = [quote(4, "AA", 12, 1), quote(4, "BB", 12, 1)]


@pytest.fixture
def layout(spark, scratch):
    made = jobs.Layout.under(os.path.join(scratch, "lake"))
    adopt(spark.createDataFrame(TRADES, TRADE_SCHEMA), made.trades)
    adopt(spark.createDataFrame(QUOTES, QUOTE_SCHEMA), made.quotes)
    return made


def full_report(spark, layout, day):
    return rows_of(quote_report(*jobs.stored_tables(spark, layout)).where(F.col("trade_dt") == day).collect())


def test_old_corrections_reach_a_report_that_reads_no_earlier_folder(spark, layout):
    new_quotes = [quote(6, "AA", 12, 1), quote(6, "BB", 12, 1), quote(6, "CC", 10, 1), quote(6, "DD", 10, 1)]
    first = jobs.nightly_report(spark, staged(spark, [trade(6, "AA", 11, 1, 14)], new_quotes), layout)
    assert rows_of(first.collect()) == full_report(spark, layout, dt.date(2025, 3, 6))
    # A correction of BB's last trade, three days old, changes its price, average and close.
    fixed = staged(spark, [trade(3, "BB", 11, 2, 26, arrival=23)], [quote(7, "BB", 9, 1)])
    rows = jobs.nightly_report(spark, fixed, layout).collect()
    assert [(r.last_trade_pr, r.last_moving_avg_pr, r.bid_pr_movement) for r in rows] == [(26, 23, -17)]
    assert rows_of(rows) == full_report(spark, layout, dt.date(2025, 3, 7))

    trades, quotes = jobs.stored_tables(spark, layout)
    last = read_dated(spark, layout.last_trades, TRADE_SCHEMA)
    assert rows_of(last.collect()) == rows_of(last_trades(trades).select(*last.columns).collect())
    expected = full_report(spark, layout, dt.date(2025, 3, 6))
    for day in (3, 5):  # these folders hold no event of the reported day; unreadable from here on
        for file in glob.glob(f"{layout.trades}/trade_dt=2025-03-0{day}/*.parquet"):
            with open(file, "w") as f:
                f.write("not Parquet")
    with pytest.raises(Exception):
        trades.collect()
    assert rows_of(jobs.report_stored(spark, layout, F.col("trade_dt") == "2025-03-06").collect()) == expected


def test_other_report_dates_stay_and_a_second_run_only_adds_audit_rows(spark, layout):
    jobs.report_stored(spark, layout)
    before = rows_of(read_dated(spark, layout.report, REPORT_SCHEMA).collect())
    batch = staged(spark, [trade(6, "AA", 11, 1, 14)], [quote(6, "AA", 12, 1)])
    one = rows_of(jobs.nightly_report(spark, batch, layout).collect())
    n = read_audit(spark, layout.audit).count()
    assert rows_of(jobs.nightly_report(spark, batch, layout).collect()) == one
    assert rows_of(read_dated(spark, layout.report, REPORT_SCHEMA).collect()) == sorted(before + one, key=repr)
    assert read_audit(spark, layout.audit).count() == n + 3  # one date each of trades, quotes and report


def test_batch_without_quotes_reports_nothing(spark, layout):
    rows = jobs.nightly_report(spark, staged(spark, [trade(6, "AA", 11, 1, 14)], []), layout)
    assert rows.count() == 0 and rows.columns == REPORT_SCHEMA.names


def test_failed_merge_stops_before_the_report(spark, layout):
    batch = staged(spark, [trade(6, "AA", 11, 1, 14)], [quote(6, "AA", 12, 1)])
    broken = batch.withColumn("trade_pr", F.raise_error(F.lit("disk gone")).cast("decimal(17,14)"))
    with pytest.raises(Exception, match="disk gone"):
        jobs.nightly_report(spark, broken, layout)
    assert {(r.job_id, r.job_status) for r in read_audit(spark, layout.audit).collect()} == {("EOD_load_trades_2025-03-06", "failed")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_full_run_on_that_date(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = eod.nightly_report(spark, tables)
    day = table(spark, tables, "tick_events").where("partition = 'Q' and arrival_tm is not null").agg(F.max("trade_dt")).first()[0]
    full = eod.staged_batch_report(spark, tables).where(F.col("trade_dt") == day)
    assert found.count() > 0 and rows_of(found.collect()) == rows_of(full.collect())
