"""Recovery redoes what failed and no more. All ticks and log rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from tests.ticks import quote, staged, trade
from tickflow.operators.report import quote_report
from tickflow.plans import jobs
from tickflow.schema import AUDIT_SCHEMA, QUOTE_SCHEMA, REPORT_SCHEMA, TRADE_SCHEMA
from tickflow.sources.audit import append_audit
from tickflow.sources.stored import adopt, read_dated


def lake(spark, scratch, log):
    layout = jobs.Layout.under(os.path.join(scratch, "lake"))
    adopt(spark.createDataFrame([trade(3, "AA", 9, 1, 10), trade(4, "AA", 9, 1, 11)], TRADE_SCHEMA), layout.trades)
    adopt(spark.createDataFrame([quote(day, "AA", 12, 1) for day in (3, 4, 5, 6)], QUOTE_SCHEMA), layout.quotes)
    rows = [(job, status, dt.datetime(2025, 3, 7, hour), None) for hour, (job, status) in enumerate(log)]
    append_audit(spark.createDataFrame(rows, AUDIT_SCHEMA), layout.audit)
    return layout


BATCH = [trade(4, "AA", 10, 2, 20), trade(5, "AA", 9, 1, 21), trade(6, "AA", 9, 1, 22)], [quote(5, "BB", 12, 1)]


def test_nothing_failed(spark, scratch):
    layout = lake(spark, scratch, [("EOD_load_trades_2025-03-05", "succeeded")])
    result = jobs.recover_failed_runs(spark, staged(spark, *BATCH), layout)
    assert result.count() == 0 and result.columns == REPORT_SCHEMA.names
