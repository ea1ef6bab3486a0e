"""Plan shapes: no Python in any plan, no nested-loop joins, pushed filters and pruned folders."""

from __future__ import annotations

import os

from tickflow.operators.report import quote_report, quotes_with_close
from tickflow.queries import ingest, report
from tickflow.queries.tables import table
from tickflow.sources.staging import read_staged, write_staged


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_and_no_nested_loops(spark, data_root):
    folder = f"{data_root}/sf0.001"
    p = plan(quote_report(table(spark, folder, "eod_trades"), table(spark, folder, "eod_quotes")))
    for bad in ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in p


def test_parsers_have_no_python(spark, data_root):
    p = plan(ingest.union_feeds(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in p


def test_date_filter_reaches_the_scan(spark, data_root):
    p = plan(report.single_date_scan(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(trade_dt), EqualTo(trade_dt," in p


def test_close_lookup_is_broadcast_when_small(spark, data_root):
    folder = f"{data_root}/sf0.001"
    p = plan(quotes_with_close(table(spark, folder, "eod_trades"), table(spark, folder, "eod_quotes")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_staged_type_read_prunes_folders(spark, data_root, scratch):
    root = os.path.join(scratch, "staging")
    write_staged(table(spark, f"{data_root}/sf0.001", "tick_events"), root)
    df = read_staged(spark, root, "Q")
    assert "PartitionFilters: [isnotnull(partition" in plan(df)
    assert {r.partition for r in df.select("partition").distinct().collect()} == {"Q"}


def test_merge_reads_only_touched_date_folders(spark, data_root, scratch):
    from tickflow.operators import merge as mg
    from tickflow.schema import TRADE_SCHEMA
    from tickflow.sources.stored import adopt, read_dated

    folder = f"{data_root}/sf0.001"
    root = os.path.join(scratch, "trade")
    adopt(table(spark, folder, "eod_trades"), root)
    stored = read_dated(spark, root, TRADE_SCHEMA)
    batch = mg.batch_rows(table(spark, folder, "tick_events"), mg.TRADES)
    p = plan(mg.pool(batch, stored, mg.TRADES))
    filters = [part.split("]")[0] for part in p.split("PartitionFilters: [")[1:]]
    assert any("trade_dt" in f and ("INSET" in f or " IN (" in f) for f in filters)
