"""Dated stores: few files per date, and no row lost when a replacement stops midway."""

from __future__ import annotations

import glob
import os

import pytest

from tests.compare import rows_of
from tickflow.operators import merge as mg
from tickflow.plans import jobs
from tickflow.queries.tables import table
from tickflow.schema import TRADE_SCHEMA
from tickflow.sources import stored


def test_a_date_is_not_spread_over_all_tasks(spark, data_root, scratch):
    root = os.path.join(scratch, "trade")
    stored.adopt(table(spark, f"{data_root}/sf0.001", "eod_trades").repartition(16), root)
    folders = glob.glob(f"{root}/trade_dt=*")
    assert folders
    assert all(len(glob.glob(f"{folder}/*.parquet")) == 1 for folder in folders)


def test_a_stopped_replacement_is_completed_by_the_next_load(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/sf0.001"
    layout = jobs.Layout.under(os.path.join(scratch, "lake"))
    stored.adopt(table(spark, folder, "eod_trades"), layout.trades)
    expected = mg.merge(mg.batch_rows(table(spark, folder, "tick_events"), mg.TRADES), table(spark, folder, "eod_trades"), mg.TRADES)
    replace = stored.replace_dates

    def stop(rows, root, order=None):
        """Empty the dates to replace, then stop, as a job killed between removing and placing folders."""
        for day in {r.trade_dt for r in rows.select("trade_dt").distinct().collect()}:
            for file in glob.glob(f"{root}/trade_dt={day}/*"):
                os.remove(file)
        raise RuntimeError("stopped")

    monkeypatch.setattr(stored, "replace_dates", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.eod_load_job(spark, table(spark, folder, "tick_events"), layout, tables=("trades",))
    monkeypatch.setattr(stored, "replace_dates", replace)
    for _ in range(2):
        jobs.eod_load_job(spark, table(spark, folder, "tick_events"), layout, tables=("trades",))
        left = stored.read_dated(spark, layout.trades, TRADE_SCHEMA)
        assert rows_of(left.collect()) == rows_of(expected.select(*left.columns).collect())


def test_repair_leaves_clean_dates_alone(spark, data_root, scratch):
    root = os.path.join(scratch, "trade")
    stored.adopt(table(spark, f"{data_root}/sf0.01", "eod_trades"), root)
    jobs.repair_history(spark, root, mg.TRADES)
    files = set(glob.glob(f"{root}/trade_dt=*/*.parquet"))
    assert mg.version_check(stored.read_dated(spark, root, TRADE_SCHEMA), mg.TRADES).where("rows > events").isEmpty()
    jobs.repair_history(spark, root, mg.TRADES)
    assert set(glob.glob(f"{root}/trade_dt=*/*.parquet")) == files
