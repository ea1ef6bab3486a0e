"""Restated report rows equal the difference of two full reports. All ticks are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.ticks import quote, trade
from tickflow.operators import merge as mg
from tickflow.operators import restatement
from tickflow.operators.history import last_trades
from tickflow.operators.report import quote_report
from tickflow.schema import QUOTE_SCHEMA, REPORT_COLUMNS, TRADE_SCHEMA


def state(trades, quotes):
    return restatement.State(trades, quotes, last_trades(trades))


def changes(spark, trades, quotes, new_trades, new_quotes):
    trades, new_trades = (spark.createDataFrame(rows, TRADE_SCHEMA) for rows in (trades, new_trades))
    quotes, new_quotes = (spark.createDataFrame(rows, QUOTE_SCHEMA) for rows in (quotes, new_quotes))
    found = restatement.restatements(new_trades, new_quotes, state(trades, quotes)).collect()
    after = quote_report(mg.merge(new_trades, trades, mg.TRADES), mg.merge(new_quotes, quotes, mg.QUOTES))
    key = lambda r: tuple(r[c] for c in REPORT_COLUMNS[:5])
    old = {key(r): tuple(r[c] for c in REPORT_COLUMNS[5:]) for r in quote_report(trades, quotes).collect()}
    expected = []
    for r in after.collect():
        values = tuple(r[c] for c in REPORT_COLUMNS[5:])
        if old.get(key(r)) != values:
            expected.append((*key(r), "changed" if key(r) in old else "new", *values, *old.get(key(r), (None,) * 8)))
    assert rows_of(found) == rows_of(expected)
    return found


def test_random_batches(spark):
    draw = random.Random(12)
    symbols = ["AA", "BB", "CC", None]

    def trades(n, days, arrival):
        return [trade(day := draw.choice(days), draw.choice(symbols), draw.randrange(8, 16), draw.randrange(4), draw.randrange(10, 14), arrival,
                      draw.choice([None] * 9 + [day % 20 + 1])) for _ in range(n)]

    def quotes(n, days, arrival):
        return [quote(day := draw.choice(days), draw.choice(symbols), draw.randrange(8, 16), draw.randrange(4), draw.choice([None] * 9 + [day % 20 + 1]),
                      draw.randrange(8, 10), arrival) for _ in range(n)]

    days = [3, 4, 5, 6, 7, 10, 11, 12]
    for size in (2, 12):
        changes(spark, trades(40, days, 20), quotes(60, days, 20), trades(size, days, 21), quotes(size // 2, days, 21))


def test_one_correction_reaches_later_days_and_computes_no_more(spark, monkeypatch):
    trades = [trade(3, "AA", 9, 1, 10), trade(5, "AA", 9, 1, 12), trade(6, "AA", 9, 1, 13), trade(3, "BB", 9, 1, 50)]
    quotes = [quote(day, symbol, 12, 1) for day in (3, 4, 5, 6, 7) for symbol in ("AA", "BB")]
    computed = []

    def counted(trades, quotes, **options):
        computed.append({(r.trade_dt.day, r.symbol) for r in quotes.collect()})
        return quote_report(trades, quotes, **options)

    monkeypatch.setattr(restatement, "quote_report", counted)
    found = changes(spark, trades, quotes, [trade(3, "AA", 9, 1, 11, arrival=21)], [])
    # Last trade on the 3rd and 4th, average until the 5th, close for the 4th and 5th.
    assert {(r.trade_dt.day, r.symbol, r.change) for r in found} == {(3, "AA", "changed"), (4, "AA", "changed"), (5, "AA", "changed")}
    # The 6th is looked at too, as a quote before its own trade would still have that of the 3rd in its average.
    assert computed == [{(day, "AA") for day in (3, 4, 5, 6)}] * 2
    assert not changes(spark, trades, quotes, trades[:1], quotes[:2])


def test_reports_read_inputs_that_are_cut_once(spark, monkeypatch):
    plans = []

    def seen(trades, quotes, **options):
        plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in (trades, quotes))
        return quote_report(trades, quotes, **options)

    monkeypatch.setattr(restatement, "quote_report", seen)
    trades, quotes = spark.createDataFrame([trade(3, "AA", 9, 1, 10)], TRADE_SCHEMA), spark.createDataFrame([quote(3, "AA", 12, 1)], QUOTE_SCHEMA)
    restatement.restatements(spark.createDataFrame([trade(3, "AA", 10, 2, 11)], TRADE_SCHEMA), quotes.limit(0), state(trades, quotes))
    # A report reads its inputs several times, and each time would repeat the joins that select them.
    assert len(plans) == 4 and not [plan for plan in plans if "Join" in plan]


def test_batch_without_rows(spark):
    none = spark.createDataFrame([], TRADE_SCHEMA), spark.createDataFrame([], QUOTE_SCHEMA)
    stored = state(spark.createDataFrame([trade(3, "AA", 9, 1, 10)], TRADE_SCHEMA), spark.createDataFrame([quote(3, "AA", 12, 1)], QUOTE_SCHEMA))
    assert restatement.restatements(*none, stored).where(F.lit(True)).count() == 0
