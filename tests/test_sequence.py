"""The bucketed time-series engine against a brute-force per-key computation.

Random made-up ticks with ties in time, several days, one symbol on two
exchanges, and corrections; results must not depend on the bucket width.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tickflow.operators.report import quote_report
from tickflow.operators.sequence import BUCKET, _with_bucket, busy_days, fill
from tickflow.schema import QUOTE_SCHEMA, TRADE_SCHEMA


def make_ticks(seed: int, n_trades: int = 120, n_quotes: int = 160):
    rnd = random.Random(seed)
    keys = [("AAA", "NYSE"), ("AAA", "NASDAQ"), ("bbb", "NYSE")]
    days = [dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 6)]

    def when(day):
        # Few distinct seconds, so equal instants are common.
        return dt.datetime.combine(day, dt.time(9, 30)) + dt.timedelta(seconds=rnd.choice([0, 1, 7, 60, 61, 3600]))

    arrival = dt.datetime(2025, 3, 7)
    trades, quotes = [], []
    for i in range(n_trades):
        day = rnd.choice(days)
        s, e = rnd.choice(keys)
        trades.append((day, s, e, when(day), i, arrival, Decimal(rnd.randint(100, 999)) / 10))
    for t in rnd.sample(trades, 10):  # later versions with other prices
        trades.append(t[:5] + (arrival + dt.timedelta(hours=1), t[6] + 1))
    for i in range(n_quotes):
        day = rnd.choice(days)
        s, e = rnd.choice(keys)
        bid = Decimal(rnd.randint(100, 999)) / 10
        quotes.append((day, s, e, when(day), 1000 + rnd.randint(0, 40), arrival, bid, 1, bid + 1, 2))
    return trades, quotes


def brute_force(trades, quotes, n):
    latest = {}
    for t in trades:
        k = t[:5]
        if k not in latest or (t[5], t[6]) > (latest[k][5], latest[k][6]):
            latest[k] = t
    qlatest = {}
    for q in quotes:
        k = q[:5]
        if k not in qlatest or (q[5], q[6:]) > (qlatest[k][5], qlatest[k][6:]):
            qlatest[k] = q
    series = {}
    for t in latest.values():
        series.setdefault((t[1], t[2]), []).append(t)
    avg = {}
    closes = {}
    for key, ts in series.items():
        ts.sort(key=lambda t: (t[3], t[4], t[0]))
        for i, t in enumerate(ts):
            window = [x[6] for x in ts[max(0, i - n + 1): i + 1]]
            avg[t[:5]] = (t[6], (sum(window) / len(window)).quantize(Decimal("1e-18")))
            closes[(key, t[0])] = t[6]  # last of the day wins in this order
    out = {}
    for q in qlatest.values():
        key = (q[1], q[2])
        before = [t for t in series.get(key, []) if t[3] <= q[3]]
        last = avg[before[-1][:5]] if before else (None, None)
        prev_days = sorted(d for (k, d) in closes if k == key and d < q[0])
        close = closes[(key, prev_days[-1])] if prev_days else None
        mv = (q[6] - close, q[8] - close) if close is not None else (None, None)
        out[q[:5]] = (last[0], last[1], mv[0], mv[1])
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("n", [1, 2, 3])
@pytest.mark.parametrize("bucket", [("seconds", 1), ("seconds", 60), ("seconds", 864000), ("rows", 7), ("rows", None)])
def test_report_matches_brute_force(spark, seed, n, bucket):
    trades, quotes = make_ticks(seed)
    t = spark.createDataFrame(trades, TRADE_SCHEMA)
    q = spark.createDataFrame(quotes, QUOTE_SCHEMA)
    how, value = bucket
    opts = {"bucket_seconds": value} if how == "seconds" else ({"bucket_rows": value} if value else {})
    got = {
        (r.trade_dt, r.symbol, r.exchange, r.event_tm, r.event_seq_nb):
        (r.last_trade_pr, r.last_moving_avg_pr, r.bid_pr_movement, r.ask_pr_movement)
        for r in quote_report(t, q, n=n, **opts).collect()
    }
    want = brute_force(trades, quotes, n)
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[0] == w[0] and g[2] == w[2] and g[3] == w[3], k
        assert (g[1] is None and w[1] is None) or abs(g[1] - w[1]) <= Decimal("1e-18"), k


def test_trade_seen_by_quote_at_same_instant(spark):
    day = dt.date(2025, 3, 3)
    at = dt.datetime(2025, 3, 3, 10, 0)
    arrival = dt.datetime(2025, 3, 4)
    t = spark.createDataFrame([(day, "A", "X", at, 5, arrival, Decimal("10"))], TRADE_SCHEMA)
    q = spark.createDataFrame([(day, "A", "X", at, 1, arrival, Decimal("9"), 1, Decimal("11"), 1)], QUOTE_SCHEMA)
    r = fill(t, q).where("rec_type = 'Q'").collect()[0]
    assert r.last_trade_pr == Decimal("10")


@pytest.mark.parametrize("bucket", [1, 60])
def test_one_date_equals_the_full_report_of_that_date(spark, bucket):
    from pyspark.sql import functions as F

    trades, quotes = make_ticks(3)
    t = spark.createDataFrame(trades, TRADE_SCHEMA)
    q = spark.createDataFrame(quotes, QUOTE_SCHEMA)
    day = F.col("trade_dt") == F.lit("2025-03-04").cast("date")
    full = quote_report(t, q, bucket_seconds=bucket).where(day)
    one = quote_report(t, q, bucket_seconds=bucket, quote_filter=day)
    assert one.count() > 0
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_empty_sides(spark):
    trades, quotes = make_ticks(4, n_trades=20, n_quotes=20)
    t = spark.createDataFrame(trades, TRADE_SCHEMA)
    q = spark.createDataFrame(quotes, QUOTE_SCHEMA)
    no_trades = quote_report(t.limit(0), q).collect()
    assert len(no_trades) == len({x[:5] for x in quotes})
    assert all(r.last_trade_pr is None and r.bid_pr_movement is None for r in no_trades)
    assert quote_report(t, q.limit(0)).count() == 0


def test_a_stray_time_leaves_the_other_buckets_alone(spark):
    start = dt.datetime(2025, 3, 3, 9, 30)
    arrival = dt.datetime(2025, 3, 7)
    ticks = [(start.date(), "A", "X", start + dt.timedelta(seconds=i), i, arrival, Decimal(10)) for i in range(5000)]
    stray = (dt.date(2099, 1, 1), "A", "X", dt.datetime(2099, 1, 1), 1, arrival, Decimal(10))

    def sizes(rows):
        t = spark.createDataFrame(rows, TRADE_SCHEMA)
        return sorted(r["count"] for r in _with_bucket(t, busy_days(t, 100)).groupBy(BUCKET).count().collect())

    clean = sizes(ticks)
    assert clean[-1] <= 200
    assert sizes([*ticks, stray]) == sorted([*clean, 1])


def test_busy_minutes_are_cut_by_their_rows(spark):
    """Made-up ticks: nine tenths of a day's trades fall into its first ten minutes."""
    opening, arrival = dt.datetime(2025, 3, 3, 9, 30), dt.datetime(2025, 3, 7)
    seconds = [i % 600 for i in range(9000)] + [600 + 22 * i for i in range(1000)]
    ticks = [(opening.date(), "A", "X", opening + dt.timedelta(seconds=s), i, arrival, Decimal(10 + i % 7)) for i, s in enumerate(seconds)]
    t = spark.createDataFrame(ticks, TRADE_SCHEMA)
    sizes = [r["count"] for r in _with_bucket(t, busy_days(t, 100)).groupBy(BUCKET).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 120 and len(sizes) <= 110


def test_cut_days_give_the_same_rows_as_whole_days(spark):
    trades, quotes = make_ticks(6)
    t, q = spark.createDataFrame(trades, TRADE_SCHEMA), spark.createDataFrame(quotes, QUOTE_SCHEMA)
    cut, whole = (fill(t, q, **how) for how in ({"bucket_rows": 1}, {"bucket_rows": 10**6}))
    assert sorted(map(tuple, cut.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_filtered_fill_keeps_only_trades_beside_a_kept_quote(spark):
    from pyspark.sql import functions as F

    trades, quotes = make_ticks(5)
    t, q = spark.createDataFrame(trades, TRADE_SCHEMA), spark.createDataFrame(quotes, QUOTE_SCHEMA)
    day = dt.date(2025, 3, 4)
    rows = fill(t, q, quote_filter=F.col("trade_dt") == F.lit(day)).where("rec_type = 'T'").collect()
    beside = {x[1:3] for x in quotes if x[0] == day}
    assert {r.event_seq_nb for r in rows} == {x[4] for x in trades if x[0] == day and x[1:3] in beside}
