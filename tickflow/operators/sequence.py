"""Per-key time series over trades and quotes: moving average, forward fill, as-of join.

A key (symbol, exchange) is one ordered series across days. Ordering a whole
key in one window puts the busiest symbol's entire history in one task, so the
series is cut into time buckets instead:

* every row is hash-partitioned once on (symbol, exchange, bucket), and
  corrections, the moving average and the forward fill all run inside that
  one partitioning;
* what a bucket needs from earlier buckets -- the last ``n`` trade prices
  before it -- is computed on a small table with one row per non-empty bucket
  and joined back on the same keys, so the big side never moves again.

A bucket is one day of a key. Only a key's days with more rows than a target
are cut further, at times that leave about equally many rows between them, so
the opening minutes get as many buckets as their rows need. A stray timestamp
gets a bucket of its own and leaves all others as they are. The per-bucket tables
grow with the number of non-empty buckets, not with the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.time import epoch_seconds, seconds_bucket
from tickflow.schema import MOVING_AVG, PRICE

KEY = ["symbol", "exchange"]
ID = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
BUCKET = "_bucket"
# The key as one struct column: never NULL itself, and equal when both fields
# are NULL, so plain equi-joins on it keep the hash partitioning intact.
SKEY = "_key"
# A 64-bit hash of the key leads every sort, so sorts compare on a prefix
# instead of the struct; the struct stays in the keys for exactness.
KHASH = "_kh"
PART = [KHASH, SKEY, BUCKET]
SUM = T.DecimalType(27, 14)

TIMELINE_COLUMNS = [
    "rec_type",
    "trade_dt",
    "symbol",
    "exchange",
    "event_tm",
    "event_seq_nb",
    "arrival_tm",
    "trade_pr",
    "bid_pr",
    "bid_size",
    "ask_pr",
    "ask_size",
]

# Target rows per (key, bucket), one window partition sorted in one task: about
# 64 buckets per core over all rows, but not fewer rows than Spark's in-memory
# window buffer holds.
MIN_BUCKET_ROWS = 4_096
BUCKETS_PER_CORE = 64
DAY_SECONDS = 86_400
# Order of a key's trades; NULLs sort last, as in standard SQL.
TRADE_ORDER = ["event_tm", "event_seq_nb", "trade_dt"]
# Bucket of rows without an event time: after every real bucket.
UNTIMED_BUCKET = (1 << 62)


def timeline_rows(trades: DataFrame | None, quotes: DataFrame | None) -> DataFrame:
    """Trades and quotes in one shape: rec_type 'T' or 'Q', the other type's columns NULL."""
    parts = []
    if trades is not None:
        parts.append(
            trades.select(
                F.lit("T").alias("rec_type"),
                *ID,
                "arrival_tm",
                F.col("trade_pr").cast(PRICE),
                F.lit(None).cast(PRICE).alias("bid_pr"),
                F.lit(None).cast("int").alias("bid_size"),
                F.lit(None).cast(PRICE).alias("ask_pr"),
                F.lit(None).cast("int").alias("ask_size"),
            )
        )
    if quotes is not None:
        parts.append(
            quotes.select(
                F.lit("Q").alias("rec_type"),
                *ID,
                "arrival_tm",
                F.lit(None).cast(PRICE).alias("trade_pr"),
                F.col("bid_pr").cast(PRICE),
                "bid_size",
                F.col("ask_pr").cast(PRICE),
                "ask_size",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quote_trade_timeline(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored trades and quotes interleaved in one tagged shape, exact repeats removed."""
    return timeline_rows(trades, quotes).distinct()


def busy_days(rows: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Per key and day with more than ``bucket_rows`` rows: the seconds at which to cut it into about that many rows.

    Without ``bucket_rows`` the target is the row count over ``BUCKETS_PER_CORE``
    buckets per core, at least ``MIN_BUCKET_ROWS``. There are at most about two cuts for
    each such bucket, which bounds this table, so it is broadcast. Rows of the same second
    stay together. Cuts come from counts per second, at most 86,400 for a key and day.
    """
    target = bucket_rows
    if target is None:
        buckets = BUCKETS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        target = max(MIN_BUCKET_ROWS, -(-rows.count() // buckets))
    timed = rows.where(F.col("event_tm").isNotNull()).select(F.struct(*KEY).alias(SKEY), _day().alias("_day"), epoch_seconds(F.col("event_tm")).alias("_second"))
    busy = timed.groupBy(SKEY, "_day").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target).select(SKEY, "_day")
    busy = F.broadcast(busy) if bucket_rows is None else busy
    seconds = timed.join(busy, [SKEY, "_day"], "left_semi").groupBy(SKEY, "_day", "_second").agg(F.count(F.lit(1)).alias("_n"))
    # A second belongs to the bucket that the middle of its rows falls into.
    so_far = F.sum("_n").over(Window.partitionBy(SKEY, "_day").orderBy("_second"))
    numbered = seconds.withColumn("_part", F.floor((so_far - F.col("_n") / 2) / target))
    cuts = numbered.groupBy(SKEY, "_day", "_part").agg(F.min("_second").alias("_cut"))
    cuts = cuts.groupBy(SKEY, "_day").agg(F.array_sort(F.collect_list("_cut")).alias("_cuts"))
    return F.broadcast(cuts) if bucket_rows is None else cuts


def _last_cut(cuts: Column, second: Column) -> Column:
    """The greatest of the sorted ``cuts`` at or before ``second``, found by bisection; NULL without one."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(DAY_SECONDS.bit_length()))])
    passed = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(cuts, n + step - 1) <= second, n + step).otherwise(n))
    return F.when(cuts.isNotNull(), F.get(cuts, passed - 1))


def _day() -> Column:
    return seconds_bucket(F.col("event_tm"), DAY_SECONDS)


def _with_bucket(rows: DataFrame, width: int | DataFrame) -> DataFrame:
    """Add the key struct and the bucket: of a fixed width in seconds, or a day cut as ``busy_days`` says."""
    rows = rows.withColumn(SKEY, F.struct(*KEY)).withColumn(KHASH, F.xxhash64(*KEY))
    # Rows without an event time sort last (NULLS LAST), in a bucket after every other.
    untimed = F.lit(UNTIMED_BUCKET).cast("long")
    if isinstance(width, DataFrame):
        rows = rows.withColumn("_day", _day()).join(width, [SKEY, "_day"], "left")
        # The bucket is named by the second its slot begins, so buckets of a key sort by time.
        bucket = F.coalesce(_last_cut(F.col("_cuts"), epoch_seconds(F.col("event_tm"))), F.col("_day") * DAY_SECONDS)
        return rows.withColumn(BUCKET, F.coalesce(bucket, untimed)).drop("_day", "_cuts")
    return rows.withColumn(BUCKET, F.coalesce(seconds_bucket(F.col("event_tm"), width), untimed))


TIES = ["trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size"]


def _correct_grouped(rows: DataFrame) -> DataFrame:
    """Latest version per (rec_type, id): the greatest arrival, then price and size columns.

    Grouping includes the key struct and the bucket, which the id determines,
    so on input already partitioned by them no further shuffle is needed.
    """
    best = F.max(F.struct("arrival_tm", *TIES)).alias("_best")
    grouped = rows.groupBy(*PART, "rec_type", "trade_dt", "event_tm", "event_seq_nb").agg(best)
    return grouped.select(
        "rec_type", "trade_dt", *[F.col(f"{SKEY}.{k}").alias(k) for k in KEY], "event_tm", "event_seq_nb",
        F.col("_best.arrival_tm").alias("arrival_tm"),
        *[F.col(f"_best.{c}").alias(c) for c in TIES],
        *PART,
    )


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n) + 1, F.lit(1)), n)


def _decimal_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast(SUM), lambda acc, x: (acc + x).cast(SUM))


def _bucket_table(
    raw: DataFrame, trades: DataFrame, n: int, close_lookup: Callable[[DataFrame], DataFrame] | None
) -> DataFrame:
    """One row per non-empty (symbol, exchange, bucket) with what it needs from before it.

    ``raw``: the uncorrected rows (corrections never move an event to another
    bucket); ``trades``: the corrected trades.
    ``carry``: prices of the last ``n`` trades of the key before the bucket,
    oldest first (fewer at the start of the key's history).
    ``closes``: for each quote date in the bucket, its close, from ``close_lookup``.
    Every input is reduced by partial aggregation or a per-group limit before
    it moves, so these tables cost little next to the rows themselves.
    """
    # Last n trades of each bucket (the trades are already partitioned by bucket).
    desc = Window.partitionBy(*PART).orderBy(*[F.col(c).desc_nulls_first() for c in TRADE_ORDER])
    tails = (
        trades.withColumn("_rn", F.row_number().over(desc))
        .where(F.col("_rn") <= n)
        .groupBy(*PART)
        .agg(F.array_sort(F.collect_list(F.struct("event_tm", "event_seq_nb", "trade_dt", "trade_pr"))).alias("_tail"))
        .select(*PART, F.transform("_tail", lambda x: x["trade_pr"]).alias("_tail"))
    )
    # One aggregation lists every (key, bucket) with the quote dates in it; the
    # bucket list, the per-bucket quote days and the per-key quote days all
    # read it, so the inputs are scanned for them once.
    qd = F.when(F.col("rec_type") == "Q", F.col("trade_dt")).alias("_qd")
    spots = raw.groupBy(*PART, qd, *KEY).agg(F.count_if(F.col("rec_type") == "Q").alias("_nq"))
    buckets = spots.select(*PART).distinct().join(tails, PART, "left")
    # Carry: the tails of the last n trade buckets strictly before each bucket.
    # Number trade buckets per key with a running count; a trade bucket of rank
    # k takes ranks k-n..k-1, any other bucket (same count as the trade bucket
    # before it) takes k-n+1..k. Empty tails of other buckets are skipped.
    wk = Window.partitionBy(KHASH, SKEY).orderBy(BUCKET)
    ranked = buckets.withColumn("_k", F.count("_tail").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy(KHASH, SKEY).orderBy("_k")
    own = F.flatten(F.collect_list("_tail").over(wr.rangeBetween(-n, -1)))
    other = F.flatten(F.collect_list("_tail").over(wr.rangeBetween(-(n - 1), 0)))
    carry = F.when(F.col("_tail").isNotNull(), own).otherwise(other)
    table = ranked.select(*PART, F.when(F.size(carry) > 0, _last_n(carry, n)).alias("_carry"))
    if close_lookup is None:
        return table.select(*PART, "_carry")
    # Quote days come straight from the inputs, so the close lookup runs in
    # parallel with the carry chain instead of after it.
    quoted = spots.where(F.col("_nq") > 0)
    qdays = quoted.select(*PART, F.col("_qd").alias("trade_dt")).distinct()
    days = quoted.select(*KEY, F.col("_qd").alias("trade_dt")).distinct()
    looked = close_lookup(days).select(
        F.xxhash64(*KEY).alias(KHASH), F.struct(*KEY).alias(SKEY), "trade_dt", "close_dt", "closing_pr"
    )
    closes = (
        qdays.join(looked, [KHASH, SKEY, "trade_dt"], "left")
        .select(*PART, F.struct("trade_dt", "close_dt", "closing_pr").alias("_c"))
        .groupBy(*PART)
        .agg(F.collect_list("_c").alias("_closes"))
    )
    return table.join(closes, PART, "left").select(*PART, "_carry", "_closes")


def fill(
    trades: DataFrame | None,
    quotes: DataFrame | None,
    *,
    n: int = 2,
    correct: bool = True,
    bucket_seconds: int | None = None,
    bucket_rows: int | None = None,
    close_lookup: Callable[[DataFrame], DataFrame] | None = None,
    closes_from_trades: Callable[[DataFrame], DataFrame] | None = None,
    quote_filter: Column | None = None,
) -> DataFrame:
    """The filled timeline: every (corrected) trade and quote of each key, in one shape.

    Adds ``moving_avg`` (trades: mean price of this trade and the ``n - 1``
    trades before it in (event_tm, event_seq_nb, trade_dt) order, fewer at the
    start of the key) and ``last_trade_pr`` / ``last_moving_avg_pr`` (the
    latest trade at or before the row, where a trade precedes a quote at the
    same instant). With ``close_lookup``, quotes also get ``close_dt`` and
    ``closing_pr``; ``closes_from_trades`` turns the corrected trades into the
    closes table that ``close_lookup`` expects as its second argument.
    ``quote_filter`` keeps only matching quotes; all trades still count, so
    their values equal those of the full run (trade rows are then only those
    sharing a bucket with a kept quote).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if quotes is not None and quote_filter is not None:
        quotes = quotes.where(quote_filter)
    both = timeline_rows(trades, quotes)
    width = busy_days(both, bucket_rows) if bucket_seconds is None else bucket_seconds
    raw = _with_bucket(both, width)
    main = raw
    if quote_filter is not None and trades is not None and quotes is not None:
        # Only trades in buckets that hold a reported quote are filled; earlier
        # history reaches them through the bucket table.
        main = raw.join(raw.where(F.col("rec_type") == "Q").select(*PART).distinct(), PART, "left_semi")
    # The rows move once, on (key, bucket); correction and both windows run in place.
    part = main.repartition(*PART)
    rows = _correct_grouped(part) if correct else part.select(*TIMELINE_COLUMNS, *PART)
    # Side tables come from the inputs directly, so the big exchange has one
    # consumer; the trades alone are partitioned the same way and corrected.
    side = _with_bucket(timeline_rows(trades, None), width).repartition(*PART)
    ctrades = _correct_grouped(side) if correct else side.select(*TIMELINE_COLUMNS, *PART)

    lookup = None
    if close_lookup is not None:
        closes = closes_from_trades(ctrades) if closes_from_trades else None

        def lookup(days: DataFrame) -> DataFrame:
            return close_lookup(days, closes)

    table = _bucket_table(raw, ctrades, n, lookup)
    # A shuffle-hash join builds on the bucket table and streams the rows, so
    # they keep their (key, bucket) partitioning for the windows that follow.
    rows = rows.join(table.hint("shuffle_hash"), PART, "inner")

    # Moving average over trades: in-bucket window plus seeds carried from before.
    wt = Window.partitionBy(*PART).orderBy(*[F.col(c).asc_nulls_last() for c in TRADE_ORDER]).rowsBetween(-(n - 1), 0)
    t = rows.where(F.col("rec_type") == "T")
    # _r counts rows (it decides how many seeds are needed); _c counts priced rows.
    t = t.withColumn("_s", F.sum("trade_pr").over(wt).cast(SUM)).withColumn("_c", F.count("trade_pr").over(wt))
    t = t.withColumn("_r", F.count(F.lit(1)).over(wt))
    empty = F.array().cast("array<decimal(17,14)>")
    seeds = F.when(F.col("_r") < n, _last_n(F.coalesce("_carry", empty), n - F.col("_r")))
    seeds = F.filter(F.coalesce(seeds, empty), lambda x: x.isNotNull())
    total = F.coalesce(F.col("_s"), F.lit(0).cast(SUM)) + _decimal_sum(seeds)
    # Only a bucket's first n-1 trades need seeds; the rest average their own window.
    # A trade without a price has no average (its mean is unknown).
    seeded = (total / (F.col("_c") + F.size(seeds))).cast(MOVING_AVG)
    plain = (F.col("_s") / F.col("_c")).cast(MOVING_AVG)
    avg = F.when(F.col("trade_pr").isNull(), F.lit(None)).when(F.col("_r") >= n, plain).otherwise(seeded)
    t = t.withColumn("moving_avg", avg).drop("_s", "_c", "_r")
    q = rows.where(F.col("rec_type") == "Q").withColumn("moving_avg", F.lit(None).cast(MOVING_AVG))

    # Forward fill: the last trade at or before each row, trades before quotes on equal time.
    kind = F.when(F.col("rec_type") == "T", 0).otherwise(1)
    wf = Window.partitionBy(*PART).orderBy(
        F.col("event_tm").asc_nulls_last(), kind, F.col("event_seq_nb").asc_nulls_last(), F.col("trade_dt").asc_nulls_last()
    ).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last = F.last(F.when(F.col("rec_type") == "T", F.struct("trade_pr", "moving_avg")), ignorenulls=True).over(wf)
    carry = F.col("_carry")
    carried_pr = F.element_at(carry, -1)
    carried_avg = (_decimal_sum(carry) / F.size(carry)).cast(MOVING_AVG)
    out = t.unionByName(q).withColumn("_last", last)
    # A quote without an event time or a full key matches no trade and no close.
    unmatched = (F.col("rec_type") == "Q") & (
        F.col("event_tm").isNull() | F.col("symbol").isNull() | F.col("exchange").isNull()
    )
    last_pr = F.coalesce(F.col("_last.trade_pr"), carried_pr).cast(PRICE)
    last_avg = F.coalesce(F.col("_last.moving_avg"), carried_avg).cast(MOVING_AVG)
    out = out.withColumn("last_trade_pr", F.when(~unmatched, last_pr))
    out = out.withColumn("last_moving_avg_pr", F.when(~unmatched, last_avg))
    if lookup is not None:
        # Usually a bucket holds quotes of one date: take that entry directly and
        # search the array only otherwise.
        first = F.get(F.col("_closes"), 0)
        only = (F.size("_closes") == 1) & (first["trade_dt"] == F.col("trade_dt"))
        mine = F.when(only, first).otherwise(
            F.get(F.filter("_closes", lambda c: c["trade_dt"] == F.col("trade_dt")), 0)
        )
        keyed = (F.col("rec_type") == "Q") & F.col("symbol").isNotNull() & F.col("exchange").isNotNull()
        out = out.withColumn("_mine", F.when(keyed, mine))
        out = out.withColumn("close_dt", F.col("_mine.close_dt")).withColumn("closing_pr", F.col("_mine.closing_pr"))
    return out.drop("_last", "_carry", "_closes", "_mine", *PART)


def trade_moving_avg(trades: DataFrame, n: int = 2, *, correct: bool = True, bucket_seconds: int | None = None) -> DataFrame:
    """Each trade with ``moving_avg``: mean of its price and the ``n - 1`` trades before it."""
    out = fill(trades, None, n=n, correct=correct, bucket_seconds=bucket_seconds)
    return out.select("trade_dt", *KEY, "event_tm", "event_seq_nb", "arrival_tm", "trade_pr", "moving_avg")


def forward_fill(trades: DataFrame, quotes: DataFrame, n: int = 2, *, correct: bool = True, bucket_seconds: int | None = None) -> DataFrame:
    """Every trade and quote with the last trade price and moving average at or before it."""
    out = fill(trades, quotes, n=n, correct=correct, bucket_seconds=bucket_seconds)
    return out.select("rec_type", "trade_dt", *KEY, "event_tm", "event_seq_nb", "last_trade_pr", "last_moving_avg_pr")


def filter_quote_rows(filled: DataFrame) -> DataFrame:
    """The quote rows of a filled timeline, without the trade-only columns."""
    return filled.where(F.col("rec_type") == "Q").select(
        "trade_dt", *KEY, "event_tm", "event_seq_nb", "bid_pr", "bid_size", "ask_pr", "ask_size",
        "last_trade_pr", "last_moving_avg_pr",
    )


def asof_quote_trade(trades: DataFrame, quotes: DataFrame, n: int = 2, *, correct: bool = True, bucket_seconds: int | None = None) -> DataFrame:
    """Backward as-of join: each quote with the latest trade of its key at or before it."""
    return filter_quote_rows(fill(trades, quotes, n=n, correct=correct, bucket_seconds=bucket_seconds))
