"""Small made-up trades and quotes, and the staged batch that holds them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tickflow.schema import EVENT_SCHEMA


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def trade(day, symbol, hour, seq, price, arrival=20, event_day=None):
    """A stored trade of a day in March 2025; ``event_day`` puts its event on another day than its date."""
    return (dt.date(2025, 3, day), symbol, "NYSE", at(event_day or day, hour), seq, at(day, arrival), Decimal(price))


def quote(day, symbol, hour, seq, event_day=None, bid=9, arrival=20):
    return (dt.date(2025, 3, day), symbol, "NYSE", at(event_day or day, hour), seq, at(day, arrival), Decimal(bid), 1, Decimal(11), 2)


def staged(spark, trades, quotes):
    """The same rows as a staged batch."""
    rows = [(t[0], t[5], "T", t[1], t[3], t[4], t[2], t[6], 1, Decimal(0), 0, Decimal(0), 0, "T", "") for t in trades]
    rows += [(q[0], q[5], "Q", q[1], q[3], q[4], q[2], Decimal(0), 0, *q[6:], "Q", "") for q in quotes]
    return spark.createDataFrame(rows, EVENT_SCHEMA)
