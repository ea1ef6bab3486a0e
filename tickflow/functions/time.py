"""Zone-free time buckets over TIMESTAMP_NTZ values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zoneless timestamp, without the session zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_bucket(ts: Column, seconds) -> Column:
    """Index of the ``seconds``-wide interval holding ``ts``, monotone in ``ts``.

    Built from the calendar date and the time of day, so it never passes through
    the session time zone (no daylight-saving folds).
    """
    width = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.floor(epoch_seconds(ts) / width).cast("long")
