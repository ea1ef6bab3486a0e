"""Strict, never-throwing conversions of feed text to typed values.

Each function returns a Column that is NULL when the text is not a valid value,
so a caller marks a line bad by checking the required columns for NULL. Only
``try_`` conversions are used: ANSI mode stays on and no bad line raises.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schema import PRICE

# Accepted text forms (regular expressions over the whole value; \z, as $ also matches before a final line end).
DATE_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}\z"
TIMESTAMP_TEXT = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}\z"
INTEGER_TEXT = r"^[+-]?\d+\z"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def field(parts: Column, i: int) -> Column:
    """Zero-based element of a split line; NULL past the end instead of an error."""
    return F.get(parts, F.lit(i))


def parse_date(text: Column) -> Column:
    """A real calendar date written year-month-day; NULL otherwise (2020-02-30 included)."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def parse_timestamp(text: Column) -> Column:
    """Date, space, time with a required 1-6 digit fraction, as a zoneless timestamp."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_int(text: Column) -> Column:
    """Digits with an optional sign that fit in 32 bits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_price(text: Column, dtype=PRICE) -> Column:
    """A finite decimal that fits ``dtype`` (below 1000 for DECIMAL(17,14)); NaN and exponents are refused."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
