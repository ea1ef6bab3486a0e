"""Column expressions used inside the jobs: parsing, paths, time buckets."""

from tickflow.functions.parsing import (
    field,
    parse_date,
    parse_int,
    parse_price,
    parse_timestamp,
)
from tickflow.functions.time import seconds_bucket

__all__ = [
    "field",
    "parse_date",
    "parse_int",
    "parse_price",
    "parse_timestamp",
    "seconds_bucket",
]
