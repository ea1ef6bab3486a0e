"""Schemas and column lists shared by every stage.

Event and arrival times are ``TIMESTAMP_NTZ`` so results never depend on the
session time zone; prices are ``DECIMAL(17,14)`` as in the exchange feeds.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(17, 14)
# Average of two prices keeps four more digits, a difference one more integer digit.
MOVING_AVG = T.DecimalType(21, 18)
MOVEMENT = T.DecimalType(18, 14)

KEY_COLUMNS = ["symbol", "exchange"]
ID_COLUMNS = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("trade_dt", T.DateType()),
        T.StructField("arrival_tm", T.TimestampNTZType()),
        T.StructField("rec_type", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("event_tm", T.TimestampNTZType()),
        T.StructField("event_seq_nb", T.IntegerType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("trade_pr", PRICE),
        T.StructField("trade_size", T.IntegerType()),
        T.StructField("bid_pr", PRICE),
        T.StructField("bid_size", T.IntegerType()),
        T.StructField("ask_pr", PRICE),
        T.StructField("ask_size", T.IntegerType()),
        T.StructField("partition", T.StringType()),
        T.StructField("bad_rec", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
# The 13 typed columns of a corrected event (staging columns dropped).
CORRECTED_EVENT_COLUMNS = EVENT_COLUMNS[:13]

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("trade_dt", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("event_tm", T.TimestampNTZType()),
        T.StructField("event_seq_nb", T.IntegerType()),
        T.StructField("arrival_tm", T.TimestampNTZType()),
        T.StructField("trade_pr", PRICE),
    ]
)
TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("trade_dt", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("event_tm", T.TimestampNTZType()),
        T.StructField("event_seq_nb", T.IntegerType()),
        T.StructField("arrival_tm", T.TimestampNTZType()),
        T.StructField("bid_pr", PRICE),
        T.StructField("bid_size", T.IntegerType()),
        T.StructField("ask_pr", PRICE),
        T.StructField("ask_size", T.IntegerType()),
    ]
)
QUOTE_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]

# Tie-breaks after arrival_tm when two versions of one event arrive together.
TRADE_TIE_COLUMNS = ["trade_pr"]
QUOTE_TIE_COLUMNS = ["bid_pr", "bid_size", "ask_pr", "ask_size"]
EVENT_TIE_COLUMNS = ["trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size"]

# Trades and quotes in one shape, tagged by rec_type.
STORED_COLUMNS = [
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

QUOTE_FILL_COLUMNS = [
    "trade_dt",
    "symbol",
    "exchange",
    "event_tm",
    "event_seq_nb",
    "bid_pr",
    "bid_size",
    "ask_pr",
    "ask_size",
    "last_trade_pr",
    "last_moving_avg_pr",
]
REPORT_COLUMNS = QUOTE_FILL_COLUMNS + ["bid_pr_movement", "ask_pr_movement"]

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("job_status", T.StringType()),
        T.StructField("execution_time", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("trade_dt", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("event_tm", T.TimestampNTZType()),
        T.StructField("event_seq_nb", T.IntegerType()),
        T.StructField("bid_pr", PRICE),
        T.StructField("bid_size", T.IntegerType()),
        T.StructField("ask_pr", PRICE),
        T.StructField("ask_size", T.IntegerType()),
        T.StructField("last_trade_pr", PRICE),
        T.StructField("last_moving_avg_pr", MOVING_AVG),
        T.StructField("bid_pr_movement", MOVEMENT),
        T.StructField("ask_pr_movement", MOVEMENT),
    ]
)
