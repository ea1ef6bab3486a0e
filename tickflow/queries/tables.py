"""Reading the named tables of a folder with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.schema import EVENT_SCHEMA, FEED_LINE_SCHEMA, QUOTE_SCHEMA, TRADE_SCHEMA

SCHEMAS = {
    "tick_events": EVENT_SCHEMA,
    "eod_trades": TRADE_SCHEMA,
    "eod_quotes": QUOTE_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "job_log": "job_id string, job_status string, execution_time timestamp_ntz",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` read with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
