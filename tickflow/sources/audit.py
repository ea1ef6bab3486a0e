"""The audit log: one appended row per job, target and date, never updated in place.

A job id is ``<stage>_<target>_<date>``; the current status of an id is its
latest row (see ``tickflow.operators.status``). Rows are appended as Parquet,
so a rerun adds its own attempt instead of failing on a duplicate key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schema import AUDIT_COLUMNS, AUDIT_SCHEMA

SUCCEEDED = "succeeded"
FAILED = "failed"


def audit_rows(
    ids: DataFrame, status: str, job_id: Column, row_count: Column | None = None, at: Column | None = None
) -> DataFrame:
    """Audit rows for the rows of ``ids``: ``job_id`` and ``row_count`` are expressions over it.

    ``execution_time`` is the session's local clock unless ``at`` gives a fixed time.
    """
    clock = at if at is not None else F.localtimestamp()
    return ids.select(
        job_id.alias("job_id"),
        F.lit(status).alias("job_status"),
        clock.cast("timestamp_ntz").alias("execution_time"),
        (row_count if row_count is not None else F.lit(None)).cast("long").alias("row_count"),
    )


def append_audit(rows: DataFrame, root: str) -> None:
    """Append audit rows to the log at ``root``."""
    rows.select(*AUDIT_COLUMNS).write.mode("append").parquet(root)


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit log at ``root`` (job_id, job_status, execution_time, row_count)."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(root)
