"""Structured Streaming versions of ingest, correction and the end-of-day merge.

Each stream reads files as they land, keeps its progress in a checkpoint
folder on shared storage, and writes either to an exactly-once file sink or
through an idempotent merge, so a stop and restart neither loses nor repeats
any input's effect.
"""

from tickflow.streaming.jobs import (
    file_stream,
    run_eod_merge,
    run_feed_ingest,
    run_ingest_counts,
    run_latest_versions,
)

__all__ = ["file_stream", "run_eod_merge", "run_feed_ingest", "run_ingest_counts", "run_latest_versions"]
