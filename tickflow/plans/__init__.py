"""End-to-end jobs: ingest, end-of-day load, report, and the nightly run that chains them."""

from tickflow.plans.jobs import (
    Layout,
    daily_batch_run,
    eod_load_job,
    ingest_job,
    report_job,
    staged_batch_report,
)

__all__ = ["Layout", "daily_batch_run", "eod_load_job", "ingest_job", "report_job", "staged_batch_report"]
