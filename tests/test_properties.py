"""Results do not depend on the session time zone or the shuffle partition count."""

from __future__ import annotations

from tests.compare import rows_of
from tickflow.operators.report import quote_report
from tickflow.plans import jobs
from tickflow.queries import eod
from tickflow.queries.tables import table
from tickflow.sources.stored import adopt


def _report(spark, folder):
    return rows_of(quote_report(table(spark, folder, "eod_trades"), table(spark, folder, "eod_quotes")).collect())


def test_same_report_in_any_time_zone_and_partition_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    base = _report(spark, folder)
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        # A zone with daylight-saving changes, and an odd partition count.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        assert _report(spark, folder) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_append_load_adds_the_batch_again(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    layout = jobs.Layout.under(f"{scratch}/lake")
    adopt(table(spark, folder, "eod_trades"), layout.trades)
    adopt(table(spark, folder, "eod_quotes"), layout.quotes)
    staged = table(spark, folder, "tick_events")
    jobs.eod_load_job(spark, staged, layout, mode="append")
    once = jobs.stored_tables(spark, layout)[0].count()
    jobs.eod_load_job(spark, staged, layout, mode="append")
    twice = jobs.stored_tables(spark, layout)[0].count()
    stored = table(spark, folder, "eod_trades").count()
    assert twice - once == once - stored > 0


def test_merge_rerun_is_idempotent(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert rows_of(eod.eod_load_rerun(spark, folder).collect()) == rows_of(eod.eod_load_job(spark, folder).collect())
