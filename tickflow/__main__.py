"""Command-line entry: run one job, or the nightly chain, against a storage root.

    python -m tickflow ingest --landing <landing root> --root <data root>
    python -m tickflow eod --root <data root> [--append]
    python -m tickflow report --root <data root> [--date YYYY-MM-DD | --from YYYY-MM-DD]
    python -m tickflow daily --landing <landing root> --root <data root>
    python -m tickflow nightly --root <data root> [--date YYYY-MM-DD]

The data root holds staging/, trade/, quote/, report/ and job_log/. The Spark
session comes from the environment (spark-submit settings); it must name a
shared ``spark.checkpoint.dir``. The web UI stays off unless ``--ui`` is given
(put it before the job name).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickflow.functions.paths import FEED_FILE_PATH
from tickflow.plans import jobs
from tickflow.sources.feeds import landing_files, read_feed_files
from tickflow.sources.staging import read_staged


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("ingest", "daily"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--root", required=True)
    p = sub.add_parser("eod")
    p.add_argument("--root", required=True)
    p.add_argument("--append", action="store_true", help="legacy append load instead of the merge")
    p = sub.add_parser("nightly", help="merge the staged batch, then report its newest trade date alone")
    p.add_argument("--root", required=True)
    p.add_argument("--date", help="report this trade date instead")
    p = sub.add_parser("report")
    p.add_argument("--root", required=True)
    group = p.add_mutually_exclusive_group()
    group.add_argument("--date", help="rebuild only this trade date")
    group.add_argument("--from", dest="start", help="rebuild this trade date and later ones")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tickflow-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    layout = jobs.Layout.under(args.root)
    if args.job in ("ingest", "daily"):
        lines = read_feed_files(spark, args.landing, numbered=False)
        files = landing_files(spark, args.landing).where(F.col("file_path").rlike(FEED_FILE_PATH))
        run = jobs.ingest_job if args.job == "ingest" else jobs.daily_batch_run
        run(spark, lines, layout, files)
    elif args.job == "eod":
        jobs.eod_load_job(spark, read_staged(spark, layout.staging), layout, mode="append" if args.append else "merge")
    elif args.job == "nightly":
        day = dt.date.fromisoformat(args.date) if args.date else None
        jobs.nightly_report(spark, read_staged(spark, layout.staging), layout, day)
    else:
        quote_filter = None
        if args.date:
            quote_filter = F.col("trade_dt") == F.lit(args.date).cast("date")
        elif args.start:
            quote_filter = F.col("trade_dt") >= F.lit(args.start).cast("date")
        jobs.report_stored(spark, layout, quote_filter)


if __name__ == "__main__":
    main()
