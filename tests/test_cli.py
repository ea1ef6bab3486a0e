"""The command-line entry runs the nightly chain on landed files."""

from __future__ import annotations

import os

from tickflow.__main__ import main
from tickflow.plans import jobs
from tickflow.sources.audit import read_audit
from tickflow.sources.stored import read_dated
from tickflow.schema import REPORT_SCHEMA


def test_daily_from_the_command_line(spark, scratch):
    folder = os.path.join(scratch, "landing", "csv", "2020-08-05", "NYSE")
    os.makedirs(folder)
    with open(os.path.join(folder, "p.txt"), "w") as f:  # made-up feed lines
        f.write("2020-08-05,2020-08-05 20:00:00.0,T,AAA,2020-08-05 09:31:00.000,2,NYSE,10.00,50\n")
        f.write("2020-08-05,2020-08-05 20:00:00.0,Q,AAA,2020-08-05 09:32:00.000,3,NYSE,9.90,100,10.10,200\n")
    root = os.path.join(scratch, "data")
    main(["daily", "--landing", os.path.join(scratch, "landing"), "--root", root])
    layout = jobs.Layout.under(root)
    rows = read_dated(spark, layout.report, REPORT_SCHEMA).collect()
    assert len(rows) == 1 and str(rows[0].last_trade_pr) == "10.00000000000000"
    assert {r.job_status for r in read_audit(spark, layout.audit).collect()} == {"succeeded"}
    main(["report", "--root", root, "--date", "2020-08-05"])
    assert read_dated(spark, layout.report, REPORT_SCHEMA).count() == 1
