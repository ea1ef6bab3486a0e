"""Feed files read in splits give the lines and numbers of a plain enumeration of each file.

All contents are made up for the test; small split sizes force files into
several splits, so numbering has to carry counts across splits.
"""

from __future__ import annotations

import os
import random

from tickflow.sources.feeds import landing_files, landing_inventory, read_feed_files


def test_line_numbers_across_splits(spark, scratch):
    rnd = random.Random(5)
    expected = {}
    for feed, exch in (("csv", "NYSE"), ("json", "NASDAQ")):
        for day in ("2025-06-02", "2025-06-03"):
            folder = os.path.join(scratch, feed, day, exch)
            os.makedirs(folder)
            for part in range(2):
                lines = ["" if rnd.random() < 0.05 else "x" * rnd.randint(1, 80) + str(i) for i in range(400)]
                name = f"part-{part}.txt"
                with open(os.path.join(folder, name), "w") as f:
                    f.write("\n".join(lines) + "\n")
                for i, line in enumerate(lines, start=1):
                    expected[(f"{feed}/{day}/{exch}/{name}", i)] = line
    # A file outside the feed layout is ignored.
    with open(os.path.join(scratch, "csv", "notes.txt"), "w") as f:
        f.write("not a feed file\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_feed_files(spark, scratch)
        assert df.rdd.getNumPartitions() > 8
        got = {(r.file_path, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def write(root: str, path: str, content: bytes) -> None:
    os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
    with open(os.path.join(root, path), "wb") as f:
        f.write(content)


# A byte-order mark, every kind of line end, blank lines, non-ASCII text and no end after the last line.
ODD = "\ufeffone\r\ntwo\rthree\n\n\r\n\r four é\u2028x \r\nfive".encode()
ODD_LINES = ["one", "two", "three", "", "", "", " four é\u2028x ", "five"]


def test_line_ends_survive_a_cut_at_every_byte(spark, scratch):
    root = os.path.join(scratch, "land + %41 é")  # odd characters in folder and file names
    write(root, "csv/2025 a/NYSE/a+b %41.txt", ODD)
    write(root, "csv/2025 a/NYSE/closed.txt", b"x\r\n\r\n")
    write(root, "csv/2025 a/NYSE/mark.txt", "\ufeff".encode())
    write(root, "csv/2025 a/NYSE/marked blank.txt", "\ufeff\n".encode())
    write(root, "csv/2025 a/NYSE/empty.txt", b"")
    write(root, "old/csv/2025/NYSE/deeper.txt", b"not in the feed's place\n")
    expected = {("csv/2025 a/NYSE/a+b %41.txt", i, line) for i, line in enumerate(ODD_LINES, 1)}
    expected |= {("csv/2025 a/NYSE/closed.txt", 1, "x"), ("csv/2025 a/NYSE/closed.txt", 2, ""), ("csv/2025 a/NYSE/marked blank.txt", 1, "")}
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = [spark.conf.get(name) for name in names]
    try:
        for size in (1, 2, 3, 5, 7, 11, 1000):
            for name in names:
                spark.conf.set(name, str(size))
            got = read_feed_files(spark, root).collect()
            assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    finally:
        for name, value in zip(names, old):
            spark.conf.set(name, value)


def test_unnumbered_lines_are_the_same_text(spark, scratch):
    write(scratch, "json/a/NASDAQ/x.txt", ODD)
    rows = read_feed_files(spark, scratch, numbered=False).collect()
    assert [r.line for r in rows] == ODD_LINES and {r.line_no for r in rows} == {None}


def test_files_are_listed_with_empty_and_misplaced_ones(spark, scratch):
    write(scratch, "csv/d1/NYSE/a.txt", ODD)
    write(scratch, "csv/d1/NYSE/b.txt", b"")
    write(scratch, "csv/d1/notes.txt", b"resent")
    write(scratch, "json/d2/NASDAQ/empty.txt", b"")
    write(scratch, "other/x.txt", b"not counted")
    log = spark.createDataFrame([("extract__csv_d1", "failed")], "job_id string, job_status string")
    found = {tuple(r) for r in landing_inventory(landing_files(spark, scratch), log).collect()}
    assert found == {("csv_d1", 2, 1, 1, len(ODD), "failed"), ("json_d2", 1, 1, 0, 0, None)}
