"""Feed line parsing: every line gives one row, and bad lines are quarantined, never raised.

All lines here are made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from tickflow.sources import feeds
from tickflow.sources.feeds import parse_csv, parse_json

GOOD_T = "2020-08-05,2020-08-05 20:00:00.0,T,AAA,2020-08-05 09:31:00.000,2,NYSE,10.00,50"
GOOD_Q = "2020-08-05,2020-08-05 20:00:00.0,Q,AAA,2020-08-05 09:30:00.000,1,NYSE,9.90,100,10.10,200"

CSV_CASES = [
    (GOOD_T, "T"),
    (GOOD_Q, "Q"),
    (GOOD_T + ",extra,fields", "T"),
    (GOOD_T.replace(",AAA,", ",,"), "T"),
    (GOOD_T.replace(",AAA,", ",aaa,"), "T"),
    ("", "B"),
    ("trade_dt,arrival_tm,rec_type,symbol,event_tm,event_seq_nb,exchange,trade_pr,trade_size", "B"),
    ("2020-08-05,2020-08-05 20:00:00.0,X,AAA", "B"),
    (GOOD_T.replace(",T,", ",t,"), "B"),
    (GOOD_Q.replace(",Q,", ",q,"), "B"),
    (GOOD_Q.rsplit(",", 1)[0], "B"),
    (GOOD_T.replace("09:31:00.000", "09:31:00"), "B"),
    (GOOD_T.replace("09:31:00.000", "09:31:00.1234567"), "B"),
    (GOOD_T.replace("09:31:00.000", "09:31:00.1"), "T"),
    (GOOD_T.replace("2020-08-05,", "2020-02-30,", 1), "B"),
    (GOOD_T.replace(",50", ",10.0"), "B"),
    (GOOD_T.replace(",50", ",3000000000"), "B"),
    (GOOD_T.replace(",10.00,", ",1000,"), "B"),
    (GOOD_T.replace(",10.00,", ",NaN,"), "B"),
    (GOOD_T.replace(",10.00,", ',"1,5",'), "B"),
    (GOOD_T.replace(",AAA,", ',"A,B",'), "B"),
    ("x" * 5000, "B"),
]


@pytest.mark.parametrize("line,expected", CSV_CASES)
def test_csv_line(spark, line, expected):
    df = spark.createDataFrame([("csv/2020-08-05/NYSE/p.txt", 1, line)], "file_path string, line_no long, line string")
    rows = parse_csv(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.partition == expected
    if expected == "B":
        assert r.bad_rec == line
        assert all(r[c] is None for c in ["trade_dt", "arrival_tm", "rec_type", "symbol", "trade_pr", "ask_size"])
    else:
        assert r.bad_rec == ""
        assert r.rec_type == expected


def test_csv_values_and_zero_fill(spark):
    df = spark.createDataFrame([("csv/a/NYSE/p.txt", 1, GOOD_Q)], "file_path string, line_no long, line string")
    r = parse_csv(df).collect()[0]
    assert (r.bid_pr, r.bid_size, r.ask_pr, r.ask_size) == (Decimal("9.90"), 100, Decimal("10.10"), 200)
    assert (r.trade_pr, r.trade_size) == (Decimal(0), 0)
    assert str(r.event_tm) == "2020-08-05 09:30:00"


J_T = ('{"trade_dt":"2020-08-06","file_tm":"2020-08-06 20:00:00.0","event_type":"T","symbol":"BBB",'
       '"event_tm":"2020-08-06 09:45:00.000","event_seq_nb":1,"exchange":"NASDAQ","price":560.21,"size":10}')
J_Q = ('{"bid_pr":"20.25","bid_size":"5","ask_pr":20.75,"ask_size":6,"trade_dt":"2020-08-06",'
       '"file_tm":"2020-08-06 20:00:00.0","event_type":"Q","symbol":"BBB","event_tm":"2020-08-06 09:50:00.000",'
       '"event_seq_nb":2,"exchange":"NASDAQ","note":"extra key"}')

JSON_CASES = [
    (J_T, "T"),
    (J_Q, "Q"),
    (J_T.replace('":', '": '), "T"),
    ("", "B"),
    ("not json", "B"),
    (J_T[:-10], "B"),
    (J_T + " trailing", "B"),
    (J_T.replace('"event_type":"T",', ""), "B"),
    (J_T.replace('"price":560.21,', ""), "B"),
    (J_T.replace('"price":560.21', '"price":"1,5"'), "B"),
    (J_T.replace('"size":10', '"size":10.7'), "B"),
    (J_T.replace('"symbol":"BBB"', '"symbol":null'), "B"),
    (J_T.replace('"price":560.21', '"price":1000'), "B"),
    (J_T.replace('"event_type":"T"', '"event_type":"t"'), "B"),
    ("[1, 2]", "B"),
    # The last line of a JSON array file, and other lines that close the list they are read in.
    (J_T + "]", "B"),
    (J_T + "] junk", "B"),
    (J_T + "],[" + J_T, "B"),
    (J_T + "," + J_T, "B"),
    (J_T + ',{"seal":"1"}] junk', "B"),
    ("[" + J_T + "]", "B"),
    (J_T + ",", "B"),
    (J_T + "  ", "T"),
]


@pytest.mark.parametrize("line,expected", JSON_CASES)
def test_json_line(spark, line, expected):
    df = spark.createDataFrame([("json/2020-08-06/NASDAQ/p.txt", 1, line)], "file_path string, line_no long, line string")
    rows = parse_json(df).collect()
    assert len(rows) == 1
    assert rows[0].partition == expected
    assert rows[0].bad_rec == ("" if expected != "B" else line)


def test_json_number_text_is_exact(spark):
    df = spark.createDataFrame([("json/a/NASDAQ/p.txt", 1, J_T), ("json/a/NASDAQ/p.txt", 2, J_Q)],
                               "file_path string, line_no long, line string")
    q, t = sorted(parse_json(df).collect(), key=lambda r: r.rec_type)
    assert t.trade_pr == Decimal("560.21") and t.trade_size == 10
    assert (q.bid_pr, q.bid_size, q.ask_pr, q.trade_pr) == (Decimal("20.25"), 5, Decimal("20.75"), Decimal(0))


def test_diagnosis_names_the_first_invalid_field(spark, data_root):
    from tickflow.queries import ingest

    # Made-up feed lines: one good, the others each with one fault or more.
    start, path = "2025-03-03,2025-03-03 10:00:00.5", "csv/2025-03-03/NYSE/a.txt"
    lines = [f"{start},T,AB,2025-03-03 09:00:00.5,1,NYSE,10.5,100", f"{start},T,AB,2025-03-03 09:00:00.5,1,NYSE,x,y", "",
             f"{start},X,AB", f"{start},Q,AB,2025-03-03 09:00:00.5,1,NYSE,10.5,100,10.6", "2025-02-30,x,T"]
    df = spark.createDataFrame([(path, i, line) for i, line in enumerate(lines)], "file_path string, line_no long, line string")
    found = {r.failed_field: r.lines for r in feeds.diagnosis(df).collect()}
    assert found == {"trade_pr": 1, "rec_type": 2, "ask_size": 1, "trade_dt": 1}

    # A bare NaN is no JSON, but the line still names the field at fault.
    nan = spark.createDataFrame([("json/2020-08-06/NASDAQ/a.txt", 1, J_T.replace("560.21", "NaN"))], df.schema)
    assert [r.failed_field for r in feeds.diagnosis(nan).collect()] == ["trade_pr"]

    folder = f"{data_root}/sf0.001"
    totals = {r.batch: r.n for r in ingest.quarantine_diagnosis(spark, folder).groupBy("batch").agg({"lines": "sum"}).toDF("batch", "n").collect()}
    assert totals == {r.batch: r.bad for r in ingest.ingest_reconciliation(spark, folder).collect() if r.bad}
