"""Global positions and multiset helpers against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickflow.operators.multiset import condense, expand
from tickflow.operators.ordering import positions


def test_positions_match_a_global_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 4), rnd.choice("abc"), rnd.randint(0, 5), i) for i in range(300)]
    df = spark.createDataFrame(rows, "d int, s string, m int, id int")
    out = positions(df, [F.col("d").desc(), F.col("s").asc(), F.col("m").desc(), F.col("id").asc()])
    got = {r.id: r.position for r in out.collect()}
    order = sorted(rows, key=lambda r: (-r[0], r[1], -r[2], r[3]))
    assert got == {r[3]: i + 1 for i, r in enumerate(order)}


def test_condense_then_expand_is_the_same_multiset(spark):
    rows = [("a", 1)] * 7 + [("b", 2)] * 2 + [("c", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    back = expand(condense(df), chunk=3)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
