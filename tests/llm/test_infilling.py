"""Fill-in-the-middle texts against a plain Python version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import queries
from tickflow.llm.infilling import fill_in_middle, restored
from tickflow.llm.wavelets import WaveletMatrix

TEXTS = [None, "", " ", "x", "one two\n three", "ß é 日本 🙂\n\n🙂", " lead\r\n and\ttail ", "has a <M> marker", "<P", "\n\n\n", "x" * 300_000, "é" * 5000 + "<S>"]
TEXTS += [f"line {i}\n" * (i % 7) + "日 b " * (i % 11) for i in range(150)]


def documents(spark):
    """Numbered texts with columns named like those used inside, a repeated row and one without an id."""
    rows = [(i, text, 1, "x", 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", 1, "x", 2)], "doc_id long, text string, n int, parts string, draw_a int")


def by_hand(doc_id, text, unit="character"):
    """What the text should become, worked out on Python characters."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    pattern = {"character": "(?s).", "word": r"(?<![^ \t\n\x0b\x0c\r])[^ \t\n\x0b\x0c\r]", "line": r"(?s)(?<![^\n])."}[unit]
    starts = [m.start() for m in re.finditer(pattern, text)]
    n = len(starts)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    place = lambda k: 0 if k == 0 else len(text) if k == n else starts[k]
    prefix, middle, suffix = text[: place(a)], text[place(a) : place(b)], text[place(b) :]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_cuts_equal_those_made_by_hand(spark, unit):
    made = fill_in_middle(documents(spark), unit)
    rows = made.withColumn("back", restored(F.col("form"), F.col("output"))).collect()
    expected = [by_hand(i, text, unit) for i, text in [*enumerate(TEXTS), (4, TEXTS[4]), (None, "no id")]]
    assert sorted((tuple(r)[:-1] for r in rows), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert all(r.back == ("no id" if r.doc_id is None else TEXTS[r.doc_id] or "") for r in rows)


def test_empty_table_and_unknown_unit(spark):
    assert fill_in_middle(documents(spark).limit(0)).count() == 0
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle(documents(spark), "page")


def test_query_columns(spark, scratch):
    documents(spark).select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: tuple(r) for r in queries.infilling_texts(spark, scratch).collect() if r.doc_id is not None}
    for i, text in enumerate(TEXTS):
        *front, output = by_hand(i, text)
        assert found[i] == (*front, sha(output), sha(text or ""))


def test_ranks_equal_plain_counts():
    symbols = np.random.default_rng(3).integers(0, 8, 1000).astype(np.uint8)
    matrix, at = WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert (matrix.rank(symbol, at) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()
    assert (WaveletMatrix(symbols[:0], 3).rank(1, np.zeros(2, np.int64)) == 0).all()
