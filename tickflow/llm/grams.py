"""Word n-grams of whole texts as rows, in built-in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words; letters a-z, digits and everything beyond ASCII make words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: ASCII white space.
BLANK = r"[\x20\x09-\x0D]+"


def split_words(text: str | Column, gap: str) -> Column:
    """What stands between the gaps of a text, in order; nothing for null. (Splitting is far cheaper than matching the words.)"""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(text, gap, -1), "")


def words(text: str | Column) -> Column:
    """The lower-cased words of a text in order; none for null."""
    return split_words(F.lower(text), GAP)


def word_grams(rows: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """One row for each run of ``n`` words, for each ``n`` of ``sizes``.

    ``rows`` has ``words`` beside ``keys``. Columns: the keys, ``n_words``, ``pos`` (from 0), ``n``
    and ``hash``. A run that would pass the end has a null hash; rows without words keep one row
    whose ``pos`` and ``hash`` are null. The expressions stay in one generated-code stage, so no
    gram is stored before a filter or join has seen it.
    """
    places = rows.select(*keys, "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "word"))
    runs = []
    for n in sizes:
        run = F.xxhash64("word", *[F.get("words", F.col("pos") + j) for j in range(1, n)])
        runs.append(F.struct(F.lit(n).alias("n"), F.when(F.col("pos") + n <= F.col("n_words"), run).alias("hash")))
    if len(runs) == 1:
        return places.select(*keys, "n_words", "pos", runs[0].getField("n").alias("n"), runs[0].getField("hash").alias("hash"))
    return places.select(*keys, "n_words", "pos", F.explode(F.array(*runs)).alias("run")).select(*keys, "n_words", "pos", "run.n", "run.hash")
