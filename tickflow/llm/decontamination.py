"""Finds benchmark items inside long documents: MinHash containment search, then exact check.

An item is far shorter than the documents that may hold it, so the similarity of whole sets says
nothing. Instead each item is represented by the shingles at which its MinHash values are
attained: every one of them occurs in a document with a chance equal to the share of the item
that the document holds. Items are partitioned by size; each partition has its own number of
hash functions and of matches wanted, such that a leaked item is missed with a chance of at
most ``miss``. Documents that pass are compared with the items' whole shingle sets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.grams import word_grams, words
from tickflow.llm.scratch import Scratch

SHINGLE = 5
#: Upper bounds of the size partitions in shingles, and the number of hash functions of each.
PARTITIONS = [(16, 12), (64, 16), (256, 24), (None, 32)]
#: A lookup table up to this many rows (about 40 bytes each) is copied to every executor.
BROADCAST_ROWS = 1_000_000


def matches_wanted(functions: int, share: float, miss: float) -> int:
    """The largest number of matching hash functions that an item with ``share`` of its shingles present misses with a chance of at most ``miss``."""
    below = 0.0
    for wanted in range(functions + 1):
        below += math.comb(functions, wanted) * share**wanted * (1 - share) ** (functions - wanted)
        if below > miss:
            return max(wanted, 1)
    return functions


def _lookup(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``share``.

    ``items`` has ``item_id`` and ``text``. An item with fewer than five words is one shingle, all
    its words; one without words is in no document. Columns: ``doc_id``, ``item_id``, ``n_shingles``
    of the item, and ``containment``. Rows that repeat give their pairs once; items with null
    id count like others; further columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    item_words = items.select("item_id", F.xxhash64("text").alias("item_key"), words("text").alias("words")).where(F.size("words") > 0).distinct()
    shingles = word_grams(item_words, ["item_id", "item_key"], list(range(1, SHINGLE + 1))).where(F.col("n") == F.least(F.lit(SHINGLE), F.col("n_words"))).where("hash is not null")
    shingles = scratch.save(shingles.select("item_id", "item_key", "n", F.col("hash").alias("shingle")).distinct(), "shingles")
    counts = shingles.groupBy("item_id", "item_key").agg(F.count("*").alias("n_shingles"))
    n_rows = shingles.count()
    sizes = [r.n for r in shingles.select("n").distinct().orderBy("n").collect()] or [SHINGLE]  # at most five

    functions, wanted = F.lit(None), F.lit(None)
    for bound, k in reversed(PARTITIONS):
        inside = F.lit(True) if bound is None else F.col("n_shingles") <= bound
        functions = F.when(inside, F.lit(k)).otherwise(functions)
        wanted = F.when(inside, F.lit(matches_wanted(k, share, miss))).otherwise(wanted)
    same_item = ["item_id", "item_key"]
    sized = counts.select(F.col("item_id").alias("of"), F.col("item_key").alias("of_key"), functions.alias("functions"), wanted.alias("wanted"))
    seeds = shingles.join(sized, F.col("item_id").eqNullSafe(F.col("of")) & (F.col("item_key") == F.col("of_key"))).withColumn("seed", F.explode(F.sequence(F.lit(1), F.col("functions"))))
    attained = seeds.groupBy(*same_item, "wanted", "seed").agg(F.min_by(F.struct("shingle", "n"), F.xxhash64("shingle", "seed")).alias("least"))
    signatures = scratch.save(attained.groupBy(*same_item, "wanted", F.col("least.shingle").alias("shingle")).agg(F.count("*").alias("functions")), "signatures")

    keys = ["doc_id", "text_key"]

    def held(texts: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        """Each shingle of ``table`` that a text has, once per text and item."""
        runs = word_grams(texts.select("doc_id", F.octet_length("text").alias("text_key"), words("text").alias("words")), keys, sizes).where("hash is not null")
        return runs.join(_lookup(table, n_rows), F.col("hash") == F.col("shingle")).select(*keys, *same_item, "shingle", *columns).distinct()

    votes = held(docs, signatures, "functions", "wanted").groupBy(*keys, *same_item, "wanted").agg(F.sum("functions").alias("matching"))
    # Written first, so that Spark knows the size of this list when it joins it to the texts.
    candidates = scratch.save(votes.where("matching >= wanted").select(F.col("doc_id").alias("candidate")).distinct(), "candidates")
    texts = docs.select("doc_id", "text").join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate")), "left_semi")
    found = held(texts, shingles).groupBy(*keys, *same_item).agg(F.count("*").alias("matched"))
    sized = counts.select(F.col("item_id").alias("of"), F.col("item_key").alias("of_key"), "n_shingles")
    pairs = found.join(_lookup(sized, n_rows), F.col("item_id").eqNullSafe(F.col("of")) & (F.col("item_key") == F.col("of_key")))
    return pairs.where(F.col("matched") >= share * F.col("n_shingles")).select("doc_id", "item_id", "n_shingles", (F.col("matched") / F.col("n_shingles")).alias("containment")).distinct()
