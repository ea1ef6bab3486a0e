"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are one class, and one of each class goes on. Signatures are
cut into bands; documents that share a band are candidates. A candidate pair's signatures are
compared in batches: after each, the posterior probability that the pair is similar enough is
computed from the matches so far, and the pair is dropped when it falls below ``miss``. Whole
shingle sets decide about the rest.

A group of near copies is never expanded into all its pairs. In each band bucket the document
with the fewest shingles of its own stands in the middle, and the others are compared with it.
Only pairs that this leaves in different components, and whose own shingles still allow the
wanted similarity, are compared afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.hashing import mix, shingle_sets, text_slices
from tickflow.llm.scratch import Scratch

SIGNATURE = 128
#: Signature values compared at a time.
BATCH = 32
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_shape(similarity: float, miss: float) -> tuple[int, int]:
    """How many bands of how many values let a pair of this similarity share none with a chance of at most ``miss``.

    Of the shapes that a signature has room for, the one with the longest bands gives the fewest false candidates.
    """
    for rows in range(SIGNATURE, 0, -1):
        for bands in range(1, SIGNATURE // rows + 1):
            if (1 - similarity**rows) ** bands <= miss:
                return bands, rows
    raise ValueError(f"{SIGNATURE} signature values can't find pairs of similarity {similarity} with a miss chance of {miss}")


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each batch end, the fewest matches with which a pair stays.

    With a uniform prior, after m matches of n the similarity has a Beta(m + 1, n - m + 1)
    posterior; its tail above ``similarity`` is the binomial chance of at most m successes in n + 1.
    """
    limits = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        tail = 0.0
        for m in range(n + 1):
            tail += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if tail >= miss:
                limits.append(m)
                break
    return limits


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, at : at + 4096]).min(axis=1), out=least)
    return least


def _signatures(docs: DataFrame, n_bands: int, n_rows: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two numbers that stand for the shingle set, its bands and its signature (16 bits a value)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(2) * np.arange(1, n_bands * n_rows + 1, dtype=np.uint64) + np.uint64(1)
        for batch in text_slices(batches):
            sizes, keys, others, bands, packed = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                keys.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                others.append(int(mix(shingles ^ np.uint64(99)).sum(dtype=np.uint64).view(np.int64)))
                if not len(shingles):
                    bands.append(None), packed.append(None)
                    continue
                least = _signature(shingles)
                rows = (mix(least[: n_bands * n_rows]) * weights).reshape(n_bands, n_rows)
                bands.append(mix(rows.sum(axis=1, dtype=np.uint64)).view(np.int64))
                packed.append((least >> np.uint64(48)).astype(np.uint16).view(np.int16))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(others, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.list_(pa.int16()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "set_key2", "bands", "signature"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_shingles long, set_key long, set_key2 long, bands array<long>, signature array<smallint>")


def _sets(docs: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` (sorted, distinct) of every text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=1 << 20):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, f"id {id_type}, shingles array<long>")


def _likely(limits: list[int]) -> Column:
    """Whether ``signature_a`` and ``signature_b`` keep the posterior above the miss probability after each batch.

    The conditions are tried in turn, so most pairs end with the first.
    """
    matches = lambda n: F.size(F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.get("signature_a", i) == F.get("signature_b", i)))
    likely = matches(BATCH) >= limits[0]
    for k, limit in enumerate(limits[1:], 2):
        likely &= matches(k * BATCH) >= limit
    return likely


def _possible(percent: int) -> Column:
    """Whether two sets can be similar enough, given their sizes and how many shingles no other candidate has."""
    shared = F.least(F.col("n_a") - F.col("own_a"), F.col("n_b") - F.col("own_b"))
    return 100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)


def link_near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least ``percent`` hundredths; ``component_id`` is the smallest id that links lead to. Words are
    split at ASCII white space, A-Z count as a-z. A text of fewer words is one shingle; null and empty
    texts have none and stay alone. Ids should be unique and not null: rows that repeat an id come
    out as often, rows without one stay alone; other columns are left out.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signed = scratch.save(_signatures(docs, *band_shape(percent / 100, miss)), "signatures")
    linked = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["set_key", "set_key2", "n_shingles"]
    classes = linked.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    classes = scratch.save(classes.where("copies > 1").select(*[F.col(c).alias(f"of_{c}") for c in same], "first"), "classes")
    equal = (F.col("set_key") == F.col("of_set_key")) & (F.col("set_key2") == F.col("of_set_key2")) & (F.col("n_shingles") == F.col("of_n_shingles"))
    copies = scratch.save(linked.select("doc_id", *same).join(classes, equal).where("doc_id != first").select(F.col("doc_id").alias("copy"), "first").distinct(), "copies")
    single = linked.join(copies, F.col("doc_id") == F.col("copy"), "left_anti").dropDuplicates(["doc_id"])

    banded = single.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy(F.col("band").alias("shared_band")).agg(F.count("*").alias("size")).where("size > 1").drop("size")
    banded = scratch.save(banded.join(shared, F.col("band") == F.col("shared_band")).drop("shared_band"), "bands")
    ids = scratch.save(banded.select(F.col("id").alias("candidate")).distinct(), "candidates")
    sets = scratch.save(_sets(docs.join(ids, F.col("doc_id") == F.col("candidate"), "left_semi")).dropDuplicates(["id"]), "sets")
    # A shingle that only one candidate has can be in no other candidate's set.
    own = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("docs"), F.min("id").alias("id")).where("docs = 1").groupBy("id").agg(F.count("*").alias("own"))
    facts = sets.select("id", F.size("shingles").cast("long").alias("n")).join(own, "id", "left").fillna(0, ["own"])
    members = scratch.save(banded.join(facts, "id"), "members")
    signatures = scratch.save(linked.join(ids, F.col("doc_id") == F.col("candidate"), "left_semi").select(F.col("doc_id").alias("id"), "signature").dropDuplicates(["id"]), "candidate-signatures")
    limits = least_matches(percent / 100, miss)

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        side = lambda end: table.select(F.col("id").alias(f"id_{end}"), F.col(column).alias(f"{column}_{end}"))
        return pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b"))

    def similar(likely: DataFrame, name: str) -> DataFrame:
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - common
        return scratch.save(with_both(likely, sets, "shingles").where(100 * common >= percent * union).select("a", "b"), name)

    middle = members.groupBy(F.col("band").alias("of_band")).agg(F.min(F.struct((F.col("own") / F.col("n")).alias("share"), "id", "n", "own")).alias("middle"))
    stars = members.join(middle, F.col("band") == F.col("of_band")).where("id != middle.id")
    stars = stars.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("own").alias("own_a"), F.col("middle.id").alias("b"), F.col("middle.n").alias("n_b"), F.col("middle.own").alias("own_b"))
    stars = scratch.save(stars.where(_possible(percent)).select("a", "b").distinct(), "stars")
    links = similar(scratch.save(with_both(stars, signatures, "signature").where(_likely(limits)).select("a", "b"), "likely-stars"), "star-links")

    groups = connected_components(links, scratch, "first")
    grouped = members.join(groups, F.col("id") == F.col("node"), "left").select("band", "id", "n", "own", F.coalesce("component", "id").alias("component"))
    mixed = grouped.groupBy(F.col("band").alias("of_band")).agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    bands = signed.select(F.col("doc_id").alias("of"), "bands", "signature").dropDuplicates(["of"])
    open_rows = grouped.join(mixed, F.col("band") == F.col("of_band"), "left_semi").join(bands, F.col("id") == F.col("of")).drop("of")
    open_rows = scratch.save(open_rows, "open")
    side = lambda end: open_rows.select(*[F.col(c).alias(f"{c}_{end}") for c in open_rows.columns])
    once = F.get(F.array_intersect("bands_a", "bands_b"), F.lit(0)) == F.col("band_a")  # a pair meets in the first band it shares
    across = (F.col("band_a") == F.col("band_b")) & (F.col("component_a") < F.col("component_b")) & _possible(percent) & once & _likely(limits)
    rest = side("a").join(side("b"), across).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    more = similar(scratch.save(rest, "rest"), "more-links")

    every = links.unionByName(more).unionByName(copies.select(F.col("copy").alias("a"), F.col("first").alias("b")))
    final = connected_components(every, scratch, "all")
    scratch.discard("classes", "copies", "bands", "candidates", "sets", "members", "candidate-signatures", "stars", "open", "rest")
    return signed.select("doc_id", "n_shingles").join(final, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
