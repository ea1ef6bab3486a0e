"""Prepares a document corpus for language-model training, stage by stage.

``run(spark, tables_dir)`` reads ``documents`` (with ``labels`` and ``benchmark`` beside it) and applies
``STAGES`` in order. What a stage keeps is written as Parquet in the session's shared
checkpoint folder and read again by the next one, so a lost executor costs no earlier stage.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return the columns of ``docs``; the
last returns each document's packed token ids beside the text decoded from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import bpe, decontamination, near_duplicates, repeated_lines, toxicity
from tickflow.llm.queries import rank_file
from tickflow.llm.scratch import Scratch, lookup


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7; the classifier learns from the labels."""
    scores = toxicity.score(docs, toxicity.fit(docs, _table(spark, tables_dir, "labels")))
    toxic = Scratch(spark, "toxic").save(scores.where("score >= 0.7").select(F.col("doc_id").alias("toxic_id")).distinct(), "ids")
    return docs.join(lookup(toxic), F.col("doc_id") == F.col("toxic_id"), "left_anti")


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of passages of 50 words or more; those with nothing else left go."""
    cleaned = repeated_lines.drop_repeated_lines(docs).where("n_dropped > 0").select(F.col("doc_id").alias("cut_id"), F.col("text").alias("cut_text")).distinct()
    changed = Scratch(spark, "cut").save(cleaned, "texts")
    joined = docs.join(changed, F.col("doc_id") == F.col("cut_id"), "left").where(r"cut_id is null or cut_text rlike '\\S'")
    text = F.when(F.col("cut_id").isNull(), F.col("text")).otherwise(F.col("cut_text"))
    columns = {"text": text} | ({"n_chars": F.when(F.col("cut_id").isNull(), F.col("n_chars")).otherwise(F.length("cut_text").cast(docs.schema["n_chars"].dataType))} if "n_chars" in docs.columns else {})
    return joined.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by a shingle similarity of 0.8 or more."""
    linked = near_duplicates.link_near_duplicates(docs)
    copies = Scratch(spark, "copies").save(linked.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct(), "ids")
    return docs.join(lookup(copies), F.col("doc_id") == F.col("copy_id"), "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item (less than 0.8 of its shingles)."""
    leaks = decontamination.find_leaks(docs, _table(spark, tables_dir, "benchmark"))
    leaking = Scratch(spark, "leaking").save(leaks.select(F.col("doc_id").alias("leaking_id")).distinct(), "ids")
    return docs.join(lookup(leaking), F.col("doc_id") == F.col("leaking_id"), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``tokens`` (little-endian unsigned 32-bit ids) and the ``text`` that they decode to."""
    return bpe.round_trip(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeats),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    scratch = Scratch(spark, "pipeline")
    docs = _table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, tables_dir), f"stage-{number}")
        if number:
            scratch.discard(f"stage-{number - 1}")
    return docs
