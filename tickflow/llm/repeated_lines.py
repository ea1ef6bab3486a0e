"""Deletes later copies of passages that repeat across or within documents, line by line.

The corpus is read as one long sequence of line numbers, and its suffixes are grouped as a
suffix array would sort them. Prefix doubling names the runs of 1, 2, 4, ... lines that begin at
each line; two such names, one from either end, name a run of any length. Suffixes that begin
with the same run are an interval of the suffix array whose longest common prefix covers it.
Only an interval's first member is needed, so no global sort is.

For every line the shortest runs of enough words that begin and that end there are looked up.
Every longer repeat, up to the maximal ones, is a union of such runs, so deleting them
everywhere but where they come first deletes the maximal repeats.

Lines that occur once cannot be part of a repeat. They and short stretches between them leave
before the doubling starts, and each doubling keeps only runs that occur more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.grams import BLANK, split_words
from tickflow.llm.hashing import WHITE_SPACE, text_slices
from tickflow.llm.scratch import Scratch, lookup


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pos`` (from 0), the line's ``name`` and its number of words."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    return lines.select("doc_id", "pos", F.xxhash64(F.trim("line", F.lit(WHITE_SPACE.decode()))).alias("name"), F.size(split_words("line", BLANK)).alias("words"))


def _repeated(runs: DataFrame) -> DataFrame:
    """The runs whose name occurs more than once."""
    names = runs.groupBy(F.col("name").alias("again")).agg(F.count("*").alias("times")).where("times > 1").drop("times")
    return runs.join(names, F.col("name") == F.col("again"), "left_semi")


def repeated_runs(docs: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``first`` and ``last``: runs of lines with an earlier copy and at least ``min_words`` words.

    Earlier means a smaller id, or the same id and an earlier line. Runs may overlap.
    """
    lines = _repeated(scratch.save(_lines(docs), "lines"))
    # Neighbouring repeated lines form stretches; a stretch with too few words holds no run.
    along = Window.partitionBy("doc_id").orderBy("pos")
    whole = Window.partitionBy("doc_id", "stretch")
    stretches = lines.withColumn("stretch", F.col("pos") - F.row_number().over(along)).withColumn("in_all", F.sum("words").over(whole)).where(F.col("in_all") >= min_words)
    upto = F.sum("words").over(whole.orderBy("pos"))
    stretches = scratch.save(stretches.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words")), "stretches")

    # A run is long enough at the first line before which ``min_words`` more words lie, or at the stretch's end.
    next_line = F.coalesce(F.min("pos").over(whole.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing)), F.max("pos").over(whole) + 1)
    line_before = F.coalesce(F.max("pos").over(whole.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words)), F.min("pos").over(whole) - 1)
    begun = stretches.select("doc_id", F.col("pos").alias("first"), (next_line - 1).alias("last"), (F.col("in_all") - F.col("before")).alias("words"))
    ended = stretches.select("doc_id", (line_before + 1).alias("first"), F.col("pos").alias("last"), F.col("upto").alias("words"))
    runs = begun.unionByName(ended).where(F.col("words") >= min_words).select("doc_id", "first", "last").distinct()
    runs = scratch.save(runs.withColumn("lines", F.col("last") - F.col("first") + 1).withColumn("level", F.length(F.bin("lines")) - 1), "runs")
    highest = runs.agg(F.max("level")).first()[0] or 0

    level = scratch.save(stretches.select("doc_id", "pos", "name"), "level-0")
    names = level.withColumn("of_level", F.lit(0))
    for k in range(highest):
        after = level.select(F.col("doc_id").alias("next_doc"), (F.col("pos") - (1 << k)).alias("next_pos"), F.col("name").alias("next_name"))
        longer = level.join(after, (F.col("doc_id") == F.col("next_doc")) & (F.col("pos") == F.col("next_pos")))
        level = scratch.save(_repeated(longer.select("doc_id", "pos", F.xxhash64("name", "next_name").alias("name"))), f"level-{k + 1}")
        names = names.unionByName(level.withColumn("of_level", F.lit(k + 1)))

    def named(rows: DataFrame, at: Column, name: str) -> DataFrame:
        blocks = names.select(F.col("doc_id").alias("of"), F.col("pos").alias("at"), "of_level", F.col("name").alias(name))
        return rows.join(blocks, (F.col("doc_id") == F.col("of")) & (at == F.col("at")) & (F.col("level") == F.col("of_level"))).drop("of", "at", "of_level")

    tail = F.col("last") + 1 - F.pow(F.lit(2), F.col("level")).cast("int")
    both = named(named(runs, F.col("first"), "head_name"), tail, "tail_name")
    both = scratch.save(both.select("doc_id", "first", "last", F.xxhash64("lines", "head_name", "tail_name").alias("run")), "named")
    earliest = both.groupBy(F.col("run").alias("of_run")).agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    later = (F.col("doc_id") != F.col("earliest.doc_id")) | (F.col("first") != F.col("earliest.first"))
    return both.join(earliest, F.col("run") == F.col("of_run")).where(later).select("doc_id", "first", "last")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id``, ``text`` without later copies of repeated passages, ``n_lines`` and ``n_dropped``, for every row.

    A passage is a run of whole lines with at least ``min_words`` words; lines are compared without outer
    ASCII white space, so line ends may differ. The copy in the document with the smallest id stays, so every line is left
    somewhere. Null texts stay null and count no lines; rows without an id are left as they are. Ids
    should be unique: rows that repeat one lose the lines found for any of them. Other columns are left out.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    runs = repeated_runs(docs, min_words, scratch)
    spans = runs.groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    spans = scratch.save(spans.select("of", F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts")), "spans")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, lines, dropped = [], [], []
            for text, firsts, lasts in zip(*(batch.column(c) for c in ("text", "firsts", "lasts")), strict=True):
                text, at, kept = text.as_py(), 0, []
                split = [] if text is None else text.split("\n")
                for first, last in zip(firsts.as_py() or [], lasts.as_py() or [], strict=True):
                    kept += split[at:first]
                    at = max(at, last + 1)
                kept += split[at:]
                texts.append(text if len(kept) == len(split) else "\n".join(kept)), lines.append(len(split)), dropped.append(len(split) - len(kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    return docs.select("doc_id", "text").join(lookup(spans), F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "firsts", "lasts").mapInArrow(run, f"doc_id {id_type}, text string, n_lines long, n_dropped long")
