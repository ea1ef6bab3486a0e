"""The corpus operators applied to whole tables: functions of ``(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import bpe, decontamination, hosts, infilling, language, licenses, near_duplicates, packing, quality, repeated_lines, toxicity, warc
from tickflow.llm.scratch import Scratch
from tickflow.llm.toxicity import in_fold


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds at least four fifths of a benchmark item's word shingles.

    Columns: ``doc_id``, ``item_id``, ``n_shingles``, ``containment``.
    """
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's licenses: where phrases name one, and all labels found.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (phrases found), ``first_word``, ``last_word`` (the smallest
    and largest word at which a phrase starts), ``base_labels``, ``labels``, ``score`` (the best share
    of a template found).
    """
    found = licenses.license_spans(_table(spark, tables_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["first"].cast("long"))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of passages of 50 words or more.

    Columns: ``doc_id``, ``text`` (what is left), ``n_lines`` (before), ``n_dropped``.
    """
    return repeated_lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def host_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text measures, and whether its own rules and its host let it stay.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words or mostly repeated windows), ``kept``, ``host_rate``.
    """
    judged = hosts.judge_hosts(_table(spark, tables_dir, "documents"))
    base = F.arrays_overlap("failed", F.array(F.lit("short"), F.lit("repetitive")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), (~base & F.col("host_kept")).alias("kept"), "host_rate")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, linked from a shingle similarity of 0.85 on.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id), ``kept`` (true for that one).
    """
    linked = near_duplicates.link_near_duplicates(_table(spark, tables_dir, "documents"), percent=85)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's expected quality grade and whether it is good enough to keep.

    Grades from the labels: 0 poor text, 1 well-formed but toxic, 2 well-formed and clean. A
    document is kept if grade 1 or better is likelier than not. Columns: ``doc_id``,
    ``expected_grade``, ``p_formed``, ``p_clean``, ``kept``.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    scores = quality.score(docs, quality.fit(docs, labels, grade))
    reach = lambda k: F.coalesce(F.get("reach", F.lit(k)), F.lit(0.0))
    return scores.select("doc_id", "expected_grade", reach(0).alias("p_formed"), reach(1).alias("p_clean"), (reach(0) >= 0.5).alias("kept"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, from labels outside the held-out third of the ids.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from 0.7 on).
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit(docs, labels.where(~in_fold("doc_id", 3, 1)))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language by compression, learnt outside the held-out quarter of the ids.

    Columns: ``doc_id``, ``held_out``, ``lang_pred`` (``und`` without letters), ``score``, ``confident``.
    """
    docs = _table(spark, tables_dir, "documents")
    known = language.learn_dictionaries(docs.where(~in_fold("doc_id", 4, 2)))
    found = language.identify(docs, known)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "confident")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    """
    decoded = bpe.round_trip(_table(spark, tables_dir, "documents"), rank_file())
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page after a round trip through WARC archives.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` (``response``, or ``revisit`` for a
    copy), ``refers_to`` (the page that holds a copy's payload), and the capture's ``request`` and ``metadata`` records.
    """
    folder = f"{Scratch(spark, 'archive').root}/warc"
    warc.write_pages(_table(spark, tables_dir, "pages"), folder)
    found = warc.captures(warc.read_records(spark, folder))
    page = lambda record: F.regexp_extract(record, r"^<urn:page:(-?\d+):", 1).cast("long")
    return found.select(
        page("capture_id").alias("page_id"),
        F.col("response.http_length").alias("payload_bytes"),
        F.when(F.col("response.type") == "response", F.sha2("response.payload", 256)).otherwise(F.substring_index("response.payload_digest", ":", -1)).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(F.col("response.type") == "revisit", page("response.refers_to")).alias("refers_to"),
        "request",
        "metadata",
    )


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from that.

    Columns: ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256``, ``restored_sha256``.
    """
    made = infilling.fill_in_middle(_table(spark, tables_dir, "documents"))
    back = infilling.restored(F.col("form"), F.col("output"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of near-equal bytes; equal texts share a shard where they fit.

    Columns: ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``), ``shard``, ``slot``, ``grown_shard`` (null: the
    number of shards may move any document).
    """
    placed = packing.assign_shards(_table(spark, tables_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
