"""Quality rules judged by host.

Simple rules flag single documents. Per host, the share of flagged documents is shrunk toward
the share of all hosts: a beta prior fitted to the hosts' rates counts like some earlier
documents of each host, so a host with few documents is not condemned for one of them. Hosts
whose shrunk rate is too high lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.grams import BLANK, split_words
from tickflow.llm.scratch import Scratch

WINDOW = 3
#: The least and the greatest weight of the prior, in documents.
WEIGHTS = (2.0, 1000.0)
#: Rules over the columns of ``text_measures``; a document for which one holds is flagged.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "odd_words": "word_chars > 20 * n_words or word_chars < 2 * n_words",
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts for every whole text; all 0 for null and empty texts.

    ``n_words`` (split at ASCII white space), ``word_chars`` (their characters), ``n_symbols``
    (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside three-word windows that occur more than once). ``doc_id`` and
    ``source`` are kept, and so are repeated rows.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", "source", text.alias("text"), split_words("text", BLANK).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = found.select(
        "doc_id",
        "source",
        "words",
        lines.alias("lines"),
        F.size("words").alias("n"),
        F.length(F.regexp_replace("text", BLANK, "")).alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
    )
    # Sorted by hash, equal windows are neighbours.
    starts = F.slice("words", 1, F.greatest(F.col("n") - (WINDOW - 1), F.lit(0)))
    window = lambda word, i: F.struct(F.xxhash64(word, *[F.get("words", i + j) for j in range(1, WINDOW)]).alias("hash"), i.cast("long").alias("at"))
    sorted_windows = counted.withColumn("windows", F.sort_array(F.transform(starts, window)))
    twice = F.filter("windows", lambda x, i: (x["hash"] == F.get("windows", i - 1)["hash"]) | (x["hash"] == F.get("windows", i + 1)["hash"]))
    repeated = sorted_windows.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["at"])))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).cast("long").alias("last"))
    covered = F.aggregate("starts", start, lambda so_far, at: F.struct((so_far["words"] + F.least(F.lit(WINDOW).cast("long"), at - so_far["last"])).alias("words"), at.alias("last")), lambda end: end["words"])
    return repeated.select(
        "doc_id",
        "source",
        F.col("n").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def beta_prior(hosts: int, docs: int | None, flagged: int | None, docs_squared: float | None, flagged_squared: float | None) -> tuple[float, float]:
    """Mean and weight of the prior that hosts share: the weight counts like so many earlier documents of each host.

    Fitted to counts: how far hosts differ beyond what the chance of few documents explains (the
    analysis-of-variance estimate of a beta-binomial's correlation). The arguments are sums over
    hosts, the last of squared flagged documents over documents. Hosts that differ no more than by chance,
    or have one document each, give the strongest prior.
    """
    if not docs:
        return 0.0, WEIGHTS[1]
    mean = flagged / docs
    if hosts < 2 or docs == hosts or not 0 < mean < 1:
        return mean, WEIGHTS[1]
    between = (flagged_squared - flagged * mean) / (hosts - 1)
    within = (flagged - flagged_squared) / (docs - hosts)
    typical = (docs - docs_squared / docs) / (hosts - 1)
    correlation = (between - within) / (between + (typical - 1) * within)
    return mean, min(max(1 / correlation - 1, WEIGHTS[0]), WEIGHTS[1]) if correlation > 0 else WEIGHTS[1]


def judge_hosts(docs: DataFrame, rules: dict[str, str] = RULES, max_rate: float = 0.5) -> DataFrame:
    """``text_measures`` of every document with ``failed`` (its rules), ``host_rate`` and ``host_kept``.

    ``host_rate`` is the host's shrunk rate of flagged documents; the host (``source``) is kept up to
    ``max_rate``. Documents without a host are one host of their own.
    """
    scratch = Scratch(docs.sparkSession, "hosts")
    failed = F.filter(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()]), lambda x: x.isNotNull())
    measured = scratch.save(text_measures(docs).withColumn("failed", failed), "measures")
    hosts = measured.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("docs"), F.sum((F.size("failed") > 0).cast("long")).alias("flagged"))
    squares = F.sum(F.col("flagged") * F.col("flagged") / F.col("docs"))
    mean, weight = beta_prior(*hosts.agg(F.count("*"), F.sum("docs"), F.sum("flagged"), F.sum(F.col("docs").cast("double") * F.col("docs")), squares).first())
    shrunk = (F.col("flagged") + weight * mean) / (F.col("docs") + weight)
    verdicts = hosts.select("host", shrunk.alias("host_rate"))
    return measured.join(verdicts, F.col("source").eqNullSafe(F.col("host")), "left").drop("host").withColumn("host_kept", F.col("host_rate") <= max_rate)
