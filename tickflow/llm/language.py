"""Language identification by compression.

A text is compressed with a Zstandard dictionary of raw sample text per language; the language
whose dictionary gives the fewest bytes wins. Long texts are compressed in blocks, all of them,
so the dictionary helps throughout. When the runner-up is nearly as short, ``confident`` is false.

A longer dictionary saves more in any language. So a language with little sample text that comes
near the winner is compared with it again, with the winner's dictionary cut to the same length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.hashing import text_slices
from tickflow.llm.scratch import Scratch, lookup

LEVEL = 3
#: Bytes compressed at a time.
BLOCK = 8192
#: A language with a shorter dictionary is near if its size exceeds the winner's by at most this share.
NEAR = 0.02
#: The share that it must then save at equal length.
LEAD = 0.01


def learn_dictionaries(labelled: DataFrame, size: int = 60_000, slice_chars: int = 600) -> dict[str, bytes]:
    """Raw sample text of up to ``size`` bytes for every language of ``labelled`` (``text``, ``lang``).

    Slices of ``slice_chars`` characters are taken from the middle of distinct texts, in the order of a
    hash of the text, until they fill the dictionary; a language with few texts gives longer slices.
    Only a language without enough text has a shorter dictionary. Rows without text or language
    don't count. The sample is bounded by about ``2 * size`` bytes a language.
    """
    scratch = Scratch(labelled.sparkSession, "languages")
    rows = labelled.where("lang is not null and length(text) > 0").select("text", "lang", F.xxhash64("text").alias("pick"))
    # Half of the hashes begin with a 0 bit, a quarter with two, and so on: each level above holds half as many texts.
    level = F.lit(64) - F.length(F.bin("pick"))
    middle = lambda chars: F.substring("text", F.greatest(F.lit(1), ((F.length("text") - chars) / 2).cast("int") + 1), chars)
    distinct = rows.select("lang", "pick", F.octet_length(middle(F.lit(slice_chars))).alias("bytes")).groupBy("lang", "pick").agg(F.max("bytes").alias("bytes"))
    levels = distinct.groupBy("lang", level.alias("level")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("texts"))
    above = F.sum("bytes").over(Window.partitionBy("lang").orderBy(F.desc("level"))) - F.col("bytes")
    needed = levels.withColumn("above", above).groupBy(F.col("lang").alias("of")).agg(F.min(F.when(F.col("above") < size, F.col("level"))).alias("least"), F.sum("texts").alias("texts"))
    needed = scratch.save(needed, "needed")
    chars = F.greatest(F.lit(slice_chars), F.ceil(F.lit(size) / F.col("texts"))).cast("int")
    chosen = rows.join(lookup(needed), F.col("lang") == F.col("of")).where(level >= F.col("least"))
    parts: dict[str, list] = {}
    for row in chosen.select("lang", "pick", middle(chars).alias("part")).groupBy("lang", "pick").agg(F.min("part").alias("part")).collect():
        parts.setdefault(row["lang"], []).append((row["pick"], row["part"]))
    return {lang: "\n".join(part for _, part in sorted(found)).encode()[:size] for lang, found in sorted(parts.items())}


def _sizes(dictionary: bytes, texts: Iterable[memoryview]) -> list[int]:
    """Compressed bytes of each text. The compressor is freed afterwards, so memory doesn't grow with the languages."""
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    tool = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
    return [sum(len(tool.compress(data[at : at + BLOCK])) for at in range(0, len(data), BLOCK)) for data in texts]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``confident`` for every whole text.

    ``score`` is the winner's probability if each saved byte counts as evidence, damped for long
    texts; ``confident`` is false if the best two sizes differ by less than ``margin`` of the
    best. A text that is null or has no letter, or an empty set of dictionaries, gives ``und``
    with score 0. Repeated rows are judged each; other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = {i: memoryview(text.as_buffer()) for i, (text, letters) in enumerate(zip(batch.column("text"), batch.column("letters"), strict=True)) if letters.as_py() and dictionaries}
            sizes: dict[int, dict[str, int]] = {i: {} for i in texts}
            for lang, data in dictionaries.items():
                for i, n in zip(texts, _sizes(data, texts.values()), strict=True):
                    sizes[i][lang] = n
            winners = {i: min(found, key=lambda lang: (found[lang], lang)) for i, found in sizes.items()}
            again = defaultdict(list)
            for i, winner in winners.items():
                for lang, n in sizes[i].items():
                    if len(dictionaries[lang]) < len(dictionaries[winner]) and n <= (1 + NEAR) * sizes[i][winner]:
                        again[winner, len(dictionaries[lang])].append((i, lang))
            leads = defaultdict(list)
            for (winner, length), pairs in again.items():
                for (i, lang), n in zip(pairs, _sizes(dictionaries[winner][:length], [texts[i] for i, _ in pairs]), strict=True):
                    if sizes[i][lang] < (1 - LEAD) * n:
                        leads[i].append((sizes[i][lang] / n, lang, n))
            for i, found in leads.items():
                _, lang, n = min(found)
                sizes[i][winners[i]], winners[i] = n, lang
            langs, scores, sure = ["und"] * len(batch), [0.0] * len(batch), [False] * len(batch)
            for i, winner in winners.items():
                best = sizes[i].pop(winner)
                damp = 1 + best / 400
                langs[i] = winner
                scores[i] = 1 / (1 + sum(math.exp(min(0.0, (best - n) / damp)) for n in sizes[i].values()))
                sure[i] = all(n - best >= margin * best for n in sizes[i].values())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())], ["doc_id", "lang_pred", "score", "confident"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double, confident boolean")
