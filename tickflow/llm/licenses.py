"""License detection by diagonal voting.

Every run of two and of five words of a text is looked up among the positions of the same runs
in license templates. Each hit votes for a diagonal: the text position at which the template
would begin. A diagonal with all of a phrase's runs is an occurrence of the phrase. Inserted or
missing words move the rest of a long template to a neighbouring diagonal, so neighbours are
merged before a span is verified by its length and its share of the template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.grams import word_grams, words

#: Phrases that name a license, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening passages of license texts and notices, and the label each gives.
PASSAGES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer": "bsd",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not distributed with this file, You can obtain one at": "mpl",
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software": "unlicense",
}
PHRASE_RUN, PASSAGE_RUN = 2, 5


def template_runs(spark: SparkSession, phrases: dict[str, str], passages: dict[str, str]) -> DataFrame:
    """The templates' word runs with their positions; as many rows as the templates have words."""
    rows = [
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(n).alias("size"), F.lit(text).alias("text"))
        for i, (text, label, n) in enumerate([(t, v, PHRASE_RUN) for t, v in phrases.items()] + [(t, v, PASSAGE_RUN) for t, v in passages.items()])
    ]
    texts = spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.template", "t.label", "t.size", words("t.text").alias("words"))
    runs = word_grams(texts, ["template", "label", "size"], [PHRASE_RUN, PASSAGE_RUN]).where("n = size and hash is not null")
    return runs.select("template", "label", F.col("n").alias("size"), F.col("hash").alias("template_hash"), F.col("pos").alias("template_pos"), (F.col("n_words") - F.col("n") + 1).alias("runs"))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, passages: dict[str, str] = PASSAGES, drift: int = 8, min_share: float = 0.5) -> DataFrame:
    """One row per document with ``spans``: its license passages.

    A span has ``label``, ``phrase`` (whether a phrase, not a passage, matched), ``first`` and
    ``last`` (its first and last word, from 0) and ``share`` of the template found, 1 for
    phrases. Diagonals at most ``drift`` words apart are merged; passages below ``min_share``
    don't count. Columns: ``doc_id``, ``n_words``, ``spans`` (empty without licenses, also for null
    and empty texts). Rows equal in id and text length are one document; other columns are ignored.
    """
    keys = ["doc_id", "text_key"]
    texts = docs.select("doc_id", F.octet_length("text").alias("text_key"), words("text").alias("words"))
    templates = template_runs(docs.sparkSession, phrases, passages)
    columns = [*keys, "n_words", "template", "label", "size", "runs", "pos", (F.col("pos") - F.col("template_pos")).alias("diagonal")]

    def looked_up(size: int, how: str) -> DataFrame:
        known = F.broadcast(templates.where(F.col("size") == size))
        return word_grams(texts, keys, [size]).join(known, F.col("hash") == F.col("template_hash"), how)

    # The first run of each text stays as its marker, so texts without a hit remain.
    phrase_hits = looked_up(PHRASE_RUN, "left").where("template is not null or coalesce(pos, 0) = 0")
    hits = phrase_hits.select(*columns).unionByName(looked_up(PASSAGE_RUN, "inner").select(*columns)).distinct()
    votes = hits.groupBy(*keys, "n_words", "template", "label", "size", "runs", "diagonal").agg(F.count("*").alias("votes"), F.min("pos").alias("first"), (F.max("pos") + F.first("size") - 1).alias("last"))

    phrase = F.col("size") == PHRASE_RUN
    along = Window.partitionBy(*keys, "template").orderBy("diagonal")
    apart = F.coalesce(phrase | (F.col("diagonal") - F.lag("diagonal").over(along) > drift), F.lit(True))
    merged = votes.withColumn("new", apart.cast("int")).withColumn("group", F.sum("new").over(along))
    spans = merged.groupBy(*keys, "n_words", "template", "label", "size", "runs", "group").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    whole = F.when(phrase, F.col("votes") == F.col("runs")).otherwise((share >= min_share) & (F.col("last") - F.col("first") < 1.5 * (F.col("runs") + F.col("size"))))
    span = F.when(F.col("template").isNotNull() & whole, F.struct("label", phrase.alias("phrase"), "first", "last", share.alias("share")))
    return spans.groupBy(*keys, "n_words").agg(F.collect_list(span).alias("spans")).select("doc_id", "n_words", "spans")
