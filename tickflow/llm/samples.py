"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``rows`` documents of each label value in the sample's order.

    The order is a hash of the id, so the choice does not follow the data's order and is the
    same on every run. The ids are at most ``rows`` per class, hence the broadcast. More than
    ``MAX_CLASSES`` label values are an error, as they are no classes.
    """
    classes = labels.select(F.col("doc_id").alias("sample_id"), label.cast("int").alias("label")).where("label is not null and sample_id is not null")
    values = [r.label for r in classes.select("label").distinct().orderBy("label").limit(MAX_CLASSES + 1).collect()]
    if len(values) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} values")
    chosen = None
    for value in values:
        part = classes.where(F.col("label") == value).orderBy(F.xxhash64("sample_id"), "sample_id").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        chosen = classes.limit(0)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("sample_id")).drop("sample_id")
