"""Text quality from ordinal cumulative-link regression on graded ratings.

One weight vector over hashed text features is shared by all grades; ordered thresholds cut the
line it projects texts on. A text's grade distribution follows, hence its expected grade and the
probability of reaching a wanted grade, by which texts are selected.

Features are shares of a text's words: whole words, word ends of two bytes, and words that
repeat the word before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.hashing import WHITE_SPACE, byte_table, hash_words, text_bytes, text_slices
from tickflow.llm.samples import labelled_sample

BUCKETS = 1 << 16
PARTS = (0, -2)
_CASED = byte_table(WHITE_SPACE, fold_case=False)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of every feature; values of one row and kind sum to at most 1."""
    parts, bounds = hash_words(*text_bytes(column), _CASED, PARTS)
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    share = 1 / np.maximum(counts, 1)[row]
    words = parts[0]
    again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1])) + 1
    bucket = np.concatenate([*[(p % np.uint64(BUCKETS - 1)).astype(np.int64) + 1 for p in parts], np.zeros(len(again), np.int64)])
    rows = np.concatenate([*[row] * len(parts), row[again]])
    return rows, bucket, np.concatenate([*[share] * len(parts), share[again]])


@dataclass
class QualityModel:
    """Weights by bucket, and the thresholds between neighbouring grades in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, ratings: DataFrame, grade: Column, rows: int = 2500, steps: int = 200, decay: float = 1e-5) -> QualityModel:
    """Fit on up to ``rows`` rated documents of each grade (a bounded sample; see ``labelled_sample``).

    ``grade`` is an expression over ``ratings`` giving 0, 1, 2, ...; rows where it is null don't
    count. With fewer than two grades every text gets the only grade, or 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, bucket, value = _features(batch.column("text"))
            key, where = np.unique(row * BUCKETS + bucket, return_inverse=True)
            value = np.bincount(where, value, minlength=len(key)).astype(np.float32)
            cuts = pa.array(np.searchsorted(key // BUCKETS, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in ((key % BUCKETS).astype(np.int32), value)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *lists], ["label", "buckets", "shares"])

    sample = labelled_sample(docs, ratings, grade, rows).select("label", "text")
    table = sample.mapInArrow(run, "label int, buckets array<int>, shares array<float>").toArrow().combine_chunks()
    y = table["label"].to_numpy().astype(int)
    grades = int(y.max()) + 1 if len(y) else 1
    if grades < 2 or len(np.unique(y)) < 2:
        return QualityModel(np.zeros(BUCKETS), np.full(grades - 1, -30.0))
    counts = np.concatenate([c.value_lengths().to_numpy() for c in table["buckets"].chunks])
    row = np.repeat(np.arange(len(y)), counts)
    flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in table[name].chunks])
    bucket, share = flat("buckets"), flat("shares")

    # P(grade > k) = sigmoid(text - threshold k). Adam on the mean log likelihood; the gaps between thresholds stay positive as exponentials.
    w, first, gaps = np.zeros(BUCKETS), np.zeros(1), np.zeros(grades - 2)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (w, first, gaps)]
    weight = 1 / np.bincount(y, minlength=grades)[y]
    weight /= weight.sum()
    for t in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([first, np.exp(gaps)]))
        above = np.hstack([np.ones((len(y), 1)), _sigmoid(np.bincount(row, w[bucket] * share, minlength=len(y))[:, None] - thresholds), np.zeros((len(y), 1))])
        each = np.arange(len(y))
        chance = np.maximum(above[each, y] - above[each, y + 1], 1e-9)
        density = above * (1 - above)
        by_text = -weight * (density[each, y] - density[each, y + 1]) / chance
        by_threshold = np.array([(weight / chance * (density[:, k] * (y == k) - density[:, k] * (y == k - 1))).sum() for k in range(1, grades)])
        tail = np.cumsum(by_threshold[::-1])[::-1]
        slopes = np.bincount(bucket, by_text[row] * share, minlength=BUCKETS) + decay * w, tail[:1], tail[1:] * np.exp(gaps)
        for x, slope, (mean, square), rate in zip((w, first, gaps), slopes, state, (0.3, 0.05, 0.05), strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return QualityModel(w, np.cumsum(np.concatenate([first, np.exp(gaps)])))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``reach``: the probabilities of grade 1, 2, ... or better, for every whole text.

    A null or empty text has no features and is judged by the thresholds alone. Repeated rows
    are scored each; other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, bucket, value = _features(batch.column("text"))
            text = np.bincount(row, model.weights[bucket] * value, minlength=batch.num_rows)
            above = _sigmoid(text[:, None] - model.thresholds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(list(above), pa.list_(pa.float64()))], ["doc_id", "expected_grade", "reach"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, expected_grade double, reach array<double>")
