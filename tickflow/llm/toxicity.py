"""Toxicity scores from a counterfactual-regularised linear classifier.

Features are the distinct words of a text and the first bytes of its words. Besides the
labelled texts, fitting sees each text that names a group of people once more with another
group's name in its place, and penalises any change of score between the two: naming a group
must not make a text toxic. An L1 penalty keeps the weights few, so long harmless texts do not
add up to a high score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.hashing import ALPHANUMERIC, hash_words, text_bytes, text_slices
from tickflow.llm.samples import labelled_sample

BUCKETS = 1 << 22
#: Whole words, and the first 4 and 5 bytes of words.
PARTS = (0, 4, 5)
#: Names of groups of people; a term is swapped for the next one of its line.
IDENTITY_TERMS = [
    "women men",
    "woman man",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino arab",
    "gay lesbian bisexual straight transgender",
    "immigrants refugees citizens",
    "disabled deaf blind",
    "frauen männer",
    "femmes hommes",
    "mujeres hombres",
]
_NEXT = {a: b for line in IDENTITY_TERMS for a, b in zip(line.split(), line.split()[1:] + line.split()[:1], strict=True)}
_TERM = re.compile(rf"\b(?:{'|'.join(_NEXT)})\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with every group name replaced by another of its kind."""
    return _TERM.sub(lambda m: _NEXT[m[0].lower()], text)


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    parts, bounds = hash_words(*text_bytes(column), ALPHANUMERIC, PARTS)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(np.concatenate([part[a:b] % np.uint64(BUCKETS) for part in parts])).astype(np.int32)


@dataclass
class ToxicityModel:
    """The buckets with a weight, in order, their weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _sparse(rows: list[np.ndarray], keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and positions in ``keep`` of the features that are kept."""
    spots = []
    for row in rows:
        spot = np.minimum(np.searchsorted(keep, row), len(keep) - 1)
        spots.append(spot[keep[spot] == row])
    return np.repeat(np.arange(len(rows)), [len(s) for s in spots]), np.concatenate([np.zeros(0, np.int64), *spots])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 6000, features: int = 4096, penalty: float = 2e-4, fairness: float = 1.0, steps: int = 400) -> ToxicityModel:
    """Fit on up to ``rows`` labelled documents of each class (a bounded sample; see ``labelled_sample``).

    The ``features`` buckets whose frequencies differ most between the classes are kept.
    Without documents of both classes the model gives the share of toxic ones everywhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text.as_py() or "" for text in batch.column("text")]
            others = [swap_identities(text) for text in texts]
            swapped = [row if text != other else None for text, other, row in zip(texts, others, _features(pa.array(others, pa.string())), strict=True)]
            both = [pa.array(rows, pa.list_(pa.int32())) for rows in (list(_features(batch.column("text"))), swapped)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *both], ["label", "features", "swapped"])

    sample = labelled_sample(docs, labels, F.col(label), rows).select("label", "text")
    table = sample.mapInArrow(run, "label int, features array<int>, swapped array<int>").toArrow()
    y = table["label"].to_numpy().astype(float)
    texts = [x.values.to_numpy() for chunk in table["features"].chunks for x in chunk]
    swapped = [x.values.to_numpy() if x.is_valid else text for x, text in zip((x for chunk in table["swapped"].chunks for x in chunk), texts, strict=True)]
    share = (y.sum() + 0.5) / (len(y) + 1)
    nothing = ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return nothing

    (ids, hits), (bad_ids, bad_hits) = (np.unique(np.concatenate(rows), return_counts=True) for rows in (texts, [t for t, toxic in zip(texts, y, strict=True) if toxic]))
    bad = np.zeros(len(ids))
    bad[np.searchsorted(ids, bad_ids)] = bad_hits
    p = hits / len(y)
    contrast = np.abs(bad / y.sum() - (hits - bad) / (len(y) - y.sum())) / np.sqrt(np.maximum(p * (1 - p), 1e-6))
    contrast[hits < 3] = 0
    best = np.argsort(-contrast, kind="stable")[:features]
    keep = np.sort(ids[best[contrast[best] > 0]])
    if not len(keep):
        return nothing

    row, column = _sparse(texts, keep)
    differ = lambda a, b: a[:0] if a is b else np.setdiff1d(a, b, assume_unique=True)
    gained = _sparse([differ(b, a) for a, b in zip(texts, swapped, strict=True)], keep)
    lost = _sparse([differ(a, b) for a, b in zip(texts, swapped, strict=True)], keep)
    swap_row, swap_column = (np.concatenate(x) for x in zip(gained, lost, strict=True))
    sign = np.repeat([1.0, -1.0], [len(gained[0]), len(lost[0])])

    n, k = len(y), len(keep)
    sums = lambda rows, values: np.bincount(rows, values, minlength=n)
    slopes = lambda columns, values: np.bincount(columns, values, minlength=k)
    # Each weight has its own step length: a bound on its curvature from the features it shares rows with.
    length, swaps = sums(row, None) + 1.0, sums(swap_row, None)
    curve = (slopes(column, length[row] / 4) + slopes(swap_column, 2 * fairness * swaps[swap_row])) / n + 1e-9
    w, b, v, c, speed = np.zeros(k), nothing.bias, np.zeros(k), nothing.bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(sums(row, v[column]) + c, -30, 30))) - y
        change = sums(swap_row, sign * v[swap_column])
        step = v - (slopes(column, error[row]) + slopes(swap_column, 2 * fairness * sign * change[swap_row])) / n / curve
        new = np.sign(step) * np.maximum(np.abs(step) - penalty / curve, 0)
        new_b = c - error.mean() / (length.mean() / 4)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        v, c = new + (speed - 1) / faster * (new - w), new_b + (speed - 1) / faster * (new_b - b)
        w, b, speed = new, new_b, faster
    used = np.flatnonzero(w)
    return ToxicityModel(keep[used], w[used], float(b))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every whole text.

    A null or empty text gets the score of a text without any known word. Repeated rows are
    scored each; other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS, np.float32)
        weights[model.buckets] = model.weights
        for batch in text_slices(batches):
            parts, bounds = hash_words(*text_bytes(batch.column("text")), ALPHANUMERIC, PARTS)
            rows = np.repeat(np.arange(batch.num_rows, dtype=np.int64), np.diff(bounds))
            found = []
            for part in parts:
                bucket = (part % np.uint64(BUCKETS)).astype(np.int64)
                used = np.flatnonzero(weights[bucket])
                found.append(rows[used] * BUCKETS + bucket[used])
            once = np.unique(np.concatenate(found))
            total = np.bincount(once // BUCKETS, weights[once % BUCKETS], minlength=batch.num_rows) + model.bias
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts dealt by a checksum of its id; false without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))
