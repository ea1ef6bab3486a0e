"""Word hashes of whole Arrow string columns, without a Python object per word.

Every word gets a 64-bit polynomial hash over its bytes, taken from running sums, so the
cost is a handful of NumPy passes over the text. Words never span two texts. Long columns
are worked through in blocks cut at word boundaries, so memory follows the block, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_GRAM = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A random non-zero number per byte, 0 for separators; ``A-Z`` share those of ``a-z`` when case is folded."""
    table = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Words of everything but ASCII white space, and words of ASCII letters, digits and all non-ASCII characters.
SPACED = byte_table(WHITE_SPACE)
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


_UP, _DOWN = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(lengths.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; nulls are empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED, parts: tuple[int, ...] = (0,)) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words in order, and ``len(offsets)`` bounds of each text's words among them.

    There is one array of hashes for each of ``parts``: 0 stands for whole words, ``n`` for
    their first and ``-n`` for their last ``n`` bytes.
    """
    hashes, starts_of = [[] for _ in parts], []
    at = 0
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):  # cut where a word ends, however long that word is
            tail = np.flatnonzero((table[data[at:end]] == 0) | breaks[at:end])
            cut = at + int(tail[-1]) if len(tail) else at
            if cut > at:
                end = cut
            else:
                while end < len(data) and table[data[end]] and not breaks[end]:
                    end += 1
        values = table[data[at:end]]
        word = values != 0
        first = word.copy()
        first[1:] &= ~word[:-1] | breaks[at + 1 : end]
        last = word.copy()
        last[:-1] &= ~word[1:] | breaks[at + 1 : end]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = (_UP, _DOWN) if end - at <= BLOCK else (_powers(_BASE, end - at), _powers(_INVERSE, end - at))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: end - at])])
        for part, found in zip(parts, hashes, strict=True):
            a = np.maximum(starts, ends + part) if part < 0 else starts
            b = np.minimum(ends, starts + part) if part > 0 else ends
            found.append(mix((sums[b] - sums[a]) * down[a] + np.uint64(part % 64)))
        starts_of.append(starts + at)
        at = end
    if not starts_of:
        return [np.zeros(0, np.uint64) for _ in parts], np.zeros(len(offsets), np.int64)
    return [np.concatenate(found) for found in hashes], np.searchsorted(np.concatenate(starts_of), offsets)


def shingle_sets(column: pa.Array, width: int = 5, table: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    data, offsets = text_bytes(column)
    (words,), bounds = hash_words(data, offsets, table)
    grams = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for j in range(width):
        grams += words[j : j + len(grams)] * _GRAM[j]
    grams = mix(grams)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(grams[a : b - width + 1])
        elif b > a:
            short = words[a:b]
            yield mix((short * _GRAM[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
