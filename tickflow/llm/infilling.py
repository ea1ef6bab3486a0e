"""Fill-in-the-middle: texts rearranged so that a model learns to write what is missing between two parts.

A text is cut twice, at the start of a character, word or line, into prefix, middle and suffix, and
the middle goes last. Both cuts are drawn as numbers of units. To find their places, every byte of the
text gets a class that says what starts there, and a wavelet matrix over the classes counts how many
units start before any place. The parts are slices of the text that the task received, not copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.hashing import WHITE_SPACE, text_bytes, text_slices
from tickflow.llm.wavelets import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of bytes: what starts there. A character goes on in class 0.
INSIDE, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
#: The classes at which a unit of each kind starts.
UNITS = {
    "character": (CHARACTER, WORD, LINE, LINE_AND_WORD),
    "word": (WORD, LINE_AND_WORD),
    "line": (LINE, LINE_AND_WORD),
}


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of the UTF-8 texts that ``offsets`` delimit."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    blank = np.isin(data, np.frombuffer(WHITE_SPACE, np.uint8))
    word, line = ~blank, np.zeros(len(data), bool)
    word[1:] &= blank[:-1]
    line[1:] = data[:-1] == 10
    word[starts], line[starts] = ~blank[starts], True
    return np.where((data & 0xC0) == 0x80, INSIDE, CHARACTER + word + 2 * line).astype(np.uint8)


def _parts(batches: Iterator[pa.RecordBatch], unit: str) -> Iterator[pa.RecordBatch]:
    symbols = UNITS[unit]
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        classes = WaveletMatrix(byte_classes(data, offsets), 3)
        start, end = offsets[:-1], offsets[1:]
        before = classes.count(symbols, start)
        n = classes.count(symbols, end) - before
        draws = [batch.column(c).to_numpy(zero_copy_only=False) % (n + 1) for c in ("draw_a", "draw_b")]
        cuts, sizes = [], []
        for units in (np.minimum(*draws), np.maximum(*draws)):
            # What stands before the first unit belongs to it.
            cuts.append(np.where(units == 0, start, classes.select(symbols, before + units, start, end)))
        bounds = np.stack([start, *cuts], axis=1).ravel()
        for a, b in ((start, cuts[0]), (cuts[0], cuts[1])):
            sizes.append(classes.count(UNITS["character"], b) - classes.count(UNITS["character"], a))
        texts = pa.Array.from_buffers(pa.large_string(), len(bounds), [None, pa.py_buffer(np.append(bounds, offsets[-1])), pa.py_buffer(data)])
        parts = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bounds) + 1, 3, dtype=np.int32)), texts.cast(pa.string()))
        rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("text", "draw_a", "draw_b")]
        names = [name for name in batch.schema.names if name not in ("text", "draw_a", "draw_b")]
        yield pa.RecordBatch.from_arrays([*rest, parts, pa.array(n), *map(pa.array, sizes)], [*names, "parts", "n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``doc_id``, ``n`` (units in the text), ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    Of all texts, ``percent`` hundredths are rearranged: ``psm`` puts the prefix first, ``spm``
    (``suffix_first`` hundredths of those) the suffix. Others stay ``plain``, without character
    counts; so do empty and null texts, whose output is empty, and texts that hold a marker
    themselves. ``unit`` is ``character``, ``word`` or ``line``; cuts fall where one starts or at an end of
    the text. What is drawn depends on ``seed`` and ``doc_id`` alone, so every run gives the same
    result, and rows that repeat an id share their draws. Other columns are left out.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit!r}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    drawn = docs.select("doc_id", "text", draw(0).alias("draw_a"), draw(1).alias("draw_b"), draw(2).alias("use"), draw(3).alias("order"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    cut = drawn.mapInArrow(
        lambda batches: _parts(batches, unit),
        f"doc_id {id_type}, use long, order long, parts array<string>, n long, prefix_chars long, middle_chars long",
    )
    text = F.concat(*[F.get("parts", F.lit(i)) for i in range(3)])
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (F.col("use") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("order") % 100 < suffix_first, "spm").otherwise("psm")
    formed = cut.select("doc_id", "n", form.alias("form"), "prefix_chars", "middle_chars", "parts")
    told = lambda column: F.when(F.col("form") != "plain", F.col(column)).alias(column)
    return formed.select("doc_id", "n", "form", told("prefix_chars"), told("middle_chars"), arranged(F.col("form"), F.col("parts")).alias("output"))


def arranged(form: Column, parts: Column) -> Column:
    """Prefix, middle and suffix in the order of ``form``, each but in ``plain`` after its marker."""
    prefix, middle, suffix = (F.get(parts, F.lit(i)) for i in range(3))
    return (
        F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(prefix, middle, suffix))
    )


def restored(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
