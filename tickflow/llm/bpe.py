"""Byte-level BPE encoding and decoding of whole document columns.

The merges are compiled into a finite-state transducer whose states are tokens: it may go from
one token to the next if the merges leave the two as neighbours, and exactly one way through a
piece keeps to that. What it reads at each step is the longest token that the bytes ahead begin
with; the arc for it leads to the longest beginning of that token which may follow the last one.
Arcs are made deterministic when a text first needs them. A token is certain only when the bytes
after it could be read too: at a dead end the last one is taken back for a shorter one, and since
a position's tokens are unique, each position is a dead end at most once.

Decoding streams: a small UTF-8 state machine holds back the bytes of an unfinished character.
"""

from __future__ import annotations

import base64
import gc
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickflow.llm.hashing import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Arcs that a transducer keeps before it starts anew, and pieces in each of its two generations of them.
MAX_ARCS, MAX_PIECES = 300_000, 100_000
#: Characters that are split at a time.
WINDOW = 1 << 18


def parse_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines ``<base64 token> <rank>`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Pieces(dict):
    """Packed token ids by piece of text; asks the transducer for a piece it lacks.

    When it is full, its pieces become the older generation, from which those still in use come back.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece) or self.encode(piece)
        if len(piece) < 64:
            if len(self) >= MAX_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


class Transducer:
    """Encodes pieces of text; see the module's description."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Ranks of all tokens, and -1 for what only begins one.
        self.begins = {token[:n]: -1 for token in ranks for n in range(1, len(token))} | ranks
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.less: dict[int, int] = {}
        self.arcs: dict[int, int] = {}
        self.pieces = Pieces(self.piece)

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self.halves:
            data, ranks = self.tokens[token], self.ranks
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:  # join the neighbours of lowest rank, as BPE is defined
                at = min(range(len(parts) - 1), key=lambda i: (ranks.get(parts[i] + parts[i + 1], len(ranks)), i))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merges leave the two tokens as neighbours.

        Merges are undone from the latest to the earliest. If the parts that then touch could
        have merged before the merge undone last, they would have, and the two tokens never were.
        """
        a, b, before = left, right, len(self.ranks)
        while True:
            joined = self.ranks.get(self.tokens[a] + self.tokens[b])
            if joined is not None and joined < before:
                return False
            undo_a, undo_b = self._last_merge(a), self._last_merge(b)
            if undo_a and (a > b or not undo_b):
                a, before = undo_a[1], a
            elif undo_b:  # of equal merges the left one comes first, so it may still beat this one
                b, before = undo_b[0], b + 1
            else:
                return True

    def _shorter(self, token: int) -> int:
        """The next shorter token that this one begins with, or -1."""
        if (shorter := self.less.get(token)) is None:
            data, n = self.tokens[token], len(self.tokens[token]) - 1
            while n and self.begins[data[:n]] < 0:
                n -= 1
            self.less[token] = shorter = self.begins[data[:n]] if n else -1
        return shorter

    def _arc(self, last: int, ahead: int) -> int:
        """Make the arc from ``last`` for the token ``ahead``: its longest beginning that may follow, or -1."""
        token = ahead
        if ahead >= 0 and last >= 0 and not self._fits(last, ahead):
            shorter = self._shorter(ahead)
            token = self.arcs.get(last << 32 | shorter)
            if token is None:
                token = self._arc(last, shorter)
        if len(self.arcs) >= MAX_ARCS:
            self.arcs.clear()
        self.arcs[last << 32 | ahead] = token
        return token

    def piece(self, text: str) -> bytes:
        """The token ids of one piece, packed."""
        data = text.encode()
        if (whole := self.ranks.get(data)) is not None:
            return array("I", (whole,)).tobytes()
        begins, arcs, tokens, size = self.begins.get, self.arcs.get, self.tokens, len(data)
        ids, dead, last, at = array("I"), set(), -1, 0
        while at < size:
            ahead, end = -1, at + 1
            while end <= size and (rank := begins(data[at:end])) is not None:
                if rank >= 0:
                    ahead = rank
                end += 1
            if (token := arcs(last << 32 | ahead)) is None:
                token = self._arc(last, ahead)
            while token < 0 or at + len(tokens[token]) in dead:
                if token < 0:  # nothing may follow the last token, so that gives way to a shorter one
                    dead.add(at)
                    token = ids.pop()
                    at -= len(tokens[token])
                    last = ids[-1] if ids else -1
                token = self._arc(last, self._shorter(token))
            ids.append(token)
            last, at = token, at + len(tokens[token])
        return ids.tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """The packed token ids of a text, a window of it at a time."""
        at, size = 0, WINDOW
        while at < len(text):
            pieces = self.pattern.findall(text, at, at + size)
            if at + size < len(text):
                if len(pieces) < 3:  # one piece fills the window
                    size *= 2
                    continue
                del pieces[-2:]  # what follows the window may change these
            yield b"".join(map(self.pieces.__getitem__, pieces))
            at, size = at + sum(map(len, pieces)), WINDOW


class Utf8Stream:
    """Turns a stream of bytes into text, keeping an unfinished character for the next call."""

    def __init__(self) -> None:
        self.held = b""

    def push(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:  # the first byte of a character tells how many belong to it
                if (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4) > back:
                    cut -= back
                break
            if lead < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode(errors="replace")

    def finish(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode(errors="replace")


def _rank_lines(rank_file: str) -> tuple[bytes, ...]:
    """The vocabulary, read once where the job is planned; its size does not follow the data."""
    with open(rank_file, "rb") as lines:
        return tuple(lines.read().splitlines())


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


@contextmanager
def _spared(made: Transducer | dict) -> Iterator[None]:
    """Keep collections from walking a vocabulary, and give its memory back: Spark keeps the process for other jobs' tasks."""
    thresholds = gc.get_threshold()
    gc.freeze()
    gc.set_threshold(200_000, 50, 1000)
    try:
        yield
    finally:
        (made if isinstance(made, dict) else vars(made)).clear()
        gc.set_threshold(*thresholds)
        gc.unfreeze()
        pa.default_memory_pool().release_unused()


def _encoded(batches: Iterator[pa.RecordBatch], transducer: Transducer) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        tokens = [b"".join(transducer.encode(text.as_py() or "")) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "tokens"):
        texts = []
        for packed in batch.column("tokens"):
            ids, stream = array("I", packed.as_py() or b""), Utf8Stream()
            parts = [stream.push(b"".join(map(vocabulary.__getitem__, ids[at : at + WINDOW]))) for at in range(0, len(ids), WINDOW)]
            texts.append("".join([*parts, stream.finish()]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tokens"), pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``tokens`` of every whole text: its token ids as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. A null or empty text has no tokens (zero bytes). Rows that
    repeat are encoded each; columns other than ``doc_id`` and ``text`` are left out.
    """
    lines = _rank_lines(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(parse_ranks(list(lines)), pattern)
        with _spared(transducer):
            yield from _encoded(batches, transducer)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {_id_type(docs)}, tokens binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``tokens`` and the ``text`` they stand for; bytes that are no UTF-8 become U+FFFD.

    Null tokens give an empty text.
    """
    lines = _rank_lines(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = {rank: token for token, rank in parse_ranks(list(lines)).items()}
        with _spared(vocabulary):
            yield from _decoded(batches, vocabulary)

    return encoded.select("doc_id", "tokens").mapInArrow(run, f"doc_id {_id_type(encoded)}, tokens binary, text string")


def round_trip(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encode`` followed by ``decode`` in one pass, so each task needs a single Python process."""
    lines = _rank_lines(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(parse_ranks(list(lines)), pattern)
        with _spared(transducer):
            yield from _decoded(_encoded(batches, transducer), transducer.tokens)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {_id_type(docs)}, tokens binary, text string")
