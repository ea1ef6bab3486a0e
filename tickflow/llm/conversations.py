"""Repairing the structure of conversations at the least cost.

A conversation in order is an optional system turn, then pairs of a user's and an assistant's turn. Turns
may be kept, given another speaker, deleted, or added without text. What is cheapest depends only
on each turn's speaker and fault, one letter a turn: the conversation's signature.

Signatures share endings. The automaton of all signatures, minimised from the end, has one node for each
distinct ending, and a node's cheapest repair in each state of the grammar is worked out once for all
conversations that end so. Signatures are sorted from their last letter, which brings equal endings
together; a task then holds only the nodes of the signature that it reads. A node names just the
first edit of its best repair: the rest is that of the node which the edit leads to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickflow.llm.scratch import Scratch

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 60
# What a repaired conversation ends with so far: nothing, or the turn of one speaker.
START, SYSTEM, USER, ASSISTANT = range(4)
#: After each state, the state that a changed or added turn leads to; only a kept turn can be the system's.
NEXT = (USER, USER, ASSISTANT, USER)
COMPLETE = (START, ASSISTANT)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: For each state the cost of the cheapest repair from here to the end, beyond the least of the four, and its first edit.
Node = tuple[tuple[int, str], ...]


def _node(repairs: list[tuple[int, str]]) -> tuple[int, Node]:
    """The least cost and the node, after trying to add turns; a pair is all that can be missing in one place."""
    for _ in range(2):
        for state in range(4):
            repairs[state] = min(repairs[state], (INSERT + repairs[NEXT[state]][0], "I"))
    least = min(cost for cost, _ in repairs)
    return least, tuple((cost - least, edit) for cost, edit in repairs)


def end_node() -> tuple[int, Node]:
    """The node of the empty ending."""
    return _node([(0, "") if state in COMPLETE else (NEVER, "") for state in range(4)])


@lru_cache(maxsize=None)
def node_before(letter: str, after: Node) -> tuple[int, Node]:
    """What ``letter`` before ``after`` adds to the cost, and the node that reads it.

    Of repairs that cost the same, that with the edits least in ASCII wins; as all edits possible in a state differ, the
    first one decides. Costs of one node's states differ by a few edits at most, so equal nodes abound and are kept once.
    """
    repairs = []
    for state in range(4):
        edits = [(DELETE + after[state][0], "D")]
        if letter != "-":
            cut = TRUNCATED if letter.isupper() else 0
            edits.append((cut + REROLE + after[NEXT[state]][0], "R"))
            speaker = SPEAKERS.get(letter.lower())
            if speaker == NEXT[state] or (speaker == SYSTEM and state == START):
                edits.append((cut + after[speaker][0], "K"))
        repairs.append(min(edits))
    return _node(repairs)


def _walk(backwards: str, nodes: list[tuple[int, Node]]) -> str:
    """The edits of the cheapest repair; ``nodes[k]`` reads the last ``k`` letters of the signature."""
    audit, state, left = [], START, len(backwards)
    while edit := nodes[left][1][state][1]:
        audit.append(edit)
        if edit != "I":
            left -= 1
        if edit != "D":
            state = SYSTEM if edit == "K" and backwards[left] in "sS" else NEXT[state]
    return "".join(audit)


def cheapest_repairs(signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for each signature, given from its last letter to its first. Sorted ones share the most work."""
    nodes, last = [end_node()], ""
    for backwards in signatures:
        shared = len(commonprefix([last, backwards]))
        del nodes[shared + 1 :]
        for letter in backwards[shared:]:
            cost, node = node_before(letter, nodes[-1][1])
            nodes.append((nodes[-1][0] + cost, node))
        last = backwards
        yield nodes[-1][0] + nodes[-1][1][START][0], _walk(backwards, nodes)


def edit_turns(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Repaired turns ``(conv_id, place, role, text)`` from such turns in order, each conversation's after its edits.

    The edits come as the text of a row with place 0. Nothing but the current turn and the edits is held.
    """
    for conv_id, rows in groupby(turns, key=lambda row: row[0]):
        state, place = START, 0
        for edit in next(rows)[3]:
            role, text = next(rows)[2:] if edit != "I" else (None, "")
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES[NEXT[state]]
            state, place = SPEAKERS[role[0]], place + 1
            yield conv_id, place, role, text


def mark_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation, ``fault`` and ``letter`` of the signature.

    Turns follow ``turn`` (nulls first), then role and text. A turn's first fault counts: ``blank`` without
    a character that isn't ASCII white space, ``duplicate`` if role and text came before,
    ``truncated`` if the last such character is none of ``.!?``. Letters: the role's initial (``x`` if
    that isn't one of s, u and a), in upper case if truncated; ``-`` for blank and duplicate turns.
    Null roles and texts count as empty; turns without a ``conv_id`` are one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    # A digest stands for the text, so that sorting for repeats never compares long texts.
    rows = rows.withColumn("place", place).withColumn("digest", F.sha2("text", 256))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(end == "", "blank").when(copy, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return rows.withColumn("fault", fault).select("conv_id", "turn", "place", "role", "text", "fault", letter.alias("letter"))


def _summaries(marked: DataFrame) -> DataFrame:
    """One row per conversation: its counts, and its signature from the last letter to the first."""
    before = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(before), F.substring("role", 1, 1))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))
    rows = marked.select("conv_id", "turn", "place", "fault", "letter", (~pair.isin("su", "ua", "au")).alias("illegal"), new_turn.alias("new_turn"))
    letters = F.array_sort(F.collect_list(F.struct((-F.col("place")).alias("back"), "letter")))
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("backwards"),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _map_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """``function`` over all rows of a partition as tuples; its tuples become rows of ``schema``."""
    fields = df.sparkSession.createDataFrame([], schema).schema.fields
    types = pa.schema([(field.name, to_arrow_type(field.dataType)) for field in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(function(_rows(batches)), 256):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=types)

    return df.mapInArrow(run, schema)


def _with_repairs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Append cost and edits to rows that end with the signature, reading each row once."""
    held = []

    def signatures() -> Iterator[str]:
        for row in rows:
            held.append(row)
            yield row[-1]

    for repair in cheapest_repairs(signatures()):
        yield (*held.pop()[:-1], *repair)


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        digest, gap = hashlib.sha256(), ""
        for _, _, role, text in turns:
            digest.update(f"{gap}{role}:{text}".encode())
            gap = "\n"
        yield conv_id, digest.hexdigest()


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with a row per conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out, and ``mark_faults`` states the
    rules for order, nulls and repeats. Keeping a turn is free, another speaker costs 3, deleting 4, a new
    turn without text 3, and a truncated turn that stays 3 more; blank and duplicate turns are always deleted.

    Report: ``conv_id``, ``gaps`` (turn numbers missing between the least and the greatest), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose speakers can't follow each other), ``cost``, ``audit`` (the initials of the
    edits in order). Repaired turns: ``conv_id``, ``place`` from 1, ``role``, ``text``; a conversation's turns
    follow each other in one partition. One task reads a conversation turn by turn, so a very
    long one takes time but no memory beyond a few letters a turn.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    marked = scratch.save(mark_faults(turns), "marked")
    summaries = scratch.save(_summaries(marked), "summaries")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    # Conversations with a very common signature are dealt over several tasks by their ids.
    ordered = summaries.repartitionByRange("backwards", F.xxhash64("conv_id")).sortWithinPartitions("backwards")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    report = _map_rows(ordered, _with_repairs, f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, cost long, audit string")
    report = scratch.save(report, "report")
    audits = report.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = audits.unionByName(marked.select("conv_id", "place", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return report, _map_rows(both, edit_turns, f"conv_id {id_type}, place int, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines ``role:text``, from turns as ``repair`` returns them."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return _map_rows(repaired, _digests, f"conv_id {id_type}, sha256 string")
