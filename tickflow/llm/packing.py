"""Sharding by best-fit-decreasing bin packing: few shards of a fixed capacity, or near-equal shards of a given number.

Equal texts form a group that stays together. Groups would be too many to pack one by one, so only
those of a noticeable size are packed by themselves; the rest are gathered by hash into parcels of
about ``1 / GRAIN`` of a shard, which are packed like groups. What is packed is thus at most a few
``GRAIN`` items a shard, however many documents there are. A group that takes up a large part of a
shard or more is cut into pieces by document id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.scratch import Scratch

#: Parcels a shard, and the share of a shard from which a group is packed by itself.
GRAIN = 128
#: Pieces a shard into which a group larger than half a shard is cut.
PIECES = 16
#: Documents numbered in one task.
BLOCK_ROWS = 200_000


@dataclass(slots=True)
class _Node:
    room: int
    shard: int
    weight: float
    left: _Node | None = None
    right: _Node | None = None


class RoomTree:
    """Shards by the room left in them: a search tree that random weights keep balanced."""

    def __init__(self) -> None:
        self.root: _Node | None = None
        self.draw = Random(0)

    def _split(self, node: _Node | None, room: int) -> tuple[_Node | None, _Node | None]:
        """Nodes with less than ``room``, and the others."""
        if node is None:
            return None, None
        if node.room < room:
            node.right, rest = self._split(node.right, room)
            return node, rest
        less, node.left = self._split(node.left, room)
        return less, node

    def _join(self, low: _Node | None, high: _Node | None) -> _Node | None:
        if low is None or high is None:
            return low or high
        if low.weight > high.weight:
            low.right = self._join(low.right, high)
            return low
        high.left = self._join(low, high.left)
        return high

    def add(self, room: int, shard: int) -> None:
        less, rest = self._split(self.root, room)
        self.root = self._join(self._join(less, _Node(room, shard, self.draw.random())), rest)

    def _take(self, tree: _Node, tightest: bool) -> tuple[_Node, _Node | None]:
        """The shard with the least or the most room in ``tree``, and the tree without it."""
        ahead, behind = ("left", "right") if tightest else ("right", "left")
        above, node = None, tree
        while getattr(node, ahead) is not None:
            above, node = node, getattr(node, ahead)
        if above is None:
            return node, getattr(node, behind)
        setattr(above, ahead, getattr(node, behind))
        return node, tree

    def take_tightest(self, size: int) -> _Node | None:
        """Remove and return the shard with the least room that still holds ``size``; None if none does."""
        less, fits = self._split(self.root, size)
        node = None
        if fits is not None:
            node, fits = self._take(fits, tightest=True)
        self.root = self._join(less, fits)
        return node

    def take_roomiest(self) -> _Node:
        """Remove and return the shard with the most room."""
        node, self.root = self._take(self.root, tightest=False)
        return node


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The shard of each size, sizes given in falling order, and the number of shards opened.

    A size above the capacity gets a shard of its own.
    """
    tree, shards, opened = RoomTree(), [], 0
    for size in sizes:
        node = tree.take_tightest(size)
        if node is None:
            node = _Node(max(capacity, size), opened, 0.0)
            opened += 1
        shards.append(node.shard)
        tree.add(node.room - size, node.shard)
    return shards, opened


def near_equal(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, in falling order, when ``shards`` shards are to be as equal as their items allow.

    Sizes above the mean of what is left get a shard of their own. The others go where they fit best
    below the mean; the last small ones, which fit nowhere any more, go where most room is left.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    tree, chosen = RoomTree(), list(range(alone))
    for shard in range(alone, shards):
        tree.add(-(-left // (shards - alone)), shard)
    for size in sizes[alone:]:
        node = tree.take_tightest(size) or tree.take_roomiest()
        chosen.append(node.shard)
        tree.add(node.room - size, node.shard)
    return chosen


def _numbered(rows: DataFrame, order: list[Column], total: int, scratch: Scratch) -> DataFrame:
    """``slot``, the row's number from 0 in its shard: numbers within blocks by hash, plus the rows of earlier blocks."""
    blocks = -(-total // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.lit(7), *order), F.lit(blocks)))
    sizes = rows.groupBy(F.col("shard").alias("of_shard"), F.col("block").alias("of_block")).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("of_shard").orderBy("of_block").rowsBetween(Window.unboundedPreceding, -1)
    before = scratch.save(sizes.select("of_shard", "of_block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")), "blocks")
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*order)) - 1
    same = (F.col("shard") == F.col("of_shard")) & (F.col("block") == F.col("of_block"))
    return rows.withColumn("place", place).join(before, same).withColumn("slot", (F.col("place") + F.col("before")).cast("long"))


def assign_shards(docs: DataFrame, shards: int | None = None, capacity: int | None = None, overhead: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (its number in the shard, both from 0) of every row.

    Give either ``shards``, for that many of near-equal size, or ``capacity`` in bytes, for as few as
    best-fit-decreasing needs; a document larger than that fills a shard alone. A row's size is its
    text's UTF-8 bytes (none for null) plus ``overhead``. Null and empty texts are one group. Rows
    that repeat an id, or have none, are placed each. Other columns are left out.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("group"))
    rows = scratch.save(rows, "rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    room = capacity or -(-total // shards)
    if not count:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
    pieces = F.when((F.col("copies") > 1) & (2 * F.col("bytes") > room), F.least(F.ceil(F.col("bytes") * PIECES / room), F.col("copies"))).otherwise(1)
    # Groups of more than 1 / GRAIN of a shard: fewer than GRAIN for each shard's worth of data.
    large = scratch.save(groups.where(F.col("bytes") * GRAIN > room).select(F.col("group").alias("large_group"), pieces.cast("long").alias("pieces")), "large")
    parcels = max(1, math.ceil(total * GRAIN / room))
    keyed = rows.join(F.broadcast(large), F.col("group") == F.col("large_group"), "left")
    piece = F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("doc_id"), F.col("pieces"))).otherwise(0)
    item = F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(parcels))).otherwise(F.col("group"))
    keyed = keyed.select("doc_id", "size", "text_crc32", "group", F.col("pieces").isNotNull().alias("whole"), item.alias("item"), piece.alias("piece"))
    items = keyed.groupBy("whole", "item", "piece").agg(F.sum("size").alias("size")).collect()
    items.sort(key=lambda r: (-r["size"], r.whole, r.item, r.piece))
    sizes = [r["size"] for r in items]
    chosen = near_equal(sizes, shards) if shards else best_fit(sizes, capacity)[0]
    placed = docs.sparkSession.createDataFrame(
        [(r.whole, r.item, r.piece, shard) for r, shard in zip(items, chosen, strict=True)],
        "of_whole boolean, of_item long, of_piece long, shard int",
    )
    same = (F.col("whole") == F.col("of_whole")) & (F.col("item") == F.col("of_item")) & (F.col("piece") == F.col("of_piece"))
    found = keyed.join(F.broadcast(placed), same).select("doc_id", "size", "text_crc32", "group", "shard")
    order = [F.col(c) for c in ("doc_id", "group", "size")]
    return _numbered(found, order, count, scratch).select("doc_id", "size", "text_crc32", "shard", "slot")
