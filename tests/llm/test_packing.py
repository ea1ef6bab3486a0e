"""Sharding: right sizes, whole groups, gapless slots and shards as full or as equal as they can be.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import zlib

import pytest

from tickflow.llm import queries
from tickflow.llm.packing import RoomTree, assign_shards, best_fit, near_equal


def documents(spark, texts):
    """Numbered texts with columns named like those used inside."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, shard int, group string, size int")


def checked(rows, texts):
    """The bytes of each shard, after checking sizes, checksums and slots."""
    slots, total = collections.defaultdict(list), collections.Counter()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        total[r.shard] += r["size"]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return total


def test_near_equal_shards_keep_groups_whole_and_cut_only_large_ones(spark):
    draw = random.Random(2)
    texts = [None, "", "", "é🙂"] + ["a" * draw.randrange(5, 400) + str(i) for i in range(3000)]
    texts += ["small group"] * 5 + ["hot " * 30] * 2500
    rows = assign_shards(documents(spark, texts), shards=10).collect()
    total = checked(rows, texts)
    assert set(total) == set(range(10)) and max(total.values()) < 1.02 * min(total.values())
    shards = collections.defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id] or ""].add(r.shard)
    split = {text for text, found in shards.items() if len(found) > 1}
    assert split == {"hot " * 30}
    again = assign_shards(documents(spark, texts).repartition(7), shards=10)
    assert sorted(again.collect()) == sorted(rows)


def test_capacity_opens_few_shards(spark):
    draw = random.Random(3)
    texts = ["b" * draw.randrange(0, 3000) + str(i) for i in range(400)] + ["huge" * 10_000]
    total = checked(assign_shards(documents(spark, texts), capacity=20_000).collect(), texts)
    over = [size for size in total.values() if size > 20_000]
    assert over == [40_016]  # the huge text alone
    rest = sum(total.values()) - 40_016
    assert len(total) - 1 <= -(-rest // 20_000) + 1


def test_few_documents_and_none(spark):
    assert assign_shards(documents(spark, ["x"]).limit(0), shards=4).count() == 0
    texts = ["one", "two", None]
    assert sorted(checked(assign_shards(documents(spark, texts), shards=40).collect(), texts).values()) == [16, 19, 19]
    repeated = documents(spark, ["x", "x"]).selectExpr("nullif(doc_id, doc_id) doc_id", "text")
    assert sorted(tuple(r)[3:] for r in assign_shards(repeated, capacity=100).collect()) == [(0, 0), (0, 1)]
    with pytest.raises(ValueError):
        assign_shards(repeated)


def test_tree_finds_the_tightest_shard():
    draw, tree, rooms = random.Random(5), RoomTree(), []
    for turn in range(3000):
        size = draw.randrange(100)
        if turn % 3:
            tree.add(size, turn)
            rooms.append(size)
            continue
        fits = [room for room in rooms if room >= size]
        found = tree.take_tightest(size)
        assert (found.room if found else None) == (min(fits) if fits else None)
        if found:
            rooms.remove(found.room)


def test_packing_equals_a_plain_best_fit():
    draw = random.Random(6)
    for _ in range(50):
        sizes, capacity = sorted((draw.randrange(1, 60) for _ in range(80)), reverse=True), 100
        rooms = []
        for size in sizes:
            fits = [i for i, room in enumerate(rooms) if room >= size]
            if fits:
                rooms[min(fits, key=lambda i: rooms[i])] -= size
            else:
                rooms.append(capacity - size)
        assert best_fit(sizes, capacity)[1] == len(rooms)
        shards = near_equal(sizes, 8)
        loads = [sum(s for s, at in zip(sizes, shards) if at == k) for k in range(8)]
        assert max(loads) - min(loads) <= 12


def test_query_columns(spark, scratch):
    texts = [f"text {i % 90}" for i in range(300)]
    documents(spark, texts).select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_shards(spark, scratch)
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = found.collect()
    checked(rows, texts)
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)} and {r.shard for r in rows} == set(range(40))
