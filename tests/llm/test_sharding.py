"""Shards through virtual slots, on texts made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from plantline.llm.sharding import assign_slots, read_slot_map, shard_documents, slot_sizes


def test_shards_hold_all_rows_in_places_without_gaps(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, "é" * int(rng.integers(0, 300)), "x", "y") for i in range(3000)]
    rows += [(4000, None, "x", "y"), (4001, "", "x", "y"), (4002, "long " * 20_000, "x", "y"), (None, "no id", "x", "y"), *[(7, "again", "x", "y")] * 5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot string")
    folder = str(tmp_path)
    got = shard_documents(docs, folder, shards=5, slots=512).collect()
    assert sorted((tuple(r.document) for r in got), key=str) == sorted(rows, key=str)
    places, loads, where = defaultdict(list), Counter(), {}
    for r in got:
        places[r.shard].append(r.slot)
        loads[r.shard] += len((r.document.text or "").encode()) + 8
        assert where.setdefault(r.virtual_slot, r.shard) == r.shard
    assert set(places) == set(range(5))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())

    # A sixth shard takes slots from the others; those never exchange any.
    grown = shard_documents(docs, folder, shards=6, slots=512).collect()
    moved = {r.virtual_slot: r.shard for r in grown}
    assert {moved[s] for s in moved if moved[s] != where[s]} == {5}
    changed = sum(r.n_bytes for r in read_slot_map(spark, f"{folder}/slot_map").collect() if r.shard != where.get(r.virtual_slot, r.shard))
    assert changed < 1.1 * sum(loads.values()) / 6
    assert {r.virtual_slot: r.shard for r in read_slot_map(spark, f"{folder}/slot_map", 1).collect()}.items() >= where.items()
    assert read_slot_map(spark, f"{folder}/slot_map").agg({"shard": "max"}).first()[0] == 5

    # Without the last two shards, only their slots move.
    sizes = slot_sizes(docs, 512)
    fewer = {r.virtual_slot: r.shard for r in assign_slots(sizes, 4, read_slot_map(spark, f"{folder}/slot_map")).collect()}
    assert len(fewer) == 512 and set(fewer.values()) == set(range(4))
    assert all(fewer[s] == moved[s] for s in moved if moved[s] < 4)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert shard_documents(docs, str(tmp_path), shards=3, slots=16).count() == 0
    assert read_slot_map(spark, f"{tmp_path}/slot_map").groupBy("shard").count().count() == 3
