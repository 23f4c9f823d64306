"""Benchmark passages against a plain scan for every window, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from plantline.llm.contamination import drop_contaminated, find_benchmark_passages


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        ids = sorted(str(i) for i in found if i is not None)
        yield doc_id, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def test_every_window_is_found(spark):
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "K"]
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, text(int(rng.integers(10, 40)))) for i in range(20)]
    items += [(20, items[3][1]), (21, "Short one, HERE"), (22, None), (23, ""), (None, text(12)), (3, items[4][1]), (24, "lone"), (25, text(10))]
    docs = [(i, text(int(rng.integers(0, 200)))) for i in range(60)]
    for i in range(60, 140):
        passage = (items[i % len(items)][1] or "").split()
        at = int(rng.integers(0, max(1, len(passage) - 9)))
        docs.append((i, f"{text(7)} {'; '.join(passage[at : at + int(rng.integers(8, 14))]).upper()}\n{text(5)}"))
    docs += [(200, None), (201, ""), (202, items[0][1] * 2), (202, "other text"), (203, "x " * 30_000 + items[1][1]), (None, items[2][1])]
    docs += [docs[70], docs[70], (204, "now short  ONE here short one here"), (205, "lone")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, hash string")
    got = sorted(map(tuple, find_benchmark_passages(table, bench).collect()), key=str)
    assert got == sorted(plain(docs, items), key=str)
    clean = sorted((d for d, *_, bad in plain(docs, items) if not bad), key=str)
    kept = drop_contaminated(table, bench)
    assert kept.columns == table.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == clean
    assert find_benchmark_passages(table.limit(0), bench).count() == 0
    assert find_benchmark_passages(table, bench.limit(0)).where("contaminated").count() == 0


def test_item_ids_may_hold_commas(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([("a,b", passage), ("c", passage), ("", passage)], "item_id string, text string")
    found = find_benchmark_passages(spark.createDataFrame([("x", passage)], "doc_id string, text string"), items).first()
    assert found.n_items == 3 and found.items_sha256 == hashlib.sha256(b",a,b,c").hexdigest()
