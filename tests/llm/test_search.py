"""Ranked search against scoring every pair, on texts made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from plantline.llm import search as module
from plantline.llm.search import count_terms, search, share_sums


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in counts if c]
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, words in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + (90 * c.total() * len(sizes)) // sum(sizes)
            weight = {t: math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * df[t] + 1))) for t in words & set(c)}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("block", [4, 1024])
def test_best_documents(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ITEMS", block)
    rng = np.random.default_rng(5)
    words = [f"w{int(i)}" for i in rng.zipf(1.3, 3000) if i < 400] + ["É", "é", "K9"]
    text = lambda n: "; ".join(rng.choice(words, n))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(1500)]
    docs += [(i, docs[3][1].upper()) for i in range(2000, 2040)]  # equal scores
    docs += [(3000, None), (3001, ""), (3002, " .- "), (3003, text(40_000)), (None, docs[3][1]), docs[5], docs[5]]
    items = [(i, text(int(rng.integers(1, 30)))) for i in range(12)] + [(20, docs[3][1]), (21, None), (22, "unheard-of"), (23, "")]
    items += [(3, items[4][1]), (None, items[5][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string").repartition(5)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string")
    got = sorted(map(tuple, search(table, asked).collect()), key=str)
    assert got == sorted(plain(docs, items, 10), key=str)
    assert search(table.limit(0), asked).count() == search(table, asked.limit(0)).count() == 0


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(module, "PIECE_BYTES", 7)
    text = "Ab c-d éé ab  " * 9 + "x" * 50 + " end"
    assert count_terms(text) == Counter(t.encode() for t in terms(text))


def test_shared_sums_add_every_term_once():
    rng = np.random.default_rng(1)
    items = [set(rng.choice(40, rng.integers(0, 20), replace=False).tolist()) for _ in range(30)] + [set(range(10))] * 3
    plan = share_sums(items, 40)
    nodes = [Counter([t]) for t in range(40)]
    for a, b in plan.sums:
        nodes.append(nodes[a] + nodes[b])
    assert [nodes[n] if n >= 0 else Counter() for n in plan.items] == [Counter(x) for x in items]
    assert len(plan.sums) < sum(max(0, len(x) - 1) for x in items) / 1.3
