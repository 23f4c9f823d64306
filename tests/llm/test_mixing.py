"""Source targets against repeated resharing, on tables made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from plantline.llm.mixing import mix_sources, repeat_documents, source_targets


def reshared(sizes, weights, share, most):
    """Targets by giving out, capping and giving out again what is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while rest > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = np.random.default_rng(seed)
    names = ["a", "B", "é", "z", "", "\U0001f600", "aa", None][: 3 + seed * 2]
    sizes = {s: int(rng.integers(0, 1000) ** rng.integers(1, 3)) for s in names}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(reshared(sizes, (3, 1, 2), 1.5, 2.0))


def test_mix(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "w\t  " * int(rng.integers(1, 40)), ["a", "b", "c", None][i % 4 if i % 3 else 0], "x") for i in range(4000)]
    rows += [(5000, None, "a", "x"), (5001, "", "d", "x"), (5002, "word " * 30_000, "b", "x"), (7, "w w", "c", "x"), (7, "w w", "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted(
        (i, len([w for w in (t or "").encode().split()])) for i, t, *_ in rows
    )
    taken, target = {}, {}
    for r in got:
        assert r.taken == r.copies * r["size"] <= 2 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert taken["d"] == target["d"] == 0
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in "ac")
    assert sorted(mix_sources(docs.repartition(7)).collect(), key=str) == sorted(got, key=str)
    assert mix_sources(docs.limit(0)).count() == 0
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns
    counts = {}
    for r in got:
        counts[r.doc_id] = counts.get(r.doc_id, 0) + r.copies
    assert {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()} == {d: n for d, n in counts.items() if n}


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i} of three", "a") for i in range(3000)] + [(None, "other " * 9000, "b")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 2), share=0.5).collect()
    taken = sum(r.taken for r in got if r.source == "a")
    target = next(r.target for r in got if r.source == "a")
    assert 0 < target % 12_000 and abs(taken - target) < 0.1 * target
