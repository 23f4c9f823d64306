"""Embedding groups against all cosines in double precision, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from plantline.llm.vectors import at_least, embedding_groups, possible_links, quantise, unit_length


def cosine(a, b):
    a, b = np.array(a, float), np.array(b, float)
    return a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)


def links(a, b):
    """All linked pairs, those surely linked, and those in doubt."""
    unit_a, unit_b = unit_length(a), unit_length(a if b is None else b)
    blocks = possible_links(quantise(unit_a), None if b is None else quantise(unit_b), 0.93)
    i, j, sure = map(np.concatenate, zip(*blocks))
    linked = sure.copy()
    linked[~sure] = at_least(unit_a, unit_b, i[~sure], j[~sure], 0.93)
    return set(zip(i[linked], j[linked])), set(zip(i[sure], j[sure])), set(zip(i[~sure], j[~sure]))


def test_tiles_find_exactly_the_pairs_over_the_threshold():
    rng = np.random.default_rng(0)
    centre = rng.normal(size=(8, 24))
    rows = np.repeat(centre, 60, axis=0) + rng.normal(size=(480, 24)) * 0.27
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = unit @ unit.T >= 0.93
    found, sure, doubtful = links(rows, None)
    assert found == {(a, b) for a, b in zip(*np.nonzero(want)) if a < b}
    assert sure and doubtful - found and doubtful & found and all(want[pair] for pair in sure)
    found, _, _ = links(rows[:200], rows[200:])
    assert found == set(zip(*np.nonzero(want[:200, 200:])))


def test_groups(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(6, 16))
    rows = [(int(i), (centre[i % 6] + rng.normal(size=16) * 0.25).tolist(), int(i % 2)) for i in rng.permutation(240)]
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(30)]  # a large group of copies
    rows += [rows[5], (2000, None, 1), (2001, [0.0] * 16, 1), (2002, [None] + [1.0] * 15, 1), (2003, [], 1)]
    rows += [(2004, [float("nan")] * 16, 1), (2005, [float("inf")] * 16, 0), (2006, rows[0][1], None), (2007, rows[0][1][:8], 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, n_links int")
    stored = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    usable = [
        i
        for i, (_, v, label) in enumerate(stored)
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v)
    ]
    links = {i: set() for i in range(len(stored))}
    for a in usable:
        for b in usable:
            (_, x, lx), (_, y, ly) = stored[a], stored[b]
            if a < b and lx == ly and len(x) == len(y) and cosine(x, y) >= 0.93:
                links[a].add(b)
                links[b].add(a)
    want = []
    for i, (vec_id, _, _) in enumerate(stored):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        component = min(stored[k][0] for k in seen)
        want.append((vec_id, len(links[i]), component, vec_id == component))
    for tile in (2048, 16):
        assert sorted(tuple(r) for r in embedding_groups(table, tile=tile).collect()) == sorted(want)
    assert embedding_groups(table.limit(0)).count() == 0
