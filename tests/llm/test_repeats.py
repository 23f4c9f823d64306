"""Repeated strings against a plain count of all of them, on texts made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from plantline.llm import repeats
from plantline.llm.bwt import shard_transform, shared_prefix
from plantline.llm.repeats import remove_repeats


def test_merged_transforms_find_shared_prefixes():
    rng = np.random.default_rng(8)
    strings = [rng.integers(1, 4, rng.integers(1, 40)) for _ in range(30)] + [np.ones(30, np.int64)] * 3
    for depth in (1, 3, 6, 12):
        seen = Counter(tuple(s[i : i + depth]) for s in strings for i in range(len(s) - depth + 1))
        want = [seen[tuple(s[i : i + depth])] > 1 for s in strings for i in range(len(s) + 1)]
        shards = [shard_transform(strings[a : a + 11]) for a in range(0, len(strings), 11)]
        assert np.concatenate(shared_prefix(shards, depth)).tolist() == want


def plain(docs, length):
    raws = [(t or "").encode() for _, t in docs]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    for (doc_id, _), r in zip(docs, raws):
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(r, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield doc_id, len(r), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [130, 400])
def test_removed_bytes(spark, length):
    rng = np.random.default_rng(length)
    text = lambda n: "".join(rng.choice(list("abcdé \n"), n))
    base = text(3000)
    passages = [text(n) for n in (length - 1, length, length + 1, 3 * length)]
    docs = [(0, base), (1, base), (2, base[: length * 2]), (3, None), (4, ""), (5, "short"), (6, "x" * (length + 3)), (7, "ab" * length)]
    for i in range(8, 40):  # near copies and shared passages
        edited = list(base)
        for at in rng.integers(0, 3000, 3):
            edited[at] = "Z"
        docs.append((i, "".join(edited) if i % 2 else text(200) + passages[i // 2 % 4] + text(150) + passages[i // 3 % 4]))
    row = (50, text(length * 2))
    docs += [row, row, (51, text(1000)), (51, text(1000)), (52, passages[3] + "!" + passages[3]), (None, text(600))]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string")
    got = remove_repeats(table, length).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(docs, length), key=str)
    assert remove_repeats(table.limit(0), length).count() == 0


def test_only_the_merged_transforms_mark_repeats(monkeypatch):
    monkeypatch.setattr(repeats, "shared_prefix", lambda shards, depth: [np.zeros(len(t), bool) for t, _ in shards])
    cores, ends = np.array([5, 5, 8]), [b"ab" * 40, b"cd" * 40, b"ef" * 40]
    masks = repeats.repeated_masks(cores, np.array([9, 1, 2]), np.array([64, 64, 10]), np.array([0, 0, 3]), ends)
    assert masks.tolist() == [0, 0, 0]
