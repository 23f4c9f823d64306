"""Proofs of a Merkle manifest against a plain tree, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from plantline.llm.manifest import build_manifest, folded, prove_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The last node over ``nodes`` and, for each, its siblings on the way."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def plain(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha("".join(map(value, row)))))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    tops = {p: climb([leaf for *_, leaf in sorted(parts[p])]) for p in order}
    root, above = climb([tops[p][0] for p in order])
    for p, over in zip(order, above):
        for (_, _, leaf), siblings in zip(sorted(parts[p]), tops[p][1]):
            yield leaf, tops[p][0], root, "".join(siblings + over)


def table(sizes):
    rows = [(i, part, f"É text {i}" if i % 5 else None) for part, n in sizes.items() for i in range(n)]
    return rows + rows[:1]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 1, "": 1}, {"a": 4200, "B": 513, "é": 512, None: 9, "z": 65, "y": 1} | {f"p{i}": 2 for i in range(9)}])
def test_proofs(spark, sizes):
    rows = table(sizes)[: -1 if len(sizes) < 4 else None]
    rows += [(None, "z", "x"), (None, "z", None)] if len(sizes) > 3 else []
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, part string, text string, hash string")
    proven = prove_rows(build_manifest(docs, ["doc_id", "part", "text"], "part", carry=["hash"]))
    got = proven.select("leaf", "subroot", "root", F.array_join(F.flatten("proof.others"), "")).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows))
    assert proven.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert proven.where(folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0
    assert proven.columns == ["doc_id", "hash", "leaf", "subroot", "root", "proof"]


def test_empty_table(spark):
    made = build_manifest(spark.createDataFrame([], "doc_id long, part string"), ["doc_id"], "part")
    assert made.root.count() == prove_rows(made).count() == 0
