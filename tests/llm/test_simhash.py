"""SimHash groups against plain comparison of all pairs. Texts and fingerprints are made up."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from plantline.llm.components import connected_components
from plantline.llm.simhash import _keys, _links, _split_crowds, drop_near_copies, fingerprint, link_groups, simhash_groups


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().translate(bytes(32 if c in b"\t\n\v\f\r" else c for c in range(256))).split(b" ") if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (3, 2), (2, 3), (None, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 230)]} | {2: 2, 3: 2}
    assert got == want
    assert connected_components(edges.limit(0)).count() == 0


def test_links_reach_all_fingerprints_within_three_bits(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    fps = {int(c) for c in centres}
    for c in centres:
        for _ in range(25):
            flips = rng.choice(64, rng.integers(1, 7), replace=False)
            fps.add(int(c) ^ sum(1 << int(f) for f in flips))
    fps = np.array(sorted(fps), np.uint64)
    keyed = spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp long")
    rows = keyed.selectExpr("fp").withColumn("keys", _keys(keyed.fp)).collect()
    pairs = sorted((k, r.fp) for r in rows for k in r["keys"])
    keys, values = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs], np.int64).view(np.uint64)
    a, b = link_groups(keys, values)
    assert len(a) < len(keys)
    found = set(zip(values[a].tolist(), values[b].tolist()))
    assert all((x ^ y).bit_count() <= 3 for x, y in found)
    nodes = fps.tolist()
    want = plain_components(nodes, lambda x, y: (x ^ y).bit_count() <= 3)
    assert plain_components(nodes, lambda x, y: (x, y) in found) == want


def test_groups(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(400)]
    base = " ".join(rng.choice(words, 300))
    texts = [None, "", " \n", "One  two", "one two", base, base.upper(), base + " end", "x " + base, "z" * 50_000]
    texts += [" ".join(rng.choice(words, 50)) for _ in range(20)] + [base]
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)] + [(12, " \n", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert all(fingerprint(t) == prints[i] for i, t, _ in rows)
    want = plain_components(list(prints), lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 3)
    got = simhash_groups(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{prints[i]:016x}", want[i]) for i, _, _ in rows
    )
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({want[i] for i in want})
    assert simhash_groups(docs.limit(0)).count() == 0


def test_crowded_keys_are_split_without_losing_a_link(spark):
    rng = np.random.default_rng(4)
    # All share the upper half; half of them lie within three bits of another one.
    fps = {0xABCD1234 << 32 | int(x) for x in rng.integers(0, 1 << 32, 3000)}
    fps |= {f ^ sum(1 << int(b) for b in rng.choice(36, rng.integers(1, 4), replace=False)) for f in list(fps)[:1500]}
    signed = np.array(sorted(fps), np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(f,) for f in signed], "fp long")
    keyed = prints.selectExpr("fp").select(F.explode(_keys(F.col("fp"))).alias("key"), "fp")
    split = _split_crowds(keyed, 100)
    assert split.groupBy("key").count().agg({"count": "max"}).first()[0] < len(fps) / 20
    links = lambda rows: rows.repartition("key").sortWithinPartitions("key", "fp").mapInArrow(_links(3), "a bigint, b bigint")
    parts = lambda rows: sorted(map(tuple, connected_components(links(rows)).collect()))
    whole = parts(keyed)
    assert len(whole) >= 3000 and parts(split) == whole


def test_copies_go_by_text_not_by_id(spark):
    rng = np.random.default_rng(5)
    a, b, c = (" ".join(rng.choice([f"w{i}" for i in range(500)], 80)) for _ in range(3))
    rows = [(3, a), (7, a), (7, b), (7, b), (None, c), (None, a), (9, None), (None, "")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (7, b), (None, c), (9, None)], key=str)
