"""Near-duplicate documents by SimHash and pigeonring filtering.

Fingerprints have 64 bits in a ring of four segments. If two of them differ in
at most three bits, then from some segment on, the bits that differ in the first
one, two and three segments stay within 3/4 of a bit a segment: at most 0, 1
and 2. So that segment is equal, and of the next one at least three quarters
are. Those 28 bits, in 4 x 4 forms, are the keys that bring candidates
together; the longer chains prune pairs before the full comparison. A key that very
many fingerprints have is split by further bits.

Documents with equal fingerprints are one row before the search. Inside a key's
group only the links that join separate parts come out, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import by_bytes
from plantline.llm.components import connected_components
from plantline.llm.staging import stored
from plantline.session import checkpoint_root

SEGMENTS, SEGMENT_BITS = 4, 16
#: Fingerprints with one key from which on their group is split over more keys.
CROWD = 1 << 12


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bits set in over half of the XXH64 (seed 42) of the text's word shingles; 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, len(words) - n + 1)
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        some = hashes[at : at + (1 << 15)]
        bits = np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64)
        set_in += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp``, the fingerprint as a signed 64-bit number, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches):
            fps = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            columns = [part.column("doc_id"), part.column("text_hash"), pa.array(fps.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fp"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash bigint, fp bigint")


def _keys(fp: F.Column) -> F.Column:
    """The 16 keys of a fingerprint: a segment, and the next one without one of its quarters."""
    ring = [F.shiftrightunsigned(fp, 48 - SEGMENT_BITS * i).bitwiseAND(0xFFFF) for i in range(SEGMENTS)]
    keys = []
    for i in range(SEGMENTS):
        for quarter in range(4):
            rest = ring[(i + 1) % SEGMENTS].bitwiseAND(0xFFFF & ~(0xF << 4 * quarter))
            form = F.lit((4 * i + quarter) << 32).cast("bigint")
            keys.append(form.bitwiseOR(F.shiftleft(ring[i], 16)).bitwiseOR(rest))
    return F.array(*keys)


def _split_crowds(keyed: DataFrame, most: int) -> DataFrame:
    """``keyed`` with groups of over ``most`` fingerprints split, so that pairs within three bits still meet.

    A key leaves 36 bits open: one quarter and two segments. Of four blocks of nine of
    them, two fingerprints that differ in at most three bits have one in common.
    """
    crowds = keyed.groupBy("key").count().where(F.col("count") > most).select("key")
    crowds = stored(crowds, "crowded-keys")
    if crowds.isEmpty():
        return keyed
    fp = F.col("fp")
    ring = [F.shiftrightunsigned(fp, 48 - SEGMENT_BITS * i).bitwiseAND(0xFFFF) for i in range(SEGMENTS)]
    blocks = []
    for i in range(SEGMENTS):
        last = F.shiftleft(ring[(i + 2) % SEGMENTS], 16).bitwiseOR(ring[(i + 3) % SEGMENTS])
        for quarter in range(4):
            own = F.shiftrightunsigned(ring[(i + 1) % SEGMENTS], 4 * quarter).bitwiseAND(0xF)
            opened = F.shiftleft(own, 32).bitwiseOR(last)
            block = lambda b: F.shiftrightunsigned(opened, 9 * b).bitwiseAND(0x1FF).bitwiseOR(F.lit((b + 1) << 9))
            blocks.append(F.array(*(F.shiftleft(block(b), 36) for b in range(4))))
    form = F.shiftrightunsigned("key", 32).cast("int")
    split = keyed.join(crowds, "key", "left_semi").select("key", "fp", F.explode(F.get(F.array(*blocks), form)).alias("block"))
    return keyed.join(crowds, "key", "left_anti").union(split.select(F.col("key").bitwiseOR(F.col("block")), "fp"))


def _chained(x: np.ndarray, start: np.ndarray, distance: int) -> np.ndarray:
    """Whether differing bits ``x`` keep within the budget along the ring from segment ``start``."""
    turn = (start * SEGMENT_BITS).astype(np.uint64)
    ring = np.where(turn == 0, x, (x << turn) | (x >> ((np.uint64(64) - turn) % np.uint64(64))))
    keep = np.ones(len(x), bool)
    for n in range(1, SEGMENTS + 1):
        keep &= np.bitwise_count(ring >> np.uint64(64 - SEGMENT_BITS * n)) <= n * distance // SEGMENTS
    return keep


def link_groups(keys: np.ndarray, fps: np.ndarray, distance: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``distance`` bits inside groups of equal, sorted ``keys``.

    A group of n gives at most n - 1 links.
    """
    root = np.arange(len(keys))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    out: list[tuple[int, int]] = []
    at = np.flatnonzero(keys[:-1] == keys[1:])
    start = keys >> 34 & 3
    step = 1
    while len(at):
        x = fps[at] ^ fps[at + step]
        near = at[_chained(x, start[at], distance)]
        if len(near):
            flat = root[root]
            while not np.array_equal(flat, root):
                root[:] = flat
                flat = root[root]
            for i in near[root[near] != root[near + step]].tolist():
                a, b = find(i), find(i + step)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    out.append((i, i + step))
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
    pairs = np.array(out, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            a, b = link_groups(keys, fps.view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(fps[a]), pa.array(fps[b])], ["a", "b"])

        for batch in batches:
            keys, fps = (batch.column(c).to_numpy() for c in ("key", "fp"))
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
            if last or (held and held[-1][0][-1] != keys[0]):
                held.append((keys[:last], fps[:last]))
                yield links(*(np.concatenate(c) for c in zip(*held)))
                held = []
            held.append((keys[last:], fps[last:]))
        if held:
            yield links(*(np.concatenate(c) for c in zip(*held)))

    return run


def _groups(prints: DataFrame, distance: int) -> tuple[DataFrame, DataFrame]:
    """The first row (smallest id, then text hash) of each group, and for each fingerprint that of its group."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError("distance must be 0 to 3: a larger one leaves no segment equal")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = prints.groupBy("fp").agg(F.min(row).alias("first"))
    keyed = _split_crowds(distinct.select(F.explode(_keys(F.col("fp"))).alias("key"), "fp"), CROWD)
    links = keyed.repartition("key").sortWithinPartitions("key", "fp").mapInArrow(_links(distance), "a bigint, b bigint")
    parts = connected_components(links)
    named = distinct.join(parts, distinct.fp == parts.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("part"))
    # Stored sides let the joins split a group that very many documents are in.
    named = stored(named, "named-prints")
    smallest = stored(named.groupBy("part").agg(F.min("first").alias("first")), "print-groups")
    return smallest.select("first.*"), stored(named.drop("first").join(smallest, "part").select("fp", "first"), "grouped-prints")


def simhash_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents whose fingerprints link at ``distance`` (at most 3) or fewer differing bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links, itself included.
    Texts without words (null, empty, blank) have fingerprint zero and link like
    any other. A null id is never the smallest unless its group has no other.
    Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    _, by_print = _groups(prints, distance)
    return prints.join(by_print, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group of ``simhash_groups``: the one with the smallest id.

    Rows are told apart by id and text: one that shares its id with a copy stays if
    its own text is no copy. Repeated rows stay once. A row without an id stays if
    no other of its group has one.
    """
    checkpoint_root(docs.sparkSession)
    kept, _ = _groups(fingerprints(docs, shingle, id_col, text_col).checkpoint(), distance)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text") == F.col("text_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "text"]).select("row.*")
