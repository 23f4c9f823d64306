"""Removal of long byte strings that occur more than once in a corpus.

Suffixes of a whole corpus fit no single task, so equal strings are brought
together first. Of all runs of ``RUN`` bytes in a string of the given length, the
one with the least hash is its anchor; equal strings have equal anchors at equal
offsets. Strings with an anchor that occurs nowhere else are unique and go no
further: the hashes only pick candidates.

The others are taken in pieces: up to 64 starts in a row whose strings share a
core around the anchor. The core stands for one symbol, so a string becomes 64
symbols whatever its length. Equal pieces are counted before they are shuffled;
two of each are enough. Pieces with the same core form shards; merging the shards'
Burrows-Wheeler transforms (see ``bwt``) finds the starts that repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import by_bytes, text_bytes
from plantline.llm.bwt import shard_transform, shared_prefix
from plantline.llm.staging import stored

#: Starts whose strings share a core; as many as a 64-bit mask holds.
STARTS = 64
#: Starts handled at once; positions take the low bits of the hashes that are compared.
SLICE, PLACE_BITS = 1 << 20, 24
#: Symbols of pieces in a shard, and in the shards merged at once.
SHARD_SYMBOLS, MERGE_SYMBOLS = 1 << 15, 1 << 19

_BASE = 0x100000001B3
_LETTERS = np.random.default_rng(400).integers(0, 1 << 64, 256, dtype=np.uint64)


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; each worker keeps the longest table it has needed."""
    if base not in _tables or len(_tables[base]) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        _tables[base] = np.multiply.accumulate(table)
    return _tables[base][:n]


class SpanHashes:
    """64-bit hashes of any spans of some bytes, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, start, end) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0x9E3779B97F4A7C15)
        return h ^ (h >> np.uint64(32))


def _run_length(length: int) -> int:
    """Anchor bytes: offsets of anchors then fill whole pieces, up to five."""
    pieces = max(1, min(5, (length - 1) // (2 * STARTS)))
    return length + 1 - pieces * STARTS


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(document, first start, starts, anchor offset of the first, anchor hash) of runs of starts with one anchor."""
    run = _run_length(length)
    window = length - run + 1
    for base in range(0, len(data), SLICE):
        part = data[base : base + SLICE + length - 1]
        n = len(part) - length + 1
        if n <= 0:
            break
        spans = SpanHashes(part)
        at = np.arange(len(part) - run + 1)
        hashes = spans(at, at + run)
        least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | at.astype(np.uint64)
        width = 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[window - width : window - width + n])
        place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        doc = np.searchsorted(offsets, np.arange(base, base + n), side="right") - 1
        fits = np.arange(base, base + n) + length <= offsets[doc + 1]
        new = np.ones(n, bool)
        new[1:] = (place[1:] != place[:-1]) | (doc[1:] != doc[:-1]) | (fits[1:] != fits[:-1])
        first = np.flatnonzero(new)
        count = np.diff(first, append=n)
        first, count = first[fits[first]], count[fits[first]]
        yield doc[first], base + first - offsets[doc[first]], count, place[first] - first, hashes[place[first]]


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches):
            keys = part.column("key").to_numpy()
            for doc, start, count, offset, anchor in anchors(*text_bytes(part.column("text")), length):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[doc]),
                        pa.array(start.astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(offset.astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                    ],
                    ["key", "start", "n", "offset", "anchor"],
                )

    return run


def _pieces(length: int, with_ends: bool):
    """Pieces of the listed runs; with their bytes left and right of the core if ``with_ends``."""
    core_bytes = length - STARTS + 1

    def of_text(text: str, runs: list[dict]) -> Iterator[tuple]:
        raw = text.encode()
        spans = SpanHashes(np.frombuffer(raw, np.uint8))
        start, n, offset = (np.array([r[k] for r in runs], np.int64) for k in ("start", "n", "offset"))
        anchor = start + offset
        for k in range(int(offset.max()) // STARTS + 1):
            far, near = np.minimum(offset, STARTS * k + STARTS - 1), np.maximum(offset - n + 1, STARTS * k)
            some = far >= near
            core = anchor[some] - STARTS * k
            first, last = anchor[some] - far[some], anchor[some] - near[some]
            same_core = spans(core, core + core_bytes) + np.uint64(k)
            shape = ((core - first) * STARTS + core - last).astype(np.uint64)
            content = spans(first, last + length) + shape
            ends = (
                [raw[a:c] + raw[c + core_bytes : b + length] for a, b, c in zip(first.tolist(), last.tolist(), core.tolist())]
                if with_ends
                else None
            )
            yield first, last - first + 1, core - first, same_core.view(np.int64), content.view(np.int64), ends

    names = ["core", "content", "n", *(("left", "ends") if with_ends else ("key", "start"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches):
            found: list[list] = [[] for _ in names]
            all_ends: list[bytes] = []
            for key, text, runs in zip(*(part.column(c).to_pylist() for c in ("key", "text", "runs"))):
                for first, n, left, core, content, ends in of_text(text, runs):
                    rest = (left.astype(np.int32),) if with_ends else (np.full(len(n), key), first.astype(np.int32))
                    for column, values in zip(found, (core, content, n.astype(np.int32), *rest)):
                        column.append(values)
                    all_ends += ends or []
            columns = [pa.array(np.concatenate(c)) for c in found if c]
            if with_ends:
                columns.append(pa.array(all_ends, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _merged(strings: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix shares its first ``depth`` symbols with another, and where each string begins."""
    shard = np.cumsum([len(s) for s in strings]) // SHARD_SYMBOLS
    cuts = [*np.flatnonzero(np.diff(shard, prepend=-1)).tolist(), len(strings)]
    groups = [strings[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]
    flags = np.concatenate(shared_prefix([shard_transform(g) for g in groups], depth))
    return flags, np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])])


def repeated_masks(cores: np.ndarray, copies: np.ndarray, n: np.ndarray, left: np.ndarray, ends: list[bytes]) -> np.ndarray:
    """For each distinct piece, a bit for each of its ``n`` starts whose string occurs elsewhere.

    A piece with copies stands in the shards twice: more would show nothing new. What
    all pieces of a core have in common is one symbol: the core, or all of the only piece.
    """
    masks = np.zeros(len(n), np.uint64)
    symbol = np.cumsum(np.diff(cores, prepend=cores[:1]) != 0) + 257
    pieces = np.bincount(symbol)[symbol]
    twice = np.minimum(copies, 2)

    only = np.repeat(np.flatnonzero(pieces == 1), twice[pieces == 1])
    if len(only):
        flags, at = _merged([symbol[i : i + 1] for i in only.tolist()], 1)
        full = (np.uint64(1) << (n.astype(np.uint64) % np.uint64(64))) - np.uint64(1)
        full[n == STARTS] = np.uint64(2**64 - 1)
        found = only[flags[at[:-1]]]
        masks[found] = full[found]

    several = np.repeat(np.flatnonzero(pieces > 1), twice[pieces > 1])
    if len(several):
        around = [np.frombuffer(ends[i], np.uint8).astype(np.int64) + 1 for i in several.tolist()]
        flags, at = _merged([np.insert(a, left[i], symbol[i]) for i, a in zip(several.tolist(), around)], STARTS)
        for k, i in enumerate(several.tolist()):
            bits = np.flatnonzero(flags[at[k] : at[k] + n[i]]).astype(np.uint64)
            masks[i] |= np.bitwise_or.reduce(np.uint64(1) << bits) if len(bits) else np.uint64(0)
    return masks


def _mask_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of pieces sorted by core; whole cores are merged together, several at once."""
    held: list[pa.RecordBatch] = []
    size = 0

    def masks(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        cores, content, copies, n, left = (rows.column(c).to_numpy() for c in ("core", "content", "copies", "n", "left"))
        found = repeated_masks(cores, copies, n, left, rows.column("ends").to_pylist())
        some = found != 0
        return pa.RecordBatch.from_arrays(
            [pa.array(cores[some]), pa.array(content[some]), pa.array(found[some].view(np.int64))], ["core", "content", "mask"]
        )

    for batch in by_bytes(batches, "ends", MERGE_SYMBOLS // 4):
        cores = batch.column("core").to_numpy()
        last = int(np.searchsorted(cores, cores[-1]))  # this core may go on in the next batch
        if held and size >= MERGE_SYMBOLS and (last or held[-1].column("core")[-1].as_py() != cores[0]):
            yield masks([*held, batch.slice(0, last)])
            held, size = [], 0
            batch = batch.slice(last)
        held.append(batch)
        size += batch.column("ends").nbytes
    if held:
        yield masks(held)


def _removed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches):
            out = []
            for key, text, hits in zip(*(part.column(c).to_pylist() for c in ("key", "text", "hits"))):
                raw = np.frombuffer(text.encode(), np.uint8)
                first = np.array([h["start"] for h in hits], np.int64)
                bits = np.unpackbits(np.array([h["mask"] for h in hits], np.int64).view(np.uint8), bitorder="little")
                piece, bit = np.nonzero(bits.reshape(-1, STARTS))
                starts = np.unique(first[piece] + bit)
                change = np.zeros(len(raw) + 1, np.int64)
                change[starts] += 1
                change[starts + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((key, int(gone.sum()), spans, hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
            names = ["key", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return run


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text without the bytes of strings of ``length`` bytes that start in two places or more.

    Strings lie within one document; both places may be in the same one. They
    are judged on the input. One row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256`` of the
    remaining bytes. A null text counts as empty; a repeated row is a place of
    its own, so a long one is removed from all its rows. Other columns are ignored.
    """
    if length < 2 * STARTS + 1:
        raise ValueError(f"length must be over {2 * STARTS}")
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(id_col, text).alias("key"))
    long = rows.where(F.octet_length("text") >= length).select("key", "text")
    runs = stored(long.mapInArrow(_anchor_rows(length), "key bigint, start int, n int, offset int, anchor bigint"), "anchors")
    # Stored, so that the join can split an anchor that very many documents have.
    twice = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    suspects = (
        runs.join(twice, "anchor", "left_semi").groupBy("key").agg(F.collect_list(F.struct("start", "n", "offset")).alias("runs"))
    )
    # Equal rows have one key and list the same runs twice; one text with both lists stands for all of them.
    texts = stored(long.join(suspects, "key").dropDuplicates(["key"]), "repeat-texts")
    full = texts.mapInArrow(_pieces(length, True), "core bigint, content bigint, n int, left int, ends binary")
    distinct = full.groupBy("core", "content").agg(
        F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("n", "left", "ends"))
    )
    masks = stored(
        distinct.repartition("core").sortWithinPartitions("core").mapInArrow(_mask_rows, "core bigint, content bigint, mask bigint"),
        "repeat-masks",
    )
    placed = texts.mapInArrow(_pieces(length, False), "core bigint, content bigint, n int, key bigint, start int")
    hits = placed.join(masks, ["core", "content"]).groupBy("key").agg(F.collect_list(F.struct("start", "mask")).alias("hits"))
    cut = texts.select("key", "text").join(hits, "key").mapInArrow(
        _removed(length), "key bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
    whole = rows.select("doc_id", "key", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    return whole.join(cut, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.coalesce("kept_sha256", "sha").alias("kept_sha256"),
    )
