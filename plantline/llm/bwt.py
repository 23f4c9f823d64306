"""Merging Burrows-Wheeler transforms by refining their interleave.

The transform of a shard lists, for its suffixes in order, the symbol before
each. To merge shards, all suffixes start in one block, shard after shard. Each
pass sorts them one symbol deeper: a stable counting sort of the merged
transform moves every suffix to the place of the one that is a symbol longer.
Suffixes that stay in one block after n passes share their first n symbols, so
blocks are the repeated intervals and the pass that parts two neighbours gives
their common prefix. No suffixes are compared or sorted again. Ends count as equal
while merging, so that copies stay in one block and merging ends early.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def shard_transform(strings: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(transform, suffix order) of strings of symbols >= 1; each ends in a 0 that sorts by the string's place."""
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    text = np.zeros(ends[-1] + 1, np.int64)
    for s, end in zip(strings, ends):
        text[end - len(s) : end] = s
    rank = text + len(strings)
    rank[ends] = np.arange(len(strings))
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        pair = rank * (int(rank.max()) + 2) + after
        order = np.argsort(pair, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) > 0)
        if rank[order[-1]] == len(text) - 1 or 2 * step >= len(text):
            break
        step *= 2
    return text[order - 1].astype(np.uint16), order


def shared_prefix(shards: Sequence[tuple[np.ndarray, np.ndarray]], depth: int) -> list[np.ndarray]:
    """For each shard, by place in its text: whether the suffix shares its first ``depth`` symbols with another one."""
    sizes = [len(t) for t, _ in shards]
    symbols = np.concatenate([t for t, _ in shards])
    shard = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    ends = shard[np.flatnonzero(symbols == 0)]  # suffixes that are only an end, in their final order
    block = np.zeros(len(symbols), np.int64)
    merged = np.empty_like(symbols)
    for _ in range(depth):
        merged[np.argsort(shard, kind="stable")] = symbols
        longer = np.argsort(merged, kind="stable")[len(ends) :]
        parted = np.diff(merged[longer].astype(np.int64), prepend=-1) != 0
        parted |= np.diff(block[longer], prepend=-1) != 0
        new_shard = np.concatenate([ends, shard[longer]])
        new_block = np.concatenate([np.zeros(len(ends), np.int64), np.cumsum(parted)])
        settled = np.array_equal(new_block, block) and np.array_equal(new_shard, shard)
        shard, block = new_shard, new_block
        if settled:
            break
    repeated = (np.bincount(block) > 1)[block][np.argsort(shard, kind="stable")]
    out = []
    for (transform, order), flags in zip(shards, np.split(repeated, np.cumsum(sizes)[:-1])):
        places = np.empty(len(order), bool)
        places[order] = flags
        end = np.sort(order[: np.count_nonzero(transform == 0)])
        at = np.arange(len(order))
        out.append(places & (end[np.searchsorted(end, at)] - at >= depth))  # not those that are shorter
    return out
