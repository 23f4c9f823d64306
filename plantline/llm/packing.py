"""Training sequences of fixed length, packed from whole documents.

Documents become token ids, each closed by an end token. Documents longer than
a sequence are cut into full sequences and a rest; nothing is dropped. Rests and
short documents are packed by best-fit decreasing: longest first, each into the
sequence with the least room that still holds it, found in a segment tree over
room sizes.

Packing works on blocks of documents inside a partition, so it needs no shuffle
and bounded memory; a block leaves at most a few sequences part-filled.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import by_bytes
from plantline.llm.tokens import PieceMemo, once_per_worker

#: Split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens packed together; about a thousand sequences of 2,048.
BLOCK_TOKENS = 1 << 21
#: Distinct pieces a worker remembers with their ids.
MAX_PIECES = 1 << 19


class RoomTree:
    """Segment tree over room sizes 0..capacity: which sizes some open bin has."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)  # bins below each node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += by
            node >>= 1

    def put(self, bin_id: int, room: int) -> None:
        self.bins[room].append(bin_id)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (bin, room) of the least room >= ``need``; None if there is none."""
        node = need + self.size
        if not self.open[node]:
            while node & 1 or not self.open[node + 1]:  # climb to the next subtree on the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.bins[room].pop(), room


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bins of item positions; every length is 1..capacity and each bin's sum at most ``capacity``."""
    tree, bins = RoomTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[item])
        if found is None:
            found = len(bins), capacity
            bins.append([])
        bins[found[0]].append(item)
        if found[1] > lengths[item]:
            tree.put(found[0], found[1] - lengths[item])
    return bins


def _encoder(ranks_file: bytes, end_token: int) -> Callable[[list[str]], list[np.ndarray]]:
    import tiktoken

    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks_file.splitlines())}
    bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    end = np.int32(end_token).tobytes()
    memo = PieceMemo(lambda texts: [np.array(bpe.encode_ordinary(t), np.int32).tobytes() for t in texts], MAX_PIECES)
    return lambda texts: [np.frombuffer(b"".join(values) + end, np.int32) for values in memo.lookup(texts)]


_SCHEMA = pa.schema(
    [
        ("n_tokens", pa.int32()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_offsets", pa.list_(pa.int64())),
    ]
)


def _packed(block: list[tuple[Any, np.ndarray]], capacity: int, pad: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Sequences of one block of (id, token ids)."""
    schema = _SCHEMA.append(pa.field("doc_ids", pa.list_(id_type)))
    parts = [(d, at, ids[at : at + capacity]) for d, ids in block for at in range(0, len(ids), capacity)]
    steps = np.arange(capacity, dtype=np.int32)
    columns: list[list] = [[] for _ in schema]
    for members in best_fit_decreasing([len(p[2]) for p in parts], capacity):
        chosen = [parts[i] for i in members]
        ends = np.cumsum([0, *(len(p[2]) for p in chosen)], dtype=np.int32)
        room = capacity - int(ends[-1])
        ids = np.concatenate([*(p[2] for p in chosen), np.full(room, pad, np.int32)])
        positions = np.concatenate([*(steps[: len(p[2])] for p in chosen), steps[:room]])
        row = (int(ends[-1]), ids.tobytes(), positions.tobytes(), ends, [p[1] for p in chosen], [p[0] for p in chosen])
        for column, value in zip(columns, row):
            column.append(value)
        if len(columns[0]) == 256:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            columns = [[] for _ in schema]
    if columns[0]:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_sequences(
    docs: DataFrame,
    ranks_file: str,
    capacity: int = 2048,
    end_token: int = 50256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document into sequences of ``capacity`` token ids.

    ``ranks_file`` is a byte-pair rank file (base64 piece and rank per line),
    read on the driver and sent to the workers. One row per sequence:

    - ``pack_id``; ``n_tokens``: ids before the padding.
    - ``input_ids``: ``capacity`` little-endian 32-bit ids; padding repeats ``end_token``.
    - ``position_ids``: as many 32-bit positions, starting again at 0 with each segment.
    - ``cu_seqlens``: cumulative segment lengths, from 0 to ``n_tokens``.
    - ``doc_ids``, ``doc_offsets``: each segment's document and its first token's
      place there, so documents can be put together again.

    A null or empty text yields its end token alone. Repeated rows are packed
    as often as they occur. An empty table gives no sequences. Other columns
    are ignored.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = once_per_worker(("ids", hash(ranks.value), end_token), lambda: _encoder(ranks.value, end_token))
        block: list[tuple[Any, np.ndarray]] = []
        held, id_type = 0, pa.null()
        for part in by_bytes(batches):
            id_type = part.schema.field("doc_id").type
            texts = [t or "" for t in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                block.append((doc_id, ids))
                held += len(ids)
            if held >= BLOCK_TOKENS:
                yield from _packed(block, capacity, end_token, id_type)
                block, held = [], 0
        yield from _packed(block, capacity, end_token, id_type)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    packed = rows.mapInArrow(
        run,
        "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
        f"doc_offsets array<bigint>, doc_ids array<{rows.schema['doc_id'].dataType.simpleString()}>",
    )
    columns = ["n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"]
    return packed.select(F.monotonically_increasing_id().alias("pack_id"), *columns)
