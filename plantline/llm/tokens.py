"""Token counts and token ids of whole texts.

Encoding is the cost here, and prose repeats its words. A text is therefore
cut where no token can cross, and each distinct piece is encoded once per
Python worker. For byte-level tokenizers that split words with a leading
space, a cut before a single space between two non-space characters is such
a boundary. Only lengths (or ids) leave the function, never the pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import by_bytes

#: Distinct pieces a worker remembers before it starts afresh (about 150 MB).
MAX_PIECES = 1 << 20

_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_workers: dict[object, object] = {}


def once_per_worker(key: object, make: Callable[[], object]) -> object:
    """``make()``, kept for later tasks of the same Python worker (one key at a time)."""
    if key not in _workers:
        _workers.clear()
        _workers[key] = make()
    return _workers[key]


class PieceMemo:
    """Values of texts put together from the values of their pieces.

    ``encode`` gives the value of each text of a list. ``lookup`` returns the
    values of a text's pieces in order.
    """

    def __init__(self, encode: Callable[[list[str]], list], max_pieces: int = MAX_PIECES):
        self.encode, self.max_pieces = encode, max_pieces
        self.first: dict[str, object] = {}  # pieces that start a text
        self.later: dict[str, object] = {}  # pieces that follow a space

    def _learn(self, known: dict, pieces: set[str], lead: str) -> None:
        new = list(pieces.difference(known))
        if new:
            known.update(zip(new, self.encode([lead + p for p in new])))

    def lookup(self, texts: list[str]) -> Iterator[list]:
        if len(self.first) + len(self.later) > self.max_pieces:
            self.first.clear()
            self.later.clear()
        cut = [t.split(" ") for t in texts]
        seen = set().union(*cut)
        # A space beside other white space is no boundary: cut those texts with care.
        unsafe = {p for p in seen if not p or p[0].isspace() or p[-1].isspace()}
        if unsafe:
            cut = [c if unsafe.isdisjoint(c) else _SAFE_CUT.split(t) for c, t in zip(cut, texts)]
            seen = set().union(*cut)
        self._learn(self.first, {c[0] for c in cut}, "")
        self._learn(self.later, seen, " ")
        for c in cut:
            values = list(map(self.later.__getitem__, c))
            values[0] = self.first[c[0]]
            yield values


def _cuts_at_spaces(spec: dict) -> bool:
    """Whether the tokenizer never joins a word with the space after it."""
    pre = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])) for t in added)
    byte_level = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
    return bool(byte_level and plain and not spec.get("normalizer"))


def _counter(spec_json: str) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> list[int]:
        return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _cuts_at_spaces(json.loads(spec_json)):
        return lengths
    memo = PieceMemo(lengths)
    return lambda texts: [sum(values) for values in memo.lookup(texts)]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Length of every whole text in bytes and tokens.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library, read on
    the driver and sent to the workers. No begin, end or padding tokens are
    added; strings of special tokens inside a text count as those tokens.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty
    (0 and 0); a null id stays null; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = once_per_worker(("count", hash(spec.value)), lambda: _counter(spec.value))
        for part in by_bytes(batches):
            text = pc.fill_null(part.column("text"), "")
            n_tokens = pa.array(count(text.to_pylist()), pa.int64())
            n_bytes = pc.binary_length(text).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
