"""Token counts and packed sequences against the tokenizer libraries' own output. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from plantline.llm.packing import best_fit_decreasing, pack_sequences
from plantline.llm.tokens import count_tokens

TEXTS = [
    None,
    "",
    " ",
    "one two  three\n\nfour \n five",
    "don't stop  it's\tfine   x y",
    "<|endoftext|> word <|endoftext|>next \x1c a",
    "你好 世界 naïve \U0001f600 ok",
    "copy of a row",
    "copy of a row",
    "long words " * 3000,
    "x" * 5000,
    " leading and trailing ",
]


@pytest.fixture(scope="module")
def tokenizers_dir() -> str:
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def table(spark, texts=TEXTS):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_whole_text_encoding(spark, tokenizers_dir, name):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, name)
    whole = Tokenizer.from_file(path)
    want = {
        i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)
    }
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(table(spark), path).collect()}
    assert got == want


def test_counts_of_an_empty_table(spark, tokenizers_dir):
    empty = table(spark).limit(0)
    assert count_tokens(empty, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).count() == 0


def test_best_fit_takes_the_least_room_that_fits():
    assert best_fit_decreasing([5, 3, 7, 2, 3], 10) == [[2, 1], [0, 4, 3]]
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 65, 500).tolist()
    bins, room = best_fit_decreasing(lengths, 64), []
    assert sorted(i for b in bins for i in b) == list(range(500))
    assert all(sum(lengths[i] for i in b) <= 64 for b in bins)
    for i in sorted(range(500), key=lambda i: (-lengths[i], i)):  # the same packing by plain search
        fits = [k for k, r in enumerate(room) if r >= lengths[i]]
        if fits:
            room[min(fits, key=lambda k: room[k])] -= lengths[i]
        else:
            room.append(64 - lengths[i])
    assert len(room) == len(bins)


def test_packed_documents_can_be_put_together_again(spark, tokenizers_dir):
    import base64

    import tiktoken

    from plantline.llm.packing import SPLIT_PATTERN

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    bpe = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts: dict[int, list] = {}
    for row in pack_sequences(table(spark), path, capacity=128).collect():
        ids, positions = np.frombuffer(row.input_ids, np.int32), np.frombuffer(row.position_ids, np.int32)
        assert len(ids) == len(positions) == 128 and row.cu_seqlens[-1] == row.n_tokens
        assert (ids[row.n_tokens :] == 50256).all()
        for k, (doc, at) in enumerate(zip(row.doc_ids, row.doc_offsets)):
            a, b = row.cu_seqlens[k : k + 2]
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, []).append((at, ids[a:b].tolist()))
    got = {d: [t for _, p in sorted(ps) for t in p] for d, ps in parts.items()}
    assert got == {i: [*bpe.encode_ordinary(t or ""), 50256] for i, t in enumerate(TEXTS)}
    assert pack_sequences(table(spark).limit(0), path).count() == 0
