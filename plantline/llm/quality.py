"""Document quality from supervised subword embeddings.

Every word and every run of three or four bytes of a text picks a learned vector
by its hash. A document is the mean of its vectors; a softmax over the classes
of that mean gives its score. Vectors and output weights are trained together
by stochastic gradient descent in numpy on a bounded sample of labelled rows.

The output is linear in the mean, so for scoring each vector is folded into one
number: its share in the margin between the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import by_bytes, text_bytes

BUCKET_BITS = 17
RUN_LENGTHS = (3, 4)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@dataclass(frozen=True)
class QualityModel:
    """``shares``: each bucket's part in the margin of class 1 over class 0; ``bias``: the margin without features."""

    shares: np.ndarray
    bias: float


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def feature_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of each length and for words: buckets in text order, and where each document's begin and end."""
    starts, ends = offsets[:-1], offsets[1:]
    shift = np.uint64(64 - BUCKET_BITS)
    wide = data.astype(np.uint64)
    for n in RUN_LENGTHS:
        if len(data) < n:
            continue
        codes = np.full(len(data) - n + 1, n, np.uint64)
        for i in range(n):
            codes = (codes << np.uint64(8)) | wide[i : i + len(codes)]
        buckets = ((codes * _MIX) >> shift).astype(np.int32)
        last = np.maximum(starts, ends - n + 1)
        yield buckets, np.minimum(starts, len(buckets)), np.minimum(last, len(buckets))
    # Words end at white space and at document ends; sums of byte powers give any word's hash.
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = data > 32
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cut = starts[starts < len(data)]
    opens[cut] = inside[cut]
    first = np.flatnonzero(opens)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & (~inside[1:] | opens[1:])
    end = np.flatnonzero(closes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((wide + np.uint64(1)) * _powers(_BASE, len(data)))])
    hashes = (sums[end] - sums[first]) * _powers(_BASE_INVERSE, len(data) + 1)[first]
    buckets = ((hashes * _MIX) >> shift).astype(np.int32)
    yield buckets, np.searchsorted(first, starts), np.searchsorted(first, ends)


def score_texts(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of class 1 for each text of a string column."""
    data, offsets = text_bytes(column)
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for buckets, a, b in feature_sets(data, offsets):
        sums = np.concatenate([[0.0], np.cumsum(model.shares[buckets], dtype=np.float64)])
        total += sums[b] - sums[a]
        count += b - a
    margin = model.bias + total / np.maximum(count, 1)
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit(texts: pa.Array, classes: np.ndarray, size: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Train bucket vectors of ``size`` numbers and a softmax over classes 0 and 1."""
    rng = np.random.default_rng(seed)
    examples = []
    for i in range(len(texts)):
        sets = [b[s[0] : e[0]] for b, s, e in feature_sets(*text_bytes(texts.slice(i, 1)))]
        buckets, counts = np.unique(np.concatenate(sets), return_counts=True)
        examples.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    output = np.zeros((2, size), np.float32)
    bias = np.zeros(2, np.float32)
    # Steps scaled by each bucket's past gradients: rare features learn as fast as common ones.
    seen = np.full(1 << BUCKET_BITS, 1e-8, np.float32)
    steps, total = 0, max(1, epochs * len(examples))
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, weights = examples[i]
            mean = weights @ vectors[buckets]
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[int(classes[i])] -= 1
            now = rate * (1 - steps / total)
            back = error @ output
            output -= now * np.outer(error, mean)
            bias -= 0.1 * now * error
            seen[buckets] += weights**2 * np.float32(back @ back)
            vectors[buckets] -= (now * 0.2 * weights / np.sqrt(seen[buckets]))[:, None] * back
            steps += 1
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, those whose ids have the smallest hashes.

    The sample comes to the driver, which bounds what training needs whatever
    the size of ``docs``. Labels other than 0 and 1 are ignored, and so are ids with
    both of them. Without both
    classes to learn from, every score is 1 if class 1 or nothing was seen, else 0.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("class"))
    marked = marked.groupBy("id").agg(F.min("class").alias("class"), F.max("class").alias("_most")).where("class = _most").drop("_most")
    picked = marked.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(picked), "id").orderBy("id", "text").select("text", "class").limit(max_rows).toArrow()
    classes = sample.column("class").to_numpy()
    if len(set(classes.tolist())) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), -1000.0 if 0 in classes else 1000.0)
    return fit(sample.column("text").combine_chunks(), classes)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``score`` (probability of class 1) and ``predicted`` (1 from ``threshold`` on) of every whole text.

    Only the text is read. A null text scores like an empty one: by the bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a fixed 0.5 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches):
            scores = pa.array(score_texts(part.column("text"), sent.value))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, unchanged and in one pass."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, text_col):
            yield part.filter(pa.array(score_texts(part.column(text_col), sent.value) >= threshold))

    return docs.mapInArrow(run, docs.schema)
