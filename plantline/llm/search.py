"""Ranked search for many queries at once.

Queries share terms, and often several of the same ones. Their sums of term scores are
planned together: the pair of terms that most queries have in common becomes a partial
sum, which then counts as a term itself, until no two queries share a pair. A document
computes each partial sum once, and every query adds up the few that make it.

Documents are read twice: once to count terms, once to score the counts, many
documents at a time. A task keeps only the best documents of each query.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.batches import by_bytes
from plantline.llm.staging import stored

#: Queries planned together; more take another pass over the documents.
BLOCK_ITEMS = 1024
#: Documents scored at once.
BLOCK_DOCS = 512
#: Bytes of a long text that are split into terms at once.
PIECE_BYTES = 1 << 20

# ASCII letters in lower case, digits and all bytes of non-ASCII characters; anything else parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def count_terms(text: str | None) -> Counter[bytes]:
    """Occurrences of each term of a whole text: runs of ASCII letters, digits and non-ASCII characters."""
    data = (text or "").encode().translate(_TERM_BYTES)
    counts: Counter[bytes] = Counter()
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


@dataclass(frozen=True)
class SharedSums:
    """``sums``: pairs of nodes to add, each making the next node after the terms; ``items``: each query's node, -1 without terms."""

    sums: list[tuple[int, int]]
    items: list[int]


def share_sums(items: Sequence[set[int]], n_terms: int) -> SharedSums:
    """Plan the sums of several sets of terms 0 to ``n_terms`` - 1 so that shared pairs are added once."""
    rest = [set(x) for x in items]
    having: defaultdict[int, set[int]] = defaultdict(set)
    for i, x in enumerate(rest):
        for t in x:
            having[t].add(i)
    pair = lambda a, b: (a, b) if a < b else (b, a)
    shared = Counter(p for x in rest for p in combinations(sorted(x), 2))
    queue = [(-n, p) for p, n in shared.items() if n > 1]
    heapq.heapify(queue)
    sums: list[tuple[int, int]] = []
    while queue:
        n, (a, b) = heapq.heappop(queue)
        if shared[a, b] != -n:
            continue
        node, changed = n_terms + len(sums), set()
        sums.append((a, b))
        for i in having[a] & having[b]:
            rest[i] -= {a, b}
            for other in rest[i]:
                for old in (pair(a, other), pair(b, other)):
                    shared[old] -= 1
                    changed.add(old)
                shared[other, node] += 1
                changed.add((other, node))
            rest[i].add(node)
            having[a].discard(i)
            having[b].discard(i)
            having[node].add(i)
        shared[a, b] = 0
        for p in changed:
            if shared[p] > 1:
                heapq.heappush(queue, (-shared[p], p))
    ends = []
    for x in rest:
        left = sorted(x)
        while len(left) > 1:
            sums.append((left.pop(), left.pop()))
            left.append(n_terms + len(sums) - 1)
        ends.append(left[0] if left else -1)
    return SharedSums(sums, ends)


def _count_known(terms: dict[bytes, int]):
    """Per document: ``n`` (all its terms), and which ``terms`` it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches):
            totals, which, often = [], [], []
            for text in part.column("text").to_pylist():
                counts = count_terms(text)
                known = [(terms[t], n) for t, n in counts.items() if t in terms]
                totals.append(counts.total())
                which.append([t for t, _ in known])
                often.append([n for _, n in known])
            columns = [part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(which, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "tf"])

    return run


def _best(item: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each item, equal ones by ascending id."""
    order = np.argsort(ids, kind="stable")
    order = order[np.lexsort((-score[order], item[order]))]
    item, score, ids = item[order], score[order], ids[order]
    first = np.searchsorted(item, item)
    some = np.arange(len(item)) - first < k
    return item[some], score[some], ids[some]


def _score(plan: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Best documents of each item of ``plan`` among those of a task, as (item, score, doc_id)."""
    asked = np.array([i for i, node in enumerate(plan.items) if node >= 0])
    nodes = np.array([node for node in plan.items if node >= 0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: tuple[np.ndarray, ...] | None = None
        least = np.ones(len(asked), np.int64)  # scores below cannot be among the best any more
        values = np.zeros((len(weights) + len(plan.sums), BLOCK_DOCS), np.int64)
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                docs = batch.slice(at, BLOCK_DOCS)
                ids = docs.column("doc_id").to_numpy(zero_copy_only=False)
                spread = 10 + 90 * docs.column("n").to_numpy() * n_docs // n_terms
                lists = docs.column("terms")
                doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
                term, tf = lists.flatten().to_numpy(), docs.column("tf").flatten().to_numpy()
                values[: len(weights)] = 0
                values[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * spread[doc]))
                for node, (a, b) in enumerate(plan.sums, len(weights)):
                    np.add(values[a], values[b], out=values[node])
                scores = values[nodes, : len(ids)]
                item, found = np.nonzero(scores >= least[:, None])
                new = item, scores[item, found], ids[found]
                best = _best(*(new if best is None else map(np.concatenate, zip(best, new))), k)
                full = np.bincount(best[0], minlength=len(asked)) == k
                lowest = np.searchsorted(best[0], np.arange(len(asked)), side="right") - 1
                least[full] = best[1][lowest[full]]
        if best is not None and len(best[0]):
            columns = [pa.array(asked[best[0]].astype(np.int32)), pa.array(best[1]), pa.array(best[2], kind)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "score", "doc_id"])

    return run


def _search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Best documents of a bounded number of items (``item_id``, ``terms``)."""
    spark = docs.sparkSession
    items = asked.collect()
    names = {t: i for i, t in enumerate(sorted({bytes(t) for r in items for t in r["terms"]}))}
    plan = share_sums([{names[bytes(t)] for t in r["terms"]} for r in items], len(names))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = stored(docs.mapInArrow(_count_known(names), f"doc_id {id_type}, n bigint, terms array<int>, tf array<bigint>"), "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.full(len(names), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    # One number for each term of the block's items.
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))

    rows = counted.where("doc_id is not null and size(terms) > 0")
    scored = rows.mapInArrow(_score(plan, weights, n_docs, n_terms, k), f"item int, score bigint, doc_id {id_type}")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    top = scored.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    named = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
    return top.join(named, "item").select("item_id", "rank", "doc_id", "score")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of all ``docs`` for every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term of an item adds floor(1000 ln((2N + 2) / (2df + 1))) times its saturated count
    in the document, in whole numbers; long documents need more occurrences. N documents
    have terms, df have this one. Scores are above 0 and equal ones ascend by id.

    Rows with one item id are one item with all their terms. An item without terms, or
    whose terms no document has, gives no row. Null and empty texts have no terms.
    Documents without an id count in N and df but are not listed; a repeated row is
    listed as often as it occurs. Other columns are ignored.
    """
    texts = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches):
            found = pa.array([list(count_terms(t)) for t in part.column("text").to_pylist()], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([part.column("item_id"), found], ["item_id", "terms"])

    split = texts.mapInArrow(terms, f"item_id {texts.schema['item_id'].dataType.simpleString()}, terms array<binary>")
    split = stored(split.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "search-items")
    blocks = max(1, math.ceil(split.count() / BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return reduce(DataFrame.union, (_search_block(rows, split.where(block == i), k) for i in range(blocks)))
