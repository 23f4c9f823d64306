"""Benchmark passages inside documents, by winnowing.

A passage counts from ten words on. Of all runs of five words in a text, the one
with the least hash in every six runs in a row is kept: any ten words hold six
runs, so two texts that share ten words keep the same hash. Documents that keep
a hash that a benchmark item keeps are few; only for those are all windows of
ten words compared and each hit extended over the words it covers.

All steps are column expressions and joins. Joins bring together documents with
distinct benchmark hashes, one row for each: Spark sends small ones to all
executors and shuffles large ones, splitting hashes that many documents share.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.staging import stored

#: Words in a window and in a run.
WINDOW, RUN = 10, 5

_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    """Words of a text with A-Z in lower case."""
    return _split(F.translate(text, _UPPER, _LOWER))


def _split(text: Column | str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BREAKS), "")


def _each(array: str, span: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of every ``span`` elements in a row of column ``array``; null if it is shorter."""
    at = lambda i: combine(*(F.get(array, i + k) for k in range(span)))
    return F.when(F.size(array) >= span, F.transform(F.sequence(F.lit(0), F.size(array) - span), at))


def _kept_hashes(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """One row for each distinct hash that ``words`` keep for windows of these lengths, as ``hash``."""
    others = [c for c in rows.columns if c != "words"]
    spans = {}
    for length in lengths:
        run = RUN if length == WINDOW else length
        spans[f"runs_{length}"] = length - run + 1
        rows = rows.withColumn(f"runs_{length}", _each("words", run, F.xxhash64))
    kept = [_each(runs, span, F.least) if span > 1 else F.col(runs) for runs, span in spans.items()]
    found = F.flatten(F.array_compact(F.array(*kept)))
    return rows.select(*others, F.explode(F.array_distinct(found)).alias("hash"))


def _windows(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """One row for each window of ``words``: ``start``, ``length`` and its 128-bit hash ``h1``, ``h2``."""
    others = [c for c in rows.columns if c != "words"]
    both = lambda *words: F.struct(F.xxhash64(*words).alias("h1"), F.xxhash64(F.lit(1), *words).alias("h2"))
    # Exploding the expression itself, not a column made of it, keeps Spark from filtering on it a second time.
    each = [
        rows.select(*others, F.posexplode(_each("words", n, both)).alias("start", "h")).select(
            *others, "start", F.lit(n).alias("length"), "h.*"
        )
        for n in lengths
    ]
    return reduce(DataFrame.union, each)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark.

    Words are runs of ASCII letters (A-Z in lower case), digits and non-ASCII
    characters. An item's windows are its runs of ten words; a shorter one is a
    window itself. One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``n_items`` (items with occurring windows),
    ``items_sha256`` (of their ids, sorted as strings and comma-joined) and
    ``contaminated`` (``n_hit`` > 0).

    Null texts have no words. Repeated items count by their distinct ids; items
    without an id give hits but are not listed. Other columns are ignored.
    """
    return _passages(docs, benchmark, id_col, text_col, item_col, item_text_col).drop("text_hash")


def _passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    key = [F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash")]
    text = F.col(text_col)

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(item_text_col).alias("words"))
    items = items.withColumn("long", F.least(F.size("words"), F.lit(WINDOW))).where("long > 0")
    # Ten different numbers at most, whatever the size of the benchmark.
    lengths = sorted(r[0] for r in items.select("long").distinct().collect()) or [WINDOW]
    by_length = [(items.where(F.col("long") == n).drop("long"), [n]) for n in lengths]
    # lower() is quicker than changing A-Z alone. It makes no equal words differ; which words are equal is settled below.
    fold = lambda rows: rows.withColumn("words", F.transform("words", F.lower))
    item_hashes = reduce(DataFrame.union, (_kept_hashes(fold(x), n) for x, n in by_length)).select("hash").distinct()
    item_hashes = stored(item_hashes, "benchmark-hashes")
    item_windows = reduce(DataFrame.union, (_windows(*x) for x in by_length))

    hashes = _kept_hashes(fold(docs.select(*key, _split(text).alias("words"))), lengths)
    suspects = stored(hashes.join(item_hashes, "hash", "left_semi").select("doc_id", "text_hash").distinct(), "suspects")

    # Windows that the same items have share one list of them.
    listed = item_windows.groupBy("h1", "h2").agg(F.array_sort(F.collect_set("item")).alias("items"))
    listed = stored(listed.withColumn("list_id", F.sha2(F.to_json("items"), 256)), "benchmark-windows")
    near = docs.select(*key, text.alias("text")).alias("d").join(suspects.alias("s"), _same("d", "s"), "left_semi")
    words = near.select("doc_id", "text_hash", _words("text").alias("words"))
    hits = _windows(words, lengths).join(listed.select("h1", "h2", "list_id"), ["h1", "h2"])
    covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))
    hits = hits.groupBy("doc_id", "text_hash").agg(
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"), F.collect_set("list_id").alias("lists")
    )
    hits = stored(hits, "benchmark-hits")
    lists = listed.select("list_id", "items").distinct()
    found = (
        hits.select("doc_id", "text_hash", "n_hit", F.explode("lists").alias("list_id"))
        .join(lists, "list_id")
        .groupBy("doc_id", "text_hash", "n_hit")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    )

    counted = docs.select(*key, F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.alias("d").join(found.alias("f"), _same("d", "f"), "left").select(
        "d.doc_id",
        "d.text_hash",
        "n_words",
        n_hit.cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _same(a: str, b: str) -> Column:
    """Whether rows ``a`` and ``b`` are the same document: equal ids (or both null) and texts."""
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str
) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage; other texts of the same id stay."""
    found = _passages(docs, benchmark, id_col, text_col, **columns).where("contaminated")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    return rows.alias("d").join(found.alias("f"), _same("d", "f"), "left_anti").select("row.*")
