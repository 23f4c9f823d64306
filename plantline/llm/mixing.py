"""Mixing sources to target weights.

Words are counted per document and summed per source. Every source gets a target
by weight; its repetition rate is target / size. Each document is taken
floor(rate) times, and once more with the fraction as probability, decided by a
hash of the seed, its id and its text, so that reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.staging import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of ``sizes`` (one row a source: ``source``, ``source_size``).

    Sources in code point order, null last, take the ``weights`` in turn. They
    divide ``share`` times the total by weight; no target exceeds ``most`` times
    its source, and what is above goes to the others by weight until none is.
    That ends where the sources with the least ``source_size / weight`` are full
    and all others have one same amount per unit of weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (
        sizes.withColumn("weight", weight)
        .withColumn("full", F.lit(float(most)) * F.col("source_size"))
        .withColumn("to_share", F.lit(float(share)) * F.sum("source_size").over(everyone))
        .withColumn("left", F.col("to_share") - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.when(F.col("left") / F.col("open") <= F.col("full") / F.col("weight"), F.col("left") / F.col("open")))
        # The first source that is not full sets the level of all after it.
        .withColumn("level", F.first("level", ignorenulls=True).over(by_fill.rowsBetween(Window.unboundedPreceding, 0)))
    )
    target = F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("full")), F.col("full"))
    return level.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, row: Column, seed: int) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _sized(docs: DataFrame, text_col: str, source_col: str, *columns: Column) -> DataFrame:
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select(*columns, F.col(source_col).alias("source"), size.alias("size"))


def _rates(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``of`` (the source), ``source_size``, ``target`` and ``rate``; one row a source."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = source_targets(sizes, weights, share, most).withColumn("rate", rate).withColumnRenamed("source", "of")
    return stored(rates, "source-rates")  # with its size known, few sources are sent to the documents, not the reverse


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    One row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (its source's), ``copies`` and ``taken`` (words, copies counted). A
    null text has size 0; a null source is a source of its own. A source without
    words has target 0 and its documents no copies. Repeated rows share one decision.

    The words taken of a source vary around its target as far as the draws do: the
    fewer documents it has, and the more their sizes differ, the more.
    """
    sized = _sized(docs, text_col, source_col, F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row"))
    rates = _rates(sized, weights, share, most)
    mixed = sized.join(rates, F.col("source").eqNullSafe(F.col("of")))
    mixed = mixed.withColumn("copies", _copies(F.col("rate"), F.col("row"), seed))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeat_documents(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with each row as often as ``mix_sources`` takes it."""
    rates = _rates(_sized(docs, text_col, source_col), weights, share, most).select("of", "rate")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("key"))
    mixed = rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
    copies = F.array_repeat(F.lit(0), _copies(F.col("rate"), F.col("key"), seed))
    return mixed.select("row", F.explode(copies)).select("row.*")
