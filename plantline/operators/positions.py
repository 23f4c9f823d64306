"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the sort key, sorted within partitions,
and given their position inside the partition; the partition sizes (one
number per partition) are turned into offsets and joined back. The range
partitioning samples the data, so the staged frame is checkpointed before
it is counted: offsets and positions then come from the same partitioning,
also when tasks are retried.

The same scheme yields exact quantiles (positions of sorted values) and
running maxima in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _range_staged(df: DataFrame, order_by: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort; add partition id ``_pid`` and 0-based ``_local``."""
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    pid = F.spark_partition_id()
    return (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pid", pid)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))
    )


def _offsets(staged: DataFrame, value: Column, agg, combine) -> DataFrame:
    """Per partition, ``combine`` of the partitions' ``agg(value)`` over all
    earlier partitions (one row per partition, so the window is tiny)."""
    per_part = staged.groupBy("_pid").agg(agg(value).alias("_part"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("_pid", combine(F.col("_part")).over(earlier).alias("_before"))


def dense_row_ids(
    df: DataFrame,
    order_by: Sequence[Column],
    id_col: str = "row_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``id_col`` = start, start+1, ... in ``order_by`` order, no gaps.

    ``order_by`` should make the order total (end with a unique column) so
    the numbering is repeatable.
    """
    staged = _range_staged(df, order_by, partitions).checkpoint(eager=True)
    offsets = _offsets(staged, F.lit(1), F.count, F.sum)
    # One row per partition: its size is bounded by the partition count.
    out = staged.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, F.lit(start) + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")
    )
    return out.drop("_pid", "_local", "_before")


def prior_running_max(
    df: DataFrame,
    order_by: Sequence[Column],
    value_us: Column,
    out_col: str = "prior_max",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``out_col`` = max of ``value_us`` over all rows strictly
    before each row in ``order_by`` order (NULL values ignored; NULL if none).

    ``order_by`` must be a total order. ``value_us`` is a BIGINT (for
    example microseconds). Inside a range partition a window runs over the
    rows before; earlier partitions contribute their maxima, one row per partition.
    """
    staged = _range_staged(df.withColumn("_val", value_us.cast("bigint")), order_by, partitions).checkpoint(eager=True)
    before = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    offsets = _offsets(staged, F.col("_val"), F.max, F.max)
    prior = F.greatest(F.max("_val").over(before), F.col("_before"))
    out = staged.join(F.broadcast(offsets), "_pid").withColumn(out_col, prior)
    return out.drop("_pid", "_local", "_val", "_before")


def exact_quantiles(
    long: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation, per group.

    For each group's non-NULL values sorted v0 <= ... <= v(n-1) and each p,
    the quantile is v(floor(h)) + (h - floor(h)) * (v(ceil(h)) - v(floor(h)))
    with h = p * (n - 1). Equal values are first collapsed into counts, so a
    value repeated in a third of the rows costs one row; the distinct values
    are then ranked with the partition-offset scheme. Nothing is collected.

    Returns one row per group: ``group``, ``n`` and ``q0, q1, ...`` in the order of ``probs``.
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col(group).asc(), F.col(value).asc()]
    staged = _range_staged(counts, order, partitions)
    within = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_cum_local", F.coalesce(F.sum("_cnt").over(within), F.lit(0))).checkpoint(eager=True)
    offsets = _offsets(staged, F.col("_cnt"), F.sum, F.sum)
    ranked = staged.join(F.broadcast(offsets), "_pid").withColumn(
        "_first", F.coalesce(F.col("_before"), F.lit(0)) + F.col("_cum_local")
    )
    # Ranks within the group: the group's first global position is subtracted.
    per_group = ranked.groupBy(group).agg(F.min("_first").alias("_g0"), F.sum("_cnt").alias("n"))
    ranked = ranked.join(per_group, group).withColumn("_lo", F.col("_first") - F.col("_g0")).withColumn(
        "_hi", F.col("_lo") + F.col("_cnt") - 1
    )
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        for side, pos in (("f", F.floor(h)), ("c", F.ceil(h))):
            covers = (F.col("_lo") <= pos) & (pos <= F.col("_hi"))
            aggs.append(F.max(F.when(covers, F.col(value))).alias(f"_{side}{i}"))
    picked = ranked.groupBy(group, "n").agg(*aggs)
    outs = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        frac = h - F.floor(h)
        lo, hi = F.col(f"_f{i}"), F.col(f"_c{i}")
        outs.append((lo + frac * (hi - lo)).alias(f"q{i}"))
    return picked.select(group, "n", *outs)
