"""Summaries of value series: means weighted by time, and thinning for retention."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.time import micros

_US = dt.timedelta(microseconds=1)


def time_weighted_means(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    ts: str = "source_timestamp",
    tiebreak: str = "msg_id",
    value: str = "value",
    names: Sequence[str] = (),
    hold: dt.timedelta = dt.timedelta(minutes=3),
    bucket: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Per series and time bucket, the mean of the values weighted by how long each held.

    A value holds until the next row of its series, for ``hold`` at most; a NULL value ends the
    one before it and counts for nothing. A value that holds past the end of a bucket counts
    in each bucket for its time there. ``keys`` name the series and, like ``ts``, hold no NULL.

    Returns ``keys``, ``bucket`` (its start), ``covered_seconds``, ``mean_value`` and the smallest
    of each of ``names``; both figures are NULL in a bucket in which no value holds.

    Each bucket also gets copies of the rows that may still hold when it begins. It then
    needs no row of another bucket, so a busy series is split by time, and window and sums
    share one shuffle.
    """
    hold_us, bucket_us = hold // _US, bucket // _US
    at = micros(ts)
    placed = rows.select(
        *keys,
        *names,
        tiebreak,
        value,
        at.alias("_at"),
        F.explode(F.sequence(F.floor(at / bucket_us), F.floor((at + hold_us) / bucket_us))).alias("_bucket"),
    )
    following = F.lead("_at").over(Window.partitionBy(*keys, "_bucket").orderBy("_at", tiebreak))
    begin, end = F.col("_bucket") * bucket_us, (F.col("_bucket") + 1) * bucket_us
    # least() passes over the NULL that follows the last row.
    held = F.least(following, F.col("_at") + hold_us, end) - F.greatest(F.col("_at"), begin)
    timed = placed.withColumn("_held", held).withColumn("_held", F.when((F.col("_held") > 0) & F.col(value).isNotNull(), F.col("_held")))
    return (
        timed.groupBy(*keys, "_bucket")
        .agg(*(F.min(n).alias(n) for n in names), F.sum("_held").alias("_us"), F.sum(F.col(value) * F.col("_held")).alias("_sum"))
        .select(
            *keys,
            *names,
            F.timestamp_micros(begin).alias("bucket"),
            (F.col("_us") / 1_000_000).alias("covered_seconds"),
            (F.col("_sum") / F.col("_us")).alias("mean_value"),
        )
    )


def thin(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    ts: str = "source_timestamp",
    tiebreak: str = "msg_id",
    value: str = "value",
    bucket: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    """Per group of ``keys`` and time bucket only the first, last, lowest and highest row.

    Of several equal extremes the first in order (``ts``, ``tiebreak``) stays; ``tiebreak`` is unique.
    Thinning the result again changes nothing. At most four rows a group leave a
    task, so rows are thinned before they are shuffled.
    """
    row = F.struct(*rows.columns)
    order = F.struct(ts, tiebreak)
    lowest, highest = (F.when(F.col(value).isNotNull(), F.struct(v.alias("v"), ts, tiebreak)) for v in (F.col(value), -F.col(value)))
    picked = F.array(F.min_by(row, order), F.max_by(row, order), F.min_by(row, lowest), F.min_by(row, highest))
    groups = rows.groupBy(*keys, F.floor(micros(ts) / (bucket // _US)).alias("_bucket")).agg(picked.alias("_rows"))
    return groups.select(F.explode(F.array_distinct(F.array_compact("_rows"))).alias("_row")).select("_row.*")
