"""Backward as-of lookups: the latest earlier row of the same key meeting a
condition, if it is recent enough.

This is the streaming ``LAG(x) OVER (PARTITION BY k LIMIT DURATION(...) WHEN
cond)`` of the edge store, computed as a window over time chunks.

A window partitioned only by device would put a busy device, or a device
holding a large share of all rows, into one task. Rows are therefore
windowed per ``(key, chunk)``, where a chunk is a fixed slice of event time.
A lookup never needs a row older than the look-back limit, so each chunk
also receives copies of the candidate rows from the last ``within`` of the
chunks before it. Copies only feed the lookups; each row is emitted once,
from its own chunk. The result equals an unchunked window exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.time import micros


_NULL_BUCKETS = 1024


def _to_micros(d: dt.timedelta | int) -> int:
    if isinstance(d, dt.timedelta):
        return int(d / dt.timedelta(microseconds=1))
    return int(d)


def latest_earlier(
    df: DataFrame,
    *,
    key: str,
    ts: str,
    tiebreak: str,
    lookups: dict[str, Column],
    carry: Sequence[str],
    within: dt.timedelta | int,
    chunk: dt.timedelta | int = dt.timedelta(minutes=5),
) -> DataFrame:
    """For each row, and each named condition, the latest strictly earlier row
    of the same ``key`` (order ``(ts, tiebreak)``) meeting the condition, as a
    struct of ``carry`` columns plus ``ts``; NULL when there is none or it is
    more than ``within`` older than the row (exactly ``within`` still counts).

    Rows with NULL ``key`` or ``ts`` get NULL lookups and are never found.
    ``within`` and ``chunk`` are timedeltas or microseconds.

    Returns ``df`` plus one struct column per entry of ``lookups``.
    """
    within_us = _to_micros(within)
    chunk_us = _to_micros(chunk)
    if chunk_us <= 0 or within_us < 0:
        raise ValueError("chunk must be positive and within non-negative")

    fields = [ts, *[c for c in carry if c != ts]]
    hit_cols = {name: f"_hit_{i}" for i, name in enumerate(lookups)}
    valid = F.col(key).isNotNull() & F.col(ts).isNotNull()
    any_hit = None
    for cond in lookups.values():
        flag = F.coalesce(cond, F.lit(False))
        any_hit = flag if any_hit is None else (any_hit | flag)

    us = micros(ts)
    # Rows without key or time are never found and find nothing; they pass
    # through the same window, spread over hash buckets so they form no hot group.
    own_chunk = F.when(valid, F.floor(us / F.lit(chunk_us))).otherwise(
        F.lit(-1) - F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(_NULL_BUCKETS))
    )
    # A row is a candidate for later chunks that start within `within` after it.
    last_chunk = F.when(valid & any_hit, F.floor((us + F.lit(within_us)) / F.lit(chunk_us))).otherwise(own_chunk)
    staged = df.select(
        "*",
        *[(F.coalesce(c, F.lit(False)) & valid).alias(hit_cols[n]) for n, c in lookups.items()],
        valid.alias("_valid"),
        own_chunk.alias("_own_chunk"),
        F.explode(F.sequence(own_chunk, last_chunk)).alias("_chunk"),
    )

    w = (
        Window.partitionBy(key, "_chunk")
        .orderBy(F.col(ts).asc(), F.col(tiebreak).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    payload = F.struct(*[F.col(c) for c in fields])
    latest = [
        F.last(F.when(F.col(hit_cols[name]), payload), ignorenulls=True).over(w).alias(name) for name in lookups
    ]
    # All lookups in one projection share one Window operator.
    found = staged.select("*", *latest)

    result = found.where(F.col("_chunk") == F.col("_own_chunk"))
    limited = [
        F.when(
            F.col("_valid") & (micros(ts) - micros(F.col(name)[ts]) <= F.lit(within_us)),
            F.col(name),
        ).alias(name)
        for name in lookups
    ]
    return result.select(*df.columns, *limited)


def tag_snapshot(
    readings: DataFrame,
    *,
    tags: Sequence[str] = ("DipData", "SpikeData", "RandomSignedInt32"),
    key: str = "application_uri",
    ts: str = "source_timestamp",
    tiebreak: str = "msg_id",
    tag_col: str = "display_name",
    value_col: str = "value",
    within: dt.timedelta = dt.timedelta(minutes=3),
    chunk: dt.timedelta = dt.timedelta(minutes=5),
    keep: Sequence[str] = ("msg_id", "source_timestamp", "node_id", "application_uri"),
) -> DataFrame:
    """One wide row per reading: for each tag, the value of the latest earlier
    reading of that tag on the same device, if at most ``within`` old.

    The reading itself is never seen; a found reading's NULL value stays NULL
    rather than falling back to an older one. Tags and devices compare exactly.
    All tags share one window, so the plan has a single Window node.
    """
    lookups = {f"_last_{i}": F.col(tag_col) == F.lit(t) for i, t in enumerate(tags)}
    found = latest_earlier(
        readings.select(*dict.fromkeys([*keep, key, ts, tiebreak, tag_col, value_col])),
        key=key,
        ts=ts,
        tiebreak=tiebreak,
        lookups=lookups,
        carry=[value_col],
        within=within,
        chunk=chunk,
    )
    return found.select(
        *keep,
        *[F.col(f"_last_{i}")[value_col].alias(t) for i, t in enumerate(tags)],
    )


def previous_value(
    readings: DataFrame,
    *,
    tag: str = "SpikeData",
    key: str = "application_uri",
    ts: str = "source_timestamp",
    tiebreak: str = "msg_id",
    tag_col: str = "display_name",
    value_col: str = "value",
    within: dt.timedelta = dt.timedelta(minutes=3),
    chunk: dt.timedelta = dt.timedelta(minutes=5),
) -> DataFrame:
    """Per reading, the id, time and value of the latest earlier reading of
    ``tag`` on the same device within ``within``; NULLs when there is none."""
    found = latest_earlier(
        readings.select(tiebreak, key, ts, tag_col, value_col),
        key=key,
        ts=ts,
        tiebreak=tiebreak,
        lookups={"_prev": F.col(tag_col) == F.lit(tag)},
        carry=[tiebreak, value_col],
        within=within,
        chunk=chunk,
    )
    return found.select(
        tiebreak,
        key,
        ts,
        F.col("_prev")[tiebreak].alias(f"prev_{tiebreak}"),
        F.col("_prev")[ts].alias("prev_timestamp"),
        F.col("_prev")[value_col].alias("prev_value"),
    )


def near_in_time(
    left: DataFrame, right: DataFrame, *, key: str, ts: str, before: dt.timedelta | int, after: dt.timedelta | int
) -> DataFrame:
    """Pairs (``left``, ``right``) of rows with one ``key`` where the right row's time lies from ``before``
    earlier to ``after`` later than the left one's, both ends included.

    Time is cut into slices as long as that range. A left row goes to the two or three
    slices that its range touches, a right row to its own, and only rows of one slice are
    compared. Rows with a NULL key or time are in no pair.
    """
    before_us, after_us = _to_micros(before), _to_micros(after)
    if before_us + after_us < 0:
        raise ValueError("the range must not end before it begins")
    slice_us = before_us + after_us + 1
    own = lambda at: F.floor(at / F.lit(slice_us))
    at = micros(ts)
    # The right side is the larger one: it is not copied.
    a = left.select(F.struct("*").alias("left"), F.col(key).alias("_ka"), at.alias("_a"), F.explode(F.sequence(own(at - before_us), own(at + after_us))).alias("_sa"))
    b = right.select(F.struct("*").alias("right"), F.col(key).alias("_kb"), at.alias("_b"), own(at).alias("_sb"))
    inside = (F.col("_b") - F.col("_a")).between(-before_us, after_us)
    return a.join(b, (F.col("_ka") == F.col("_kb")) & (F.col("_sa") == F.col("_sb")) & inside).select("left", "right")
