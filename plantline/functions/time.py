"""Timestamp arithmetic at millisecond and microsecond precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch (BIGINT)."""
    return F.unix_micros(_c(ts))


def millisecond_of(ts: Column | str) -> Column:
    """Millisecond within the second, 0-999 (``datepart(millisecond, ts)``)."""
    return F.floor(F.pmod(micros(ts), F.lit(1_000_000)) / 1000).cast("int")


def add_milliseconds(ts: Column | str, n: Column | int) -> Column:
    """``ts`` shifted by a signed number of milliseconds."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add("MILLISECOND", n_col, _c(ts))


def truncate_to_second(ts: Column | str) -> Column:
    """The whole second containing ``ts``."""
    return F.date_trunc("second", _c(ts))


def literal_bucket(ts: Column | str) -> Column:
    """``ts`` minus its whole milliseconds; sub-millisecond digits stay.

    12:00:07.100250 gives 12:00:07.000250, as ``dateadd(ms, -datepart(ms, ts), ts)``.
    """
    return add_milliseconds(ts, -millisecond_of(ts))
