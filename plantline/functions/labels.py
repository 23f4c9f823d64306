"""Placeholder labels for demonstration training sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def synthetic_label(id_col: Column | str, seed: int = 42, high: int = 100) -> Column:
    """A repeatable integer label in ``[0, high)`` drawn from a row number.

    The first 8 hex digits of ``md5('<seed>:<id>')`` read as an unsigned
    integer, modulo ``high``. It depends only on the id, so it is the same
    under any partitioning and in any engine with md5.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(as_int, F.lit(high)).cast("int")
