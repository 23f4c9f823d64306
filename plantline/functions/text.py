"""Text keys compared the way the device store compares them.

The store's collation ignores case and trailing spaces but not leading
spaces or accents. Joins and groupings use the normalised key
``lower(rtrim(x))`` rather than a collated column, so Spark can still plan
hash joins and broadcasts on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def device_key(col: Column | str) -> Column:
    """Lower-cased text with trailing spaces removed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def matches_ignoring_case(col: Column | str, values: list[str] | str) -> Column:
    """True when ``col`` equals one of ``values`` ignoring case and trailing spaces."""
    if isinstance(values, str):
        values = [values]
    keys = [v.rstrip(" ").lower() for v in values]
    return device_key(col).isin(keys)
