"""The first rows of a table in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def latest_row(df: DataFrame, order_by: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)
