"""Least squares from QR factors, for many groups in one pass.

The rows of a group, as a matrix of [1, features, label], have a triangular factor no
larger than the number of columns. It gives the same fits, errors and means as the
rows. Every task reduces its rows to factors; factors stacked on each other are
reduced the same way, so they merge in any order, and a large group is spread over all
tasks. Nothing is squared, so nearly equal features keep their precision.

A factor also stands for its rows in what comes after: groups can be fitted without
some of them (cross-validation) or up to a day, without another pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows held before they are reduced.
_HELD = 4096
#: Parts below this share of the whole are rounding noise.
_NOISE = 1e-12


def factor(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``, or the rows themselves if there are no more than columns."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (``by``, ``v``) of each group in a task, reduced to at most as many rows as ``v`` is long."""
    held: dict[object, list[np.ndarray]] = {}
    kind = None
    for batch in batches:
        if not batch.num_rows:
            continue
        kind = batch.schema.field("by").type
        groups = batch.column("by").dictionary_encode()
        code = groups.indices.fill_null(len(groups.dictionary)).to_numpy()
        names = [*groups.dictionary.to_pylist(), None]
        matrix = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
        order = np.argsort(code, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
            parts = held.setdefault(names[code[at[0]]], [])
            parts.append(matrix[at])
            if sum(map(len, parts)) > _HELD:
                parts[:] = [factor(np.concatenate(parts))]
    for name, parts in held.items():
        rows = factor(np.concatenate(parts))
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows), kind), pa.array(list(rows), pa.list_(pa.float64()))], ["by", "v"])


def group_factors(df: DataFrame, features: Sequence[str], label: str, by: str | None = None) -> DataFrame:
    """``by`` and ``v``: for each group, rows [1, features, label] that stand for all of its own.

    There are at most as many as columns. Rows of ``df`` must be complete.
    """
    values = F.array(F.lit(1.0), *(F.col(c).cast("double") for c in (*features, label)))
    rows = df.select((F.col(by) if by else F.lit(0)).alias("by"), values.alias("v"))
    schema = rows.schema
    some = rows.mapInArrow(_reduce, schema).withColumn("part", F.spark_partition_id() % 64)
    # Two rounds, so that no task gets the factors of one group from all the others.
    some = some.repartition("by", "part").drop("part").mapInArrow(_reduce, schema)
    return some.repartition("by").mapInArrow(_reduce, schema)


@dataclass(frozen=True)
class Fit:
    """A least-squares fit of ``n`` rows; of several best ones, the one with the shortest scaled coefficients."""

    intercept: float
    coef: np.ndarray
    n: int
    unique: bool


def row_count(rows: np.ndarray) -> int:
    """How many rows a factor, or several stacked, stand for."""
    return round(float(rows[:, 0] @ rows[:, 0]))


def fit(rows: np.ndarray) -> Fit:
    """Least squares with an intercept from rows or factors [1, features, label]."""
    r = np.linalg.qr(rows, mode="r")
    width = rows.shape[1]
    r = np.concatenate([r, np.zeros((width - len(r), width))])
    # The first row holds the means; below it stands the factor of the centred columns.
    means, inner = r[0, 1:] / r[0, 0], r[1:-1, 1:-1]
    size = np.linalg.norm(inner, axis=0)
    varies = size > _NOISE * np.linalg.norm(r[:, 1:-1], axis=0)
    size = np.where(varies, size, 1.0)
    u, s, vt = np.linalg.svd(np.where(varies, inner, 0.0) / size)
    sound = s > _NOISE * max(1.0, s.max(initial=0.0))
    scaled = vt.T @ np.divide(u.T @ r[1:-1, -1], s, out=np.zeros_like(s), where=sound)
    coef = scaled / size
    return Fit(float(means[-1] - means[:-1] @ coef), coef, row_count(rows), bool(sound.all()))


def squared_error(rows: np.ndarray, intercept: float, coef: Sequence[float]) -> float:
    """Sum of squared differences between label and prediction over the rows that ``rows`` stand for."""
    off = rows @ np.array([-intercept, *(-c for c in coef), 1.0])
    return float(off @ off)


def total_squares(rows: np.ndarray) -> float:
    """Sum of squared differences between label and its mean; exactly 0 if the label never varies."""
    r = np.linalg.qr(rows[:, [0, -1]], mode="r")
    spread = abs(r[1, 1]) if len(r) > 1 else 0.0
    return 0.0 if spread <= _NOISE * np.linalg.norm(r[:, 1]) else float(spread**2)


def r_squared(error: float, total: float, label_squares: float) -> float:
    """1 - error / total; if the label never varies, 1 for a perfect fit (but for rounding) and 0 for any other."""
    if total == 0:
        return 1.0 if error <= (_NOISE**2) * max(label_squares, 1e-300) or error == 0 else 0.0
    return 1 - error / total


def collect_factors(factors: DataFrame) -> dict[object, np.ndarray]:
    """Factors of a small, bounded number of groups, on the driver."""
    found: dict[object, list] = {}
    for row in factors.collect():
        found.setdefault(row["by"], []).append(row["v"])
    return {by: np.array(rows) for by, rows in found.items()}
