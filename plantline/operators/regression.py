"""Robust scaling and least-squares linear regression on DataFrames.

The fit is one pass: every task reduces its rows to a triangular factor (see
``least_squares``), and only the merged one, a few numbers for each pair of
columns, reaches the driver. Quantiles are exact by default (distributed ranking) or
approximate from mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.operators.least_squares import collect_factors, fit, group_factors
from plantline.operators.positions import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in which every column of ``cols`` is non-NULL (NaN is kept)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def _stats_frame(long_q: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return long_q.select(
        "feature",
        "q1",
        "median",
        "q3",
        iqr.alias("iqr"),
        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"),
    )


def robust_stats(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Median and interquartile range per column: one row per feature with
    q1, median, q3, iqr and scale (the IQR, or 1 when it is 0).

    ``exact=True`` uses linear interpolation between order statistics,
    computed by distributed ranking. ``exact=False`` uses
    ``percentile_approx`` sketches (rank error at most n / ``accuracy``),
    one pass with map-side merging.
    """
    if exact:
        long = df.unpivot([], list(cols), "feature", "value")
        q = exact_quantiles(long, "feature", "value", QUARTILES)
        return _stats_frame(q.select("feature", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")))
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    one = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols])
    stacked = one.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in cols])).alias("s")
    )
    return _stats_frame(
        stacked.select(
            F.col("s.feature").alias("feature"),
            F.col("s.q")[0].alias("q1"),
            F.col("s.q")[1].alias("median"),
            F.col("s.q")[2].alias("q3"),
        )
    )


@dataclass
class LinearModel:
    """A fitted robust-scaled linear model."""

    features: list[str]
    center: list[float]
    scale: list[float]
    coef: list[float]
    intercept: float
    n_rows: int
    extra: dict = field(default_factory=dict)

    def prediction(self, columns: dict[str, Column] | None = None) -> Column:
        """intercept + sum of coef * (x - center) / scale, in double precision."""
        expr = F.lit(float(self.intercept))
        for name, c, s, k in zip(self.features, self.center, self.scale, self.coef):
            x = (columns or {}).get(name, F.col(name)).cast("double")
            expr = expr + F.lit(float(k)) * (x - F.lit(float(c))) / F.lit(float(s))
        return expr

    def terms(self) -> list[tuple[str, float | None, float | None, float]]:
        """(term, center, scale, coef) rows: one per feature, then the intercept."""
        rows = [(n, c, s, k) for n, c, s, k in zip(self.features, self.center, self.scale, self.coef)]
        return [*rows, ("intercept", None, None, self.intercept)]


def stats_to_lists(stats: DataFrame, cols: Sequence[str]) -> tuple[list[float], list[float]]:
    """(centers, scales) in ``cols`` order from a robust_stats frame (one row per feature)."""
    got = {r["feature"]: (r["median"], r["scale"]) for r in stats.select("feature", "median", "scale").collect()}
    return [float(got[c][0]) for c in cols], [float(got[c][1]) for c in cols]


def robust_scale(df: DataFrame, cols: Sequence[str], center: Sequence[float], scale: Sequence[float]) -> DataFrame:
    """``(x - center) / scale`` for each of ``cols``; other columns unchanged."""
    scaled = {c: (F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(cols, center, scale)}
    return df.withColumns(scaled)


def fit_least_squares(scaled: DataFrame, features: Sequence[str], label: str) -> tuple[list[float], float, int]:
    """Minimum-norm least squares with an intercept on already scaled columns.

    Returns (coefficients, intercept, number of rows).
    """
    found = collect_factors(group_factors(scaled, features, label))
    if not found:
        raise ValueError("cannot fit a model on an empty training set")
    best = fit(next(iter(found.values())))
    return best.coef.tolist(), best.intercept, best.n


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    exact_stats: bool = True,
    stats: DataFrame | None = None,
) -> LinearModel:
    """Robust scaling followed by least squares, on the rows of ``df``.

    Rows are expected to be complete; the statistics are computed on them
    unless given.
    """
    if stats is None:
        stats = robust_stats(df, features, exact=exact_stats)
    center, scale = stats_to_lists(stats, features)
    scaled = robust_scale(df, features, center, scale)
    coef, intercept, n = fit_least_squares(scaled, features, label)
    return LinearModel(list(features), center, scale, coef, intercept, n)


def regression_metrics(df: DataFrame, label: str, prediction: Column | str) -> DataFrame:
    """One row: n_rows, r2 and mse of ``prediction`` against ``label``.

    r2 = 1 - SSres / SStot; when SStot is 0 it is 1 for a perfect fit and 0 otherwise.
    """
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    y = F.col(label).cast("double")
    m = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((y - pred) * (y - pred)).alias("_ssres"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sstot"),
    )
    r2 = (
        F.when(F.col("_sstot") == 0, F.when(F.col("_ssres") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_ssres") / F.col("_sstot"))
    )
    return m.select("n_rows", r2.alias("r2"), (F.col("_ssres") / F.col("n_rows")).alias("mse"))


def score_parity(df: DataFrame, label: str, prediction_a: Column, prediction_b: Column, tolerance: float = 1e-4) -> DataFrame:
    """Metrics of two predictions of one label, their absolute differences,
    the largest prediction difference and whether both metric differences
    are within ``tolerance``."""
    y = F.col(label).cast("double")
    m = df.select(y.alias("_y"), prediction_a.alias("_a"), prediction_b.alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("_y") - F.col("_a")) ** 2).alias("_ra"),
        F.sum((F.col("_y") - F.col("_b")) ** 2).alias("_rb"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("_st"),
        F.max(F.abs(F.col("_a") - F.col("_b"))).alias("max_abs_diff"),
    )

    def r2(res: str) -> Column:
        return (
            F.when(F.col("_st") == 0, F.when(F.col(res) == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - F.col(res) / F.col("_st"))
        )

    out = m.select(
        r2("_ra").alias("r2_a"),
        (F.col("_ra") / F.col("_n")).alias("mse_a"),
        r2("_rb").alias("r2_b"),
        (F.col("_rb") / F.col("_n")).alias("mse_b"),
        "max_abs_diff",
    )
    out = out.withColumn("r2_diff", F.abs(F.col("r2_a") - F.col("r2_b"))).withColumn(
        "mse_diff", F.abs(F.col("mse_a") - F.col("mse_b"))
    )
    passed = (F.col("r2_diff") <= tolerance) & (F.col("mse_diff") <= tolerance)
    return out.select("r2_a", "mse_a", "r2_b", "mse_b", "r2_diff", "mse_diff", "max_abs_diff", passed.alias("passed"))
