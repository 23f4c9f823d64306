"""Fits from merged factors against numpy on all rows. All values are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.operators import least_squares as ls
from plantline.operators.regression import fit_least_squares, regression_metrics
from plantline.plans import housing


def numpy_fit(x, y):
    full = np.column_stack([np.ones(len(x)), x])
    best, _, rank, _ = np.linalg.lstsq(full, y, rcond=None)
    return best, rank == full.shape[1]


def test_factors_of_groups_fit_like_their_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(g, *(float(v) for v in rng.normal(size=3)), float(rng.normal())) for g in rng.choice(["a", "b", "c"], 9000, p=[0.9, 0.09, 0.01])]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, x3 double, y double").repartition(7)
    found = ls.collect_factors(ls.group_factors(df, ["x1", "x2", "x3"], "y", by="g"))
    assert set(found) == {"a", "b", "c"} and all(len(r) <= 5 for r in found.values())
    for g, factors in found.items():
        own = np.array([r[1:] for r in rows if r[0] == g])
        best, got = numpy_fit(own[:, :3], own[:, 3])[0], ls.fit(factors)
        assert got.n == len(own) and got.unique
        assert [got.intercept, *got.coef] == pytest.approx(best, abs=1e-12)
        off = own[:, 3] - best[0] - own[:, :3] @ best[1:]
        assert ls.squared_error(factors, got.intercept, got.coef) == pytest.approx(off @ off)
        assert ls.total_squares(factors) == pytest.approx(own[:, 3].var() * len(own))


def test_nearly_equal_features(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=2000)
    b = a + 1e-7 * rng.normal(size=2000)
    df = spark.createDataFrame([(float(p), float(q), float(3 * p - 2 * q + 1)) for p, q in zip(a, b)], "a double, b double, y double")
    coef, intercept, n = fit_least_squares(df, ["a", "b"], "y")
    assert n == 2000 and intercept == pytest.approx(1, abs=1e-8)
    assert regression_metrics(df, "y", F.lit(intercept) + coef[0] * F.col("a") + coef[1] * F.col("b")).first()["mse"] < 1e-15


@pytest.mark.parametrize(
    "rows", [[(1, 2, 3)], [(1, 5, 3), (2, 5, 4), (3, 5, 9)], [(1, 0.1, 3), (2, 0.2, 4), (3, 0.3, 9), (7, 0.7, 1)], [(1, 1, 1), (2, 3, 2)]]
)
def test_several_best_fits_are_noticed(rows):
    rows = np.array(rows, float)
    got = ls.fit(np.column_stack([np.ones(len(rows)), rows]))
    best, unique = numpy_fit(rows[:, :2], rows[:, 2])
    assert not got.unique and not unique
    assert got.intercept + rows[:, :2] @ got.coef == pytest.approx(best[0] + rows[:, :2] @ best[1:])


def test_folds_are_judged_by_models_without_them(spark, root_small):
    rows = housing.complete_rows(spark, root_small).toPandas()
    fold = rows["id"].to_numpy() % 5
    x, y = rows[housing.FEATURES].to_numpy(), rows["medv"].to_numpy()
    got = {r.fold: r for r in housing.cross_validate_housing(spark, root_small).collect()}
    assert set(got) == set(fold) and sum(r.n_test for r in got.values()) == len(rows)
    for k, r in got.items():
        best, _ = numpy_fit(x[fold != k], y[fold != k])
        off = y[fold == k] - best[0] - x[fold == k] @ best[1:]
        assert (r.n_train, r.n_test) == ((fold != k).sum(), (fold == k).sum())
        assert r.mse == pytest.approx((off**2).mean())
        assert r.r2 == pytest.approx(1 - (off**2).mean() / y[fold == k].var())
