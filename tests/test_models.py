"""Robust scaling, least squares, metrics, export and stored-model scoring.

The feature values are made up for the tests.
"""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.operators import registry as reg
from plantline.operators.regression import fit_linear, regression_metrics, robust_stats

ROWS = [(1, 10, 5, 8), (2, 30, 5, 21), (3, 20, 5, 17), (4, 60, 5, 40), (5, 40, 5, 31), (100, 50, 5, 226)]


@pytest.fixture()
def frame(spark):
    return spark.createDataFrame([tuple(float(v) for v in r) for r in ROWS], "a double, b double, c double, y double")


@pytest.mark.parametrize("exact", [True, False])
def test_robust_stats(frame, exact):
    got = {r["feature"]: r for r in robust_stats(frame, ["a", "b", "c"], exact=exact).collect()}
    if exact:
        assert got["a"]["median"] == 3.5 and got["a"]["iqr"] == 2.5
        assert got["b"]["median"] == 35 and got["b"]["scale"] == 25
    assert got["c"]["iqr"] == 0 and got["c"]["scale"] == 1.0


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=997), np.zeros(300), [5.0, 5.0, 5.0]])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    row = robust_stats(df, ["x"]).first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    assert row["q1"] == pytest.approx(q1, abs=1e-12)
    assert row["median"] == pytest.approx(med, abs=1e-12)
    assert row["q3"] == pytest.approx(q3, abs=1e-12)


def test_fit_matches_golden_and_lstsq(frame):
    m = fit_linear(frame, ["a", "b", "c"], "y")
    assert m.coef[0] == pytest.approx(4.9807, abs=1e-4)
    assert m.coef[1] == pytest.approx(12.9558, abs=1e-4)
    assert m.coef[2] == pytest.approx(0.0, abs=1e-9)
    assert m.intercept == pytest.approx(25.9541, abs=1e-4)
    met = regression_metrics(frame, "y", m.prediction()).first()
    assert met["r2"] == pytest.approx(0.999979, abs=1e-6)
    assert met["mse"] == pytest.approx(0.119919, abs=1e-6)
    x = np.array([[1.0, (r[0] - 3.5) / 2.5, (r[1] - 35) / 25, 0.0] for r in ROWS])
    sol = np.linalg.lstsq(x, np.array([r[3] for r in ROWS], dtype=float), rcond=None)[0]
    assert m.intercept == pytest.approx(sol[0], abs=1e-9)
    assert m.coef[:2] == pytest.approx(list(sol[1:3]), abs=1e-9)


def test_constant_label_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "p double, y double")
    assert regression_metrics(df, "y", F.col("p")).first()["r2"] == 0.0
    assert regression_metrics(df, "y", F.col("y")).first()["r2"] == 1.0


def _registry(spark, payloads):
    rows = [(i + 1, uri, "d", "linear-json", bytearray(p)) for i, (uri, p) in enumerate(payloads)]
    return spark.createDataFrame(rows, reg.REGISTRY_SCHEMA)


def test_stored_model_scores_by_device(spark):
    good = reg.linear_payload(["a", "b", "c"], [3.5, 35, 5], [2.5, 25, 1], [5, 13, 0], 26)
    registry = _registry(spark, [("a  ", b'{"inputs":[}'), ("A", good)])
    rows = spark.createDataFrame(
        [(1, "A", 1.0, 10.0, 5.0), (2, "A", 100.0, 50.0, 5.0), (3, "A", None, 1.0, 1.0), (4, "B", 1.0, 1.0, 1.0)],
        "k long, dev string, a double, b double, c double",
    )
    out = {r["k"]: r for r in reg.score_by_key(rows, registry, key="dev", features=["a", "b", "c"]).collect()}
    assert out[1]["score"] == 8.0
    assert out[2]["score"] == 226.8000030517578
    assert out[3]["score"] is None and out[4]["score"] is None
    assert out[1]["model_id"] == 2


def test_validity_rules(spark):
    payloads = [
        (None, reg.linear_payload(["x"], [0], [1], [1], 0)),
        (None, b'{"inputs":[{"name":"x","type":"double"}],"center":[0],"scale":[1],"coef":["1"],"intercept":0}'),
        (None, b'{"inputs":[{"name":"x","type":"double"}],"center":[0,1],"scale":[1],"coef":[1],"intercept":0}'),
        (None, b"\xff\xfe"),
        (None, json.dumps({"inputs": [], "center": [], "scale": [], "coef": [], "intercept": 2}).encode()),
    ]
    got = [r["valid"] for r in reg.registry_listing(_registry(spark, payloads)).orderBy("id").collect()]
    assert got == [True, False, False, False, True]


def test_float_inputs_round_before_scoring(spark):
    p = json.dumps(
        {"inputs": [{"name": "X", "type": "float"}], "center": [0], "scale": [1], "coef": [1], "intercept": 0}
    ).encode()
    model = reg.pick_model(_registry(spark, [(None, p)]), F.col("application_uri").isNull(), "test")
    df = spark.createDataFrame([(0.1,)], "x double")
    out = reg.predict_stored(df, model, features=["x"]).first()
    assert out["variable1"] == float(np.float32(np.float32(0.1)))


def test_missing_model_fails(spark):
    registry = _registry(spark, [("A", reg.linear_payload(["x"], [0], [1], [1], 0))])
    model = reg.pick_model(registry, F.col("application_uri").isNull(), "the regression set")
    with pytest.raises(Exception, match="no model found"):
        reg.predict_stored(spark.createDataFrame([(1.0,)], "x double"), model, features=["x"]).collect()
