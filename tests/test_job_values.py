"""Jobs on the stored tables against values worked out in plain Python."""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.plans import housing, registry, tag_model, tags
from plantline.sources.tables import read_table


def key(name):
    return name.rstrip(" ").lower()


def first_deliveries(spark, root, table):
    found = {}
    for r in read_table(spark, root, table).collect():
        if r.msg_id not in found or r.enqueued_at < found[r.msg_id].enqueued_at:
            found[r.msg_id] = r
    return found


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def kind(v):
    if v is None:
        return "null"
    return {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}[type(v)]


def test_snapshots_load_in_two_parts_with_ids_that_go_on(spark, root_tiny):
    loaded = tags.load_snapshot_table(spark, root_tiny)
    rows = loaded.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))
    plain = sorted(map(str, tags.tag_snapshot(spark, root_tiny).collect()))
    assert sorted(map(str, loaded.drop("id").collect())) == plain
    order = lambda r: (r.source_timestamp is None or r.source_timestamp.day >= 5, r.source_timestamp is None, str(r.source_timestamp), r.msg_id)
    assert rows == sorted(rows, key=order)


def test_coverage_names_each_devices_newest_model(spark, root_tiny):
    newest, versions = {}, {}
    for r in read_table(spark, root_tiny, "model_registry").where("application_uri is not null").collect():
        versions[key(r.application_uri)] = versions.get(key(r.application_uri), 0) + 1
        newest[key(r.application_uri)] = max(newest.get(key(r.application_uri), (0, b"")), (r.id, bytes(r.data)))
    got = registry.device_model_coverage(spark, root_tiny).collect()
    assert len({key(r.application_uri) for r in got}) == len(got) == tags.devices_with_data(spark, root_tiny).count()
    for r in got:
        model, data = newest.get(key(r.application_uri), (None, None))
        status = "no_model" if model is None else "ok" if parsed(data) else "invalid_model"
        assert (r.model_id, r.n_versions, r.status) == (model, versions.get(key(r.application_uri)), status)


def test_housing_job_registers_the_model_it_reports(spark, root_small, tmp_path):
    stored = housing.store_housing_targets(spark, root_small, str(tmp_path / "targets"))
    assert sorted(map(str, stored.collect())) == sorted(map(str, read_table(spark, root_small, "housing_targets").collect()))
    rows = housing.complete_rows(spark, root_small).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[housing.FEATURES]])
    off = rows["medv"] - x @ np.linalg.lstsq(x, rows["medv"], rcond=None)[0]
    got = housing.train_housing_model(spark, root_small, str(tmp_path / "registry")).first()
    last = read_table(spark, root_small, "model_registry").agg(F.max("id")).first()[0]
    assert (got.model_id, got.n_rows, got.passed) == (last + 1, len(rows), True)
    assert got.mse == pytest.approx((off**2).mean()) and got.r2 == pytest.approx(1 - (off**2).mean() / rows["medv"].var(ddof=0))
    same = housing.score_parity_housing(spark, root_small).first()
    assert same.passed and same.mse_a == pytest.approx(got.mse) and same.mse_b == pytest.approx(got.mse, rel=1e-4)
    for r in housing.robust_stats_approx(spark, root_small).collect():
        low, high = np.percentile(rows[r.feature], [49, 51], method="nearest")
        assert low <= r["median"] <= high


def test_tag_job_registers_one_model_a_device(spark, root_tiny, tmp_path):
    rows = tag_model.tag_training_set(spark, root_tiny).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.MEDV == int(hashlib.md5(f"42:{r.id}".encode()).hexdigest()[:8], 16) % 100 for r in rows)
    x = np.array([[1.0, r.DipData, r.SpikeData, r.RandomSignedInt32] for r in rows])
    y = np.array([float(r.MEDV) for r in rows])
    scaled = x / np.abs(x).max(axis=0)
    off = y - scaled @ np.linalg.lstsq(scaled, y, rcond=None)[0]
    got = tag_model.train_tag_model(spark, root_tiny).collect()
    last = read_table(spark, root_tiny, "model_registry").agg(F.max("id")).first()[0]
    devices = sorted(r.application_uri for r in tags.devices_with_data(spark, root_tiny).collect())
    assert sorted((r.model_id, r.application_uri) for r in got) == [(last + 1 + i, d) for i, d in enumerate(devices)]
    assert all(r.n_rows == len(rows) and r.mse == pytest.approx((off**2).mean()) for r in got)
