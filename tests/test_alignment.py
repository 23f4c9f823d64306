"""Snapshot, previous-value and pivot operators on small hand-made readings.

The readings below are made up for the tests: two devices, A and B, on 2024-01-01 UTC.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantline.operators import asof

T0 = dt.datetime(2024, 1, 1)


def ts(m: int, s: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m, seconds=s)


# seq, device, time, tag, value, then the expected DipData, SpikeData, RandomSignedInt32.
GOLDEN = [
    (1, "A", ts(0, 0.1), "DipData", 1.0, None, None, None),
    (2, "A", ts(0, 0.4), "SpikeData", 2.0, 1.0, None, None),
    (3, "B", ts(0, 0.5), "DipData", 9.0, None, None, None),
    (4, "A", ts(0, 5.1), "RandomSignedInt32", 3.0, 1.0, 2.0, None),
    (5, "A", ts(0, 5.1), "DipData", 4.0, 1.0, 2.0, 3.0),
    (6, "A", ts(0, 30.0), "AlternatingBoolean", 1.0, 4.0, 2.0, 3.0),
    (7, "A", ts(3, 0.4), "DipData", 5.0, 4.0, 2.0, 3.0),
    (8, "A", ts(3, 0.401), "SpikeData", 6.0, 5.0, None, 3.0),
    (9, "A", ts(3, 1.0), "SpikeData", None, 5.0, 6.0, 3.0),
    (10, "A", ts(3, 2.0), "DipData", 7.0, 5.0, None, 3.0),
    (11, "A", ts(10, 0.0), "SpikeData", 8.0, None, None, None),
]

SCHEMA = "msg_id bigint, application_uri string, source_timestamp timestamp, display_name string, value double"


@pytest.fixture()
def golden(spark):
    rows = [(r[0], r[1], r[2], r[3], r[4]) for r in GOLDEN]
    return spark.createDataFrame(rows, SCHEMA).withColumn("node_id", F.col("display_name"))


def _expected():
    return {r[0]: (r[5], r[6], r[7]) for r in GOLDEN}


@pytest.mark.parametrize("chunk", [dt.timedelta(hours=1), dt.timedelta(seconds=1), dt.timedelta(minutes=2)])
def test_snapshot_golden_rows_any_chunk(spark, golden, chunk):
    out = asof.tag_snapshot(golden, chunk=chunk).collect()
    got = {r["msg_id"]: (r["DipData"], r["SpikeData"], r["RandomSignedInt32"]) for r in out}
    assert got == _expected()


def test_snapshot_null_time_and_device_find_nothing(spark, golden):
    extra = spark.createDataFrame(
        [(20, None, ts(0, 6.0), "DipData", 50.0), (21, "A", None, "DipData", 51.0)], SCHEMA
    ).withColumn("node_id", F.col("display_name"))
    out = {r["msg_id"]: r for r in asof.tag_snapshot(golden.unionByName(extra)).collect()}
    assert out[20]["DipData"] is None and out[21]["DipData"] is None
    # Neither row is found by later readings of device A.
    assert out[6]["DipData"] == 4.0


def test_snapshot_brute_force_on_random_readings(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rows.append(
            (
                i,
                rnd.choice(["A", "B", "a"]),
                ts(0, rnd.randint(0, 900) / 2),
                rnd.choice(["DipData", "SpikeData", "RandomSignedInt32", "Other"]),
                rnd.choice([None, float(i)]),
            )
        )
    df = spark.createDataFrame(rows, SCHEMA).withColumn("node_id", F.lit("n"))
    got = {r["msg_id"]: (r["DipData"], r["SpikeData"], r["RandomSignedInt32"]) for r in asof.tag_snapshot(df, chunk=dt.timedelta(seconds=50)).collect()}
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    for r in rows:
        want = []
        for tag in ["DipData", "SpikeData", "RandomSignedInt32"]:
            prev = [p for p in order if p[1] == r[1] and p[3] == tag and (p[2], p[0]) < (r[2], r[0])]
            if prev and r[2] - prev[-1][2] <= dt.timedelta(minutes=3):
                want.append(prev[-1][4])
            else:
                want.append(None)
        assert got[r[0]] == tuple(want), r


def test_previous_value_carries_id_time_and_value(spark, golden):
    out = {r["msg_id"]: r for r in asof.previous_value(golden, tag="SpikeData").collect()}
    assert out[4]["prev_msg_id"] == 2 and out[4]["prev_value"] == 2.0
    assert out[8]["prev_msg_id"] is None
    assert out[10]["prev_msg_id"] == 9 and out[10]["prev_value"] is None


def test_snapshot_plan_has_one_window(spark, golden):
    plan = asof.tag_snapshot(golden)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
