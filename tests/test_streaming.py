"""Streaming jobs on small inputs. All messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from plantline.sources import messages as msg

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def tag_message(msg_id: int, arrived: int, hours: float | None, tag: str, value: float) -> tuple:
    at = None if hours is None else (T0 + dt.timedelta(hours=hours)).isoformat()
    body = {"NodeId": "n1", "ApplicationUri": "A", "DisplayName": tag, "Value": {"Value": value, "SourceTimestamp": at}}
    return msg_id, T0 + dt.timedelta(days=2, seconds=arrived), "s", json.dumps(body)


# Message 3 is 13 hours older than message 2, which arrives before it; 1 and 3 are delivered twice.
BATCHES = [
    [tag_message(1, 0, 0, "DipData", 1.0)],
    [tag_message(2, 1, 20, "SpikeData", 2.0), tag_message(3, 2, 7, "DipData", 3.0), tag_message(4, 3, 19.99, "DipData", 4.0)],
    [tag_message(3, 4, 7, "DipData", 3.0), tag_message(1, 5, 0, "DipData", 1.0), tag_message(5, 6, None, "DipData", 5.0)],
    [tag_message(6, 7, 40, "DipData", 6.0)],
]


def test_mixed_lines_are_told_apart(spark):
    lines = [
        BATCHES[0][0][3],
        '{"machine": {"temperature": 1.5}, "ambient": null, "timeCreated": "2024-01-01T00:00:00Z"}',
        '{"other": 1}',
        "no json",
        '{"NodeId": null, "machine": {}}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert [r[0] for r in df.select(msg.line_feed(F.col("value"))).collect()] == ["tag", "sensor", None, None, "tag"]
    got = sorted((str(r.device), str(r.measure), str(r.value)) for r in msg.measurements(df).collect())
    assert got == [
        ("A", "DipData", "1.0"),
        ("None", "None", "None"),
        ("None", "ambient_humidity", "None"),
        ("None", "ambient_temperature", "None"),
        ("None", "machine_pressure", "None"),
        ("None", "machine_temperature", "1.5"),
    ]
