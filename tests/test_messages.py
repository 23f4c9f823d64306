"""Parsing broker messages: JSON types, exact-case keys, malformed bodies.

All message bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plantline.functions.json import numbers_as_text
from plantline.plans import tags
from plantline.sources import messages as msg

RAW = "msg_id bigint, enqueued_at timestamp, source string, body string"
T = dt.datetime(2024, 1, 1)


def _raw(spark, bodies):
    rows = [(i, T + dt.timedelta(seconds=i), "/messages/modules/tagPublisher/outputs/telemetry", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RAW)


def test_tag_values_keep_json_types(spark):
    bodies = [
        '{"ApplicationUri":"A","DisplayName":"DipData","Value":{"Value":12.5,"SourceTimestamp":"2024-01-01T00:00:00.1234567Z"}}',
        '{"ApplicationUri":"A","DisplayName":"X","Value":{"Value":"12.5"}}',
        '{"ApplicationUri":"A","DisplayName":"X","Value":{"Value":true}}',
        '{"ApplicationUri":"A","DisplayName":"X","Value":{"Value":null}}',
        '{"ApplicationUri":"A","DisplayName":"X","Value":{"Value":-7}}',
        '{"applicationuri":"A","Value":{"Value":89.0}}',
    ]
    out = {r["msg_id"]: r for r in msg.parse_tag_messages(_raw(spark, bodies)).collect()}
    assert out[0]["value"] == 12.5 and out[0]["value_text"] == "12.5"
    assert out[0]["source_timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert out[1]["value"] is None and out[1]["value_text"] == "12.5"
    assert out[2]["value"] is None and out[2]["value_text"] == "true"
    assert out[3]["value"] is None and out[3]["value_text"] is None
    assert out[4]["value"] == -7.0 and out[4]["value_text"] == "-7"
    assert out[5]["application_uri"] is None and out[5]["value_text"] == "89.0"


def test_malformed_bodies_give_no_reading_and_are_quarantined(spark):
    bodies = [None, "", "   ", '{"Value":', "[1,2]", '"text"', '{"ok":1}']
    raw = _raw(spark, bodies)
    assert [r["msg_id"] for r in msg.parse_tag_messages(raw).collect()] == [6]
    q = msg.quarantine(raw.withColumn("feed", F.lit("tag")))
    reasons = {r["msg_id"]: r["reason"] for r in q.collect()}
    assert reasons == {0: "null", 1: "empty", 2: "empty", 3: "invalid", 4: "not_object", 5: "not_object"}


def test_redelivery_counts_once_at_its_earliest_arrival(spark):
    body = '{"ApplicationUri":"A","Value":{"Value":1}}'
    rows = [(5, T + dt.timedelta(minutes=2), "s", body), (5, T, "s", body), (5, T, "s", body)]
    out = msg.parse_tag_messages(spark.createDataFrame(rows, RAW)).collect()
    assert len(out) == 1 and out[0]["enqueued_at"] == T


def test_sensor_fields_only_numbers(spark):
    rows = [
        (1, T, "s", "d", '{"machine":{"temperature":"21.5","pressure":1},"ambient":null,"timeCreated":"2024-01-01T00:00:00.1234567Z","firmware":"x"}'),
        (2, T, "s", "d", '{"machine":{"temperature":20},"timecreated":"2024-01-01T00:00:00Z"}'),
    ]
    raw = spark.createDataFrame(rows, "msg_id bigint, enqueued_at timestamp, source string, device string, body string")
    out = {r["msg_id"]: r for r in msg.flatten_sensor(raw).collect()}
    assert out[1]["machine_temperature"] is None and out[1]["machine_pressure"] == 1.0
    assert out[1]["ambient_temperature"] is None
    assert out[1]["time_created"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert out[2]["time_created"] is None and out[2]["machine_temperature"] == 20.0


def test_values_come_back_as_written(spark):
    written = ["0.0008", "12.50", "89.0", "1e3", "-0", "12345678901234567890", '{"b":1.50,"a":["x 1.0",2]}', "[0.10]"]
    bodies = [f'{{"N":"a: 1, \\"2, ","Value":{{"Value":{w},"SourceTimestamp":null}}}}' for w in written]
    out = {r["msg_id"]: r for r in msg.parse_tag_messages(_raw(spark, bodies)).collect()}
    assert [out[i]["value_text"] for i in range(len(written))] == written
    assert out[1]["value"] == 12.5 and out[6]["value"] is None


def test_marking_numbers_keeps_invalid_json_invalid(spark):
    texts = ['{"a":01}', '{"a":1.}', "{5:1}", '{"a" 5}', '{"a":1 2}', '{"a":1']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(F.try_parse_json(numbers_as_text("t")).isNotNull()).count() == 0


def test_numbers_keep_their_spelling_whatever_stands_beside_them(spark):
    small = ["12.5", "12.50", "5.0", "-0.5", "0.0000001", "-0", "-0.0", "0", "1e3", "1.5E-2"]
    numbers = [*small, "12345678901234567890123.25", "0.1234567890123456789012345678901234567891"]
    bodies = [f'{{"Value": {{"Value": {n}}}{extra}}}' for n in numbers for extra in ("", ', "Diagnostics": 3.10')]
    got = {r["msg_id"]: (r["value_text"], r["value"]) for r in msg.parse_tag_messages(_raw(spark, bodies)).collect()}
    assert got == {i: (numbers[i // 2], float(numbers[i // 2])) for i in range(len(bodies))}


def test_pivots_parse_each_body_once(spark, root_tiny):
    for job in (tags.rows_to_columns, tags.rows_to_columns_hourly_last, tags.rows_to_columns_literal_bucket):
        plan = job(spark, root_tiny)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1


def test_parsed_readings_count_as_no_smaller_than_their_messages(spark):
    """Else joins would send all readings to every worker, through the driver."""
    raw = _raw(spark, ['{"NodeId": "n", "Value": {"Value": 1}}']).select("msg_id", "enqueued_at", "body")
    size = lambda df: int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert size(msg.readable_tags(raw)) >= size(raw)
