"""Routing, running maxima, pivots and registry writes against values worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plantline.operators import registry
from plantline.operators.positions import prior_running_max
from plantline.operators.routing import route_by_source, route_stream_by_source
from plantline.plans.registry import SHARED_TAG_PAYLOAD
from plantline.sources import sinks

T = dt.datetime(2026, 3, 2, 12)


@pytest.mark.parametrize("route", [route_by_source, route_stream_by_source])
def test_thousands_of_prefix_routes(spark, route):
    rules = [(f"/m/{i:04d}/*", f"d{i % 7}") for i in range(5000)]
    rules += [("/m/0042/x", "exact"), ("/m/*", "all"), ("/m/0*", "all"), ("*", "any"), ("/m/0042/", "no"), (None, "no"), ("/m/0042/x", None)]
    routes = spark.createDataFrame(rules, "source_pattern string, destination string")
    messages = spark.createDataFrame([(1, "/m/0042/x"), (1, "/m/0042/x"), (2, "/M/0042/x"), (3, None), (4, "")], "id int, source string")
    got = sorted((r.id, r.destination) for r in route(messages, routes).collect())
    assert got == sorted(2 * [(1, "all"), (1, "any"), (1, "d0"), (1, "exact")] + [(2, "any"), (4, "any")])


def test_routing_leaves_messages_in_their_tasks(spark):
    """All messages of one source would else meet in one task."""
    routes = spark.createDataFrame([("/m/*", "all")], "source_pattern string, destination string")
    messages = spark.createDataFrame([(1, "/m/1")], "id int, source string")
    plan = route_by_source(messages, routes)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_empty_files_come_from_plain_listings(spark, tmp_path, monkeypatch):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name, text in {"x": "", "y": "1", "a/b/z": "", "a/w": "2"}.items():
        (tmp_path / name).write_text(text)
    fs, path = sinks._folder(spark, str(tmp_path))
    monkeypatch.setattr(sinks, "_folder", lambda *_: (SimpleNamespace(listStatus=fs.listStatus), path))
    assert sorted(p.split(tmp_path.name)[1] for p in sinks.empty_files(spark, str(tmp_path))) == ["/a/b/z", "/x"]


def test_ids_already_stored_are_not_broadcast(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "msg_id long")
    left = sinks.not_stored(rows, spark.range(2, 9).withColumnRenamed("id", "msg_id"))
    assert sorted(str(r.msg_id) for r in left.collect()) == ["1", "None"]
    assert "SortMergeJoin" in left._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("partitions", [1, 3])
def test_running_maximum_passes_over_missing_values(spark, partitions):
    values = [5, None, 3, 9, None, None, 1, 2]
    rows = spark.createDataFrame(list(enumerate(values)), "at int, v long")
    got = {r["at"]: r.m for r in prior_running_max(rows, [F.col("at")], F.col("v"), "m", partitions).collect()}
    assert got == {0: None, 1: 5, 2: 5, 3: 5, 4: 9, 5: 9, 6: 9, 7: 9}


def readings(spark, rows):
    schema = "msg_id int, application_uri string, node_id string, source_timestamp timestamp, display_name string, value double"
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)


def test_registrations_continue_and_return_only_new_rows(spark, tmp_path):
    first = spark.createDataFrame([(7, "old", "d", "linear-json", bytearray(b"{}"))], registry.REGISTRY_SCHEMA)
    rows = spark.createDataFrame([("b",), ("a",)], "application_uri string").withColumn("data", F.lit(SHARED_TAG_PAYLOAD))
    target = str(tmp_path / "registry")
    for ids in ([8, 9], [10, 11]):
        added = registry.register(first, rows, target, [F.col("application_uri")]).collect()
        assert sorted((r.id, r.application_uri) for r in added) == list(zip(ids, "ab"))
    assert [r.id for r in spark.read.parquet(target).orderBy("id").collect()] == [7, 8, 9, 10, 11]
    assert SHARED_TAG_PAYLOAD.endswith(b'"center":[0,0,0],"scale":[1,1,1],"coef":[1,1,1],"intercept":0}')
