"""Lookups over ranges of time against comparing all rows. All readings are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from plantline.operators.asof import near_in_time
from plantline.plans import reports, tags

T0 = dt.datetime(2026, 3, 2)
WIDTHS = [1_000, 999_000, 1_000_000, 5_000_000, 90_000_000, 3_600_000_000]


def readings(spark, rows):
    schema = "msg_id int, application_uri string, node_id string, source_timestamp timestamp, display_name string, value double"
    return spark.createDataFrame([(i, d, "n", T0 + dt.timedelta(microseconds=int(t)), x, float(i)) for i, (d, t, x) in enumerate(rows)], schema)


@pytest.mark.parametrize("before, after", [(0, 0), (1, 0), (0, 700_000), (5_000_000, 3_000_000), (3_600_000_000, 60), (-1_000_000, 4_000_000)])
def test_pairs_near_in_time(spark, before, after):
    rng = np.random.default_rng(7)
    rows = [(k, t) for k in "ab" for t in rng.integers(0, 40, 60) * 500_000] + [(None, 0), ("a", None)]
    table = spark.createDataFrame([(i, k, None if t is None else T0 + dt.timedelta(microseconds=int(t))) for i, (k, t) in enumerate(rows)], "i int, k string, t timestamp")
    times = [None if r.t is None else int((r.t - T0) / dt.timedelta(microseconds=1)) for r in table.collect()]
    pairs = near_in_time(table, table, key="k", ts="t", before=before, after=after)
    want = {
        (i, j)
        for i, (k, _) in enumerate(rows)
        for j, (m, _) in enumerate(rows)
        if k == m and k and times[i] is not None and times[j] is not None and -before <= times[j] - times[i] <= after
    }
    got = [(r.left.i, r.right.i) for r in pairs.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_context_of_outliers(spark, root_tiny):
    key = lambda s: s.rstrip(" ").lower()
    reads = [r for r in tags.parse_tag_messages(spark, root_tiny).collect() if None not in (r.application_uri, r.display_name, r.source_timestamp, r.value)]
    want = {}
    for o in reports.tag_outlier_report(spark, root_tiny).where("source_timestamp is not null").collect():
        near = {}
        for r in reads:
            if key(r.application_uri) == key(o.application_uri) and abs(r.source_timestamp - o.source_timestamp) <= dt.timedelta(minutes=5):
                near.setdefault(key(r.display_name), []).append(r)
        for tag, rows in near.items():
            if tag != key(o.display_name):
                sides = [[r.value for r in rows if (r.source_timestamp < o.source_timestamp) == early] for early in (True, False)]
                means = [pytest.approx(np.mean(s)) if s else None for s in sides]
                want[o.msg_id, min(r.display_name for r in rows)] = (len(sides[0]), means[0], len(sides[1]), means[1])
    got = {(r.msg_id, r.other_tag): (r.n_before, r.avg_before, r.n_after, r.avg_after) for r in reports.outlier_context(spark, root_tiny).collect()}
    assert want and got == want
