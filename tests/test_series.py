"""Time-weighted means and thinning against plain Python, on readings made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from plantline.operators.series import thin, time_weighted_means
from plantline.plans.retention import thin_old_readings

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "msg_id long, source_timestamp timestamp, application_uri string, display_name string, value double"


def made_up_readings(n, days, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(seconds=rng.randrange(days * 86400 // 60) * 60 + rng.choice([0, 0, 7.25]))
        rows.append((i, at, rng.choice(["a", "A ", "b"]), rng.choice(["t", "T"]), rng.choice([None, -1.0, 0.0, 2.5, 2.5, 9.0])))
    return rows


@pytest.mark.parametrize("hold_minutes", [3, 150])
def test_means_weigh_values_by_the_time_they_held(spark, hold_minutes):
    rows = made_up_readings(600, 1)
    hold = dt.timedelta(minutes=hold_minutes)
    series, want = {}, {}
    for r in rows:
        series.setdefault(r[2].strip().lower(), []).append(r)
    for key, of_key in series.items():
        of_key.sort(key=lambda r: (r[1], r[0]))
        for r, following in zip(of_key, [*of_key[1:], None]):
            at, end = r[1], min(r[1] + hold, following[1] if following else r[1] + hold)
            while at < end and r[4] is not None:
                hour = at.replace(minute=0, second=0, microsecond=0)
                part = min(end, hour + dt.timedelta(hours=1)) - at
                seconds, total = want.get((key, hour), (0, 0))
                want[key, hour] = seconds + part.total_seconds(), total + r[4] * part.total_seconds()
                at += part
    table = spark.createDataFrame(rows, SCHEMA).withColumn("k", F.lower(F.rtrim("application_uri")))
    got = time_weighted_means(table, ["k"], hold=hold).where("covered_seconds is not null")
    got = {(r.k, r.at): (r.covered_seconds, r.mean_value) for r in got.withColumn("at", F.unix_seconds("bucket")).collect()}
    assert got == {(k, int(h.timestamp())): (pytest.approx(s), pytest.approx(total / s, abs=1e-12)) for (k, h), (s, total) in want.items()}


def kept_of(rows):
    """Ids of the first, last, lowest and highest row of each device and ten minutes."""
    groups, ids = {}, set()
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        groups.setdefault((r[2].strip().lower(), int(r[1].timestamp()) // 600), []).append(r)
    for group in groups.values():
        valued = [r for r in group if r[4] is not None]
        ids |= {group[0][0], group[-1][0]}
        if valued:
            ids |= {min(valued, key=lambda r: r[4])[0], max(valued, key=lambda r: r[4])[0]}
    return ids


def test_thinning_keeps_ends_and_extremes(spark):
    rows = made_up_readings(3000, 1)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("k", F.lower(F.rtrim("application_uri")))
    once = thin(table, ["k"])
    assert sorted(r.msg_id for r in once.collect()) == sorted(kept_of(rows))
    assert sorted(thin(once, ["k"]).collect(), key=str) == sorted(once.collect(), key=str)
    assert thin(table.limit(0), ["k"]).count() == 0


def files_of(target):
    return {os.path.join(at, f) for at, _, names in os.walk(target) for f in names if f.startswith("part-")}


def test_only_old_dates_are_thinned_and_only_once(spark, tmp_path):
    target = str(tmp_path / "readings")
    rows = made_up_readings(9000, 5)
    odd = [(-1, None, "a", "t", 1.0), *((-i, START, None, "t", 1.0) for i in (2, 3, 4)), (-5, START, "a", None, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("reading_date", F.to_date("source_timestamp"))
    table.write.partitionBy("reading_date").parquet(target)
    before = files_of(target)
    cutoff = START + dt.timedelta(days=1)  # the newest date is the fifth
    want = {r[0] for r in odd} | {r[0] for r in rows if r[1] >= cutoff} | kept_of([r for r in rows if r[1] < cutoff])
    assert len(want) < len(rows)
    left = thin_old_readings(spark, target)
    assert sorted(r.msg_id for r in left.collect()) == sorted(want)
    after = files_of(target)
    assert {f for f in before if "reading_date=2026-03-02" not in f} == {f for f in after if "reading_date=2026-03-02" not in f}
    assert thin_old_readings(spark, target).count() == len(want) and files_of(target) == after
