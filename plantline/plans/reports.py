"""Reports over the stored feeds: sensor dashboards, device silence and outliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.functions.text import device_key
from plantline.functions.time import micros
from plantline.operators.asof import near_in_time
from plantline.operators.positions import exact_quantiles
from plantline.operators.series import time_weighted_means
from plantline.plans.messages import flatten_sensor
from plantline.plans.tags import readings
from plantline.sources.messages import SENSOR_PATHS


def sensor_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and minute with readings, the minimum, mean and maximum of each measure.

    Sensors compare ignoring case and trailing spaces and show their smallest spelling.
    """
    rows = flatten_sensor(spark, root).where(F.col("time_created").isNotNull())
    stats = [
        how(measure).alias(f"{measure}_{name}")
        for measure in SENSOR_PATHS
        for name, how in (("min", F.min), ("avg", F.avg), ("max", F.max))
    ]
    minutes = rows.groupBy(device_key("device").alias("_key"), F.date_trunc("minute", "time_created").alias("minute")).agg(
        F.min("device").alias("device"), F.count(F.lit(1)).alias("n_readings"), *stats
    )
    smallest = F.min("device").over(Window.partitionBy("_key"))
    return minutes.withColumn("device", smallest).select("device", *[c for c in minutes.columns if c not in ("_key", "device")])


def device_session_gaps(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=3)) -> DataFrame:
    """Per device, its publishing sessions and the silence after each.

    A session ends when more than ``gap`` passes without a reading. Readings in one
    slice of time no longer than ``gap`` share a session, so they are first
    counted per slice; only slices are put in order per device. The silence after
    a device's last session lasts until the newest reading of any device.
    """
    gap_us = int(gap / dt.timedelta(microseconds=1))
    at = F.col("source_timestamp")
    rows = readings(spark, root).where(F.col("application_uri").isNotNull() & at.isNotNull())
    slices = rows.groupBy(device_key("application_uri").alias("_key"), F.floor(micros(at) / gap_us).alias("_slice")).agg(
        F.min("application_uri").alias("application_uri"), F.min(at).alias("_from"), F.max(at).alias("_to"), F.count(at).alias("_n")
    )
    in_order = Window.partitionBy("_key").orderBy("_slice")
    new = F.coalesce(micros("_from") - micros(F.lag("_to").over(in_order)) > gap_us, F.lit(True))
    numbered = slices.withColumn("_new", new.cast("bigint")).withColumn("session", F.sum("_new").over(in_order))
    sessions = numbered.groupBy("_key", "session").agg(
        F.min("application_uri").alias("application_uri"),
        F.min("_from").alias("session_start"),
        F.max("_to").alias("session_end"),
        F.sum("_n").alias("n_readings"),
    )
    by_session = Window.partitionBy("_key").orderBy("session")
    following = F.lead("session_start").over(by_session)
    newest = slices.agg(F.max("_to")).scalar()
    return sessions.select(
        F.min("application_uri").over(Window.partitionBy("_key")).alias("application_uri"),
        "session",
        "session_start",
        "session_end",
        "n_readings",
        following.isNull().alias("is_last"),
        following.alias("_next"),
    ).select(
        *["application_uri", "session", "session_start", "session_end", "n_readings", "is_last"],
        ((micros(F.coalesce("_next", newest)) - micros("session_end")) / 1_000_000).alias("gap_seconds"),
    )


def tag_outlier_report(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` interquartile ranges from the median of their tag on their device.

    Quartiles are exact and cover the whole series; a range of 0 counts as 1.
    """
    rows = readings(spark, root).where("application_uri is not null and display_name is not null and value is not null")
    rows = rows.withColumn("_series", F.struct(device_key("application_uri").alias("d"), device_key("display_name").alias("t")))
    spread = F.col("q2") - F.col("q0")
    usual = exact_quantiles(rows.select("_series", "value"), "_series", "value", (0.25, 0.5, 0.75)).select(
        "_series", F.col("q1").alias("median"), F.when(spread == 0, 1.0).otherwise(spread).alias("scale")
    )
    columns = ["msg_id", "application_uri", "display_name", "source_timestamp", "value", "median", "scale"]
    far = rows.join(usual, "_series").select(*columns, ((F.col("value") - F.col("median")) / F.col("scale")).alias("deviation"))
    return far.where(F.abs("deviation") > threshold)


def outlier_context(spark: SparkSession, root: str, around: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """For each outlier, how the other tags of its device behaved shortly before and after.

    One row per outlier and other tag with readings at most ``around`` away; a reading at
    the outlier's own time counts as after it.
    """
    tag = device_key("display_name")
    outliers = tag_outlier_report(spark, root).where("source_timestamp is not null").select(
        device_key("application_uri").alias("_key"), "source_timestamp", "msg_id", "application_uri", tag.alias("_tag")
    )
    reads = readings(spark, root).where("application_uri is not null and display_name is not null and value is not null")
    others = reads.select(device_key("application_uri").alias("_key"), "source_timestamp", "display_name", "value")
    pairs = near_in_time(outliers, others, key="_key", ts="source_timestamp", before=around, after=around)
    of, near = F.col("left"), F.col("right")
    other = device_key(near["display_name"])
    before = near["source_timestamp"] < of["source_timestamp"]
    sides = {"before": F.when(before, near["value"]), "after": F.when(~before, near["value"])}
    stats = [how(value).alias(f"{name}_{side}") for side, value in sides.items() for name, how in (("n", F.count), ("avg", F.avg))]
    outlier = [of[c].alias(c) for c in ("msg_id", "application_uri", "source_timestamp")]
    found = pairs.where(other != of["_tag"]).groupBy(*outlier, other.alias("_other")).agg(F.min(near["display_name"]).alias("other_tag"), *stats)
    return found.drop("_other")


def hourly_tag_means(spark: SparkSession, root: str) -> DataFrame:
    """Per device, tag and hour, the mean value weighted by how long each value held (3 minutes at most).

    Devices and tags compare ignoring case and trailing spaces and show their smallest spelling.
    """
    names = ["application_uri", "display_name"]
    rows = readings(spark, root).where("application_uri is not null and display_name is not null and source_timestamp is not null")
    rows = rows.withColumns({"_device": device_key("application_uri"), "_tag": device_key("display_name")})
    means = time_weighted_means(rows, ["_device", "_tag"], names=names)
    smallest = [F.min(n).over(Window.partitionBy("_device", "_tag")).alias(n) for n in names]
    return means.select(*smallest, F.col("bucket").alias("hour"), "covered_seconds", "mean_value").where("covered_seconds > 0")
