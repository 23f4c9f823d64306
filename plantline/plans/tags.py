"""Jobs over the tag feed: typed readings, snapshots, pivots and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.text import device_key, matches_ignoring_case
from plantline.functions.time import micros
from plantline.operators import asof, pivot, positions
from plantline.session import prepare, work_dir
from plantline.sources import sinks
from plantline.sources.messages import parse_tag_messages as _parse
from plantline.sources.tables import read_messages, read_table

SNAPSHOT_TAGS = ("DipData", "SpikeData", "RandomSignedInt32")
LOOK_BACK = dt.timedelta(minutes=3)
BUSIEST_DEVICE = "urn:works-000:cell-01"


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed long readings, one per distinct msg_id, from stored tag messages."""
    prepare(spark)
    return _parse(read_messages(spark, root, "tag_messages"))


def parse_tag_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw tag messages unwrapped into typed long readings."""
    return readings(spark, root)


def snapshot_rows(spark: SparkSession, root: str, within: dt.timedelta = LOOK_BACK) -> DataFrame:
    """Per reading, the latest earlier value of each snapshot tag on its device within ``within``."""
    return asof.tag_snapshot(readings(spark, root), tags=SNAPSHOT_TAGS, within=within)


def tag_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Wide 3-minute snapshot row of every reading."""
    return snapshot_rows(spark, root)


def complete_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows in which all three features are present."""
    snap = snapshot_rows(spark, root)
    return snap.where(F.col("DipData").isNotNull() & F.col("SpikeData").isNotNull() & F.col("RandomSignedInt32").isNotNull())


def previous_tag_value(spark: SparkSession, root: str, tag: str = "SpikeData", within: dt.timedelta = LOOK_BACK) -> DataFrame:
    """Per reading, id, time and value of the latest earlier ``tag`` reading on its device."""
    return asof.previous_value(readings(spark, root), tag=tag, within=within)


def devices_with_data(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices (ignoring case and trailing spaces) with their reading counts."""
    return device_counts(readings(spark, root))


def device_counts(reads: DataFrame) -> DataFrame:
    """One row per device key: smallest spelling and number of readings."""
    return (
        reads.where(F.col("application_uri").isNotNull())
        .groupBy(device_key("application_uri").alias("_dk"))
        .agg(F.min("application_uri").alias("application_uri"), F.count(F.lit(1)).alias("n_readings"))
        .select("application_uri", "n_readings")
    )


def device_readings(spark: SparkSession, root: str, device: str = BUSIEST_DEVICE) -> DataFrame:
    """All readings of one device, matched ignoring case and trailing spaces."""
    reads = readings(spark, root)
    return reads.where(matches_ignoring_case("application_uri", device)).select(
        "msg_id", "application_uri", "source_timestamp", "display_name", "value"
    )


def newest_readings(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The ``n`` newest readings by source time, ranked from 1 (a top-k report)."""
    reads = readings(spark, root).where(F.col("source_timestamp").isNotNull())
    top = reads.orderBy(F.col("source_timestamp").desc(), F.col("msg_id").desc()).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("source_timestamp").desc(), F.col("msg_id").desc())
    # At most n rows reach this window, so one partition is fine.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "msg_id",
        "source_timestamp",
        "application_uri",
        "display_name",
        "value",
    )


def bucket_spine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (device, node, second) groups with their reading counts."""
    spine = pivot.bucket_spine(readings(spark, root))
    return spine.select("application_uri", "node_id", "second", "n_readings")


def rows_to_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per device, node and second, the value of each snapshot tag in that second."""
    return pivot.rows_to_columns(readings(spark, root), tags=SNAPSHOT_TAGS, unit="second", on_duplicate="error")


def rows_to_columns_hourly_last(spark: SparkSession, root: str) -> DataFrame:
    """Per device, node and hour, the newest value of each snapshot tag."""
    return pivot.rows_to_columns(readings(spark, root), tags=SNAPSHOT_TAGS, unit="hour", on_duplicate="last")


def rows_to_columns_literal_bucket(spark: SparkSession, root: str) -> DataFrame:
    """The pivot with millisecond-stripped buckets and a 999 ms inclusive range."""
    return pivot.rows_to_columns_literal(readings(spark, root), tags=SNAPSHOT_TAGS)


def tag_value_in_second(spark: SparkSession, root: str, tag: str = "DipData") -> DataFrame:
    """For each spine row, the value of ``tag`` on its device within the next 999 ms."""
    reads = readings(spark, root)
    spine = pivot.bucket_spine(reads)
    looked = pivot.range_lookup(spine, reads, tag=tag)
    return looked.select("application_uri", "node_id", "second", "value")


def number_readings(spark: SparkSession, root: str) -> DataFrame:
    """Dense row numbers 1..n in (source time, NULLs last; msg_id) order."""
    reads = readings(spark, root).select("msg_id", "source_timestamp")
    order = [F.col("source_timestamp").asc_nulls_last(), F.col("msg_id").asc()]
    return positions.dense_row_ids(reads, order, id_col="row_id").select("msg_id", "row_id")


def late_reading_report(spark: SparkSession, root: str, allowance: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """Readings that arrive after a newer reading by more than ``allowance``.

    In arrival order, a reading is late when the largest source time seen
    before it exceeds its own by more than the allowance: the rows a
    streaming job with that watermark delay would drop.
    """
    reads = readings(spark, root).select("msg_id", "application_uri", "source_timestamp", "enqueued_at")
    order = [F.col("enqueued_at").asc(), F.col("msg_id").asc()]
    ranked = positions.prior_running_max(reads, order, micros("source_timestamp"), out_col="_m")
    lateness = F.col("_m") - micros("source_timestamp")
    allowance_us = int(allowance / dt.timedelta(microseconds=1))
    return ranked.where(F.col("source_timestamp").isNotNull() & (lateness > F.lit(allowance_us))).select(
        "msg_id",
        "application_uri",
        "source_timestamp",
        "enqueued_at",
        (lateness / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def load_snapshot_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the snapshot rows to the wide table in two loads, with ids that continue from its largest.

    The first load takes readings before 5 March 2026, the second all others.
    One writer is assumed. ``target`` is a folder or a catalog table.
    """
    snap = tag_snapshot(spark, root)
    target = target or f"{work_dir(spark, 'wide_table')}/snapshots"
    early = F.coalesce(F.col("source_timestamp") < F.lit("2026-03-05T00:00:00Z").cast("timestamp"), F.lit(False))
    order = [F.col("source_timestamp").asc_nulls_last(), F.col("msg_id").asc()]
    for load in (snap.where(early), snap.where(~early)):
        sinks.append_with_identity(load, target, order, id_col="id")
    return sinks.read_target(spark, target).select("id", *snap.columns)
