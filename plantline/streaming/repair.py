"""Repair of a snapshot table after link outages.

A stream drops readings that arrive too late. Each of them lacks its own snapshot row,
and rows up to one look-back after it on its device may show an older value. The
repair marks those stretches of time, one look-back long, computes the rows in them
again from the raw readings around them, and writes only what differs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.time import micros
from plantline.operators import asof
from plantline.operators.positions import dense_row_ids
from plantline.sources import sinks


def snapshot_changes(
    readings: DataFrame,
    late: DataFrame,
    stored: DataFrame,
    tags: Sequence[str] = ("DipData", "SpikeData", "RandomSignedInt32"),
    within: dt.timedelta = dt.timedelta(minutes=3),
) -> DataFrame:
    """Rows that the ``stored`` snapshots lack or hold with other values, because of ``late`` readings.

    ``change`` is 'added' or 'corrected'; the other columns are those of the right row.
    ``readings`` are all readings, the late ones included.
    """
    stretch = F.floor(micros("source_timestamp") / int(within / dt.timedelta(microseconds=1)))
    touched = late.where("application_uri is not null and source_timestamp is not null").select(
        "application_uri", F.explode(F.array(stretch, stretch + 1)).alias("_stretch")
    )
    touched = touched.distinct().checkpoint(eager=True)
    around = touched.select("application_uri", F.explode(F.array(F.col("_stretch") - 1, "_stretch")).alias("_stretch"))
    rows = readings.withColumn("_stretch", stretch).join(around.distinct(), ["application_uri", "_stretch"], "left_semi")
    right = asof.tag_snapshot(rows, tags=tags, within=within)
    right = right.withColumn("_stretch", stretch).join(touched, ["application_uri", "_stretch"], "left_semi").drop("_stretch")
    # Readings without a device have no look-back; a late one only lacks its own row.
    alone = asof.tag_snapshot(late.where("application_uri is null"), tags=tags, within=within)
    right = right.select(*alone.columns).union(alone)

    old = stored.select("msg_id", F.struct(*tags).alias("_old"))
    differs = F.when(F.col("_old").isNull(), "added").when(~F.col("_old").eqNullSafe(F.struct(*tags)), "corrected")
    changes = right.join(old, "msg_id", "left").withColumn("change", differs).where("change is not null")
    return changes.select("msg_id", "change", *(c for c in right.columns if c != "msg_id"))


def repair_snapshots(readings: DataFrame, late: DataFrame, target: str, **options) -> DataFrame:
    """Write added and corrected rows into the snapshot table at ``target``; returns them.

    The table has an ``id`` and is partitioned by ``reading_date``. Only the dates of changed
    rows are read and replaced; corrected rows keep their id, added ones continue from the
    largest. A repeated repair finds nothing and writes nothing. No other job may write
    to the table meanwhile.
    """
    spark = readings.sparkSession
    table = spark.read.parquet(target)
    dated = late.withColumn("reading_date", F.to_date("source_timestamp"))
    near = dated.select(F.explode(F.array("reading_date", F.date_add("reading_date", 1))).alias("reading_date")).distinct()
    stored = table.join(F.broadcast(near), "reading_date", "left_semi")  # one row a day
    changes = snapshot_changes(readings, late, stored, **options).checkpoint(eager=True)
    if changes.isEmpty():
        return changes
    rows = changes.drop("change").withColumn("reading_date", F.to_date("source_timestamp"))
    days = rows.select("reading_date").distinct()
    last = table.agg(F.max("id")).first()[0] or 0
    order = [F.col("source_timestamp").asc_nulls_last(), F.col("msg_id").asc()]
    added = dense_row_ids(rows.join(changes.where("change = 'added'"), "msg_id", "left_semi"), order, id_col="id", start=last + 1)
    kept = table.join(F.broadcast(days), "reading_date", "left_semi")
    corrected = rows.join(kept.select("msg_id", "id"), "msg_id")
    unchanged = kept.join(changes, "msg_id", "left_anti")
    # Complete before the dates it replaces are touched.
    whole = unchanged.unionByName(corrected).unionByName(added).select(*table.columns).checkpoint(eager=True)
    writer = whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reading_date")
    writer.parquet(target)
    return changes
