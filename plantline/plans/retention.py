"""Retention: old readings thinned in the stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.text import device_key
from plantline.operators.series import thin
from plantline.session import prepare


def thin_old_readings(
    spark: SparkSession, target: str, keep: dt.timedelta = dt.timedelta(days=3), bucket: dt.timedelta = dt.timedelta(minutes=10)
) -> DataFrame:
    """Thin the readings table at ``target`` and return it as it is afterwards.

    Readings from dates more than ``keep`` (whole days) before the newest one are thinned to the first,
    last, lowest and highest per device, tag and ``bucket``; those without device, tag or
    time stay. The table is partitioned by ``reading_date``, the UTC date of ``source_timestamp``.
    Only old dates are read, and only those that lose rows are replaced, so a second run writes
    nothing. No other job may write to the table meanwhile.
    """
    prepare(spark)
    table = spark.read.parquet(target)
    newest = table.agg(F.max("reading_date")).first()[0]
    if newest is None:
        return table
    old = table.where(F.col("reading_date") < F.lit(newest - keep))
    named = F.col("application_uri").isNotNull() & F.col("display_name").isNotNull()
    keyed = old.where(named).select("*", device_key("application_uri").alias("_device"), device_key("display_name").alias("_tag"))
    thinned = thin(keyed, ["_device", "_tag"], bucket=bucket).select(*old.columns)
    # Complete before the dates it replaces are touched.
    left = thinned.union(old.where(~named)).checkpoint(eager=True)
    before, after = (rows.groupBy("reading_date").agg(F.count(F.lit(1)).alias("n")) for rows in (old, left))
    # One row a day.
    shrunk = [r.reading_date for r in before.join(after.withColumnRenamed("n", "m"), "reading_date").where("m < n").collect()]
    if shrunk:
        replaced = left.where(F.col("reading_date").isin(shrunk)).repartition("reading_date")
        replaced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reading_date").parquet(target)
    return spark.read.parquet(target)
