"""Store setup: tables created if absent, and the schema version log."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from plantline.operators.relational import latest_row
from plantline.session import prepare, work_dir
from plantline.sources import sinks
from plantline.sources.tables import read_table

VERSION_LOG_SCHEMA = StructType(
    [StructField("version", StringType(), False), StructField("applied_on", TimestampType(), False)]
)

# Tables of the edge store, created empty when absent.
STORE_TABLES = {
    "sensor_temperature": StructType(
        [
            StructField("time_created", TimestampType()),
            StructField("machine_temperature", DoubleType()),
            StructField("machine_pressure", DoubleType()),
            StructField("ambient_temperature", DoubleType()),
            StructField("ambient_humidity", DoubleType()),
        ]
    ),
    "opc_nodes": StructType(
        [
            StructField("id", LongType(), False),
            StructField("source_timestamp", TimestampType()),
            StructField("node_id", StringType()),
            StructField("application_uri", StringType()),
            StructField("DipData", DoubleType()),
            StructField("SpikeData", DoubleType()),
            StructField("RandomSignedInt32", DoubleType()),
        ]
    ),
    "models": StructType(
        [
            StructField("id", LongType(), False),
            StructField("data", BinaryType()),
            StructField("description", StringType()),
            StructField("application_uri", StringType()),
        ]
    ),
}


def current_version(log: DataFrame) -> DataFrame:
    """The entry with the largest applied_on; ties go to the larger version text."""
    return latest_row(log, [F.col("applied_on").desc(), F.col("version").desc()]).select("version", "applied_on")


def current_schema_version(spark: SparkSession, root: str) -> DataFrame:
    """The schema version now in force."""
    prepare(spark)
    return current_version(read_table(spark, root, "schema_versions"))


def stamp_applied_on(df: DataFrame, col: str = "applied_on", now: dt.datetime | None = None) -> DataFrame:
    """Stamp rows with the load time (``now``, or the query's current timestamp)."""
    return df.withColumn(col, F.lit(now) if now is not None else F.current_timestamp())


def schema_setup(
    spark: SparkSession,
    root: str,
    version: str = "2.2",
    store: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Create the store's tables if absent, record ``version`` once, report the current version.

    ``store`` is the folder of the store's tables; by default a fresh folder
    under the checkpoint folder, seeded with the given version log. The
    database that lists them is named after the folder.
    """
    prepare(spark)
    now = now or dt.datetime.now(dt.timezone.utc)
    store = store or work_dir(spark, "store")
    for name, schema in STORE_TABLES.items():
        sinks.materialize_table(spark.createDataFrame([], schema), f"{store}/{name}", schema, mode="ignore")
    log_path = f"{store}/schema_versions"
    sinks.materialize_table(read_table(spark, root, "schema_versions"), log_path, VERSION_LOG_SCHEMA, mode="ignore")
    database = re.sub(r"\W", "_", store.rstrip("/").rsplit("/", 1)[-1])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in [*STORE_TABLES, "schema_versions"]:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{store}/{name}'")
    entry = stamp_applied_on(spark.createDataFrame([(version,)], "version string"), now=now)
    present = spark.read.parquet(log_path).where(F.col("version") == version).limit(1).count() > 0
    if not present:
        sinks.append_rows(entry, log_path, VERSION_LOG_SCHEMA)
    log = spark.read.parquet(log_path)
    return current_version(log).withColumn("appended", F.lit(not present))
