"""Stored tables.

A *root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reads go through ``spark.read.parquet`` so column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_files(root: str, name: str) -> str:
    """A pattern for table ``name``, for file streams: they take a table that is a single file only by pattern."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one stored table."""
    return spark.read.parquet(table_path(root, name))


def table_scan(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Load a table by catalog name or Parquet path, optionally projected and filtered.

    Projection and filter are applied lazily, so Catalyst pushes them into the scan.
    """
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.read.table(source)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's cores when its scan has fewer splits.

    Parsing JSON is CPU-bound; a table stored as a single row group scans as
    one task. Large inputs already have more splits than cores and pass
    through unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load a table of raw broker messages for parsing (see ``spread``)."""
    return spread(read_table(spark, root, name))
