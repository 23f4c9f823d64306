"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantline.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps survive lost executors without computing it again, and Spark
    knows its true size when it picks between broadcast and shuffled joins.
    """
    path = f"{work_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
