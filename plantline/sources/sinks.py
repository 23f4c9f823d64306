"""Table writers with the store's guarantees.

A *target* is either a catalog table name (``db.table``) or a folder path
holding a Parquet dataset. Every write is one Spark job; typed appends
check types and NOT NULL before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _is_path(target: str) -> bool:
    return "/" in target or target.startswith("file:")


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path on it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def target_exists(spark: SparkSession, target: str) -> bool:
    """Whether the table or dataset folder exists (with a committed write)."""
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    fs, hpath = _folder(spark, target)
    return fs.exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is absent."""
    fs, hpath = _folder(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of the files without content in a folder and those below it."""
    fs, hpath = _folder(spark, path)
    found, folders = [], [hpath]
    while folders:
        # A plain listing: one with block locations asks local disks for every file's owner, a process each.
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            elif not status.getLen():
                found.append(status.getPath().toString())
    return found


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, hpath = _folder(spark, path)
    fs.mkdirs(hpath)


def read_target(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows stored at ``target``; an empty frame of ``schema`` (or None) when absent."""
    if target_exists(spark, target):
        if not _is_path(target):
            return spark.read.table(target)
        # With a known schema a folder without any row yet reads as empty.
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(target)
    if schema is None:
        return None
    return spark.createDataFrame([], schema)


def stored_on_dates_of(rows: DataFrame, target: str, date_col: str = "reading_date") -> DataFrame:
    """Stored rows of ``target`` in the date partitions that ``rows`` fall in; no other partition is read.

    ``rows`` have the schema of ``target``. A row's repetition carries the same
    date, so these partitions suffice to find it.
    """
    stored = read_target(rows.sparkSession, target, rows.schema)
    dates = [r[0] for r in rows.select(date_col).distinct().collect()]
    return stored.where(F.col(date_col).isin([d for d in dates if d]) | (F.col(date_col).isNull() & F.lit(None in dates)))


def not_stored(rows: DataFrame, stored: DataFrame, key: str = "msg_id") -> DataFrame:
    """``rows`` whose ``key`` is not in ``stored``.

    Files of sorted ids are small for the number of rows they hold: by their size Spark
    would send millions of ids through the driver, so both sides are always shuffled.
    """
    return rows.join(stored.select(key).hint("merge"), key, "left_anti")


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str] | None):
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write(df: DataFrame, target: str, mode: str = "append", partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` to ``target`` in one job."""
    w = _writer(df, mode, partition_by)
    if _is_path(target):
        w.parquet(target)
    else:
        w.saveAsTable(target)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types; omitted columns are NULL.

    A NULL in a column declared NOT NULL fails the job that evaluates it, so
    the check runs in the write itself, before any file is committed.
    """
    cols = []
    present = {c.lower(): c for c in df.columns}
    for f in schema.fields:
        src = present.get(f.name.lower())
        c = F.col(src).cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def append_rows(df: DataFrame, target: str, schema: StructType, partition_by: Sequence[str] | None = None) -> None:
    """Append rows to a typed table after casting and NOT NULL checks, in one write."""
    write(conform(df, schema), target, "append", partition_by)


def materialize_table(df: DataFrame, target: str, schema: StructType, mode: str = "overwrite") -> None:
    """Create the table: ``mode='ignore'`` keeps an existing table and its
    rows; ``'overwrite'`` drops and recreates it with ``df``'s rows."""
    if mode not in ("ignore", "overwrite"):
        raise ValueError("mode must be 'ignore' or 'overwrite'")
    spark = df.sparkSession
    if mode == "ignore" and target_exists(spark, target):
        return
    write(conform(df, schema), target, "overwrite")


def append_if_absent(
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    order_by: Sequence[Column] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert only rows whose key is not yet stored; a rerun adds nothing.

    Within ``df`` a key is inserted once, as its first row in ``order_by``.
    Returns the inserted rows (lazily; read before the next write).
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    if order_by:
        w = Window.partitionBy(*keys).orderBy(*order_by)
        fresh = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    else:
        fresh = df.dropDuplicates(list(keys))
    existing = read_target(spark, target)
    if existing is not None:
        fresh = fresh.join(existing.select(*keys), list(keys), "left_anti")
    write(fresh, target, "append", partition_by)
    return fresh


def append_with_identity(
    df: DataFrame,
    target: str,
    order_by: Sequence[Column],
    id_col: str = "id",
    schema: StructType | None = None,
    after: int | None = None,
    partition_by: Sequence[str] | None = None,
) -> int:
    """Append rows with ids that continue from the table's largest (from 1 when empty), or from ``after``.

    Ids follow ``order_by`` with no gaps. A single writer is assumed: the
    largest id is read once, before the append. Returns the number of rows added.
    """
    from plantline.operators.positions import dense_row_ids

    spark = df.sparkSession
    if after is None:
        existing = read_target(spark, target)
        after = 0 if existing is None else existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = dense_row_ids(df, order_by, id_col=id_col, start=int(after) + 1)
    out = conform(numbered, schema) if schema is not None else numbered
    write(out, target, "append", partition_by)
    return numbered.count()
