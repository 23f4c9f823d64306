"""Documents dealt to shards through fixed virtual slots.

A document's id and text choose one of thousands of slots by hash, for good. A
small map says which shard holds each slot. The bytes of every slot are summed in
one pass, and slots go to shards largest first, each to the shard with the fewest
bytes. When shards are added or data has grown, the map is edited: slots stay
where they are as far as their shard's fair share allows, and only the rest move.
Every edit is stored as a new version; older ones stay readable.

All steps are column expressions and joins. The map has one row a slot, whatever
the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.staging import stored
from plantline.sources.sinks import child_names

SLOTS = 4096
#: Text bytes of a shard that one task writes to one file.
FILE_BYTES = 128 << 20
#: Bytes a document takes in a shard besides its text.
ROW_BYTES = 8

_MAP = "virtual_slot int, shard int, n_rows bigint, n_bytes bigint"


def document_size(text_col: str) -> Column:
    """UTF-8 bytes of the text (null: none) and ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("bigint")


def _slot(id_col: str, text_col: str, slots: int) -> Column:
    return F.pmod(F.xxhash64(id_col, text_col), F.lit(slots)).cast("int")


def slot_sizes(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``virtual_slot``, ``n_rows`` and ``n_bytes`` of all ``slots``, empty ones included."""
    filled = docs.groupBy(_slot(id_col, text_col, slots).alias("virtual_slot")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(document_size(text_col)).alias("n_bytes")
    )
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(filled, "virtual_slot", "left").fillna(0)


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """A map of slots to shards 0 to ``shards`` - 1 with nearly equal bytes.

    With a ``current`` map, a shard keeps its largest slots up to the mean of all
    shards and ``slack``; only what is above, and the slots of removed shards, move.
    """
    total = F.sum("n_bytes").over(Window.partitionBy())
    if current is None:
        held = sizes.withColumn("old", F.lit(None).cast("int"))
    else:
        held = sizes.join(current.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
    largest_first = Window.partitionBy("old").orderBy(F.desc("n_bytes"), "virtual_slot")
    fits = F.sum("n_bytes").over(largest_first) <= total * (1 + slack) / shards
    empty = F.when(F.col("n_bytes") == 0, F.col("virtual_slot") % shards)
    held = held.withColumn("kept", F.coalesce(F.when((F.col("old") < shards) & fits, F.col("old")), empty))

    slot = F.struct(F.col("n_bytes").alias("bytes"), F.col("virtual_slot").alias("slot"))
    in_shard = [F.coalesce(F.sum(F.when(F.col("kept") == i, F.col("n_bytes"))), F.lit(0)) for i in range(shards)]
    loads = F.array(*(F.struct(load.alias("bytes"), F.lit(i).alias("shard")) for i, load in enumerate(in_shard)))
    free = F.collect_list(F.when(F.col("kept").isNull(), slot))

    def place(state: Column, one: Column) -> Column:
        to = F.array_min(state["loads"])["shard"]
        more = lambda x: F.struct(
            (x["bytes"] + F.when(x["shard"] == to, one["bytes"]).otherwise(0)).alias("bytes"), x["shard"].alias("shard")
        )
        moved = F.array_append(state["placed"], F.struct(one["slot"].alias("virtual_slot"), to.alias("to")))
        return F.struct(F.transform(state["loads"], more).alias("loads"), moved.alias("placed"))

    start = F.struct(F.col("loads"), F.array().cast("array<struct<virtual_slot:int,to:int>>").alias("placed"))
    packed = held.agg(loads.alias("loads"), F.sort_array(free, asc=False).alias("free"))
    placed = packed.select(F.inline(F.aggregate("free", start, place, lambda state: state["placed"])))
    return held.join(placed, "virtual_slot", "left").select(
        "virtual_slot", F.coalesce("kept", "to").alias("shard"), "n_rows", "n_bytes"
    )


def read_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame | None:
    """The newest map stored in ``folder``, or the one of ``version``; None without any."""
    versions = [int(n.removeprefix("version=")) for n in child_names(spark, folder) if n.startswith("version=")]
    if version is None:
        version = max(versions, default=0)
    return spark.read.schema(_MAP).parquet(f"{folder}/version={version}") if version in versions else None


def store_slot_map(slot_map: DataFrame, folder: str) -> int:
    """Store a map as the next version in ``folder``; returns its number, from 1."""
    versions = [int(n.removeprefix("version=")) for n in child_names(slot_map.sparkSession, folder) if n.startswith("version=")]
    version = max(versions, default=0) + 1
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return version


def shard_documents(
    docs: DataFrame,
    folder: str,
    shards: int = 24,
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all documents to ``shards`` shards with nearly equal bytes, and read them back.

    The map continues from the newest one in ``folder``/slot_map, if any, and is stored
    there; the documents go to a new ``folder``/documents-<version>, one folder a shard.
    One row per input row: ``shard``, ``virtual_slot``, ``slot`` (its place in the
    shard, from 0 without gaps) and ``document``, the input row with all its columns.

    Null texts count as empty. Equal rows have one virtual slot and take places next to
    each other; an empty table gives empty shards. Use more ``slots`` for more data: each
    is sorted in one task.
    """
    spark = docs.sparkSession
    sizes = stored(slot_sizes(docs, slots, id_col, text_col), "slot-sizes")
    version = store_slot_map(assign_slots(sizes, shards, read_slot_map(spark, f"{folder}/slot_map")), f"{folder}/slot_map")
    slot_map = read_slot_map(spark, f"{folder}/slot_map", version)

    in_order = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(in_order), F.lit(0))
    placed = slot_map.select(
        "shard", "virtual_slot", before("n_rows").alias("first"), F.floor(before("n_bytes") / FILE_BYTES).alias("file")
    )
    rows = docs.select(_slot(id_col, text_col, slots).alias("virtual_slot"), F.struct("*").alias("document"))
    # Slots of one file meet in one task; the window below needs no other shuffle.
    dealt = rows.join(placed, "virtual_slot").repartition("shard", "file")
    by_id = Window.partitionBy("shard", "file", "virtual_slot").orderBy(f"document.{id_col}", F.xxhash64(f"document.{text_col}"))
    out = dealt.withColumn("slot", F.col("first") + F.row_number().over(by_id) - 1).select(
        "shard", "virtual_slot", F.col("slot").cast("bigint"), "document"
    )
    path = f"{folder}/documents-{version}"
    out.write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)
