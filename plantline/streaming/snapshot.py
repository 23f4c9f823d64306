"""The wide snapshot as a stream, exact whatever the batch sizes.

Per reading, the latest earlier value of each tag on its device within the
look-back needs every earlier reading, including late ones. Readings are therefore
held until they are final (see ``pending``), then emitted once: each batch emits one
band of event time and reads the band and one look-back before it. ``flush`` emits the
rest once the input has ended. Readings without a source time are emitted at once.
Emitted rows get identity ids continuing from the snapshot table's largest.

A retried batch inserts only what is not yet stored, so it changes nothing. A message
delivered again after it was forgotten is found in the snapshot table, of which only
its date is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from plantline.functions.time import micros
from plantline.operators import asof
from plantline.sources import messages as msg
from plantline.sources import sinks
from plantline.streaming.control import StreamJob
from plantline.streaming.ingest import _trigger, uplink
from plantline.streaming.lateness import mark_late
from plantline.streaming.pending import PendingStream, Progress, between

SNAPSHOT_COLUMNS = ["msg_id", "source_timestamp", "node_id", "application_uri", "DipData", "SpikeData", "RandomSignedInt32"]
READINGS_BY_DATE = StructType([*msg.READING_SCHEMA.fields, StructField("reading_date", DateType())])


class SnapshotStream(PendingStream):
    """State and per-batch logic of the snapshot stream."""

    def __init__(
        self,
        job: StreamJob,
        tags: tuple[str, ...] = ("DipData", "SpikeData", "RandomSignedInt32"),
        within: dt.timedelta = dt.timedelta(minutes=3),
        **options,
    ):
        super().__init__(job, **options)
        self.tags = tags
        self.within_us = int(within / dt.timedelta(microseconds=1))

    @property
    def table_path(self) -> str:
        return self.job.output("snapshot")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Store the batch's readings, then emit those that can no longer change."""
        spark = batch.sparkSession
        _, before = self._progress(spark, epoch_id)
        reads = msg.parse_tag_messages(batch).withColumn("reading_date", F.to_date("source_timestamp")).checkpoint(eager=True)
        # Readings stored by an interrupted try count here too, so a retry drops the same ones.
        marked = mark_late(reads, before.newest_us, self.lateness)
        pending = sinks.read_target(spark, self.pending_path(before.turn), reads.schema)
        # On time and delivered before, a reading is still pending; only others may have been forgotten.
        other = marked.where(F.col("_late") | F.col("source_timestamp").isNull()).drop("_late")
        known = [sinks.stored_on_dates_of(other, path).select("msg_id") for path in (self.table_path, self.dropped_path)]
        known = pending.select("msg_id").union(known[0]).union(known[1])
        fresh = sinks.not_stored(marked, known).checkpoint(eager=True)
        sinks.write(fresh.where("_late").drop("_late"), self.dropped_path, "append", partition_by=["reading_date"])

        dated = F.col("source_timestamp").isNotNull()
        reached = self._hold(fresh.where(~F.col("_late") & dated).drop("_late"), before, self.within_us)
        newest = reads.agg(F.max(micros("source_timestamp"))).first()[0]
        newest = max((v for v in (before.newest_us, newest) if v is not None), default=None)
        last_id = self._emit(spark, reached, self._limit(newest), reads.where(~dated))
        self._note(spark, epoch_id, reached._replace(newest_us=newest, last_id=last_id))

    def _emit(self, spark: SparkSession, before: Progress, end_us: int | None, undated: DataFrame) -> int:
        """Append snapshot rows of the pending readings from the limit of ``before`` up to ``end_us``,
        and of the ``undated`` readings. Returns the last id given."""
        start_us = self._limit(before.newest_us)
        kept = sinks.read_target(spark, self.pending_path(before.turn), undated.schema)
        context = kept.where(between(None if start_us is None else start_us - self.within_us, end_us))
        snap = asof.tag_snapshot(
            context.unionByName(undated), tags=self.tags, within=dt.timedelta(microseconds=self.within_us)
        ).withColumn("reading_date", F.to_date("source_timestamp"))
        band, no_date = between(start_us, end_us), F.col("source_timestamp").isNull()
        rows = snap.where(band | no_date)
        stored = sinks.read_target(spark, self.table_path, rows.withColumn("id", F.lit(0).cast("bigint")).schema)
        done = stored.where(band if undated.isEmpty() else band | no_date)
        last_id = max(before.last_id, done.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
        return last_id + sinks.append_with_identity(
            sinks.not_stored(rows, done),
            self.table_path,
            [F.col("source_timestamp").asc_nulls_last(), F.col("msg_id").asc()],
            id_col="id",
            after=last_id,
            partition_by=["reading_date"],
        )

    def flush(self, spark: SparkSession) -> None:
        """Emit every remaining pending reading: event time has passed them all."""
        epoch_id, reached = self._progress(spark)
        if reached.newest_us is None:
            return
        none = spark.createDataFrame([], READINGS_BY_DATE)
        self._note(spark, epoch_id, reached._replace(last_id=self._emit(spark, reached, None, none)))

    def dropped_count(self, spark: SparkSession) -> int:
        return sinks.read_target(spark, self.dropped_path, READINGS_BY_DATE).count()


def tag_snapshot_ingest(
    stream: DataFrame,
    job: StreamJob,
    available_now: bool = True,
    **options,
) -> tuple[SnapshotStream, list[StreamingQuery]]:
    """Raw messages forwarded to the uplink, and snapshot rows appended to a wide table."""
    state = SnapshotStream(job, **options)
    writer = (
        stream.writeStream.foreachBatch(state.process)
        .option("checkpointLocation", job.checkpoint("snapshot"))
        .queryName(f"{job.name}-snapshot")
    )
    return state, [uplink(stream, job, "uplink", available_now), _trigger(writer, available_now).start()]
