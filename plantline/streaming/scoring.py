"""Streaming scorer: snapshot rows scored with their device's newest model.

The snapshot table is read as a file stream; each batch rereads the model
registry, so models registered during the run apply to later rows. Each batch
has its own folder in the score table. A second stream sends the scores on as
``{"score": ...}`` text lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.operators.registry import score_by_key
from plantline.sources import sinks
from plantline.streaming.control import StreamJob
from plantline.streaming.ingest import _file_sink, _trigger

SCORE_FEATURES = ("DipData", "SpikeData", "RandomSignedInt32")
SCORE_SCHEMA = "msg_id bigint, application_uri string, model_id bigint, score double, message string, batch bigint"


def score_batch(registry: Callable[[SparkSession], DataFrame], target: str):
    """A ``foreachBatch`` body scoring snapshot rows into the batch's own folder.

    A retried batch adds only what its folder lacks, so no earlier batch is read.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        scored = score_by_key(batch, registry(spark), key="application_uri", features=SCORE_FEATURES, output="score")
        out = scored.where(F.col("score").isNotNull()).select(
            "msg_id",
            "application_uri",
            "model_id",
            "score",
            F.to_json(F.struct("score")).alias("message"),
        )
        folder = f"{target}/batch={epoch_id}"
        done = sinks.read_target(spark, folder, out.schema)
        sinks.write(sinks.not_stored(out, done), folder, "append")

    return run


def score_stream(
    snapshots: DataFrame,
    registry: Callable[[SparkSession], DataFrame],
    job: StreamJob,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each arriving snapshot row into the job's ``scores`` table."""
    writer = (
        snapshots.writeStream.foreachBatch(score_batch(registry, job.output("scores")))
        .option("checkpointLocation", job.checkpoint("scores"))
        .queryName(f"{job.name}-scores")
    )
    return _trigger(writer, available_now).start()


def send_scores(spark: SparkSession, job: StreamJob, available_now: bool = True) -> StreamingQuery:
    """Each stored score once as a JSON text line in the job's ``messages`` folder."""
    sinks.make_folder(spark, job.output("scores"))
    scores = spark.readStream.schema(SCORE_SCHEMA).parquet(job.output("scores"))
    return _file_sink(scores.select(F.col("message").alias("value")), job, "messages", "text", available_now)
