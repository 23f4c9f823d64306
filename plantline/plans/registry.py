"""Jobs over the model registry: listing, current models, coverage,
registration and scoring with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.text import device_key, matches_ignoring_case
from plantline.operators import registry as reg
from plantline.operators.positions import exact_quantiles
from plantline.plans import tags
from plantline.session import prepare, work_dir
from plantline.sources.tables import read_table

SHARED_TAG_PAYLOAD = reg.linear_payload(
    ["DipData", "SpikeData", "RandomSignedInt32"], [0, 0, 0], [1, 1, 1], [1, 1, 1], 0
)


def registry(spark: SparkSession, root: str) -> DataFrame:
    """The stored model registry."""
    prepare(spark)
    return read_table(spark, root, "model_registry")


def current_model_per_device(spark: SparkSession, root: str) -> DataFrame:
    """The newest registration per device key, with its validity."""
    return reg.current_models(registry(spark, root)).select(
        "device_key", "model_id", "application_uri", "n_versions", "valid"
    )


def registry_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every registered model with its parsed inputs and intercept."""
    return reg.registry_listing(registry(spark, root))


def device_model_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each device with readings, its model and whether the scorer can use it."""
    devices = tags.devices_with_data(spark, root).withColumn("_dk", device_key("application_uri"))
    models = reg.current_models(registry(spark, root)).select(
        F.col("device_key").alias("_dk"), "model_id", "n_versions", "valid"
    )
    joined = devices.join(models, "_dk", "left")
    status = (
        F.when(F.col("model_id").isNull(), "no_model").when(~F.col("valid"), "invalid_model").otherwise("ok")
    )
    return joined.select("application_uri", "n_readings", "model_id", "n_versions", "valid", status.alias("status"))


def model_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device and input of its newest model, how far the feature has moved from the stored centre and scale.

    ``center_shift`` is the distance of the medians in stored scales, ``spread_ratio`` the present
    interquartile range in stored scales; both are NULL for a scale of 0. Quartiles are
    exact, over the device's complete snapshot rows. Inputs that name no snapshot tag have no figures.
    """
    snap = tags.complete_snapshot_rows(spark, root)
    values = F.explode(F.array(*(F.struct(F.lit(t.lower()).alias("tag"), F.col(t).alias("value")) for t in tags.SNAPSHOT_TAGS)))
    long = snap.select(device_key("application_uri").alias("device_key"), values.alias("_v"))
    long = long.select(F.struct("device_key", "_v.tag").alias("_series"), "_v.value")
    now = exact_quantiles(long, "_series", "value", (0.25, 0.5, 0.75))
    # One entry per snapshot tag.
    found = F.struct(F.col("_series.tag"), F.struct(F.col("q1").alias("median"), (F.col("q2") - F.col("q0")).alias("iqr")))
    devices = now.groupBy("_series.device_key").agg(F.max("n").alias("n_rows"), F.map_from_entries(F.collect_list(found)).alias("_now"))
    models = reg.current_models(registry(spark, root)).where("valid")
    inputs = models.select("device_key", "model_id", F.posexplode(F.arrays_zip("_names", "_center", "_scale")).alias("_pos", "_in"))
    name, center, scale = (F.col("_in")[c] for c in ("_names", "_center", "_scale"))
    stats = inputs.join(devices, "device_key").withColumn("_f", F.col("_now")[F.lower(name)])
    median, iqr = F.col("_f.median"), F.col("_f.iqr")
    return stats.select(
        "device_key",
        (F.col("_pos") + 1).alias("position"),
        "model_id",
        name.alias("feature"),
        "n_rows",
        median.alias("median"),
        iqr.alias("iqr"),
        F.when(scale != 0, (median - center) / scale).alias("center_shift"),
        F.when(scale != 0, iqr / scale).alias("spread_ratio"),
    )


def register_per_device(
    spark: SparkSession,
    root: str,
    payload: bytes,
    description: str,
    target: str | None = None,
) -> DataFrame:
    """Append one copy of ``payload`` per device with data, ids continuing the registry's.

    Devices are numbered in code-point order of their name. Rows are
    appended to ``target`` (the registry's writable location; by default a
    fresh folder under the checkpoint folder, as the input root is
    read-only). Returns the appended rows.
    """
    target = target or f"{work_dir(spark, 'model_registry')}/model_registry"
    existing = registry(spark, root)
    devices = tags.devices_with_data(spark, root).select("application_uri")
    rows = devices.select(
        "application_uri",
        F.lit(description).alias("description"),
        F.lit("linear-json").alias("format"),
        F.lit(payload).alias("data"),
    )
    return reg.register(existing, rows, target, [F.col("application_uri").asc()])


def register_model_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Register the shared tag model once for every device that has data."""
    return register_per_device(spark, root, SHARED_TAG_PAYLOAD, "shared tag model")


def score_snapshots_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Score each snapshot row with its own device's newest model."""
    snap = tags.tag_snapshot(spark, root)
    scored = reg.score_by_key(
        snap, registry(spark, root), key="application_uri", features=tags.SNAPSHOT_TAGS, output="score"
    )
    return scored.select("msg_id", "application_uri", "model_id", "score")


def score_snapshots_with_device_model(
    spark: SparkSession, root: str, device: str = tags.BUSIEST_DEVICE
) -> DataFrame:
    """Score every snapshot row with the newest model registered for ``device``."""
    reg_df = registry(spark, root)
    model = reg.pick_model(reg_df, matches_ignoring_case("application_uri", device), device)
    snap = tags.tag_snapshot(spark, root)
    scored = reg.predict_stored(snap, model, features=tags.SNAPSHOT_TAGS, output="variable1")
    return scored.select("msg_id", "model_id", "variable1")


def score_housing_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every housing row with the newest model that serves no device."""
    from plantline.plans.housing import FEATURES

    reg_df = registry(spark, root)
    model = reg.pick_model(reg_df, F.col("application_uri").isNull(), "the regression set")
    feats = read_table(spark, root, "housing_features")
    scored = reg.predict_stored(feats, model, features=FEATURES, output="variable1")
    return scored.select("id", "variable1")
