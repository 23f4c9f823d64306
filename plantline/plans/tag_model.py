"""The tag-model job: training rows from snapshots, fit, evaluate, export,
and register the model once per device with data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.labels import synthetic_label
from plantline.operators import positions
from plantline.operators.regression import LinearModel, fit_linear, regression_metrics, robust_stats
from plantline.plans import housing, registry, tags

FEATURES = list(tags.SNAPSHOT_TAGS)
LABEL = "MEDV"


def tag_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Complete snapshot rows numbered 1..n in time order, with a placeholder label."""
    rows = tags.complete_snapshot_rows(spark, root)
    order = [F.col("source_timestamp").asc(), F.col("msg_id").asc()]
    numbered = positions.dense_row_ids(rows, order, id_col="id")
    return numbered.select(
        "id", "msg_id", "application_uri", *FEATURES, synthetic_label("id", seed=42, high=100).alias(LABEL)
    )


def fitted(spark: SparkSession, root: str) -> tuple[DataFrame, LinearModel]:
    rows = tag_training_set(spark, root)
    return rows, fit_linear(rows, FEATURES, LABEL)


def fit_tag_model(spark: SparkSession, root: str) -> DataFrame:
    """Robust-scaled linear model of the label on the three tag features, with fit metrics."""
    rows, model = fitted(spark, root)
    m = regression_metrics(rows, LABEL, model.prediction()).first()
    return housing.model_terms(spark, model, r2=m["r2"], mse=m["mse"])


def tag_feature_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the tag features over the training rows."""
    return robust_stats(tag_training_set(spark, root), FEATURES, exact=False)


def predict_tag_fitted(spark: SparkSession, root: str) -> DataFrame:
    """The fitted tag model applied in double precision to every complete snapshot row."""
    _, model = fitted(spark, root)
    rows = tags.complete_snapshot_rows(spark, root)
    return rows.select("msg_id", "application_uri", model.prediction().alias("prediction"))


def score_parity_tag_model(spark: SparkSession, root: str) -> DataFrame:
    """Fitted against exported tag model on the training rows."""
    rows, model = fitted(spark, root)
    return housing.parity(rows, model, housing.export_model(spark, model), LABEL)


def train_tag_model(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Fit, evaluate and check the tag model, then register it once per device with data."""
    rows, model = fitted(spark, root)
    if model.n_rows == 0:
        raise RuntimeError("the training set is empty; nothing registered")
    exported = housing.export_model(spark, model)
    check = housing.parity(rows, model, exported, LABEL).first()
    if not check["passed"]:
        raise RuntimeError("the exported model does not score like the fitted one; not registered")
    m = regression_metrics(rows, LABEL, model.prediction()).first()
    payload = bytes(exported.first()["data"])
    added = registry.register_per_device(spark, root, payload, "robust-scaled linear tag model", target)
    return added.select(
        F.col("id").alias("model_id"),
        "application_uri",
        F.lit(m["n_rows"]).cast("bigint").alias("n_rows"),
        F.lit(m["r2"]).cast("double").alias("r2"),
        F.lit(m["mse"]).cast("double").alias("mse"),
    )
