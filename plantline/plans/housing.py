"""The 13-feature regression job: align, scale, fit, evaluate, export,
check the export and register."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from plantline.operators import least_squares
from plantline.operators import registry as reg
from plantline.operators.regression import (
    LinearModel,
    complete_cases,
    fit_linear,
    regression_metrics,
    robust_scale,
    robust_stats,
    score_parity,
)
from plantline.session import prepare, work_dir
from plantline.sources import sinks
from plantline.sources.tables import read_table

FEATURES = ["crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "b", "lstat"]
LABEL = "medv"

TARGET_SCHEMA = StructType([StructField("id", LongType(), False), StructField("medv", DoubleType(), True)])


def housing_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Features paired with their target by id; repeated target rows count once."""
    prepare(spark)
    feats = read_table(spark, root, "housing_features")
    targets = read_table(spark, root, "housing_targets").select("id", LABEL).dropDuplicates(["id"])
    return feats.join(targets, "id").select("id", *FEATURES, LABEL)


def complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with all features and the label present."""
    return complete_cases(housing_training_rows(spark, root), [*FEATURES, LABEL])


def robust_stats_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles, IQR and scale of each feature over the complete rows."""
    return robust_stats(complete_rows(spark, root), FEATURES, exact=True)


def robust_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each feature over the complete rows."""
    return robust_stats(complete_rows(spark, root), FEATURES, exact=False)


def fitted_model(spark: SparkSession, root: str) -> tuple[DataFrame, LinearModel]:
    rows = complete_rows(spark, root)
    return rows, fit_linear(rows, FEATURES, LABEL)


def robust_scale_housing(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows with each feature robust-scaled; medv unscaled."""
    rows = complete_rows(spark, root)
    stats = robust_stats(rows, FEATURES, exact=True)
    got = {r["feature"]: (r["median"], r["scale"]) for r in stats.collect()}
    return robust_scale(rows, FEATURES, [got[f][0] for f in FEATURES], [got[f][1] for f in FEATURES])


def model_terms(spark: SparkSession, model: LinearModel, **extra) -> DataFrame:
    """One row per term of a fitted model (features, then the intercept)."""
    cols = "term string, center double, scale double, coef double, n_rows bigint"
    rows = [(t, c, s, k, model.n_rows) for t, c, s, k in model.terms()]
    df = spark.createDataFrame(rows, cols)
    for name, value in extra.items():
        df = df.withColumn(name, F.lit(value))
    return df


def fit_linear_housing(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients on the robust-scaled features."""
    _, model = fitted_model(spark, root)
    return model_terms(spark, model)


def housing_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R squared and MSE of the fit on its own training rows."""
    rows, model = fitted_model(spark, root)
    return regression_metrics(rows, LABEL, model.prediction())


def cross_validate_housing(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """R squared and mean squared error of the regression on rows it was not fitted to, fold by fold.

    A row's fold is the remainder of its id. The data are read once: each fold is
    reduced to a factor, and a fold's model is fitted to the factors of all others.
    """
    rows = complete_rows(spark, root).withColumn("fold", F.pmod("id", F.lit(folds)).cast("int"))
    found = least_squares.collect_factors(least_squares.group_factors(rows, FEATURES, LABEL, by="fold"))
    out = []
    for fold, test in sorted(found.items()):
        others = [r for f, r in found.items() if f != fold]
        if not others:  # nothing to fit
            out.append((fold, 0, least_squares.row_count(test), None, None))
            continue
        best = least_squares.fit(np.concatenate(others))
        n = least_squares.row_count(test)
        error = least_squares.squared_error(test, best.intercept, best.coef)
        r2 = least_squares.r_squared(error, least_squares.total_squares(test), float(test[:, -1] @ test[:, -1]))
        out.append((fold, best.n, n, r2, error / n))
    return spark.createDataFrame(out, "fold int, n_train bigint, n_test bigint, r2 double, mse double")


def predict_housing_fitted(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model applied in double precision to every feature row."""
    _, model = fitted_model(spark, root)
    feats = read_table(spark, root, "housing_features")
    return feats.select("id", model.prediction().alias("prediction"))


def export_model(spark: SparkSession, model: LinearModel) -> DataFrame:
    """The portable record of a fitted model: format, JSON payload, input count."""
    payload = reg.linear_payload(model.features, model.center, model.scale, model.coef, model.intercept)
    return spark.createDataFrame(
        [("linear-json", bytearray(payload), len(model.features))], "format string, data binary, n_inputs int"
    )


def export_housing_model(spark: SparkSession, root: str) -> DataFrame:
    """The fitted regression as a portable model record."""
    _, model = fitted_model(spark, root)
    return export_model(spark, model)


def parity(rows: DataFrame, model: LinearModel, exported: DataFrame, label: str) -> DataFrame:
    """Fitted against exported scores of the same rows."""
    stored = reg.with_payload(exported.select(F.lit(0).cast("bigint").alias("model_id"), "data")).select(
        "model_id", *reg.MODEL_FIELDS
    )
    both = reg.predict_stored(rows.withColumn("_a", model.prediction()), stored, features=model.features, output="_b")
    return score_parity(both, label, F.col("_a"), F.col("_b"))


def score_parity_housing(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the fitted and the exported model, and their differences."""
    rows, model = fitted_model(spark, root)
    return parity(rows, model, export_model(spark, model), LABEL)


def train_housing_model(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole training job: fit, evaluate, export, check, then register once.

    The model row is appended to ``target`` (the registry's writable
    location) with id = largest registry id + 1. When the exported model
    does not score like the fitted one, nothing is registered and the job fails.
    """
    rows, model = fitted_model(spark, root)
    exported = export_model(spark, model)
    check = parity(rows, model, exported, LABEL).first()
    if not check["passed"]:
        raise RuntimeError("the exported model does not score like the fitted one; not registered")
    metrics = regression_metrics(rows, LABEL, model.prediction()).first()
    existing = read_table(spark, root, "model_registry")
    target = target or f"{work_dir(spark, 'model_registry')}/model_registry"
    new_row = exported.select(
        F.lit(None).cast("string").alias("application_uri"),
        F.lit("robust-scaled linear regression of medv on 13 housing features").alias("description"),
        "format",
        "data",
    )
    model_id = reg.register(existing, new_row, target, [F.col("format")]).first()["id"]
    return spark.createDataFrame(
        [(int(model_id), metrics["n_rows"], metrics["r2"], metrics["mse"], bool(check["passed"]))],
        "model_id bigint, n_rows bigint, r2 double, mse double, passed boolean",
    )


def store_housing_targets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the targets in a typed table, dropped and recreated on every run.

    Types are cast to the declared ones and a NULL id fails the write before
    any file is committed; every input row is written, in one append.
    """
    prepare(spark)
    target = target or f"{work_dir(spark, 'housing_targets')}/targets"
    sinks.materialize_table(read_table(spark, root, "housing_targets"), target, TARGET_SCHEMA, mode="overwrite")
    return spark.read.parquet(target)
