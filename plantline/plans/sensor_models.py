"""Models of the sensor feed: one per sensor, and forecasts tested day by day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.functions.text import device_key
from plantline.functions.time import micros
from plantline.operators import least_squares
from plantline.operators import registry as reg
from plantline.operators.regression import complete_cases
from plantline.plans.messages import flatten_sensor
from plantline.session import work_dir
from plantline.sources.messages import SENSOR_PATHS
from plantline.sources.tables import read_table

LABEL = "machine_temperature"
FEATURES = [m for m in SENSOR_PATHS if m != LABEL]

_MODEL = "device string, n_rows bigint, intercept double, coef array<double>, r2 double, mse double, data binary"


def _fit_sensors(least_rows: int):
    """A model for each row (``device``, ``v``: its factors); nulls where there is no single best one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _MODEL.split(", ")]
        for batch in batches:
            out = []
            for device, factors in zip(batch.column("device").to_pylist(), batch.column("v").to_pylist()):
                rows = np.array(factors)
                best = least_squares.fit(rows)
                if best.n < least_rows or not best.unique:
                    out.append((device, best.n, None, None, None, None, None))
                    continue
                error, total = least_squares.squared_error(rows, best.intercept, best.coef), least_squares.total_squares(rows)
                coef = best.coef.tolist()
                payload = reg.linear_payload(FEATURES, [0.0] * len(coef), [1.0] * len(coef), coef, best.intercept, output=LABEL)
                out.append((device, best.n, best.intercept, coef, 1 - error / total if total else 1.0, error / best.n, payload))
            kinds = [pa.string(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.float64(), pa.float64(), pa.binary()]
            columns = list(zip(*out)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def train_model_per_sensor(spark: SparkSession, root: str, target: str | None = None, least_rows: int = 5) -> DataFrame:
    """Fit machine temperature to the other measures for every sensor, and register each model under its name.

    Sensors compare ignoring case and trailing spaces. One with fewer than
    ``least_rows`` complete rows, or with more than one best fit, gets no model. Ids
    continue the registry's; models are appended to ``target``, the registry's writable
    location (by default a new folder under the checkpoint folder).
    """
    rows = complete_cases(flatten_sensor(spark, root), list(SENSOR_PATHS))
    factors = least_squares.group_factors(rows, FEATURES, LABEL, by="device")
    sensors = factors.groupBy(device_key("by")).agg(F.min("by").alias("device"), F.collect_list("v").alias("v"))
    fitted = sensors.select("device", "v").mapInArrow(_fit_sensors(least_rows), _MODEL).checkpoint()
    new = fitted.where("data is not null").select(
        F.col("device").alias("application_uri"),
        F.lit("machine temperature from the sensor's other measures").alias("description"),
        F.lit("linear-json").alias("format"),
        "data",
    )
    target = target or f"{work_dir(spark, 'model_registry')}/model_registry"
    stored = reg.register(read_table(spark, root, "model_registry"), new, target, [F.col("application_uri").asc()])
    ids = stored.select(F.col("application_uri").alias("device"), F.col("id").alias("model_id"))
    coefs = [F.get("coef", i).alias(f"coef_{name}") for i, name in enumerate(FEATURES)]
    return fitted.join(ids, "device", "left").select("device", "model_id", "n_rows", "intercept", *coefs, "r2", "mse")


def forecast_examples(
    rows: DataFrame,
    n_past: int = 10,
    ahead: dt.timedelta = dt.timedelta(minutes=10),
    tolerance: dt.timedelta = dt.timedelta(minutes=2),
    chunk: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """``day``, ``target_day``, ``x1`` to ``x<n_past>`` and ``y`` for each row with enough past and a future.

    The past are the last ``n_past`` temperatures of the sensor, itself included, at most
    ``ahead`` old; ``y`` is its first one ``ahead`` later, if it comes within
    ``tolerance``. Sensors are split by time; each chunk also gets the rows around it.
    """
    us = lambda d: int(d / dt.timedelta(microseconds=1))
    at = micros("time_created")
    first = F.floor((at - us(ahead + tolerance)) / us(chunk))
    last = F.floor((at + us(ahead)) / us(chunk))
    placed = rows.where(F.col("time_created").isNotNull() & F.col(LABEL).isNotNull()).select(
        device_key("device").alias("key"),
        F.col("msg_id"),
        at.alias("at"),
        F.col(LABEL).alias("t"),
        F.explode(F.sequence(first, last)).alias("chunk"),
    )
    sensor = Window.partitionBy("key", "chunk")
    in_order = sensor.orderBy("at", "msg_id")
    later = sensor.orderBy("at").rangeBetween(us(ahead), us(ahead + tolerance))
    found = placed.select(
        "*",
        F.lag("at", n_past - 1).over(in_order).alias("since"),
        F.collect_list("t").over(in_order.rowsBetween(1 - n_past, 0)).alias("past"),
        F.min(F.struct("at", "msg_id", "t")).over(later).alias("next"),
    )
    whole = found.where(
        (F.floor(F.col("at") / us(chunk)) == F.col("chunk")) & (F.col("at") - F.col("since") <= us(ahead)) & F.col("next").isNotNull()
    )
    day = lambda c: F.to_date(F.timestamp_micros(c))
    return whole.select(
        day("at").alias("day"),
        day("next.at").alias("target_day"),
        *(F.get("past", i).alias(f"x{i + 1}") for i in range(n_past)),
        F.col("next.t").alias("y"),
    )


def backtest_temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the error of a forecast ten minutes ahead, fitted to all earlier days, and of assuming no change.

    The examples are read once. Each pair of days (of the last reading, of the target)
    is reduced to a factor; the driver gets one small factor for each.
    """
    examples = forecast_examples(flatten_sensor(spark, root))
    features = [c for c in examples.columns if c.startswith("x")]
    examples = examples.withColumn("days", F.concat_ws(" ", "day", "target_day"))
    found = least_squares.collect_factors(least_squares.group_factors(examples, features, "y", by="days"))
    factors = [(*map(dt.date.fromisoformat, days.split()), rows) for days, rows in found.items()]
    out = []
    for day in sorted({d for d, _, _ in factors}):
        test = np.concatenate([rows for d, _, rows in factors if d == day])
        earlier = [rows for _, target, rows in factors if target < day]
        n_test = least_squares.row_count(test)
        no_change = least_squares.squared_error(test, 0.0, [0.0] * (len(features) - 1) + [1.0]) / n_test
        best = least_squares.fit(np.concatenate(earlier)) if earlier else None
        mse = least_squares.squared_error(test, best.intercept, best.coef) / n_test if best and best.unique else None
        out.append((day, best.n if best else 0, n_test, mse, no_change))
    return spark.createDataFrame(out, "day date, n_train bigint, n_test bigint, mse double, naive_mse double")
