"""Model registry: portable linear models stored as rows.

A registry row is ``(id, application_uri, description, format, data)``; a
``linear-json`` payload is UTF-8 JSON with ``inputs`` (``[{name, type}]``),
``output``, ``center``, ``scale``, ``coef`` (numbers, one per input) and
``intercept``. Score = intercept + sum of coef * (x - center) / scale,
where an input typed ``float`` is first rounded to 32-bit float, and the
result is rounded to 32-bit float (the exported model's output type) and
returned as DOUBLE.

Payloads are parsed on the small side (one row per model) and scoring is a
native expression over the joined arrays: no Python runs per row.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from plantline.functions.json import is_json_number
from plantline.functions.text import device_key
from plantline.operators.positions import dense_row_ids
from plantline.sources import sinks

REGISTRY_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("application_uri", StringType(), True),
        StructField("description", StringType(), True),
        StructField("format", StringType(), True),
        StructField("data", BinaryType(), True),
    ]
)

MODEL_FIELDS = ["_valid", "_names", "_types", "_center", "_scale", "_coef", "_intercept"]


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def parse_payload(data: Column) -> list[Column]:
    """Columns describing a payload: validity flag, input names and types,
    center, scale and coef arrays, intercept. All but the flag are NULL
    when the payload is not a valid linear model."""
    text = F.when(F.is_valid_utf8(data.cast("string")), data.cast("string"))
    v = F.try_parse_json(text)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    inputs = F.try_variant_get(v, "$.inputs", "array<variant>")
    inputs_ok = inputs.isNotNull() & F.forall(
        inputs,
        lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT<"), F.lit(False))
        & _is_string(F.try_variant_get(e, "$.name", "variant"))
        & _is_string(F.try_variant_get(e, "$.type", "variant")),
    )

    def numbers(path: str) -> tuple[Column, Column]:
        arr = F.try_variant_get(v, path, "array<variant>")
        ok = arr.isNotNull() & (F.size(arr) == F.size(inputs)) & F.forall(arr, is_json_number)
        return arr, ok

    center, c_ok = numbers("$.center")
    scale, s_ok = numbers("$.scale")
    coef, k_ok = numbers("$.coef")
    intercept = F.try_variant_get(v, "$.intercept", "variant")
    valid = F.coalesce(is_obj & inputs_ok & c_ok & s_ok & k_ok & is_json_number(intercept), F.lit(False))

    def as_doubles(arr: Column) -> Column:
        return F.when(valid, F.transform(arr, lambda e: F.try_variant_get(e, "$", "double")))

    return [
        valid.alias("_valid"),
        F.when(valid, F.transform(inputs, lambda e: F.try_variant_get(e, "$.name", "string"))).alias("_names"),
        F.when(valid, F.transform(inputs, lambda e: F.try_variant_get(e, "$.type", "string"))).alias("_types"),
        as_doubles(center).alias("_center"),
        as_doubles(scale).alias("_scale"),
        as_doubles(coef).alias("_coef"),
        F.when(valid, F.try_variant_get(intercept, "$", "double")).alias("_intercept"),
    ]


def with_payload(registry: DataFrame) -> DataFrame:
    """Registry rows plus the parsed payload columns."""
    return registry.select("*", *parse_payload(F.col("data")))


def current_models(registry: DataFrame) -> DataFrame:
    """The model in force per device: newest id per ``lower(rtrim(application_uri))``.

    Columns: device_key, model_id, application_uri, n_versions, valid, and
    the parsed payload columns.
    """
    keyed = registry.where(F.col("application_uri").isNotNull()).select(
        device_key("application_uri").alias("device_key"), "id", "application_uri", "data"
    )
    newest = keyed.groupBy("device_key").agg(
        F.max("id").alias("model_id"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    picked = newest.join(
        keyed.select("device_key", F.col("id").alias("model_id"), "application_uri", "data"),
        ["device_key", "model_id"],
    )
    return with_payload(picked).select(
        "device_key",
        "model_id",
        "application_uri",
        "n_versions",
        F.col("_valid").alias("valid"),
        *MODEL_FIELDS,
    )


def model_score(features: Mapping[str, Column]) -> Column:
    """Score expression over the joined payload columns.

    Inputs bind to ``features`` by name ignoring case; NULL when the model is
    not valid, an input names no feature, or a bound feature is NULL.
    """
    keys = {k.lower(): c for k, c in features.items()}

    def bound(name: Column) -> Column:
        expr = None
        for k, c in keys.items():
            expr = F.when(F.lower(name) == F.lit(k), c.cast("double")) if expr is None else expr.when(
                F.lower(name) == F.lit(k), c.cast("double")
            )
        return expr

    def step(acc: Column, e: Column) -> Column:
        x = bound(e["_names"])
        x = F.when(F.lower(e["_types"]) == "float", x.cast("float").cast("double")).otherwise(x)
        return acc + F.try_divide(e["_coef"] * (x - e["_center"]), e["_scale"])

    zipped = F.arrays_zip("_names", "_types", "_center", "_scale", "_coef")
    total = F.aggregate(zipped, F.col("_intercept"), step)
    all_bound = F.forall(F.col("_names"), lambda n: F.lower(n).isin(list(keys)))
    return F.when(F.col("_valid") & all_bound, total.cast("float").cast("double"))


def unbound_inputs(features: Sequence[str]) -> Column:
    """Names of the payload inputs that match none of ``features`` (ignoring case)."""
    keys = [f.lower() for f in features]
    return F.filter(F.col("_names"), lambda n: ~F.lower(n).isin(keys))


def score_by_key(
    df: DataFrame,
    registry: DataFrame,
    *,
    key: str,
    features: Sequence[str],
    output: str = "score",
) -> DataFrame:
    """Score each row with the newest model of its own device.

    The per-device model table is joined on ``lower(rtrim(key))``; Spark picks
    the kind of join by size. Rows of devices
    without a usable model keep a NULL score and NULL ``model_id``.
    """
    models = current_models(registry).select("device_key", "model_id", *MODEL_FIELDS)
    joined = df.withColumn("_dk", device_key(key)).join(models, F.col("_dk") == F.col("device_key"), "left")
    scored = joined.withColumn(output, model_score({f: F.col(f) for f in features}))
    return scored.drop("_dk", "device_key", *MODEL_FIELDS)


def pick_model(registry: DataFrame, condition: Column, what: str) -> DataFrame:
    """The newest registry row meeting ``condition``, with its parsed payload.

    Fails at run time when there is none or its payload is not valid. One row.
    """
    newest = registry.where(condition).agg(F.max("id").alias("id"))
    chosen = registry.join(newest, "id", "right")
    parsed = with_payload(chosen)
    guard = (
        F.when(F.col("data").isNull(), F.raise_error(F.lit(f"no model found for {what}")))
        .when(~F.col("_valid"), F.raise_error(F.lit(f"the model for {what} is not a valid linear model")))
        .otherwise(F.lit(True))
    )
    return parsed.where(guard).select(F.col("id").alias("model_id"), *MODEL_FIELDS)


def predict_stored(
    df: DataFrame,
    model: DataFrame,
    *,
    features: Sequence[str],
    output: str = "variable1",
) -> DataFrame:
    """Score every row of ``df`` with one stored model (a one-row frame from
    ``pick_model``); inputs bind to columns by name ignoring case, and an
    input that names no column fails the query."""
    guard = F.when(
        F.size(unbound_inputs(features)) > 0,
        F.raise_error(F.lit("a model input names no column of the scored table")),
    ).otherwise(F.lit(True))
    checked = model.where(guard)
    # The chosen model is one row: it is attached as a scalar subquery.
    packed = checked.select(F.struct("model_id", *MODEL_FIELDS).alias("_m")).scalar()
    joined = df.select("*", *[packed[c].alias(c) for c in ["model_id", *MODEL_FIELDS]])
    return joined.withColumn(output, model_score({f: F.col(f) for f in features})).drop(*MODEL_FIELDS)


def linear_payload(
    names: Sequence[str],
    center: Sequence[float],
    scale: Sequence[float],
    coef: Sequence[float],
    intercept: float,
    input_type: str = "double",
    output: str = "variable1",
) -> bytes:
    """UTF-8 JSON payload of a fitted linear model (numbers as given, in full precision)."""
    doc = {
        "inputs": [{"name": n, "type": input_type} for n in names],
        "output": output,
        "center": list(center),
        "scale": list(scale),
        "coef": list(coef),
        "intercept": intercept,
    }
    return json.dumps(doc, separators=(",", ":")).encode("utf-8")


def registry_listing(registry: DataFrame) -> DataFrame:
    """Every registry row with its validity, input names and intercept."""
    parsed = with_payload(registry)
    return parsed.select(
        "id",
        "application_uri",
        "description",
        "format",
        F.length("data").cast("int").alias("n_bytes"),
        F.col("_valid").alias("valid"),
        F.col("_names").alias("input_names"),
        F.col("_intercept").alias("intercept"),
    )


def register(registry: DataFrame, rows: DataFrame, target: str, order_by: Sequence[Column]) -> DataFrame:
    """Append ``rows`` to the registry at ``target`` and return just those, with their ids.

    Ids continue from the largest one stored there, in ``order_by`` order without
    gaps. A target that does not exist yet starts as a copy of ``registry``. One
    writer at a time is assumed.
    """
    spark = rows.sparkSession
    sinks.materialize_table(registry, target, REGISTRY_SCHEMA, mode="ignore")
    last = sinks.read_target(spark, target, REGISTRY_SCHEMA).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = dense_row_ids(rows, order_by, id_col="id", start=last + 1).checkpoint()
    sinks.append_rows(numbered, target, REGISTRY_SCHEMA)
    return sinks.conform(numbered, REGISTRY_SCHEMA)
