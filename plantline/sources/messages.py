"""Broker messages: tag and sensor feeds as delivered, and their typed forms.

A delivered message is ``(msg_id, enqueued_at, source, body)``; a
redelivery repeats ``msg_id`` and ``body``. Bodies are parsed once into a
VARIANT and read by path, so JSON types are kept (a quoted number is text,
``true`` is not 1.0) and unknown fields never break a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from plantline.functions.json import json_number, json_text, with_computed_once

READING_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("enqueued_at", TimestampType()),
        StructField("source_timestamp", TimestampType()),
        StructField("node_id", StringType()),
        StructField("endpoint_url", StringType()),
        StructField("application_uri", StringType()),
        StructField("display_name", StringType()),
        StructField("value", DoubleType()),
        StructField("value_text", StringType()),
    ]
)
READING_COLUMNS = READING_SCHEMA.names

SENSOR_COLUMNS = [
    "msg_id",
    "device",
    "time_created",
    "machine_temperature",
    "machine_pressure",
    "ambient_temperature",
    "ambient_humidity",
]

# Nested sensor fields and the flat names they are stored under.
SENSOR_PATHS = {
    "machine_temperature": "$.machine.temperature",
    "machine_pressure": "$.machine.pressure",
    "ambient_temperature": "$.ambient.temperature",
    "ambient_humidity": "$.ambient.humidity",
}


def json_timestamp(v: Column) -> Column:
    """A JSON string read as a UTC timestamp, extra fraction digits dropped;
    NULL when absent, not a string, or not a timestamp."""
    text = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return text.try_cast("timestamp")


def object_fields(text: Column, fields: list[str]) -> Column:
    """The named top-level fields of a JSON object as a struct of VARIANTs.

    NULL when the text is NULL, not JSON, or not an object; a missing field
    is NULL. One cast walks the object once, instead of one path lookup per field.
    """
    spec = ", ".join(f"`{f}`: variant" for f in fields)
    return F.try_variant_get(F.try_parse_json(text), "$", f"struct<{spec}>")


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def earliest_delivery(df: DataFrame, key: str = "msg_id", at: str = "enqueued_at") -> DataFrame:
    """One row per ``key``: its earliest delivery by ``at``.

    Redeliveries carry the same body, so any copy at the earliest time is the
    same row. The window keeps one row per key and is planned with a
    group limit ahead of the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(at).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


TAG_FIELDS = ["NodeId", "EndpointUrl", "ApplicationUri", "DisplayName", "Value"]


def readable_tags(raw: DataFrame) -> DataFrame:
    """Typed long readings from raw tag messages, one per delivery that can be read.

    Bodies that are NULL, empty, truncated or not JSON objects give no row.
    Keys match with exact case. ``value`` is the tag value when it is a JSON
    number; ``value_text`` is its JSON text (strings unquoted, numbers as written).
    """
    inner = F.try_variant_get(F.col("_o.Value"), "$", "struct<Value: variant, SourceTimestamp: variant>")
    parsed = (
        with_computed_once(raw.select("msg_id", "enqueued_at", "body"), "_o", object_fields(F.col("body"), TAG_FIELDS))
        .where(F.col("_o").isNotNull())
        .select("msg_id", "enqueued_at", "body", "_o", inner.alias("_val"))
        .select(
            "msg_id",
            "enqueued_at",
            json_timestamp(F.col("_val.SourceTimestamp")).alias("source_timestamp"),
            _text(F.col("_o.NodeId")).alias("node_id"),
            _text(F.col("_o.EndpointUrl")).alias("endpoint_url"),
            _text(F.col("_o.ApplicationUri")).alias("application_uri"),
            _text(F.col("_o.DisplayName")).alias("display_name"),
            json_number(F.col("_val.Value")).alias("value"),
            json_text(F.col("_val.Value"), "body", "$.Value.Value").alias("value_text"),
        )
    )
    return parsed.select(*READING_COLUMNS)


def parse_tag_messages(raw: DataFrame) -> DataFrame:
    """The readings of ``readable_tags``, one per distinct ``msg_id``: its earliest delivery."""
    return earliest_delivery(readable_tags(raw)).select(*READING_COLUMNS)


SENSOR_FIELDS = ["timeCreated", "machine", "ambient"]


def _sensor_groups() -> Column:
    """The two groups of measures of a sensor object ``_o``."""
    kind = "struct<temperature: variant, pressure: variant, humidity: variant>"
    return F.struct(*[F.try_variant_get(F.col(f"_o.{g}"), "$", kind).alias(g) for g in ("machine", "ambient")])


def _sensor_measures() -> list[Column]:
    return [json_number(F.col(p.replace("$", "_g"))).alias(n) for n, p in SENSOR_PATHS.items()]


def readable_sensors(raw: DataFrame) -> DataFrame:
    """Typed sensor rows from raw sensor messages, one per delivery that can be read.

    ``time_created`` comes from ``timeCreated`` (exact case); each measure is
    a DOUBLE only when the field is a JSON number, NULL when it or its parent
    is absent or null. Extra fields are ignored.
    """
    parsed = (
        raw.select("msg_id", "enqueued_at", "device", object_fields(F.col("body"), SENSOR_FIELDS).alias("_o"))
        .where(F.col("_o").isNotNull())
        .select("msg_id", "enqueued_at", "device", "_o", _sensor_groups().alias("_g"))
        .select(
            "msg_id",
            "enqueued_at",
            "device",
            json_timestamp(F.col("_o.timeCreated")).alias("time_created"),
            *_sensor_measures(),
        )
    )
    return parsed


def flatten_sensor(raw: DataFrame) -> DataFrame:
    """The rows of ``readable_sensors``, one per distinct ``msg_id``: its earliest delivery."""
    return earliest_delivery(readable_sensors(raw)).select(*SENSOR_COLUMNS)


def line_feed(line: Column) -> Column:
    """Which feed a JSON text line comes from: 'tag' with a NodeId, else 'sensor' with a machine, else NULL."""
    return _feed(object_fields(line, ["NodeId", "machine"]))


def _feed(fields: Column) -> Column:
    return F.when(fields["NodeId"].isNotNull(), "tag").when(fields["machine"].isNotNull(), "sensor")


def measurements(lines: DataFrame) -> DataFrame:
    """One row per measured value of JSON text lines (column ``value``) of both feeds.

    A tag message gives one row, a sensor message one per measure, values that
    are NULL included. Other lines give none. Repeated lines give repeated rows.
    """
    inner = F.try_variant_get(F.col("_o.Value"), "$", "struct<Value: variant, SourceTimestamp: variant>")
    fields = [*TAG_FIELDS, *SENSOR_FIELDS]
    parsed = (
        with_computed_once(lines.select("value"), "_o", object_fields(F.col("value"), fields))
        .select("_o", _feed(F.col("_o")).alias("_feed"))
        .where(F.col("_feed").isNotNull())
        .select("_feed", "_o", inner.alias("_val"), _sensor_groups().alias("_g"))
        .select("_feed", "_o", "_val", F.struct(*_sensor_measures()).alias("_m"))
    )

    def row(device: Column, measure: Column, at: Column, value: Column) -> Column:
        return F.struct(device.alias("device"), measure.alias("measure"), at.alias("measured_at"), value.alias("value"))

    tag = row(
        _text(F.col("_o.ApplicationUri")),
        _text(F.col("_o.DisplayName")),
        json_timestamp(F.col("_val.SourceTimestamp")),
        json_number(F.col("_val.Value")),
    )
    created = json_timestamp(F.col("_o.timeCreated"))
    sensor = [row(F.lit(None).cast("string"), F.lit(n), created, F.col(f"_m.{n}")) for n in SENSOR_PATHS]
    rows = F.when(F.col("_feed") == "tag", F.array(tag)).otherwise(F.array(*sensor))
    return parsed.select(F.inline(rows))


def body_problem(body: Column) -> Column:
    """Why a body cannot be read as a JSON object: 'null', 'empty', 'invalid',
    'not_object'; NULL for a readable object."""
    parsed = F.try_parse_json(body)
    return (
        F.when(body.isNull(), "null")
        .when(body.rlike(r"^[ \t\r\n]*$"), "empty")
        .when(parsed.isNull(), "invalid")
        .when(~F.schema_of_variant(parsed).startswith("OBJECT<"), "not_object")
    )


def fan_in(frames: dict[str, DataFrame], source_col: str = "feed") -> DataFrame:
    """Merge differently shaped feeds into one, matching columns by name.

    Every input row is kept; columns a feed lacks are NULL; ``source_col``
    names the feed. Works for batch and streaming frames alike.
    """
    merged = None
    for name, df in frames.items():
        tagged = df.withColumn(source_col, F.lit(name))
        merged = tagged if merged is None else merged.unionByName(tagged, allowMissingColumns=True)
    if merged is None:
        raise ValueError("fan_in needs at least one feed")
    return merged


def quarantine(df: DataFrame, feed_col: str = "feed") -> DataFrame:
    """Messages whose body is not a readable JSON object, one per feed and ``msg_id``."""
    flagged = with_computed_once(df.select(feed_col, "msg_id", "enqueued_at", "source", "body"), "reason", body_problem(F.col("body")))
    bad = flagged.where(F.col("reason").isNotNull())
    w = Window.partitionBy(feed_col, "msg_id").orderBy(F.col("enqueued_at").asc())
    return (
        bad.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(feed_col, "msg_id", "source", "body", "reason")
    )


def passthrough(df: DataFrame, feed_col: str = "feed") -> DataFrame:
    """Every delivered message unchanged, body as the payload; NULL bodies are not sent."""
    return df.where(F.col("body").isNotNull()).select(feed_col, "msg_id", F.col("body").alias("payload"))
