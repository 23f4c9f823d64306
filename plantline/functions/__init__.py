"""Column-level helpers: every function returns a ``Column`` built from
built-in Spark SQL expressions, so it stays inside whole-stage codegen."""

from plantline.functions.json import (
    is_json_number,
    json_kind,
    json_scalar,
    json_scalar_text,
    parse_json_object,
)
from plantline.functions.labels import synthetic_label
from plantline.functions.text import device_key, matches_ignoring_case
from plantline.functions.time import (
    add_milliseconds,
    literal_bucket,
    micros,
    millisecond_of,
    truncate_to_second,
)

__all__ = [
    "add_milliseconds",
    "device_key",
    "is_json_number",
    "json_kind",
    "json_scalar",
    "json_scalar_text",
    "literal_bucket",
    "matches_ignoring_case",
    "micros",
    "millisecond_of",
    "parse_json_object",
    "synthetic_label",
    "truncate_to_second",
]
