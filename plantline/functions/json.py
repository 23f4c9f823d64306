"""JSON helpers over Spark's VARIANT type.

Parsing a message once into a VARIANT lets later expressions ask for a
field's JSON type, which ``from_json`` cannot: a JSON number and the same
digits in quotes must give different results, and a boolean must not turn
into 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# schema_of_variant names for JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` plus ``value`` as a generated column ``name``, for costly values that are filtered on.

    Spark moves a filter on a plain column before it, together with a second
    calculation of the value; a filter on a generated column stays behind it.
    The array is a column of its own: Spark takes generated rows to be as large as
    those before, and would else hold the rows for small enough to broadcast
    once the parsed value is dropped.
    """
    held = f"_{name}_held"
    return df.withColumn(held, F.array(value)).select(*df.columns, F.explode_outer(held).alias(name))


def parse_json_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is a JSON object; NULL otherwise
    (NULL, empty, invalid, or valid JSON that is not an object)."""
    v = F.try_parse_json(_c(text))
    return F.when(F.schema_of_variant(v).startswith("OBJECT<"), v)


def json_kind(v: Column) -> Column:
    """JSON type of a VARIANT value: object, array, string, number, boolean or null.

    NULL when ``v`` itself is SQL NULL (a missing path).
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.rlike(_NUMBER_TYPES), "number")
        .otherwise("string")
    )


def is_json_number(v: Column) -> Column:
    """True when the VARIANT value is a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def variant_at(v: Column, path: str) -> Column:
    """Sub-value of a VARIANT at a JSON path such as ``$.Value.Value``; NULL if missing."""
    return F.try_variant_get(v, path, "variant")


_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_PLAIN_DECIMAL = r"^-?\d+\.\d*[1-9]$"
# A number that ends in a zero after its point, which Spark drops, or has an exponent.
_PADDED = r"\.\d*+(?<=0)\s*+[,}\]]|\d[eE][+-]?\d++\s*+[,}\]]"

# A number and what stands before it since the last one: anything but numbers, and whole strings.
_NUMBER = (
    r'(?s)\G((?:[^"\d-]|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+(?:[,}\]]|$))"
)


def numbers_as_text(text: Column | str) -> Column:
    """JSON text with each number as a string of its own digits, marked by a leading U+0001.

    Spark's JSON readers round and reformat numbers; strings they leave alone.
    Invalid JSON stays invalid.
    """
    return F.regexp_replace(_c(text), _NUMBER, r'$1"\\u0001$2"')


def json_scalar_text(v: Column) -> Column:
    """A scalar of a VARIANT made from ``numbers_as_text``: strings unquoted,
    ``true``/``false``, numbers as written; NULL for JSON null, objects and arrays."""
    text = F.regexp_replace(F.try_variant_get(v, "$", "string"), "^\u0001", "")
    return F.when(json_kind(v).isin("string", "boolean"), text)


def json_text(v: Column, document: Column | str, path: str) -> Column:
    """The JSON text of ``v``, which stands at ``path`` of ``document``: strings
    unquoted, numbers as written; NULL for JSON null.

    The document is only read again for objects, for arrays, and for numbers that
    may be written otherwise than Spark writes them.
    """
    kind, text = json_kind(v), F.try_variant_get(v, "$", "string")
    integer = F.schema_of_variant(v).rlike(_INTEGER_TYPES) & (text != "0")  # not -0
    exact = F.schema_of_variant(v).startswith("DECIMAL") & text.rlike(_PLAIN_DECIMAL) & ~_c(document).rlike(_PADDED)
    nested = F.regexp_replace(F.get_json_object(numbers_as_text(document), path), r'"\\u0001([^"]*)"', "$1")
    return (
        F.when(kind.isin("string", "boolean") | integer | exact, text)
        .when(kind == "number", json_scalar(document, path))
        .when(kind.isin("object", "array"), nested)
    )


def json_number(v: Column) -> Column:
    """A VARIANT as DOUBLE when it is a JSON number, else NULL."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def json_scalar(text: Column | str, path: str) -> Column:
    """The scalar at ``path`` of a JSON document as text, NULL when the path
    is missing or leads to null, an object or an array, or the text is not JSON."""
    return json_scalar_text(variant_at(F.try_parse_json(numbers_as_text(text)), path))
