"""Strict JSON handling on Spark's VARIANT type.

``try_parse_json`` already rejects single quotes, a byte-order mark and
repeated keys, but it stops after the first value and so accepts trailing
text.  Parsing the text twice, once wrapped as ``[text]`` and once as
``{"v":text}``, closes that gap: trailing text starting with ``,`` shows up
as a second array element, text starting with ``]`` breaks the object
wrapper, and anything else breaks the array wrapper.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_MAP = "map<string,variant>"


def strict_json_object(text: Column) -> Column:
    """``map<string,variant>`` of a text that is exactly one JSON object, else null."""
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    one_value = F.size(F.try_variant_get(as_array, "$", "array<variant>")) == 1
    return F.when(
        one_value & as_member.isNotNull(),
        F.try_variant_get(as_array, "$[0]", OBJECT_MAP),
    )


def json_type_name(value: Column) -> Column:
    """JSON type of a variant: array, boolean, null, number, object or string."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def is_json_null(value: Column) -> Column:
    """True for a JSON null value (present, but null)."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_json_integer(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit(False))


def json_string(value: Column) -> Column:
    """The text of a JSON string value; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """The value of a JSON integer as bigint; null for any other type."""
    return F.when(is_json_integer(value), F.try_variant_get(value, "$", "bigint"))


def variant_text_form(value: Column) -> Column:
    """Text form of a JSON value for hashing: strings as stored, numbers in
    decimal, booleans as ``true``/``false``, objects as ``[object Object]``.
    Null for a JSON null or an absent value."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (schema == "VOID"), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("[object Object]"))
        .otherwise(value.cast("string"))
    )


def is_truthy(value: Column) -> Column:
    """JavaScript truthiness of a JSON value: absent, null, ``""``, ``0`` and
    ``false`` are falsy; everything else, ``true``, nonzero numbers, objects
    and arrays included, is truthy."""
    schema = F.schema_of_variant(value)
    numeric_zero = (
        ~schema.isin("STRING", "BOOLEAN", "VOID")
        & ~schema.startswith("OBJECT")
        & ~schema.startswith("ARRAY")
        & (F.try_variant_get(value, "$", "double") == 0)
    )
    falsy = (
        (schema == "VOID")
        | ((schema == "STRING") & (value.cast("string") == ""))
        | ((schema == "BOOLEAN") & (value.cast("string") == "false"))
        | F.coalesce(numeric_zero, F.lit(False))
    )
    return F.coalesce(value.isNotNull() & ~falsy, F.lit(False))
