"""Strict type conversions for JSON values stored as variants.

Spark's casts are permissive: they coerce ``"7"`` to an integer and ``true`` to a number. These
functions check the JSON type before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    schema_of_variant,
    sha2,
    substring,
    to_json,
    try_variant_get,
    when,
)

# JSON number grammar (RFC 8259).
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def get_field(value: Column, key: str) -> Column:
    """Return an object's field, or null if the key is missing or the value is not an object."""
    return try_variant_get(value, f"$['{key}']", "variant")


def members(value: Column) -> Column:
    """Return an object's top-level keys and values as a map."""
    return value.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: array, boolean, null, number, object or string."""
    first_char = substring(to_json(value), 1, 1)
    return (
        when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char == "{", "object")
        .when(first_char == '"', "string")
        .when(first_char.isNotNull(), "number")
    )


def as_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer. Anything else, including ``7.0`` and ``"7"``, returns null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_text(value: Column) -> Column:
    """Extract a JSON string unchanged. Anything else returns null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number or a strictly numeric string to double. Anything else returns null."""
    text = value.try_cast("string")
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def require_number(value: Column, context: Column) -> Column:
    """Like :func:`as_number`, but fail the job on non-numeric values, reporting ``context``."""
    text = value.try_cast("string")
    error = raise_error(concat(context, lit(" is not a number: "), text))
    return coalesce(as_number(value), when(text.isNotNull(), error))


def value_digest(value: Column) -> Column:
    """Return a JSON value's SHA-256 hash, ignoring key order, escaping and whitespace."""
    return sha2(to_json(value), 256)
