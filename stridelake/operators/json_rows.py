"""Parse JSON text into rows, accepting only well-formed JSON."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from stridelake.functions.json_values import as_text, get_field
from stridelake.operators.shape import evaluate_once
from stridelake.schemas import JSON, STRING, struct_of

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_objects(df: DataFrame, schema: DataType = JSON) -> DataFrame:
    """Parse ``payload`` into ``record`` using ``schema``; null if it is not a valid JSON object."""
    payload = col("payload")
    text = when(payload.rlike(r"\A\s*\{"), payload)
    return _drop_sentinel_field(_parse_strict(df, text, schema, into="record"), schema)


def explode_json_arrays(files: DataFrame, schema: DataType = JSON) -> DataFrame:
    """Explode the JSON array in each file's ``content`` into one row per element.

    Elements are parsed into ``record`` using ``schema``, with a zero-based ``position``. A file
    that is not a valid array of that schema fails the job with an error naming its ``path``.
    """
    parsed = _parse_strict(files, col("content"), ArrayType(schema), into="content")
    parse_error = raise_error(concat(lit("malformed JSON array in "), "path"))
    elements = posexplode(coalesce("content", parse_error)).alias("position", "record")
    return _drop_sentinel_field(parsed.select("*", elements).drop("content"), schema)


def _parse_strict(
    df: DataFrame, text: Column, schema: DataType, into: str
) -> DataFrame:
    """Set column ``into`` to the parsed ``text``, or null unless it is one value of ``schema``.

    Spark stops after the first JSON value and ignores trailing content. To detect this, the text is
    wrapped in an array and followed by a sentinel. The sentinel and the array's field name are
    random, so the input cannot forge them, and the sentinel is the second element only if exactly
    one value precedes it.
    """
    is_array = isinstance(schema, ArrayType)
    element_type = schema.elementType if is_array else schema
    is_struct = isinstance(element_type, StructType)
    extended_type = (
        StructType([*element_type, *struct_of(_seal=JSON)])
        if is_struct
        else element_type
    )
    nonce = f"s{uuid.uuid4().hex}"
    pair_type = ArrayType(ArrayType(extended_type) if is_array else extended_type)
    wrapper_schema = struct_of(**{nonce: pair_type}, damage=STRING)
    sentinel = f'{{"_seal":"{nonce}"}}'
    suffix = f",[{sentinel}]]}}" if is_array else f",{sentinel}]}}"
    wrapped = concat(lit(f'{{"{nonce}":['), text, lit(suffix))
    parsed = evaluate_once(
        df, into, from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    )

    values = col(into)[nonce]
    second = get(get(values, 1), 0) if is_array else get(values, 1)
    parsed_nonce = as_text(second["_seal"] if is_struct else get_field(second, "_seal"))
    is_valid = col(into)["damage"].isNull() & (parsed_nonce == nonce)
    return parsed.withColumn(into, when(is_valid, get(values, 0)))


def _drop_sentinel_field(df: DataFrame, schema: DataType) -> DataFrame:
    if not isinstance(schema, StructType):
        return df
    return df.withColumn("record", col("record").dropFields("_seal"))
