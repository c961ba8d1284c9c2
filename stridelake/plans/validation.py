"""Validate service log rows and assign a reject reason to the invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stridelake.functions.json_values import (
    as_integer,
    as_text,
    get_field,
    value_digest,
)
from stridelake.functions.times import parse_local_date
from stridelake.operators.json_rows import parse_objects
from stridelake.schemas import ID_JSON_SCHEMA


def record_id(record: Column) -> Column:
    """Return the activity id of a summary or detail document, or null if it has none."""
    return as_integer(get_field(record, "activityId"))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add each listing's ``record``, ``digest``, ``activity_id``, ``day`` and ``reject_reason``.

    The reason is the first of ``bad_json``, ``no_id`` and ``bad_day`` that applies, else null.
    """
    record = col("record")
    reason = (
        when(record.isNull(), "bad_json")
        .when(col("activity_id").isNull(), "no_id")
        .when(col("day").isNull(), "bad_day")
    )
    parsed = parse_objects(feed).withColumns(
        {
            "digest": value_digest(record),
            "activity_id": record_id(record),
            "day": parse_local_date(as_text(get_field(record, "startTimeLocal"))),
        }
    )
    return parsed.withColumn("reject_reason", reason)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``reject_reason``.

    A response is valid if it is a JSON object whose id matches the requested activity. Otherwise
    the reason is ``bad_json``, ``no_id`` or ``wrong_id``.
    """
    payload_id = as_integer(col("record.activityId"))
    reason = (
        when(col("record").isNull(), "bad_json")
        .when(payload_id.isNull(), "no_id")
        .when(payload_id != col("activity_id"), "wrong_id")
    )
    return (
        parse_objects(responses, ID_JSON_SCHEMA)
        .withColumn("reject_reason", reason)
        .drop("record")
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.where(col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their payload and reject reason."""
    return validated.where(col("reject_reason").isNotNull()).drop("record", "digest")
