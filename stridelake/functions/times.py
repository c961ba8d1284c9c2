"""Date and ``timestamp_ntz`` functions that are independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap, so they are avoided throughout the library.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    extract,
    lit,
    make_dt_interval,
    month,
    substring,
    timestamp_add,
    to_unix_timestamp,
    weekday,
    when,
    year,
)

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_local_date(text: Column) -> Column:
    """Parse the first ten characters as a date, ignoring the rest. Return null if invalid."""
    date_text = substring(text, 1, 10)
    return when(date_text.rlike(_DATE_PATTERN), date_text.try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``. Return null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds, truncated toward zero, to a UTC timestamp."""
    return timestamp_add("MILLISECOND", millis.cast("long"), _epoch())


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole epoch seconds to a UTC timestamp."""
    return timestamp_add("SECOND", seconds, _epoch())


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to epoch seconds, truncating toward zero."""
    return to_unix_timestamp(time)


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to epoch microseconds without losing precision."""
    seconds = epoch_seconds(time)
    fraction = time - from_epoch_seconds(seconds)
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def minute_start(time: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return time - make_dt_interval(secs=extract(lit("SECOND"), time))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def year_month(time: Column) -> dict[str, Column]:
    """Return year and month partition columns for ``withColumns``; both null if ``time`` is."""
    return {"year": year(time), "month": month(time)}
