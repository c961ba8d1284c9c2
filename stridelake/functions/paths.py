"""Column expressions for parsing and building raw file paths.

::

    accounts/{account}/bronze/activities/year=YYYY/month=MM/day=DD.json
    accounts/{account}/bronze/activity_details/year=YYYY/month=MM/day=DD.json
    accounts/{account}/bronze/fit/year=YYYY/month=MM/day=DD/{activity}.zip

Paths in a single-user lake may start at ``bronze/``; those files belong to account 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from stridelake.schemas import DETAILS, RECORDINGS, SUMMARIES

FILE_EXTENSIONS = {SUMMARIES: ".json", DETAILS: ".json", RECORDINGS: ".zip"}
DEFAULT_ACCOUNT_ID = 0

_DAY_PARTITION_PATTERN = (
    r"\A(?:accounts/[^/]+/)?bronze/(?:fit(?=(?:/[^/]+){4}\z)|[^/]+(?=(?:/[^/]+){2}/day=..\.json\z))"
    r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})[./]"
)


def account_from_path(path: Column) -> Column:
    """Extract the account ID from a path, using the default account if it has none."""
    account = regexp_extract(path, r"\Aaccounts/([^/]+)/", 1)
    return when(account == "", lit(DEFAULT_ACCOUNT_ID)).otherwise(account.cast("long"))


def day_from_path(path: Column) -> Column:
    """Extract the partition date from a path, or null if the path does not match the layout."""
    date_parts = [
        regexp_extract(path, _DAY_PARTITION_PATTERN, group) for group in (1, 2, 3)
    ]
    return concat_ws("-", *date_parts).try_cast("date")


def account_day(path: Column) -> dict[str, Column]:
    """Derive the ``account_id`` and ``day`` columns from a path."""
    return {"account_id": account_from_path(path), "day": day_from_path(path)}


def id_from_path(path: Column) -> Column:
    """Extract the activity ID (1 to 18 digits, no leading zero) from a recording path, or null."""
    return regexp_extract(path, r"(?:\A|/)([1-9][0-9]{0,17})\.zip\z", 1).try_cast(
        "long"
    )


def raw_path(
    category: str, account_id: Column, day: Column, activity_id: Column
) -> Column:
    """Build the raw file path for a record."""
    prefix = when(
        account_id != DEFAULT_ACCOUNT_ID, concat(lit("accounts/"), account_id)
    )
    partition = regexp_replace(
        day.cast("string"), r"(.+)-(.+)-(.+)", "year=$1/month=$2/day=$3"
    )
    name_parts = [activity_id.cast("string")] if category == RECORDINGS else []
    stem = concat_ws("/", prefix, lit(f"bronze/{category}"), partition, *name_parts)
    return concat(stem, lit(FILE_EXTENSIONS[category]))
