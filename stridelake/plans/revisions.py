"""Report the records overwritten by landings, to help trace bad service responses.

The change feed identifies the affected keys and days. Only those days are read, and only the
payloads of those keys are shuffled and parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    map_filter,
    map_keys,
    map_zip_with,
    parse_json,
    sort_array,
    struct,
)

from stridelake.functions.json_values import members, value_digest
from stridelake.lake import Lake
from stridelake.operators.dedup import keep_last
from stridelake.operators.membership import KeySet
from stridelake.schemas import RAW_KEY, RECORDINGS


def revised_records(
    lake: Lake, category: str, after: int, until: int | None = None
) -> DataFrame:
    """Return each account, day and id whose JSON record was updated since landing ``after``.

    Each row has the old payload in ``before``, the ``payload`` as of landing ``until`` (the latest
    by default), the ``seq`` of that payload, and the sorted top-level ``changed_fields``. Records
    that were inserted, deleted, or changed and then reverted are excluded.
    """
    if category == RECORDINGS:
        raise ValueError("only summaries and documents have fields to compare")
    table = lake.raw(category)
    changes = table.changes(after, until).where(col("change") != "claimed")
    changed_keys = changes.select(*RAW_KEY).dropna(subset="activity_id")
    days = table.days_of(changed_keys)
    key_set = KeySet(changed_keys)

    def read_snapshot(landing: int | None) -> DataFrame:
        records = key_set.select(table.read(days, as_of=landing))
        deduplicated = keep_last(records, RAW_KEY, ["path", "position"])
        return deduplicated.select(
            struct(*RAW_KEY).alias("key"), "digest", "payload", "seq"
        )

    old_snapshot = read_snapshot(after).drop("seq").toDF("key", "old_digest", "before")
    revised = old_snapshot.join(read_snapshot(until), "key").where(
        col("old_digest") != col("digest")
    )
    changed_fields = _differing_fields(col("before"), col("payload")).alias(
        "changed_fields"
    )
    return revised.select("key.*", "seq", changed_fields, "before", "payload")


def _differing_fields(old_json: Column, new_json: Column) -> Column:
    """Return the sorted names of fields added, removed or changed between two JSON objects."""
    field_matches = map_zip_with(
        members(parse_json(old_json)),
        members(parse_json(new_json)),
        lambda _, left, right: value_digest(left).eqNullSafe(value_digest(right)),
    )
    return sort_array(
        map_keys(map_filter(field_matches, lambda _, is_equal: ~is_equal))
    )
