"""Read-only reports on the raw layer and the service logs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    concat_ws,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_zip_with,
    octet_length,
    sort_array,
    struct,
    to_date,
    to_json,
    transform_values,
    when,
)

from stridelake.functions.json_values import json_type, members
from stridelake.operators.dedup import keep_last
from stridelake.operators.ordered import (
    ChunkedWindow,
    lead_value,
    lag_value,
    sum_before,
)
from stridelake.operators.shape import union_relaxed
from stridelake.plans.ingest import choose_documents, choose_recordings, requested_keys
from stridelake.plans.merging import compare_records, summarize_day_changes
from stridelake.plans.transforms import STORED_ORDER
from stridelake.plans.validation import (
    filter_accepted,
    validate_feed,
    validate_responses,
)
from stridelake.schemas import DETAILS, RAW_KEY, RECORDINGS, SUMMARIES
from stridelake.scratch import materialize
from stridelake.sources.datasets import ServiceLogs
from stridelake.sources.recordings import describe_members

_VALUE_KINDS = ("array", "boolean", "number", "object", "string")


def file_manifest(files_by_category: Mapping[str, DataFrame]) -> DataFrame:
    """List the raw files, ranked per account and category in deduplication order."""
    manifest = union_relaxed(
        df.select(
            "path",
            lit(category).alias("category"),
            "account_id",
            "day",
            octet_length("content").cast("long").alias("size_bytes"),
        )
        for category, df in files_by_category.items()
    )
    by_path = ChunkedWindow(["account_id", "category"], ["path"])
    chunked = by_path.in_even_chunks(materialize(manifest))
    ranked = by_path.scan(chunked, file_rank=sum_before(lit(1))).drop("chunk")
    return ranked.withColumn("file_rank", col("file_rank") + 1)


def distinct_listings(feed: DataFrame) -> DataFrame:
    """Deduplicate and validate feed rows, counting their occurrences in ``deliveries``."""
    return validate_feed(
        feed.groupBy(*feed.columns).agg(F.count("*").alias("deliveries"))
    )


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Return distinct detail responses with their ``reject_reason`` and ``deliveries`` count."""
    grouped = validate_responses(responses).groupBy(
        "response_id", "activity_id", "reject_reason"
    )
    return grouped.agg(F.count("*").alias("deliveries"))


def listing_delays(feed: DataFrame) -> DataFrame:
    """Count activities by days between their local date and first listing, with a cumulative share.

    The share shows how far back to set ``since`` for an ingest to catch late-arriving uploads.
    """
    first_seen = (
        filter_accepted(validate_feed(feed))
        .groupBy(*RAW_KEY)
        .agg(F.min("fetched_at").alias("at"))
    )
    delays = first_seen.groupBy(datediff(to_date("at"), "day").alias("delay_days")).agg(
        F.count("*").alias("activity_count")
    )
    # Unpartitioned windows are safe here: there is only one row per distinct delay in days.
    count = F.sum("activity_count")
    share = count.over(Window.orderBy("delay_days")) / count.over(Window.partitionBy())
    return delays.withColumn("share_listed", share)


def match_payloads(logs: ServiceLogs) -> DataFrame:
    """Return the response and download that an ingest would select for each listed key."""
    keys = requested_keys(filter_accepted(validate_feed(logs.feed)))
    with_responses = choose_documents(keys, logs.responses).select(
        *RAW_KEY, col("seq").alias("answer")
    )
    with_downloads = choose_recordings(with_responses, logs.downloads).select(
        *RAW_KEY, "answer", "seq"
    )
    return with_downloads.toDF(*RAW_KEY, "response_id", "download_id")


def changed_days(feed: DataFrame, summaries: DataFrame) -> DataFrame:
    """Dry-run merging a feed into the stored summaries and report changes per account and day."""
    listings = materialize(
        filter_accepted(validate_feed(feed)).select(*RAW_KEY, "seq", "digest")
    )
    changes = summarize_day_changes(compare_records(listings, summaries))
    return changes.withColumnRenamed("offered", "feed_rows")


def missing_payloads(
    logs: ServiceLogs, stored_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """List known activities to backfill: those with no stored document or recording for their day.

    ``stored_keys`` maps each category to the keys already stored. ``available`` indicates whether
    the logs contain the missing payload.
    """
    category = col("category")
    expected = (
        filter_accepted(validate_feed(logs.feed))
        .select(*RAW_KEY)
        .union(stored_keys[SUMMARIES].select(*RAW_KEY))
        .withColumns(
            {"category": explode(lit([DETAILS, RECORDINGS])), "held": lit(False)}
        )
    )
    existing = [
        stored_keys[name].select(
            *RAW_KEY, lit(name).alias("category"), lit(True).alias("held")
        )
        for name in (DETAILS, RECORDINGS)
    ]
    missing = (
        union_relaxed([expected, *existing])
        .groupBy(category, *RAW_KEY)
        .agg(bool_or("held").alias("held"))
        .where(~col("held") & col("activity_id").isNotNull())
    )
    logged_payloads = {
        DETAILS: filter_accepted(validate_responses(logs.responses)),
        RECORDINGS: logs.downloads.where(col("content").isNotNull()),
    }
    available = union_relaxed(
        df.select(
            lit(name).alias("category"), "activity_id", lit(True).alias("offered")
        )
        for name, df in logged_payloads.items()
    )
    return missing.join(
        available.distinct(), ["category", "activity_id"], "left"
    ).select(category, *RAW_KEY, col("offered").isNotNull().alias("available"))


def archive_members(downloads: DataFrame) -> DataFrame:
    """List the archive members of each download, deduplicating after the content is dropped."""
    return describe_members(
        downloads.select("download_id", "activity_id", "content")
    ).distinct()


def count_message_types(decoded: DataFrame) -> DataFrame:
    """Count the occurrences of each FIT message type in readable recordings."""
    per_file = decoded.select(
        explode("message_counts").alias("message_number", "messages")
    )
    return per_file.groupBy("message_number").agg(
        F.sum("messages").alias("message_count"),
        F.count("*").alias("file_count"),
        F.max("messages").alias("most_in_file"),
    )


def field_drift(records: DataFrame) -> DataFrame:
    """Profile each top-level JSON key: present, null and absent counts, types and date range."""
    # Add a sentinel entry with a null key to each record, so the same pass also counts the records.
    sentinel = struct(
        lit(None).cast("string").alias("key"), lit("object").alias("value")
    )
    field_types = transform_values(
        members(col("record")), lambda _, value: json_type(value)
    )
    entries = array_append(map_entries(field_types), sentinel)
    field_type = col("kind")
    observed_types = [when(bool_or(field_type == name), name) for name in _VALUE_KINDS]
    field_stats = materialize(
        records.select("day", inline(entries).alias("field_name", "kind"))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("present_count"),
            count_if(field_type == "null").alias("null_count"),
            concat_ws(",", *observed_types).alias("kinds"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    is_field = col("field_name").isNotNull()
    record_count = field_stats.where(~is_field).select("present_count").scalar()
    return field_stats.where(is_field).select(
        "field_name",
        "present_count",
        "null_count",
        (record_count - col("present_count")).alias("absent_count"),
        "kinds",
        "first_day",
        "last_day",
    )


def superseded_records(records: DataFrame) -> DataFrame:
    """Return stored records superseded by a later record with the same id.

    ``differs`` indicates whether the latest record has different content.
    """
    with_id = records.where(col("activity_id").isNotNull())
    versions = materialize(with_id.select("activity_id", *STORED_ORDER, "digest"))
    latest = keep_last(versions, ["activity_id"], STORED_ORDER).toDF(
        "activity_id", "winner_path", "winner_index", "winner_digest"
    )
    is_superseded = (col("path") != col("winner_path")) | (
        col("position") != col("winner_index")
    )
    return (
        versions.join(latest, "activity_id")
        .where(is_superseded)
        .select(
            "path",
            col("position").alias("element_index"),
            "activity_id",
            "winner_path",
            "winner_index",
            (col("digest") != col("winner_digest")).alias("differs"),
        )
    )


def summary_history(feed: DataFrame) -> DataFrame:
    """Build each activity's SCD Type 2 history from overlapping syncs, with the changed fields.

    A new version starts whenever a listing differs from the previous one, even if it reverts to
    an earlier value.
    """
    fields = transform_values(members(col("record")), lambda _, value: to_json(value))
    listings = filter_accepted(validate_feed(feed)).select(
        "activity_id", "seq", "fetched_at", map_entries(fields).alias("fields")
    )
    by_seq = ChunkedWindow(["activity_id"], ["seq"])
    deduped = by_seq.in_even_chunks(listings.dropDuplicates(["seq"]))

    current = col("fields")
    previous = col("before")
    changed = when(current != previous, _changed_keys(current, previous)).otherwise(
        array()
    )
    versions = by_seq.collapse_runs(
        by_seq.scan(deduped, before=lag_value("fields")),
        starts=~current.eqNullSafe(previous),
        opening=(F.min, struct("seq", "fetched_at", changed.alias("changed_fields"))),
        listings=(F.sum, lit(1)),
        chunk=(F.min, col("chunk")),
    ).select("*", "opening.*")
    history = by_seq.scan(versions, valid_to=lead_value("fetched_at"))
    return history.select(
        "activity_id",
        col("run_no").cast("int").alias("version_no"),
        col("seq").alias("first_seq"),
        col("fetched_at").alias("valid_from"),
        "valid_to",
        "listings",
        "changed_fields",
    )


def _changed_keys(entries: Column, other_entries: Column) -> Column:
    """Return the sorted keys that were added, removed or modified between two objects."""
    equality_by_key = map_zip_with(
        map_from_entries(entries),
        map_from_entries(other_entries),
        lambda _, value, other: value.eqNullSafe(other),
    )
    return sort_array(
        map_keys(map_filter(equality_by_key, lambda _, is_equal: ~is_equal))
    )
