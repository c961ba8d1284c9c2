"""Transform raw records into rows of the three typed tables.

Records carry the ``path`` and ``position`` at which they are stored. Deduplication keeps the entire
last record in that order, even if it is stale, which makes rebuilds deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    concat,
    count,
    explode,
    floor,
    from_json,
    get,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from stridelake import schemas
from stridelake.functions.json_values import (
    as_integer,
    as_text,
    get_field,
    require_number,
)
from stridelake.functions.times import (
    from_epoch_millis,
    parse_timestamp_ntz,
    year_month,
)
from stridelake.operators.dedup import keep_last
from stridelake.operators.json_rows import explode_json_arrays
from stridelake.operators.pivot import (
    pivot_by_descriptor,
    resolve_descriptors,
    explode_samples,
)
from stridelake.operators.shape import conform_to_schema, evaluate_once
from stridelake.sources.recordings import decoded_samples

STORED_ORDER = ("path", "position")

_MILLIS_PER_DAY = 86_400_000


def parse_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each element of the daily JSON files into a ``record`` of ``schema`` and its id."""
    records = explode_json_arrays(files, schema)
    return records.withColumns(
        {
            "activity_id": as_integer(col("record.activityId")),
            "record": col("record").dropFields("activityId"),
        }
    )


def parse_payloads(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``payload`` into a ``record`` of ``schema``, for rows that already have an id."""
    options = {"mode": "FAILFAST", "allowNonNumericNumbers": "false"}
    record = from_json("payload", schema, options)
    parsed = evaluate_once(df, "record", record).drop("payload")
    return parsed.withColumn("record", col("record").dropFields("activityId"))


def typed_activities(
    summaries: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Build one row per activity from parsed summaries."""
    return deduplicate_activities(typed_summaries(summaries, order), order)


def deduplicate_activities(
    summaries: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Keep the last typed summary per activity. Summaries with a null id collapse into one row."""
    latest = keep_last(summaries, ["activity_id"], order)
    return conform_to_schema(
        latest.withColumns(year_month(col("start_time_local"))),
        schemas.ACTIVITIES_SCHEMA,
    )


def typed_summaries(
    summaries: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Convert each summary to typed columns, keeping the ``order`` columns.

    A measure that is neither a number nor a numeric string fails the job. An invalid start time
    becomes null.
    """
    record = col("record")
    measures = [
        require_number(record[key], concat(lit(f"{key} in "), "path")).alias(column)
        for key, column in schemas.SUMMARY_MEASURES.items()
    ]
    return summaries.select(
        *order,
        "activity_id",
        "account_id",
        as_text(get_field(record["activityType"], "typeKey")).alias("activity_type"),
        parse_timestamp_ntz(as_text(record["startTimeLocal"])).alias(
            "start_time_local"
        ),
        parse_timestamp_ntz(as_text(record["startTimeGMT"])).alias("start_time_utc"),
        *measures,
    )


def typed_metrics(
    documents: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Build one row per activity and millisecond from detail documents. Values are not rescaled."""
    return deduplicate_metrics(chart_samples(documents, order), order)


def chart_samples(
    documents: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Explode documents into typed sample rows with the ``order`` columns and a ``sample_no``."""
    projected = _select_document_fields(
        documents.where(col("activity_id").isNotNull()), order
    )
    return _timed(pivot_by_descriptor(projected, schemas.DESCRIPTOR_COLUMNS))


def resolve_documents(documents: DataFrame) -> DataFrame:
    """Return each document with its metric indexes, ``unknown_keys`` and ``samples``.

    Resolving descriptors is expensive, so materialize this result when making multiple passes.
    """
    projected = _select_document_fields(documents, STORED_ORDER)
    with_unknown_keys = projected.withColumn(
        "unknown_keys", _unknown_descriptor_keys(col("descriptors.key"))
    )
    return resolve_descriptors(with_unknown_keys, schemas.DESCRIPTOR_COLUMNS)


def explode_resolved_samples(resolved: DataFrame) -> DataFrame:
    """Explode the output of :func:`resolve_documents` into the rows of :func:`chart_samples`."""
    documents_with_id = resolved.where(col("activity_id").isNotNull()).drop(
        "unknown_keys"
    )
    return _timed(
        explode_samples(documents_with_id, schemas.DESCRIPTOR_COLUMNS.values())
    )


def resolved_days() -> Column:
    """Return the distinct UTC epoch days of a resolved document's samples.

    A missing or invalid timestamp yields null rather than an error, since the document may never
    be written to the table.
    """

    def to_epoch_day(sample: Column) -> Column:
        millis = get(sample, col("timestamp")).try_cast("long")
        return floor(millis / _MILLIS_PER_DAY)

    return array_distinct(transform("samples", to_epoch_day))


def _select_document_fields(documents: DataFrame, order: Sequence[str]) -> DataFrame:
    descriptors = transform(
        "record.metricDescriptors",
        lambda entry: struct(
            as_text(entry.key).alias("key"), entry.metricsIndex.alias("index")
        ),
    )
    return documents.select(
        *order,
        "activity_id",
        descriptors.alias("descriptors"),
        col("record.activityDetailMetrics.metrics").alias("samples"),
    )


def _timed(samples: DataFrame) -> DataFrame:
    with_timestamp = samples.withColumn(
        "timestamp", from_epoch_millis(col("timestamp"))
    )
    return with_timestamp.withColumns(year_month(col("timestamp")))


def deduplicate_metrics(
    samples: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Keep the last chart sample per activity and millisecond."""
    return conform_to_schema(
        _deduplicate_samples(samples, [*order, "sample_no"]),
        schemas.ACTIVITY_METRICS_SCHEMA,
    )


def typed_fit_records(decoded: DataFrame, order: str = "path") -> DataFrame:
    """Build one row per activity and second from decoded recordings."""
    return deduplicate_fit_records(decoded_samples(decoded, order), order)


def deduplicate_fit_records(
    samples: DataFrame, order: str = "path", ties: Sequence[str] = ()
) -> DataFrame:
    """Keep the last device sample per activity and second, sorted by ``order``, then ``ties``."""
    return conform_to_schema(
        _deduplicate_samples(samples, [order, *ties]), schemas.FIT_RECORDS_SCHEMA
    )


def _deduplicate_samples(samples: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate in the table's sort order, so that the write can reuse the same shuffle.

    Duplicates of a sample come from the few records of one activity, so there is no key skew.
    """
    key_columns = ["year", "month", *schemas.SAMPLE_KEY]
    return keep_last(samples.repartitionByRange(*key_columns), key_columns, order)


def unknown_metric_keys(documents: DataFrame) -> DataFrame:
    """Return descriptor keys with no mapped column, such as new sensors, with document counts."""
    keys = transform("record.metricDescriptors.key", as_text)
    return count_unknown_keys(documents, _unknown_descriptor_keys(keys))


def count_unknown_keys(
    documents: DataFrame, unknown_keys: Column | str = "unknown_keys"
) -> DataFrame:
    """Count documents per activity for each key in the ``unknown_keys`` array."""
    return (
        documents.select("activity_id", explode(unknown_keys).alias("metric_key"))
        .dropna()
        .groupBy("activity_id", "metric_key")
        .agg(count("*").alias("document_count"))
    )


def _unknown_descriptor_keys(keys: Column) -> Column:
    return array_except(keys, lit(list(schemas.DESCRIPTOR_COLUMNS)))
