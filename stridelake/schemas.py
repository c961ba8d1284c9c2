"""Explicit schemas for all inputs and tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
JSON = VariantType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The three raw data categories. Each value is the category's directory name.
SUMMARIES = "activities"
DETAILS = "activity_details"
RECORDINGS = "fit"
CATEGORIES = (SUMMARIES, DETAILS, RECORDINGS)

# Maps the numeric keys of an activity summary to column names.
SUMMARY_MEASURES = {
    "duration": "duration_sec",
    "distance": "distance_m",
    "averageHR": "avg_hr",
    "maxHR": "max_hr",
    "calories": "calories",
    "elevationGain": "elevation_gain_m",
    "elevationLoss": "elevation_loss_m",
    "startLatitude": "start_lat",
    "startLongitude": "start_lon",
}

# Maps the descriptor keys of a detail document to column names.
DESCRIPTOR_COLUMNS = {
    "directTimestamp": "timestamp",
    "sumDuration": "duration_sec",
    "sumElapsedDuration": "elapsed_duration_sec",
    "sumMovingDuration": "moving_duration_sec",
    "sumDistance": "distance_m",
    "sumAccumulatedPower": "accumulated_power_w",
    "directHeartRate": "heart_rate",
    "directSpeed": "speed_mps",
    "directGradeAdjustedSpeed": "grade_adjusted_speed_mps",
    "directVerticalSpeed": "vertical_speed_mps",
    "directPower": "power_w",
    "directDoubleCadence": "cadence_spm",
    "directRunCadence": "run_cadence_spm",
    "directBikeCadence": "bike_cadence_rpm",
    "directFractionalCadence": "fractional_cadence",
    "directStrideLength": "stride_length_cm",
    "directVerticalOscillation": "vertical_oscillation_cm",
    "directVerticalRatio": "vertical_ratio",
    "directGroundContactTime": "ground_contact_time_ms",
    "directGroundContactBalanceLeft": "ground_contact_balance_left",
    "directRespirationRate": "respiration_rate_brpm",
    "directBodyBattery": "body_battery",
    "directAvailableStamina": "available_stamina",
    "directPotentialStamina": "potential_stamina",
    "directPerformanceCondition": "performance_condition",
    "directCaloriesBurnRate": "calories_burn_rate",
    "directAirTemperature": "air_temperature_c",
    "directElevation": "elevation_m",
    "directLatitude": "position_lat",
    "directLongitude": "position_lon",
}
METRICS = tuple(
    column for column in DESCRIPTOR_COLUMNS.values() if column != "timestamp"
)

# The raw JSON fields used by the typed tables. The types of summary values vary between records,
# so they are read as variants and cast afterwards.
SUMMARY_JSON_SCHEMA = struct_of(
    activityId=JSON,
    activityType=JSON,
    startTimeLocal=JSON,
    startTimeGMT=JSON,
    **dict.fromkeys(SUMMARY_MEASURES, JSON),
)
ID_JSON_SCHEMA = struct_of(activityId=JSON)
_DESCRIPTORS_TYPE = ArrayType(struct_of(metricsIndex=LONG, key=JSON))
DESCRIPTORS_JSON_SCHEMA = struct_of(
    activityId=JSON, metricDescriptors=_DESCRIPTORS_TYPE
)
DETAIL_JSON_SCHEMA = struct_of(
    activityId=JSON,
    metricDescriptors=_DESCRIPTORS_TYPE,
    activityDetailMetrics=ArrayType(struct_of(metrics=ArrayType(DOUBLE))),
)

# Service logs, with at-least-once delivery. The first column orders the service's responses.
FEED_SCHEMA = struct_of(
    seq=LONG, account_id=LONG, fetched_at=TIMESTAMP_NTZ, payload=STRING
)
RESPONSES_SCHEMA = struct_of(
    response_id=LONG, activity_id=LONG, fetched_at=TIMESTAMP_NTZ, payload=STRING
)
DOWNLOADS_SCHEMA = struct_of(
    download_id=LONG, activity_id=LONG, fetched_at=TIMESTAMP_NTZ, content=BINARY
)

# Raw files stored in a table, one row per file.
JSON_FILES_SCHEMA = struct_of(
    path=STRING, account_id=LONG, modified_at=TIMESTAMP_NTZ, content=STRING
)
BINARY_FILES_SCHEMA = struct_of(
    path=STRING, account_id=LONG, modified_at=TIMESTAMP_NTZ, content=BINARY
)

# Raw tables. ``path`` and ``position`` order a record's duplicates. ``seq`` and ``fetched_at``
# identify its source log row, and are null for a record imported from a file. ``from_tree`` is true
# if that file is in the lake's directory tree, in which case the record tracks changes to the tree
# until an ingest takes ownership of it; otherwise it is null. ``landing`` is the sequence number of
# the write that added the record.
_RAW_RECORD_FIELDS = dict(
    account_id=LONG,
    day=DATE,
    activity_id=LONG,
    path=STRING,
    position=INT,
    seq=LONG,
    fetched_at=TIMESTAMP_NTZ,
)
RAW_JSON_SCHEMA = struct_of(
    **_RAW_RECORD_FIELDS, from_tree=BOOLEAN, landing=LONG, digest=STRING, payload=STRING
)
RAW_BINARY_SCHEMA = struct_of(
    **_RAW_RECORD_FIELDS, from_tree=BOOLEAN, landing=LONG, digest=STRING, content=BINARY
)
RAW_TABLE_SCHEMAS = {
    SUMMARIES: RAW_JSON_SCHEMA,
    DETAILS: RAW_JSON_SCHEMA,
    RECORDINGS: RAW_BINARY_SCHEMA,
}
ACCOUNT_DAY_KEY = ["account_id", "day"]
RAW_KEY = [*ACCOUNT_DAY_KEY, "activity_id"]

# Typed tables, in rebuild order.
ACTIVITIES_SCHEMA = struct_of(
    activity_id=LONG,
    activity_type=STRING,
    start_time_local=TIMESTAMP_NTZ,
    start_time_utc=TIMESTAMP_NTZ,
    **dict.fromkeys(SUMMARY_MEASURES.values(), DOUBLE),
    year=INT,
    month=INT,
    account_id=LONG,
)
FIT_RECORDS_SCHEMA = struct_of(
    activity_id=LONG,
    timestamp=TIMESTAMP_NTZ,
    heart_rate=INT,
    cadence=INT,
    speed=DOUBLE,
    power=INT,
    distance=DOUBLE,
    altitude=DOUBLE,
    position_lat=DOUBLE,
    position_lon=DOUBLE,
    year=INT,
    month=INT,
)
ACTIVITY_METRICS_SCHEMA = struct_of(
    activity_id=LONG,
    timestamp=TIMESTAMP_NTZ,
    **dict.fromkeys(METRICS, DOUBLE),
    year=INT,
    month=INT,
)
TYPED_TABLE_SCHEMAS = {
    "activities": ACTIVITIES_SCHEMA,
    "fit_records": FIT_RECORDS_SCHEMA,
    "activity_metrics": ACTIVITY_METRICS_SCHEMA,
}
SOURCE_CATEGORY_BY_TABLE = {
    "activities": SUMMARIES,
    "fit_records": RECORDINGS,
    "activity_metrics": DETAILS,
}
SAMPLE_KEY = ["activity_id", "timestamp"]

HEART_ZONES_SCHEMA = struct_of(
    zone_id=LONG, zone_name=STRING, low_bpm=INT, high_bpm=INT
)
