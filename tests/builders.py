"""Builders for small test inputs. All activities, accounts and recordings are synthetic."""

import io
import json
import struct
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake import schemas
from stridelake.sources.datasets import ServiceLogs
from tests.plain import FIT_EPOCH, FIT_FIELDS, crc16

NOON = datetime(2025, 1, 5, 12)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, filling missing keys with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples. ``schema`` is a StructType or a DDL string."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def summary(activity_id, start="2025-01-05 08:00:00", **fields):
    return {"activityId": activity_id, "startTimeLocal": start, **fields}


def make_detail_document(activity_id, keys, *samples):
    """Build a detail document from descriptor ``keys`` in index order or ``(key, index)`` pairs."""
    indexed_keys = [
        key if isinstance(key, tuple) else (key, i) for i, key in enumerate(keys)
    ]
    return {
        "activityId": activity_id,
        "metricDescriptors": [
            {"metricsIndex": index, "key": key} for key, index in indexed_keys
        ],
        "activityDetailMetrics": [{"metrics": list(sample)} for sample in samples],
    }


def as_payload(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def listing(seq, payload, account_id=1, after_sec=0):
    fetched_at = NOON + timedelta(seconds=after_sec)
    return dict(
        seq=seq,
        account_id=account_id,
        fetched_at=fetched_at,
        payload=as_payload(payload),
    )


def make_response(response_id, activity_id, payload, after_sec=0):
    fetched_at = NOON + timedelta(seconds=after_sec)
    values = response_id, activity_id, fetched_at, as_payload(payload)
    return dict(zip(schemas.RESPONSES_SCHEMA.names, values))


def make_download(download_id, activity_id, content):
    return dict(
        download_id=download_id,
        activity_id=activity_id,
        fetched_at=NOON,
        content=content,
    )


def logs(spark, summaries=(), responses=(), downloads=()):
    """Build service logs whose feed lists the given summaries in order for account 1."""
    feed = [listing(seq, payload) for seq, payload in enumerate(summaries)]
    return ServiceLogs(
        make_df(spark, schemas.FEED_SCHEMA, feed),
        make_df(spark, schemas.RESPONSES_SCHEMA, responses),
        make_df(spark, schemas.DOWNLOADS_SCHEMA, downloads),
    )


def make_raw_file(category, day, content, suffix=".json", account_id=1):
    """Build a row describing a raw file. List content is serialized as a JSON array."""
    year, month, day = day.split("-")
    path = f"accounts/{account_id}/bronze/{category}/year={year}/month={month}/day={day}{suffix}"
    content = json.dumps(content, indent=2) if isinstance(content, list) else content
    return dict(path=path, account_id=account_id, modified_at=NOON, content=content)


def local_path(location):
    return Path(location.removeprefix("file:"))


def write_raw_files(lake, *files):
    """Write :func:`make_raw_file` rows under the lake's file root and return the last path."""
    for file in files:
        target = local_path(lake.file_root) / file["path"]
        content = file["content"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode() if isinstance(content, str) else content)
    return target


def list_data_files(table):
    """Map each Parquet file's path, relative to the table root, to its modification time."""
    root = local_path(table.path)
    return {
        str(f.relative_to(root)): f.stat().st_mtime_ns for f in root.rglob("*.parquet")
    }


def to_fit_timestamp(time):
    return int((time - FIT_EPOCH).total_seconds())


def make_fit_definition(
    names, local_type=0, message_num=20, byte_order="<", dev_field_sizes=()
):
    """Build a FIT definition message for the named sample fields and optional developer fields."""
    fields = [
        (FIT_FIELDS[name][0], struct.calcsize(FIT_FIELDS[name][1]), 0) for name in names
    ]
    record_header = 0x40 | local_type | (0x20 if dev_field_sizes else 0)
    prefix = bytes([record_header, 0, byte_order == ">"]) + struct.pack(
        f"{byte_order}HB", message_num, len(fields)
    )
    dev_fields = [
        bytes([len(dev_field_sizes)]),
        *(bytes([3, size, 0]) for size in dev_field_sizes),
    ]
    return (
        prefix
        + b"".join(map(bytes, fields))
        + (b"".join(dev_fields) if dev_field_sizes else b"")
    )


def make_fit_message(values, record_header=0, byte_order="<"):
    struct_format = byte_order + "".join(FIT_FIELDS[name][1] for name in values)
    return bytes([record_header]) + struct.pack(struct_format, *values.values())


def make_fit_block(*messages, header_size=14):
    body = b"".join(messages)
    header = struct.pack("<BBHI4s", header_size, 16, 100, len(body), b".FIT")
    block = header.ljust(header_size, b"\0") + body
    return block + struct.pack("<H", crc16(block))


def make_recording(*heart_rates, start=NOON):
    """Build a FIT block with one heart rate sample per second."""
    samples = [
        make_fit_message(
            {"timestamp": to_fit_timestamp(start) + second, "heart_rate": heart_rate}
        )
        for second, heart_rate in enumerate(heart_rates)
    ]
    return make_fit_block(make_fit_definition(["timestamp", "heart_rate"]), *samples)


def make_archive(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as writer:
        for name, content in members.items():
            writer.writestr(name, content)
    return buffer.getvalue()
