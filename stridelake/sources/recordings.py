"""Extract and decode recordings on the executors. Invalid files report a reason instead of raising."""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    lit,
    nullif,
    octet_length,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from stridelake.functions.geo import semicircles_to_degrees
from stridelake.functions.times import from_epoch_seconds, year_month
from stridelake.schemas import INT, LONG, STRING, struct_of
from stridelake.sources.fit_format import (
    MISSING,
    PIECE_BYTES,
    SAMPLE,
    DamagedRecording,
    is_bare,
    read_recording,
)

# The FIT epoch is 1989-12-31 00:00:00 UTC.
FIT_EPOCH_SECONDS = 631_065_600

_SECONDS_PER_DAY = 86_400
_SAMPLES_PER_SLICE = 4096
_SAMPLES_PER_BATCH = 200_000

# Exceptions the standard library can raise, depending on which part of an archive is corrupt.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_FILE_SCHEMA = struct_of(
    path=STRING, account_id=LONG, activity_id=LONG, size_bytes=LONG
)
_SLICE_SCHEMA = struct_of(
    reason=STRING,
    message_counts=MapType(INT, LONG),
    samples=ArrayType(struct_of(**dict.fromkeys(MISSING, LONG))),
)
_MEMBER_SCHEMA = struct_of(
    status=STRING, member_name=STRING, size_bytes=LONG, sha256=STRING
)


class ExtractionResult(NamedTuple):
    """The result of extracting a recording from a download: status, member name and the data read."""

    status: str
    name: str | None = None
    data: Any = None


class _SampleSlice(NamedTuple):
    file_index: int
    reason: str | None
    message_counts: list[tuple[int, int]]
    samples: np.ndarray


def extract_recording(
    content: bytes | None, read_fn: Callable[[BinaryIO], Any]
) -> ExtractionResult:
    """Apply ``read_fn`` to uncompressed FIT content, or to the first ``*.fit`` entry of a ZIP archive.

    The entry is decompressed as a stream and always read to the end so that its checksum is verified.
    """
    if content is None:
        return ExtractionResult("missing")
    if is_bare(content):
        return ExtractionResult("bare", data=read_fn(io.BytesIO(content)))
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for entry in archive.infolist():
                if entry.filename.lower().endswith(".fit"):
                    with archive.open(entry) as stream:
                        data = read_fn(stream)
                        while stream.read(PIECE_BYTES):
                            pass
                    return ExtractionResult("extracted", entry.filename, data)
    except _ARCHIVE_ERRORS:
        return ExtractionResult("bad_archive")
    return ExtractionResult("no_member")


def describe_members(archives_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the extraction ``status`` and the recording's name, size and SHA-256."""
    passthrough_schema = archives_df.drop("content").schema
    return archives_df.mapInArrow(
        _describe_batches, StructType([*passthrough_schema, *_MEMBER_SCHEMA])
    )


def decode_recordings(files_df: DataFrame) -> DataFrame:
    """Decode files from their ``path``, ``account_id``, ``activity_id`` and ``content`` columns.

    An invalid file produces one row with a failure ``reason``; even samples before the corruption
    are discarded. A valid file produces its raw ``samples`` in slices of bounded length,
    deduplicated by timestamp, keeping the last. The first slice carries the file's
    ``message_counts``, which are computed before deduplication.
    """
    with_size_df = files_df.withColumn(
        "size_bytes", octet_length("content").cast("long")
    )
    return with_size_df.select(*_FILE_SCHEMA.names, "content").mapInArrow(
        _decode_batches, StructType([*_FILE_SCHEMA, *_SLICE_SCHEMA])
    )


def get_invalid_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, each with the first applicable failure reason."""
    invalid_df = decoded_df.where(col("reason").isNotNull())
    return invalid_df.select("path", "account_id", "reason", "size_bytes")


def decoded_samples(decoded_df: DataFrame, source_col: str = "path") -> DataFrame:
    """Return one row per sample in physical units, keeping its recording's ``source_col`` column."""

    def get_field(name: str) -> Column:
        return nullif(col("sample")[name], lit(MISSING[name]))

    exploded_df = decoded_df.select(
        source_col, "activity_id", explode("samples").alias("sample")
    )
    return exploded_df.select(
        source_col,
        "activity_id",
        from_epoch_seconds(get_field("timestamp") + FIT_EPOCH_SECONDS).alias(
            "timestamp"
        ),
        get_field("heart_rate").cast("int").alias("heart_rate"),
        get_field("cadence").cast("int").alias("cadence"),
        (get_field("speed") / 1000).alias("speed"),
        get_field("power").cast("int").alias("power"),
        (get_field("distance") / 100).alias("distance"),
        (get_field("altitude") / 5 - 500).alias("altitude"),
        semicircles_to_degrees(get_field("position_lat")).alias("position_lat"),
        semicircles_to_degrees(get_field("position_lon")).alias("position_lon"),
    ).withColumns(year_month(col("timestamp")))


def sample_days() -> Column:
    """Return the distinct UTC days in a decoded slice as Unix epoch days, null for a missing timestamp."""

    def to_epoch_day(timestamp: Column) -> Column:
        epoch_seconds = when(
            timestamp != MISSING["timestamp"], timestamp + FIT_EPOCH_SECONDS
        )
        return floor(epoch_seconds / _SECONDS_PER_DAY)

    return array_distinct(transform("samples.timestamp", to_epoch_day))


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_types = [pa.string(), pa.string(), pa.int64(), pa.string()]
    for batch in batches:
        results = [
            extract_recording(content.as_py(), _compute_size_and_hash)
            for content in batch["content"]
        ]
        metadata_rows = [
            (status, name, *(data or (None, None))) for status, name, data in results
        ]
        output_batch = batch.drop_columns("content")
        for name, arrow_type, values in zip(
            _MEMBER_SCHEMA.names, arrow_types, zip(*metadata_rows)
        ):
            output_batch = output_batch.append_column(
                name, pa.array(values, arrow_type)
            )
        yield output_batch


def _compute_size_and_hash(stream: BinaryIO) -> tuple[int, str]:
    digest = hashlib.sha256()
    while chunk := stream.read(PIECE_BYTES):
        digest.update(chunk)
    return stream.tell(), digest.hexdigest()


def _read_deduplicated_samples(
    stream: BinaryIO,
) -> tuple[np.ndarray, Counter[int]] | None:
    """Return the last sample per timestamp and the message counts, or ``None`` for a corrupt recording."""

    def deduplicate(samples: np.ndarray) -> np.ndarray:
        timestamps = samples["timestamp"]
        if (timestamps[1:] > timestamps[:-1]).all():
            return samples
        _, reversed_indexes = np.unique(timestamps[::-1], return_index=True)
        return samples.take(len(samples) - 1 - reversed_indexes)

    chunks, counts = [], Counter()
    try:
        for samples, chunk_counts in read_recording(stream):
            chunks.append(deduplicate(samples))
            counts += chunk_counts
    except DamagedRecording:
        return None
    return (
        chunks[0] if len(chunks) == 1 else deduplicate(_concatenate_samples(chunks))
    ), counts


def _concatenate_samples(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate sample arrays as raw bytes. ``np.concatenate`` would match each one's fields by name."""
    return np.frombuffer(b"".join(chunk.tobytes() for chunk in chunks), SAMPLE)


def _decode_file(
    activity_id: int | None, content: bytes
) -> tuple[str | None, np.ndarray, Counter[int]]:
    empty_data = np.empty(0), Counter()
    if activity_id is None:
        return "bad_name", *empty_data
    result = extract_recording(content, _read_deduplicated_samples)
    if result.data:
        return None, *result.data
    return (
        "bad_recording" if result.status in ("bare", "extracted") else result.status
    ), *empty_data


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices, num_buffered = [], 0
        for index, activity_id in enumerate(batch["activity_id"].to_pylist()):
            reason, samples, counts = _decode_file(
                activity_id, batch["content"][index].as_py()
            )
            for offset in range(0, max(len(samples), 1), _SAMPLES_PER_SLICE):
                message_counts = [] if offset else list(counts.items())
                chunk = samples[offset : offset + _SAMPLES_PER_SLICE]
                slices.append(_SampleSlice(index, reason, message_counts, chunk))
                num_buffered += len(chunk)
                if num_buffered >= _SAMPLES_PER_BATCH:
                    yield _to_record_batch(batch, slices)
                    slices, num_buffered = [], 0
        if slices:
            yield _to_record_batch(batch, slices)


def _to_record_batch(
    files_batch: pa.RecordBatch, slices: list[_SampleSlice]
) -> pa.RecordBatch:
    file_indexes, reasons, counts, chunks = zip(*slices)
    samples = _concatenate_samples(chunks)
    fields = [samples[name].astype(np.int64) for name in MISSING]
    offsets = pa.array(np.cumsum([0, *map(len, chunks)]), pa.int32())
    columns = [
        *files_batch.select(_FILE_SCHEMA.names).take(list(file_indexes)).columns,
        pa.array(reasons, pa.string()),
        pa.array(counts, pa.map_(pa.int32(), pa.int64())),
        pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, list(MISSING))
        ),
    ]
    return pa.record_batch(columns, names=[*_FILE_SCHEMA.names, *_SLICE_SCHEMA.names])
