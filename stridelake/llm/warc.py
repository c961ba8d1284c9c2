"""Write web pages as WARC 1.1 files and scan WARC files record by record.

Each record is a separate gzip member, as is standard for ``.warc.gz``. Tasks stream files through
PyArrow filesystems because Spark's binary file source loads a whole file into one row. Scans fall
back to that source, with its 2 GB file size limit, for storage that PyArrow cannot open.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from stridelake.filesystem import exists, hadoop_path
from stridelake.llm.arrays import split_batches
from stridelake.llm.corpus import text_or_empty
from stridelake.scratch import ScratchDirectory, materialize
from stridelake.sources.tree import FileTree

_GZIP_START = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_RECORD_START = b"WARC/"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 13
_HEADER_BYTES = 1 << 16
_RANGE_BYTES = 1 << 16
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)
RECORD_SCHEMA = from_arrow_schema(_RECORD_ARROW_SCHEMA)


class _Record(NamedTuple):
    offset: int
    length: int
    digest: str
    readable: bool | None
    record_id: str | None = None
    url: str | None = None


def write_warc(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write pages as WARC files in a new directory and return each ``file`` and its ``size``.

    Every ``(page_id, url, html)`` row becomes a ``resource`` record, including duplicates. A null
    URL or page is written as empty, other columns are ignored, and empty input produces no files.
    Files are renamed into place only when complete, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    date = f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hadoop_fs, output_path = hadoop_path(spark, output_dir)
    if hadoop_fs.exists(output_path):
        raise FileExistsError(f"{output_dir} exists already")
    hadoop_fs.mkdirs(output_path)
    uri = output_path.toUri().toASCIIString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "html")
        )
        members = (_build_gzip_member(date=date, **row) for row in rows)
        for file_index, first_member in enumerate(members):
            name = f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, None, 1 << 20) as stream:
                size = stream.write(first_member)
                while size < max_file_bytes and (member := next(members, None)):
                    size += stream.write(member)
            filesystem.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"file": [name], "size": [size]})

    df = pages.select(
        "page_id", text_or_empty("url"), text_or_empty("html").cast("binary")
    )
    return materialize(
        df.toDF("page_id", "url", "html").mapInArrow(
            write_partition, "file string, size long"
        )
    )


def scan_warc(
    spark: SparkSession, input_dir: str, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Recursively scan a directory into rows covering every byte of every file, even hidden files.

    Each row has ``file`` (relative to the directory), ``offset``, ``length``, the SHA-256
    ``digest`` of its stored bytes, ``readable``, ``record_id`` and ``url``. A ``.warc`` or
    ``.warc.gz`` file produces one row per record. Corruption never fails the scan: the bytes up to
    the next valid record become one unreadable row. Other files are split into 64 KiB ranges, and
    an empty file produces one empty range; ``readable`` is null in both cases. Raises
    ``FileNotFoundError`` if the directory is missing.
    """
    if not exists(spark, input_dir):
        raise FileNotFoundError(f"{input_dir} does not exist")
    files = FileTree(input_dir, scratch or ScratchDirectory(spark, "warc")).find()
    uri = hadoop_path(spark, input_dir)[1].toUri().toASCIIString()
    try:
        fs.FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException):
        return files.contents().mapInArrow(_scan_contents, RECORD_SCHEMA)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = files.listing.select("path").repartition(num_partitions)
    return paths.mapInArrow(partial(_scan_streams, uri), RECORD_SCHEMA)


def _scan_streams(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(
            filesystem.open_input_file(f"{root}/{path}"), 1 << 20
        ) as stream:
            yield from _scan_file(path, stream)


def _scan_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in chain.from_iterable(zip(*batch.columns) for batch in batches):
        yield from _scan_file(path.as_py(), pa.BufferReader(content.as_buffer()))


def _scan_file(path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    size = stream.seek(0, io.SEEK_END)
    if size and path.lower().endswith(".warc.gz"):
        records = _iter_records(stream, size, _GZIP_START, _read_gzip_record)
    elif size and path.lower().endswith(".warc"):
        records = _iter_records(stream, size, _RECORD_START, _read_plain_record)
    else:
        starts = range(0, max(size, 1), _RANGE_BYTES)
        records = (
            _record_from_byte_range(
                stream, start, min(start + _RANGE_BYTES, size), None
            )
            for start in starts
        )
    for batch in batched(records, 10_000):
        yield pa.record_batch(
            [[path] * len(batch), *zip(*batch)], schema=_RECORD_ARROW_SCHEMA
        )


def _build_gzip_member(page_id: int | None, url: str, html: bytes, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    target_uri = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = f"WARC/1.1\r\n{header}\r\n".encode() + html + b"\r\n\r\n"
    return zlib.compress(record, level=1, wbits=_GZIP_FORMAT)


def _iter_records(
    stream: BinaryIO,
    size: int,
    marker: bytes,
    read_record: Callable[[BinaryIO, int], _Record | None],
) -> Iterator[_Record]:
    offset = 0
    while offset < size:
        record = read_record(stream, offset)
        if not record:
            valid_offsets = (
                pos
                for pos in _find_marker_offsets(marker, stream, offset + 1)
                if read_record(stream, pos)
            )
            record = _record_from_byte_range(
                stream, offset, next(valid_offsets, size), False
            )
        yield record
        offset += record.length


def _read_gzip_record(stream: BinaryIO, offset: int) -> _Record | None:
    """Read the gzipped record at ``offset``. Return None if truncated, corrupt or not WARC."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    digest = hashlib.sha256()
    head = b""
    length = 0
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            return None
        try:
            head += decompressor.decompress(chunk)[: _HEADER_BYTES - len(head)]
        except zlib.error:
            return None
        bytes_consumed = len(chunk) - len(decompressor.unused_data)
        digest.update(chunk[:bytes_consumed])
        length += bytes_consumed
    if not head.startswith(_RECORD_START):
        return None
    return _Record(
        offset,
        length,
        digest.hexdigest(),
        True,
        *_get_record_id_and_url(_parse_headers(head)),
    )


def _read_plain_record(stream: BinaryIO, offset: int) -> _Record | None:
    """Read the uncompressed record at ``offset``.

    Return None if it is malformed or does not match its declared length or optional SHA-1 digest.
    """
    size = stream.seek(0, io.SEEK_END)
    stream.seek(offset)
    header, terminator, _ = stream.read(_HEADER_BYTES).partition(_HEADER_TERMINATOR)
    fields = _parse_headers(header)
    length_match = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
    if not (header.startswith(_RECORD_START) and terminator and length_match):
        return None
    start = offset + len(header + terminator)
    if (end := start + int(length_match[0])) > size:
        return None
    digest = hashlib.sha256(header + terminator)
    block_digest = hashlib.sha1()
    for chunk in _read_chunks(stream, start, end):
        digest.update(chunk)
        block_digest.update(chunk)
    algorithm, _, declared_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    encoded_digests = (
        block_digest.hexdigest(),
        base64.b32encode(block_digest.digest()).decode().lower(),
    )
    if stream.read(len(terminator)) != terminator or (
        algorithm == "sha1" and declared_digest not in encoded_digests
    ):
        return None
    digest.update(terminator)
    return _Record(
        offset,
        end + len(terminator) - offset,
        digest.hexdigest(),
        True,
        *_get_record_id_and_url(fields),
    )


def _parse_headers(head: bytes) -> dict[str, str]:
    lines = head.partition(_HEADER_TERMINATOR)[0].decode(errors="replace").split("\r\n")
    return {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }


def _get_record_id_and_url(fields: dict[str, str]) -> tuple[str | None, str | None]:
    return fields.get("warc-record-id"), fields.get("warc-target-uri")


def _find_marker_offsets(marker: bytes, stream: BinaryIO, offset: int) -> Iterator[int]:
    for position in count(offset, _CHUNK_BYTES):
        stream.seek(position)
        chunk = stream.read(_CHUNK_BYTES + len(marker) - 1)
        yield from (position + match.start() for match in re.finditer(marker, chunk))
        if len(chunk) <= _CHUNK_BYTES:
            return


def _read_chunks(stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    stream.seek(start)
    return (
        stream.read(min(_CHUNK_BYTES, end - pos))
        for pos in range(start, end, _CHUNK_BYTES)
    )


def _record_from_byte_range(
    stream: BinaryIO, start: int, end: int, readable: bool | None
) -> _Record:
    digest = hashlib.sha256()
    for chunk in _read_chunks(stream, start, end):
        digest.update(chunk)
    return _Record(start, end - start, digest.hexdigest(), readable)
