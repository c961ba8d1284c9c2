"""List and read large numbers of small files using the session's storage configuration.

Spark's ``binaryFile`` source lists directories and reads files on the executors, but holds all file
names on the driver. If the root resolves to mounted storage, anything beyond a few files is
therefore delegated to :mod:`stridelake.sources.mounted`. Otherwise files are loaded in bounded
batches, sized by the file counts that the storage reports. A single batch is used directly for both
listing and reading. Multiple batches are written to scratch space sequentially.

``binaryFile`` skips empty and hidden files, both of which are needed here. Empty files are
recovered from its file index. Hidden paths are searched for only when fewer files are listed than
expected. A hidden directory is loaded by explicit path, and a hidden file via a non-hidden copy.
"""

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched, chain, compress
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_replace,
    struct,
    substr,
    unix_millis,
)

from stridelake.filesystem import (
    children,
    copy_file,
    count_files,
    exists,
    glob,
    hadoop_path,
    is_file,
    mounted_path,
    qualify_path,
)
from stridelake.functions.paths import FILE_EXTENSIONS, account_day
from stridelake.operators.shape import empty_frame, report_frame
from stridelake.schemas import BINARY, LONG, RECORDINGS, STRING, struct_of
from stridelake.scratch import ScratchDirectory
from stridelake.session import session_defaults
from stridelake.sources.mounted import MountedFolder, PathExpander, list_names

# Empty files have a modification time of 0, since their size is enough to detect changes.
LISTING_SCHEMA = struct_of(path=STRING, size=LONG, modified_ms=LONG)

_CONTENT_SCHEMA = struct_of(path=STRING, content=BINARY)
# File and directory names that Spark skips during file discovery.
_HIDDEN_FILE_PATTERN = r"(_[^/=]*|\.[^/]*|[^/]*\._COPYING_)"
_HIDDEN_FOLDER_PATTERN = rf"(?!_metadata|_common_metadata){_HIDDEN_FILE_PATTERN}"
_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(//[^/]*)?"
_REQUESTS_AT_ONCE, _PLACES_PER_THREAD = 32, 256
# Spark lists up to this many paths without starting a job.
_FILE_COUNT_THRESHOLD = 32


class FileSource(NamedTuple):
    """A materialized listing (:data:`LISTING_SCHEMA`) and a loader for ``path`` and ``content``."""

    listing: DataFrame
    contents: Callable[[], DataFrame]


class FileTree:
    """Access files under a root by relative path. Results are valid while the scratch space exists.

    Contents read by tasks are materialized first. Otherwise Spark would estimate their size from
    the listing and might broadcast them. Set ``single_pass`` to skip materialization if the
    contents are scanned only once and are not on a join side that can be broadcast.
    """

    def __init__(
        self,
        root: str,
        scratch: ScratchDirectory,
        batch_files: int = 100_000,
        single_pass: bool = False,
    ):
        self._spark = scratch.spark
        self._scratch = scratch
        self._batch_files = batch_files
        self._single_pass = single_pass
        self._root = qualify_path(self._spark, root).removesuffix("/")
        mount = mounted_path(self._spark, root)
        self._mounted = MountedFolder(mount, scratch) if mount else None

    def category(self, category: str, whole: bool = False) -> FileSource:
        """Recursively list files with a category's extension in its directory for every account.

        Set ``whole`` when reading the entire category, so that each batch is read as it is listed.
        Opening the files by name later would send every path to the driver two more times.
        """

        def get_category_dirs(accounts: Iterable[str]) -> Iterator[str]:
            prefixes = chain([""], (f"accounts/{name}/" for name in accounts))
            return (f"{prefix}bronze/{category}" for prefix in prefixes)

        suffix = FILE_EXTENSIONS[category]
        if mounted_source := self._walked(
            lambda root: get_category_dirs(list_names(f"{root}/accounts")), suffix
        ):
            return mounted_source
        accounts = children(self._spark, self._address("accounts"))
        return self._in_batches(get_category_dirs(accounts), suffix, whole)

    def find(self, directories: Iterable[str] = ("",), suffix: str = "") -> FileSource:
        """Recursively list files ending in ``suffix``, ignoring missing directories."""
        paths = list(directories)
        return self._walked(lambda _: paths, suffix) or self._in_batches(paths, suffix)

    def open(self, paths: Iterable[str], missing_ok: bool = False) -> FileSource:
        """Open the given distinct paths. A missing file raises unless ``missing_ok`` is set."""
        batches = (
            self._opened(batch, missing_ok)
            for batch in batched(paths, self._batch_files)
        )
        first = next(batches, None)
        second = next(batches, None)
        if not second:
            return first or self._no_files()
        return self._gathered(chain([first, second], batches), with_contents=True)

    def open_rows(self, rows: DataFrame, missing_ok: bool = False) -> FileSource:
        """Like :meth:`open`, for the distinct ``path`` values in a DataFrame of any size."""
        if not self._mounted:
            return self.open(paths_in(rows), missing_ok)
        paths, count = self._scratch.measure(
            rows.select("path").distinct(), F.count("*")
        )
        if count <= _FILE_COUNT_THRESHOLD:
            return self.open(
                [row.path for row in paths.collect()] if count else [], missing_ok
            )
        return self._read_by_tasks(self._mounted.look_up(paths, missing_ok))

    def _walked(self, expand_paths: PathExpander, suffix: str) -> FileSource | None:
        if self._mounted and self._mounted.exceeds(expand_paths, _FILE_COUNT_THRESHOLD):
            return self._read_by_tasks(self._mounted.walk(expand_paths, suffix))
        return None

    def _read_by_tasks(self, listing: DataFrame) -> FileSource:
        def read_contents() -> DataFrame:
            df = self._mounted.read(listing)
            return df if self._single_pass else self._scratch.materialize(df)

        return FileSource(listing, read_contents)

    def _in_batches(
        self, directories: Iterable[str], suffix: str, whole: bool = False
    ) -> FileSource:
        batches = self._found(directories, suffix)
        first = next(batches, None)
        second = next(batches, None)
        if not second:
            return first or self._no_files()
        source = self._gathered(chain([first, second], batches), with_contents=whole)
        if whole:
            return source
        return FileSource(
            source.listing, lambda: self.open(paths_in(source.listing)).contents()
        )

    def _address(self, path: str) -> str:
        return f"{self._root}/{path}"

    def _no_files(self) -> FileSource:
        return FileSource(
            empty_frame(self._spark, LISTING_SCHEMA),
            lambda: empty_frame(self._spark, _CONTENT_SCHEMA),
        )

    def _ask[T](
        self, operation: Callable[[SparkSession, str], T], paths: Sequence[str]
    ) -> list[T]:
        """Apply a filesystem operation to each path using a thread pool."""

        def process_chunk(chunk: Sequence[str]) -> list[T]:
            return [operation(self._spark, self._address(path)) for path in chunk]

        with ThreadPoolExecutor(_REQUESTS_AT_ONCE) as pool:
            return list(
                chain(*pool.map(process_chunk, batched(paths, _PLACES_PER_THREAD)))
            )

    def _counted(self, paths: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Yield paths with their file counts, splitting directories that exceed the batch size."""
        for chunk in batched(paths, _REQUESTS_AT_ONCE * _PLACES_PER_THREAD):
            for path, count in zip(chunk, self._ask(count_files, chunk)):
                if count > self._batch_files:
                    names = children(self._spark, self._address(path))
                    yield from self._counted(
                        posixpath.join(path, name) for name in names
                    )
                elif count:
                    yield path, count

    def _batches(self, paths: Iterable[str]) -> Iterator[tuple[list[str], int]]:
        batch, total = [], 0
        for path, count in self._counted(paths):
            if total + count > self._batch_files:
                yield batch, total
                batch, total = [], 0
            batch.append(path)
            total += count
        if batch:
            yield batch, total

    def _found(self, paths: Iterable[str], suffix: str) -> Iterator[FileSource]:
        for batch, expected_count in self._batches(paths):
            source, count = self._load(batch, suffix)
            yield source
            if count < expected_count:
                yield from self._found(
                    chain.from_iterable(map(self._hidden_below, batch)), suffix
                )

    def _opened(self, paths: Sequence[str], missing_ok: bool) -> FileSource:
        try:
            return self._load(paths)[0]
        except AnalysisException as error:
            if not missing_ok or error.getCondition() != "PATH_NOT_FOUND":
                raise
        existing_paths = list(compress(paths, self._ask(is_file, paths)))
        return self._load(existing_paths)[0] if existing_paths else self._no_files()

    def _load(self, paths: Sequence[str], suffix: str = "") -> tuple[FileSource, int]:
        """Load one batch and return it with its file count before filtering by suffix."""
        hidden = {path for path in paths if self._is_hidden_file(path)}
        visible = [path for path in paths if path not in hidden]
        sources = [self._scanned(visible, suffix)] if visible else []
        sources += [self._copied(sorted(hidden), suffix)] if hidden else []
        listing, count, empty_count = self._scratch.measure(
            reduce(DataFrame.union, (source.listing for source in sources)),
            F.count("*"),
            count_if(col("size") == 0),
        )
        listing = listing.where(col("path").endswith(suffix))

        def read_contents() -> DataFrame:
            empty_files = (
                [listing.where("size = 0").select("path", lit(b""))]
                if empty_count
                else []
            )
            return reduce(
                DataFrame.union,
                [*(source.contents() for source in sources), *empty_files],
            )

        return FileSource(listing, read_contents), count

    def _scanned(self, paths: Sequence[str], suffix: str) -> FileSource:
        files = _binary_files(self._spark, map(self._address, paths))
        prefix_len = len(re.sub(_SCHEME_AND_HOST_PATTERN, "", self._root)) + 1
        path = substr(
            regexp_replace("path", _SCHEME_AND_HOST_PATTERN, ""), lit(prefix_len + 1)
        )
        # Size and mtime are captured before the read, so a change in between is detected later.
        non_empty = files.select(
            path.alias("path"),
            col("_metadata.file_size").alias("size"),
            unix_millis("_metadata.file_modification_time").alias("modified_ms"),
        )
        indexed = [
            (name[prefix_len:], 0, 0)
            for name in _get_input_files(files)
            if not _has_hidden_name(name)
        ]
        combined = non_empty.union(report_frame(self._spark, indexed, LISTING_SCHEMA))
        listing = combined.groupBy("path").agg(
            *(F.max(name).alias(name) for name in LISTING_SCHEMA.names[1:])
        )
        matching_files = files.where(col("_metadata.file_name").endswith(suffix))
        return FileSource(
            listing, lambda: matching_files.select(path.alias("path"), "content")
        )

    def _copied(self, paths: Sequence[str], suffix: str) -> FileSource:
        spark, listing_rows = self._spark, []
        for path in paths:
            filesystem, location = hadoop_path(spark, self._address(path))
            status = filesystem.getFileStatus(location)
            listing_rows.append(
                (
                    path,
                    status.getLen(),
                    status.getLen() and status.getModificationTime(),
                )
            )

        def read_contents() -> DataFrame:
            matching_paths = [
                path for path, size, _ in listing_rows if size and path.endswith(suffix)
            ]
            if not matching_paths:
                return empty_frame(spark, _CONTENT_SCHEMA)
            temp_dir = self._scratch.new_folder()
            temp_names = list(map(str, range(len(matching_paths))))
            for name, path in zip(temp_names, matching_paths):
                copy_file(spark, self._address(path), f"{temp_dir}/{name}")
            copies = _binary_files(spark, [temp_dir]).select(
                "_metadata.file_name", "content"
            )
            path_lookup = report_frame(
                spark,
                zip(temp_names, matching_paths),
                struct_of(file_name=STRING, path=STRING),
            )
            return copies.join(path_lookup, "file_name").select(_CONTENT_SCHEMA.names)

        return FileSource(
            report_frame(spark, listing_rows, LISTING_SCHEMA), read_contents
        )

    def _is_hidden_file(self, path: str) -> bool:
        return _has_hidden_name(path) and is_file(self._spark, self._address(path))

    def _hidden_below(self, directory: str) -> Iterator[str]:
        """Yield the outermost files and directories that Spark skips when loading ``directory``."""
        base_uri = self._address(directory).removesuffix("/")
        parent_glob = _escape_glob(base_uri)
        while _has_glob_match(self._spark, f"{parent_glob}/*"):
            for match in glob(self._spark, f"{parent_glob}/{{[_.]*,[!_.]*._COPYING_}}"):
                *parents, name = match[len(base_uri) + 1 :].split("/")
                if not any(
                    re.fullmatch(_HIDDEN_FOLDER_PATTERN, parent) for parent in parents
                ):
                    path = posixpath.join(directory, *parents, name)
                    if re.fullmatch(
                        _HIDDEN_FOLDER_PATTERN, name
                    ) or self._is_hidden_file(path):
                        yield path
            parent_glob += "/*"

    def _gathered(
        self, batches: Iterable[FileSource], with_contents: bool
    ) -> FileSource:
        listing_dir = self._scratch.new_folder()
        contents_dir = self._scratch.new_folder()
        for source in batches:
            source.listing.write.mode("append").parquet(listing_dir)
            if with_contents:
                source.contents().write.mode("append").parquet(contents_dir)
        return FileSource(
            self._spark.read.schema(LISTING_SCHEMA).parquet(listing_dir),
            lambda: self._spark.read.schema(_CONTENT_SCHEMA).parquet(contents_dir),
        )


def has_raw_files(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains a raw data directory."""
    return exists(spark, f"{root}/accounts") or exists(spark, f"{root}/bronze")


def paths_in(rows: DataFrame) -> Iterator[str]:
    """Iterate over the distinct ``path`` values, fetching one partition at a time."""
    return (row.path for row in rows.select("path").distinct().toLocalIterator())


def get_changed_files(listing: DataFrame, previous_listing: DataFrame) -> DataFrame:
    """Return new, modified and deleted files, with the previous row in the ``earlier`` column.

    Deleted files have a null size.
    """
    joined = listing.join(
        previous_listing.select("path", struct("*").alias("earlier")), "path", "full"
    )
    unchanged = [
        col(name).eqNullSafe(col("earlier")[name]) for name in LISTING_SCHEMA.names[1:]
    ]
    return joined.where(~(unchanged[0] & unchanged[1]))


def select_raw_files(contents: DataFrame, category: str) -> DataFrame:
    """Select ``path``, ``account_id``, ``day`` and ``content`` for a category's files."""
    content = col("content").cast("binary" if category == RECORDINGS else "string")
    with_account_day = contents.withColumns(account_day(col("path")))
    return with_account_day.select("path", "account_id", "day", content)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _has_hidden_name(path: str) -> bool:
    return bool(re.fullmatch(_HIDDEN_FILE_PATTERN, posixpath.basename(path)))


def _get_input_files(df: DataFrame) -> list[str]:
    """Return the ``inputFiles`` paths, fetched in one JVM call instead of one per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    uris = string_utils.join("  ", df._jdf.inputFiles()).split()
    return [unquote(re.sub(_SCHEME_AND_HOST_PATTERN, "", uri)) for uri in uris]


def _has_glob_match(spark: SparkSession, pattern: str) -> bool:
    filesystem, location = hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(location))


def _binary_files(spark: SparkSession, addresses: Iterable[str]) -> DataFrame:
    # Cap listing parallelism; by default Spark starts one task per input path.
    parallelism = spark.conf.get("spark.sql.shuffle.partitions")
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with session_defaults(spark, discovery_conf):
        escaped_paths = list(map(_escape_glob, addresses))
        return spark.read.load(escaped_paths, "binaryFile", recursiveFileLookup=True)
