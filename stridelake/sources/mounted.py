"""Distributed file listing and reading for storage that is mounted on every executor.

Paths, sizes and contents stay in DataFrames, so driver load does not grow with the file count.
Directory traversal is iterative. Each task visits a bounded number of entries per starting path,
and unvisited paths are repartitioned for the next iteration, which spreads a large directory
across tasks.
"""

import math
import os
import posixpath
import stat
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.pandas.types import from_arrow_schema

from stridelake.scratch import ScratchDirectory

# A null size marks a path that has not been visited yet.
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_ms": pa.int64()}
)
_CONTENT_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})
_FEWEST_PER_TASK, _MOST_PER_TASK = 32, 10_000
_BYTES_PER_TASK, _BYTES_PER_BATCH = 32 << 20, 4 << 20

ListingEntry = tuple[str, int | None, int | None]
Batches = Iterator[pa.RecordBatch]
# Takes the mounted root and returns the relative starting paths. Runs inside a task.
PathExpander = Callable[[str], Iterable[str]]


class MountedFolder:
    """Lists and reads the files under a mounted ``root``.

    ``reach`` is the maximum number of entries visited per starting path in each iteration.
    """

    def __init__(self, root: str, scratch: ScratchDirectory, reach: int = 2_000):
        self._root = root
        self._scratch = scratch
        self._reach = reach

    def exceeds(self, expand_paths: PathExpander, limit: int) -> bool:
        """Check whether the number of starting paths or files exceeds ``limit``, stopping early."""
        start_paths = list(islice(expand_paths(self._root), limit + 1))
        entries = chain.from_iterable(
            _walk_path(self._root, "", self._reach, path) for path in start_paths
        )
        return len(start_paths) > limit or len(list(islice(entries, limit + 1))) > limit

    def walk(self, expand_paths: PathExpander, ending: str) -> DataFrame:
        """List files with the suffix ``ending`` at or under the starting paths, which need not exist."""
        root, listing_dfs = self._root, []
        seed_df = self._scratch.spark.range(1, numPartitions=1).select(
            lit("").alias("path")
        )
        entries_df = _entries(
            seed_df, lambda _: ((path, None, None) for path in expand_paths(root))
        )
        is_pending = col("size").isNull()
        while True:
            entries_df, num_pending = self._scratch.measure(
                entries_df, count_if(is_pending)
            )
            listing_dfs.append(entries_df.where(~is_pending))
            if not num_pending:
                return reduce(DataFrame.union, listing_dfs[1:] or listing_dfs)
            pending_df = self._dealt(entries_df.where(is_pending), num_pending)
            entries_df = _entries(
                pending_df, partial(_walk_path, root, ending, self._reach)
            )

    def look_up(self, paths_df: DataFrame, missing_ok: bool) -> DataFrame:
        """Return the listing entry for each ``path``. Missing files raise unless ``missing_ok``."""
        repartitioned_df = self._dealt(paths_df, paths_df.count())
        return self._scratch.materialize(
            _entries(repartitioned_df, partial(_list_file, self._root, missing_ok))
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Return each listed ``path`` with its ``content``. Files are re-read on every action."""
        num_paths, total_bytes = listing_df.agg(count("*"), F.sum("size")).first()
        repartitioned_df = self._dealt(listing_df, num_paths, total_bytes or 0)
        return repartitioned_df.mapInArrow(
            partial(_read_contents, self._root), from_arrow_schema(_CONTENT_SCHEMA)
        )

    def _dealt(
        self, paths_df: DataFrame, num_paths: int, total_bytes: int = 0
    ) -> DataFrame:
        num_cores = self._scratch.spark.sparkContext.defaultParallelism
        min_parallelism = min(num_paths / _FEWEST_PER_TASK, num_cores)
        num_tasks = max(
            1,
            min_parallelism,
            num_paths / _MOST_PER_TASK,
            total_bytes / _BYTES_PER_TASK,
        )
        # Round up to full waves: tasks take equally long, so one extra task would double the runtime.
        if num_tasks > num_cores:
            num_tasks = num_cores * math.ceil(num_tasks / num_cores)
        return paths_df.select("path").repartition(math.ceil(num_tasks), "path")


def list_names(directory: str) -> Iterator[str]:
    """Yield the entry names in a directory, if it exists, skipping Hadoop's hidden checksum files."""
    try:
        entries = os.scandir(directory)
    except (FileNotFoundError, NotADirectoryError):
        return
    with entries:
        names = (entry.name for entry in entries)
        yield from (
            name for name in names if not (name[0] == "." and name.endswith(".crc"))
        )


def _entries(
    paths_df: DataFrame, list_path: Callable[[str], Iterable[ListingEntry]]
) -> DataFrame:
    def list_entries(batches: Batches) -> Batches:
        for chunk in batched(
            chain.from_iterable(map(list_path, _iter_paths(batches))), _MOST_PER_TASK
        ):
            yield _to_record_batch(chunk, _LISTING_SCHEMA)

    return paths_df.mapInArrow(list_entries, from_arrow_schema(_LISTING_SCHEMA))


def _walk_path(
    root: str, ending: str, reach: int, place: str
) -> Iterator[ListingEntry]:
    def visit(path: str) -> Iterator[ListingEntry]:
        nonlocal reach
        reach -= 1
        if reach < 0:
            yield path, None, None
        elif file_stat := _stat_or_none(f"{root}/{path}"):
            if stat.S_ISDIR(file_stat.st_mode):
                for name in list_names(f"{root}/{path}"):
                    yield from visit(posixpath.join(path, name))
            elif path.endswith(ending):
                yield _to_listing_entry(path, file_stat)

    return visit(place)


def _list_file(root: str, missing_ok: bool, path: str) -> Iterator[ListingEntry]:
    is_under_root = {"", ".", ".."}.isdisjoint(path.split("/"))
    file_stat = _stat_or_none(f"{root}/{path}") if is_under_root else None
    if file_stat and not stat.S_ISDIR(file_stat.st_mode):
        yield _to_listing_entry(path, file_stat)
    elif not missing_ok:
        raise FileNotFoundError(f"there is no file {path} in {root}")


def _read_contents(root: str, batches: Batches) -> Batches:
    rows, batch_bytes = [], 0
    for path in _iter_paths(batches):
        with open(f"{root}/{path}", "rb", buffering=0) as file:
            content = file.read()
        rows.append((path, content))
        batch_bytes += len(path) + len(content)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield _to_record_batch(rows, _CONTENT_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield _to_record_batch(rows, _CONTENT_SCHEMA)


def _stat_or_none(path: str) -> os.stat_result | None:
    try:
        return os.stat(path)
    except (FileNotFoundError, NotADirectoryError):
        return None


def _to_listing_entry(path: str, file_stat: os.stat_result) -> ListingEntry:
    return (
        path,
        file_stat.st_size,
        file_stat.st_size and file_stat.st_mtime_ns // 1_000_000,
    )


def _iter_paths(batches: Batches) -> Iterator[str]:
    return chain.from_iterable(batch["path"].to_pylist() for batch in batches)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)
