"""Hadoop filesystem helpers for operations that Spark's readers and writers do not provide."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = jvm_path.getFileSystem(_hadoop_conf(spark))
    return filesystem, filesystem.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as resolved by the session."""
    return hadoop_path(spark, path)[1].toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return a directory's local path, or None unless it resolves entirely to one local directory."""
    filesystem, jvm_path = hadoop_path(spark, path)
    scheme = jvm_path.toUri().getScheme()
    if scheme not in ("file", "viewfs") or not filesystem.exists(jvm_path):
        return None
    if scheme == "viewfs":
        mount_paths = (
            mount.getMountedOnPath().toUri().getPath()
            for mount in filesystem.getMountPoints()
        )
        prefix = f"{jvm_path.toUri().getPath().removesuffix('/')}/"
        if any(mount_path.startswith(prefix) for mount_path in mount_paths):
            return None
    resolved_uri = filesystem.resolvePath(jvm_path).toUri()
    return resolved_uri.getPath() if resolved_uri.getScheme() == "file" else None


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List paths matching a glob. Intended for small listings such as partition directories."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in filesystem.globStatus(jvm_path) or []
    ]


def children(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield a directory's entry names from a paginated listing, or nothing if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, directory)
    if filesystem.exists(jvm_path):
        entries = filesystem.listStatusIterator(jvm_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files at or under a path."""
    filesystem, jvm_path = hadoop_path(spark, path)
    if not filesystem.exists(jvm_path):
        return 0
    return filesystem.getContentSummary(jvm_path).getFileCount()


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map file name to size in bytes for files matching a glob within a single directory."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return {
        s.getPath().getName(): s.getLen() for s in filesystem.globStatus(jvm_path) or []
    }


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.isFile(jvm_path)


def find_last_sequence_number(
    spark: SparkSession, build_path: Callable[[int], str]
) -> int:
    """Return the highest sequence number whose path exists, or 0 if there is none.

    Uses exponential search to avoid a directory listing. Paths must be numbered from 1 without gaps.
    """
    upper_bound = 1
    while exists(spark, build_path(upper_bound)):
        upper_bound *= 2
    candidates = range(upper_bound // 2 + 1, upper_bound)
    return upper_bound // 2 + bisect_left(
        candidates, True, key=lambda n: not exists(spark, build_path(n))
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.createNewFile(jvm_path)


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON file, failing if it already exists."""
    filesystem, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.suffix(f".{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if filesystem.exists(jvm_path) or not filesystem.rename(temp_path, jvm_path):
        raise FileExistsError(f"another writer has published {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`publish_json`."""
    filesystem, jvm_path = hadoop_path(spark, path)
    stream = filesystem.open(jvm_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file within or across filesystems."""
    copy_args = *hadoop_path(spark, source), *hadoop_path(spark, target)
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, _hadoop_conf(spark)
    )


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move a table's directories and data files into another table.

    A directory that does not yet exist in the target is moved with a single rename.
    """
    filesystem, jvm_path = hadoop_path(spark, source)

    def merge_directory(source_dir: Any, target_dir: Any) -> None:
        for entry in filesystem.listStatus(source_dir):
            source_path = entry.getPath()
            if (name := source_path.getName()).startswith("_"):
                continue
            target_path = target_dir.suffix(f"/{name}")
            if entry.isDirectory() and filesystem.exists(target_path):
                merge_directory(source_path, target_path)
            elif not filesystem.rename(source_path, target_path):
                raise OSError(f"cannot move {source_path} to {target_path}")

    merge_directory(jvm_path, hadoop_path(spark, target)[1])


def _hadoop_conf(spark: SparkSession) -> Any:
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()
