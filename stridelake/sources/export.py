"""Export a table of files to a directory tree.

Spark's writers don't support custom file names, so tasks write through PyArrow and the target must
be a filesystem that PyArrow supports. None of the jobs that maintain a lake depend on this module.
"""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridelake.filesystem import hadoop_path


def write_tree(files_df: DataFrame, root: str) -> int:
    """Write each row's ``content`` to its ``path`` under ``root`` and return the number of files.

    Each file is written under a temporary name and then renamed, so task failures and retries are safe.
    """
    spark = files_df.sparkSession
    uri = hadoop_path(spark, root)[1].toUri().toASCIIString()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), temp_suffix = (
            fs.FileSystem.from_uri(uri),
            f".{uuid.uuid4().hex}.tmp",
        )
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if posixpath.isabs(path) or ".." in path.split("/"):
                    raise ValueError(f"path leads out of the tree: {path}")
                output_path = f"{base_path}/{path}"
                filesystem.create_dir(posixpath.dirname(output_path))
                with filesystem.open_output_stream(output_path + temp_suffix) as sink:
                    sink.write(content.as_buffer())
                filesystem.move(output_path + temp_suffix, output_path)
            yield batch.select(["path"])

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = files_df.select(
        "path", col("content").cast("binary")
    ).repartition(num_partitions, "path")
    return repartitioned_df.mapInArrow(write_batches, "path string").count()
