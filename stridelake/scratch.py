"""Scratch directories on storage shared by all executors.

Intermediate results are materialized there as Parquet. Unlike cached blocks, they survive executor
loss, and reading them back gives the optimizer accurate size statistics and enables column pruning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stridelake.filesystem import hadoop_path
from stridelake.session import session_defaults

_WRITE_SETTINGS = {
    # Once a result is written, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several off-heap copies of each batch exist as it passes between the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_RESULTS_FOLDER = "spark.stridelake.resultsFolder"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


class ScratchDirectory:
    """A unique temporary directory, deleted when its ``with`` block or the application exits.

    It is created under ``parent_dir``, which defaults to the session's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, label: str, parent_dir: str | None = None):
        self._filesystem, self._folder = hadoop_path(
            spark,
            f"{parent_dir or _get_checkpoint_dir(spark)}/stridelake-{label}-{uuid.uuid4().hex}",
        )
        self._filesystem.mkdirs(self._folder)
        self._filesystem.deleteOnExit(self._folder)
        self._slots: dict[str, str] = {}
        self.spark = spark
        self.path: str = self._folder.toString()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._filesystem.delete(self._folder, True)
        self._filesystem.cancelDeleteOnExit(self._folder)

    def new_folder(self) -> str:
        """Return an unused path under this directory."""
        return f"{self.path}/{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame, slot: str | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage.

        In a loop, pass a ``slot`` name: the slot's previous result is deleted once this write succeeds.
        """
        spark = df.sparkSession
        output_path = self.new_folder()
        with session_defaults(spark, _WRITE_SETTINGS):
            df.write.parquet(output_path)
        if slot in self._slots:
            self._filesystem.delete(hadoop_path(spark, self._slots[slot])[1], True)
        if slot:
            self._slots[slot] = output_path
        return spark.read.schema(df.schema).parquet(output_path)

    def measure(self, df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
        """Materialize ``df`` and return it, followed by the aggregates observed during the write."""
        observation = Observation()
        names = [f"figure_{index}" for index in range(len(aggregates))]
        metrics = [aggregate.alias(name) for aggregate, name in zip(aggregates, names)]
        return self.materialize(df.observe(observation, *metrics)), *map(
            observation.get.get, names
        )


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run independent jobs concurrently to use cores that would otherwise be idle.

    Jobs inherit the caller's job group. Once all have finished, the error of the first failed job
    in submission order is raised.
    """
    # Settings are session-wide. Apply them here so that a finished job can't unset them for the rest.
    with session_defaults(spark, _WRITE_SETTINGS), ThreadPoolExecutor(
        len(jobs)
    ) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


@contextmanager
def results_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data backing results of reports and operators called in the block.

    Long-running sessions should write or collect each result inside such a block. A scope covers
    the whole session, so give each thread its own session. Nested scopes have no effect.
    """
    with ScratchDirectory(spark, "scope") as scope, session_defaults(
        spark, {_RESULTS_FOLDER: scope.path}
    ):
        yield


def create_result_scratch_dir(spark: SparkSession, label: str) -> ScratchDirectory:
    """Create a scratch directory to back a returned DataFrame.

    It is deleted when the active :func:`results_scope` exits, or with the application if there is none.
    """
    return ScratchDirectory(spark, label, spark.conf.get(_RESULTS_FOLDER, None))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a directory created by :func:`create_result_scratch_dir`."""
    return create_result_scratch_dir(df.sparkSession, "rows").materialize(df)
