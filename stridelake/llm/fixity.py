"""Audit replicas of a WARC collection with Merkle trees.

Each replica is scanned once, in place, to build a persisted tree: records are hashed into blocks by
file offset, blocks into regions, regions into files, files into hash buckets (``shelf``) and buckets
into one root. Trees are compared top-down. Only buckets that differ are read, and only the children
of differing nodes are joined. All files are included, regardless of name or format.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stridelake.filesystem import exists
from stridelake.llm.warc import RECORD_SCHEMA, scan_warc
from stridelake.operators.joins import broadcast_if_small
from stridelake.schemas import LONG, STRING, struct_of
from stridelake.scratch import ScratchDirectory, materialize
from stridelake.sources.partitioned import Partition, PartitionedTable

# A node at depth d is identified by the first d + 1 of these columns.
_ADDRESS_COLUMNS = ("root", "shelf", "file_key", "region", "block", "offset")
_FILES = _ADDRESS_COLUMNS.index("file_key")
_LEAVES = len(_ADDRESS_COLUMNS) - 1


class _ShelfTable(PartitionedTable):
    levels = ("shelf",)

    def _level_values(self) -> list[Column]:
        return [col("shelf")]


@dataclass(frozen=True)
class MerkleTree:
    """A tree stored as one table per depth, partitioned by ``shelf`` from the file level down.

    Trees are comparable only if they were built with the same parameters.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        replica_path: str,
        output_path: str,
        block_bytes: int = 1 << 16,
        fan_out: int = 256,
    ) -> Self:
        """Hash the files under ``replica_path`` into a tree. ``output_path`` must not exist."""
        if exists(spark, output_path):
            raise FileExistsError(f"{output_path} exists already")
        tree = cls(spark, output_path)
        address = {
            "root": lit(0),
            "shelf": pmod(xxhash64("file"), lit(fan_out)),
            "file_key": xxhash64("file"),
            "region": expr(f"offset div {block_bytes * fan_out}"),
            "block": expr(f"offset div {block_bytes}"),
        }
        with ScratchDirectory(spark, "replica") as scratch:
            tree._shelved(_LEAVES).append(
                scan_warc(spark, replica_path, scratch).withColumns(address)
            )
        for depth in reversed(range(_LEAVES)):
            child = struct(col(_ADDRESS_COLUMNS[depth + 1]).alias("place"), "digest")
            digest = sha2(to_json(sort_array(collect_list(child))), 256).alias("digest")
            parents = (
                tree.nodes(depth + 1)
                .groupBy(*_ADDRESS_COLUMNS[: depth + 1])
                .agg(digest)
            )
            if depth >= _FILES:
                tree._shelved(depth).append(parents)
            else:
                parents.write.parquet(tree._path(depth))
        return tree

    def nodes(
        self, depth: int, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the address and ``digest`` of each node at ``depth``.

        From the file level down, ``partitions`` optionally restricts the read. Leaves also include
        their record's columns.
        """
        if depth >= _FILES:
            return self._shelved(depth).read(partitions)
        return self.spark.read.parquet(self._path(depth))

    def root(self) -> str | None:
        """Return the replica's root digest, or ``None`` if it has no files."""
        return next((row.digest for row in self.nodes(0).collect()), None)

    def _shelved(self, depth: int) -> _ShelfTable:
        address_schema = struct_of(
            **dict.fromkeys(_ADDRESS_COLUMNS[: min(depth + 1, _LEAVES)], LONG)
        )
        schema = StructType(
            [
                *address_schema,
                *(RECORD_SCHEMA if depth == _LEAVES else struct_of(digest=STRING)),
            ]
        )
        return _ShelfTable(self.spark, self._path(depth), schema)

    def _path(self, depth: int) -> str:
        return f"{self.folder}/depth-{depth}"


def diff_trees(
    left: MerkleTree, right: MerkleTree, scratch: ScratchDirectory
) -> list[DataFrame]:
    """Return the differing addresses at each depth, with their ``left`` and ``right`` nodes.

    Partitions with no differences are pruned from the read.
    """
    diffs: list[DataFrame] = []
    partitions = None
    for depth in range(_LEAVES + 1):
        if depth == _FILES:
            partitions = [
                (str(row.shelf),) for row in diffs[-1].select("shelf").collect()
            ]
        join_keys = list(_ADDRESS_COLUMNS[: depth + 1])
        sides = [
            tree.nodes(depth, partitions).select(*join_keys, struct("*").alias(side))
            for side, tree in (("left", left), ("right", right))
        ]
        if diffs and diffs[-1].isEmpty():
            sides = [side.limit(0) for side in sides]
        elif diffs:
            parents = broadcast_if_small(diffs[-1].select(join_keys[:-1]))
            sides = [side.join(parents, join_keys[:-1], "left_semi") for side in sides]
        joined = sides[0].join(sides[1], join_keys, "full")
        is_mismatch = ~col("left.digest").eqNullSafe(col("right.digest"))
        diffs.append(scratch.materialize(joined.where(is_mismatch)))
    return diffs


def locate_corruption(left: MerkleTree, right: MerkleTree) -> DataFrame:
    """Return one row per ``file`` and ``offset`` where replicas differ; none if their roots match.

    ``left_state`` and ``right_state`` are ``sound``, ``corrupt`` (no readable record), ``missing``
    (no record starts at that offset) or ``shifted`` (the other side's record is at a different
    offset in the file). If both sides are ``sound``, they hold different versions. Byte ranges of
    non-WARC files are ``opaque``, since they cannot be validated on their own. Each row also has
    both digests and the record's ``record_id``, ``url`` and ``length``, taken from a readable side
    or, failing that, the longer one.
    """
    with ScratchDirectory(left.spark, "fixity") as scratch:
        leaves = diff_trees(left, right, scratch)[-1]
        report = leaves.withColumn(
            "record",
            coalesce(
                when(col("left.readable"), col("left")),
                when(col("right.readable"), col("right")),
                when(col("right.length") > col("left.length"), col("right")),
                "left",
                "right",
            ),
        ).withColumn("digest", col("record.digest"))
        for side in ("left", "right"):
            side_digests = leaves.select(
                "file_key", f"{side}.digest", lit(True).alias(f"{side}_has_it")
            )
            report = report.join(
                side_digests.distinct(), ["file_key", "digest"], "left"
            )
        return materialize(
            report.select(
                *(
                    f"record.{name}"
                    for name in ("file", "offset", "length", "record_id", "url")
                ),
                *(_state(side).alias(f"{side}_state") for side in ("left", "right")),
                *(
                    col(f"{side}.digest").alias(f"{side}_digest")
                    for side in ("left", "right")
                ),
            )
        )


def audit_replicas(spark: SparkSession, left_path: str, right_path: str) -> DataFrame:
    """Build Merkle trees for two directories and compare them with :func:`locate_corruption`.

    Two empty directories are considered equal and produce no rows.
    """
    with ScratchDirectory(spark, "trees") as scratch:
        return locate_corruption(
            MerkleTree.build(spark, left_path, f"{scratch.path}/left"),
            MerkleTree.build(spark, right_path, f"{scratch.path}/right"),
        )


def _state(side: str) -> Column:
    matches_record = col(f"{side}.digest") == col("record.digest")
    is_emptied = (col(f"{side}.length") == 0) & ~matches_record
    return (
        when(matches_record & col(f"{side}.readable"), "sound")
        .when(col(f"{side}_has_it") & col("record.readable"), "shifted")
        .when(col(side).isNull() | is_emptied, "missing")
        .when(col(f"{side}.readable").isNull(), "opaque")
        .when(col(f"{side}.readable"), "sound")
        .otherwise("corrupt")
    )
