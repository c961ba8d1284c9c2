"""Connected components by iterative graph contraction.

Each task finds the components of its local edges, every node is assigned to one leader, and the
edges between different leaders form the next, smaller graph. Leaders are chosen with a new hash
salt in each iteration, so even a long path shrinks by a constant fraction each time. See Bögeholz,
Brand and Todor, "In-database connected component analysis" (2020).
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from stridelake.operators.shape import empty_frame
from stridelake.schemas import LONG, struct_of
from stridelake.scratch import ScratchDirectory, materialize

_LEADERS_SCHEMA = struct_of(node=LONG, leader=LONG)
_EDGES_PER_TASK = 1_000_000
_BATCHES_IN_MEMORY = 200


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``leader`` for every endpoint of the edges ``(a, b)``.

    Ids are 64-bit integers. Nodes share a leader, itself a member of their component, if and only
    if a path connects them. Edges are coalesced to about ``edges_per_task`` per partition, since
    larger partitions need fewer iterations.
    """
    with ScratchDirectory(edges.sparkSession, "components") as scratch:
        leader_mappings: list[DataFrame] = []
        edges = scratch.materialize(edges.select("a", "b"), slot="edges")
        while edge_count := edges.count():
            coalesced = edges.coalesce(math.ceil(edge_count / edges_per_task))
            leader_mappings.append(
                scratch.materialize(
                    _choose_leaders(coalesced, salt=len(leader_mappings))
                )
            )
            edges = scratch.materialize(
                _contract_edges(edges, leader_mappings[-1]), slot="edges"
            )
        if not leader_mappings:
            return empty_frame(edges.sparkSession, _LEADERS_SCHEMA)

        components = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            components = leaders.join(
                components.toDF("leader", "final"), "leader", "left"
            ).select("node", coalesce("final", "leader").alias("leader"))
        return materialize(components)


def label_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``(node, weight)`` row with its component's minimum node id and total weight.

    These are added as ``group_id`` and ``group_size``. An isolated node forms its own group.
    """
    labelled = nodes.join(connected_components(edges, edges_per_task), "node", "left")
    labelled = labelled.withColumn("leader", coalesce("leader", "node"))
    groups = labelled.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.sum("weight").alias("group_size")
    )
    return labelled.join(groups, "leader").drop("leader")


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(salt), endpoint) for endpoint in "ab"}
    )
    candidates = ranked.mapInArrow(
        _find_local_leaders, "node long, leader long, rank long"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(leaders.toDF(endpoint, f"to_{endpoint}"), endpoint)
    cross_edges = edges.where(col("to_a") != col("to_b"))
    endpoints = least("to_a", "to_b").alias("a"), greatest("to_a", "to_b").alias("b")
    return cross_edges.select(*endpoints).distinct()


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through the locally buffered edges."""
    for buffered_batches in batched(batches, _BATCHES_IN_MEMORY):
        edges = pa.Table.from_batches(buffered_batches)
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([edges["rank_a"], edges["rank_b"]]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
        leader = np.arange(len(nodes))
        a, b = np.split(endpoints, 2)
        while (is_cross_edge := leader[a] != leader[b]).any():
            a = leader[a[is_cross_edge]]
            b = leader[b[is_cross_edge]]
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while (leader != leader[leader]).any():
                leader = leader[leader]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[leader], "rank": ranks[leader]}
        )
