"""Exact k-nearest-neighbour search within groups of any size.

Large groups are partitioned at quantiles, one axis at a time, into blocks that fit in a task. Each
point is searched against its own block first. The distance to its k-th neighbour gives a search
radius, and only the other blocks within that radius are searched in a second pass.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    first,
    get,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_json,
    transform,
)

from stridelake.operators.blocks import apply_to_blocks
from stridelake.operators.dedup import top_n_per_key
from stridelake.schemas import DOUBLE, INT, LONG, struct_of
from stridelake.scratch import materialize, create_result_scratch_dir

_QUANTILES = 256
_PASSES_OVER_AXES = 3
_DISTANCES_IN_MEMORY = 1 << 16
_RESULT_SCHEMA = struct_of(id=LONG, place=INT, neighbour_id=LONG, separation=DOUBLE)

Cuts = list[tuple[str, DataFrame]]


def nearest_neighbours(
    points: DataFrame,
    group_keys: Sequence[str],
    axes: Sequence[str],
    count: int,
    block_rows: int = 1024,
) -> DataFrame:
    """Return up to ``count`` nearest neighbours of each ``id`` within its group.

    The result has ``id``, the 1-based rank ``place``, ``neighbour_id`` and the Euclidean distance
    ``separation``.
    """
    points = points.select("id", to_json(struct(*group_keys)).alias("block"), *axes)
    # Duplicate points beyond the first count + 1 can skip the search: they all have the same
    # neighbours and are never selected as a neighbour themselves.
    location_keys = ["block", *axes]
    search_points = materialize(
        top_n_per_key(points, location_keys, ["id"], count + 1, "place")
    )
    colocated = search_points.where(col("place") <= count).withColumnRenamed(
        "id", "neighbour_id"
    )
    duplicate_matches = points.join(search_points, "id", "left_anti").join(
        colocated, location_keys
    )
    matches = _search_blocks(search_points.drop("place"), axes, count, block_rows)
    return matches.union(
        duplicate_matches.withColumn("separation", lit(0.0)).select(
            *_RESULT_SCHEMA.names
        )
    )


def _search_blocks(
    points: DataFrame, axes: Sequence[str], count: int, block_rows: int
) -> DataFrame:
    def search(df: DataFrame) -> DataFrame:
        matches = apply_to_blocks(
            df, ["block"], "id", partial(_find_nearest_in_block, count), _RESULT_SCHEMA
        )
        return matches.drop("block")

    partitioned, splits = _partition_into_blocks(points, axes, block_rows)
    local_matches = search(_with_search_roles(partitioned, seeks=True, resides=True))
    if not splits:
        return local_matches
    local_matches = materialize(local_matches)
    radii = local_matches.where(col("place") == count).select(
        "id", col("separation").alias("radius")
    )
    own_blocks = partitioned.select("id", col("block").alias("home"))
    is_other_block = col("block") != col("home")
    queries = (
        points.join(own_blocks, "id").where(is_other_block).join(radii, "id", "left")
    )
    for axis, bounds in splits:
        queries = _descend(queries, axis, bounds, coalesce("radius", lit(math.inf)))
    queries = _with_search_roles(
        queries.where(is_other_block).select(*partitioned.columns),
        seeks=True,
        resides=False,
    )
    cross_block_matches = search(
        queries.union(_with_search_roles(partitioned, seeks=False, resides=True))
    )
    nearest_first = ["separation", "neighbour_id"]
    return top_n_per_key(
        local_matches.union(cross_block_matches), ["id"], nearest_first, count, "place"
    )


def _with_search_roles(points: DataFrame, seeks: bool, resides: bool) -> DataFrame:
    return points.withColumns({"seeks": lit(seeks), "resides": lit(resides)})


def _partition_into_blocks(
    points: DataFrame, axes: Sequence[str], block_rows: int
) -> tuple[DataFrame, Cuts]:
    """Return the points assigned to their final blocks and the split boundaries of each step."""
    splits: Cuts = []
    scratch = create_result_scratch_dir(points.sparkSession, "blocks")
    fractions = [step / _QUANTILES for step in range(_QUANTILES)]
    for step, axis in enumerate(list(axes) * _PASSES_OVER_AXES):
        oversized_blocks = (
            points.groupBy("block").count().where(col("count") > block_rows)
        )
        oversized_blocks = scratch.materialize(oversized_blocks, slot="oversize")
        if oversized_blocks.isEmpty():
            break
        remaining_axes = len(axes) - step % len(axes)
        target_slices = ceil(F.pow(first("count") * 2 / block_rows, 1 / remaining_axes))
        num_slices = col("slices")
        bounds = transform(
            sequence(lit(1), num_slices - 1),
            lambda i: get("quantiles", (i * _QUANTILES / num_slices).cast("int")),
        )
        block_stats = (
            points.join(oversized_blocks, "block")
            .groupBy("block")
            .agg(
                least(target_slices, lit(_QUANTILES)).alias("slices"),
                percentile_approx(axis, fractions).alias("quantiles"),
            )
        )
        splits.append(
            (axis, materialize(block_stats.select("block", bounds.alias("bounds"))))
        )
        points = scratch.materialize(
            _descend(points, *splits[-1], reach=lit(0.0)), slot="points"
        )
    return points, splits


def _descend(
    points: DataFrame, axis: str, bounds: DataFrame, reach: Column
) -> DataFrame:
    """Assign each point of a split block to every child block within distance ``reach``."""

    def get_slice_index(value: Column) -> Column:
        return array_size(F.filter("bounds", lambda bound: bound < value))

    slices = sequence(
        get_slice_index(col(axis) - reach), get_slice_index(col(axis) + reach)
    )
    return (
        points.join(bounds, "block", "left")
        .withColumn("slice", explode_outer(slices))
        .withColumn("block", concat_ws("/", "block", "slice"))
        .select(*points.columns)
    )


def _find_nearest_in_block(
    count: int,
    id: np.ndarray,
    seeks: np.ndarray,
    resides: np.ndarray,
    **axes: np.ndarray
) -> dict[str, np.ndarray]:
    """Find each query point's nearest candidates in a block, breaking ties by lowest id.

    ``seeks`` flags the query points and ``resides`` flags the candidate neighbours.
    """
    query_rows = np.flatnonzero(seeks)
    candidate_ids = id[resides]
    top_indexes = np.zeros(
        (len(query_rows), min(count, len(candidate_ids))), dtype=np.int64
    )
    top_sq_dists = np.zeros(top_indexes.shape)
    batch_size = _DISTANCES_IN_MEMORY // (len(candidate_ids) + 1) + 1
    for start in range(0, len(query_rows), batch_size):
        batch = slice(start, start + batch_size)
        batch_rows = query_rows[batch]
        sq_dists = sum(
            (axis[batch_rows, None] - axis[resides]) ** 2 for axis in axes.values()
        )
        sq_dists[id[batch_rows, None] == candidate_ids] = np.inf
        for rank in range(top_indexes.shape[1]):
            nearest = np.arange(len(batch_rows)), sq_dists.argmin(axis=1)
            top_indexes[batch, rank], top_sq_dists[batch, rank] = (
                nearest[1],
                sq_dists[nearest],
            )
            sq_dists[nearest] = np.inf
    query_index, rank = np.nonzero(np.isfinite(top_sq_dists))
    return {
        "id": id[query_rows[query_index]],
        "place": rank + 1,
        "neighbour_id": candidate_ids[top_indexes[query_index, rank]],
        "separation": np.sqrt(top_sq_dists[query_index, rank]),
    }
