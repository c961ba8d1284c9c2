"""GPS track geometry. A point is a sample with a timestamp, latitude and longitude."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    zeroifnull,
)

from stridelake.analytics.timeline import TIME_ORDER, Timeline
from stridelake.functions.geo import great_circle_m
from stridelake.functions.numbers import total
from stridelake.operators.blocks import map_block_batches
from stridelake.operators.ordered import lead_value, lag_value
from stridelake.schemas import SAMPLE_KEY
from stridelake.scratch import create_result_scratch_dir

_POSITION_COLUMNS = ["position_lat", "position_lon"]


def track_geometry(
    timeline: Timeline, loop_length_m: float = 1000, loop_gap_m: float = 200
) -> DataFrame:
    """Compute each track's length and bounding box, and flag loops that end near their start."""
    points = timeline.having(*_POSITION_COLUMNS).chunked()
    lagged_points = TIME_ORDER.scan(
        points, **{f"{name}_before": lag_value(name) for name in _POSITION_COLUMNS}
    )
    length = total(_distance_to("before"))
    endpoint_coords = [
        agg_func(name, "second")
        for agg_func in (min_by, max_by)
        for name in _POSITION_COLUMNS
    ]
    return lagged_points.groupBy("activity_id").agg(
        count("*").alias("point_count"),
        length.alias("length_m"),
        F.min("position_lat").alias("min_lat"),
        F.max("position_lat").alias("max_lat"),
        F.min("position_lon").alias("min_lon"),
        F.max("position_lon").alias("max_lon"),
        (
            (length >= loop_length_m) & (great_circle_m(*endpoint_coords) <= loop_gap_m)
        ).alias("is_loop"),
    )


def position_spikes(timeline: Timeline, limit_mps: float = 50) -> DataFrame:
    """Find outlier points whose incoming and outgoing speeds both exceed ``limit_mps``."""
    neighbour_values = {
        f"{name}_{side}": offset_func(name)
        for name in (*_POSITION_COLUMNS, "second")
        for side, offset_func in (("before", lag_value), ("after", lead_value))
    }

    def speed(side: str) -> Column:
        return try_divide(
            _distance_to(side), F.abs(col("second") - col(f"second_{side}"))
        )

    return (
        TIME_ORDER.scan(
            timeline.having(*_POSITION_COLUMNS).chunked(), **neighbour_values
        )
        .withColumns({"speed_in_mps": speed("before"), "speed_out_mps": speed("after")})
        .where((col("speed_in_mps") > limit_mps) & (col("speed_out_mps") > limit_mps))
        .select(*SAMPLE_KEY, *_POSITION_COLUMNS, "speed_in_mps", "speed_out_mps")
    )


def simplify_tracks(
    timeline: Timeline, tolerance_deg: float = 0.0001, task_points: int = 30_000
) -> DataFrame:
    """Simplify each track with Douglas-Peucker, treating degrees as planar coordinates.

    Segments with more than ``task_points`` points are split at their farthest point, found by a
    distributed aggregation, until each fits in a single task. These are the same splits that the
    algorithm would make, so the result does not depend on ``task_points``.
    """
    points = (
        timeline.having(*_POSITION_COLUMNS)
        .chunked()
        .select(*SAMPLE_KEY, *_POSITION_COLUMNS, "second")
    )
    segments = _split_long_tracks(points, tolerance_deg, task_points)
    simplify = partial(_douglas_peucker, tolerance_deg)
    simplified = map_block_batches(
        segments, ["activity_id", "segment"], "second", simplify, segments.schema
    )
    return simplified.where(~col("is_copy")).select(*SAMPLE_KEY, *_POSITION_COLUMNS)


def _split_long_tracks(
    points: DataFrame, tolerance: float, task_points: int
) -> DataFrame:
    """Assign each point a ``segment``. A split point ends one and is copied to start the next."""
    scratch = create_result_scratch_dir(points.sparkSession, "tracks")
    second = col("second")
    current_point = struct(
        second, col("position_lon").alias("x"), col("position_lat").alias("y")
    )
    endpoint_aggs = F.min(current_point).alias("head"), F.max(current_point).alias(
        "tail"
    )
    point_counts = points.groupBy("activity_id").count()
    long_tracks = scratch.materialize(point_counts.where(col("count") > task_points))
    points = points.withColumn("is_copy", lit(False))
    completed_dfs = [
        points.join(long_tracks, "activity_id", "left_anti").withColumn(
            "segment", lit(0)
        )
    ]
    if long_tracks.isEmpty():
        return completed_dfs[0]

    pending = points.join(long_tracks, "activity_id", "left_semi")
    endpoints = scratch.materialize(pending.groupBy("activity_id").agg(*endpoint_aggs))
    pending = pending.join(endpoints, "activity_id").withColumn(
        "segment", col("head.second")
    )
    start = col("head")
    end = col("tail")
    split_point = col("far.point")
    offset, direction = (
        [point[axis] - start[axis] for axis in "xy"] for point in (current_point, end)
    )
    fraction = zeroifnull(
        try_divide(_dot(offset, direction), _dot(direction, direction))
    )
    distance_sq = _squared_distance_to_segment(
        offset, direction, least(greatest(fraction, lit(0.0)), lit(1.0))
    )
    farthest = F.max(
        struct(distance_sq.alias("miss"), -second, current_point.alias("point"))
    ).alias("far")
    fits_in_task = col("size") <= task_points
    within_tolerance = col("far.miss") <= tolerance**2
    subsegments = array(
        struct(start.alias("head"), split_point.alias("tail"), col("is_copy")),
        struct(
            split_point.alias("head"),
            end.alias("tail"),
            (second == split_point.second).alias("is_copy"),
        ),
    )
    segment_keys = ["activity_id", "segment"]
    while not pending.isEmpty():
        segment_stats = pending.groupBy(*segment_keys).agg(
            count("*").alias("size"), farthest
        )
        points_with_stats = pending.join(
            scratch.materialize(segment_stats, slot="verdicts"), segment_keys
        )
        completed = points_with_stats.where(
            fits_in_task | within_tolerance & second.isin(start.second, end.second)
        )
        completed_dfs.append(
            scratch.materialize(completed.select(*points.columns, "segment"))
        )
        subdivided = points_with_stats.where(~fits_in_task & ~within_tolerance).select(
            *points.columns[:-1], inline(subsegments)
        )
        subdivided = subdivided.where(second.between(start.second, end.second))
        pending = scratch.materialize(
            subdivided.withColumn("segment", start.second), slot="pending"
        )
    return reduce(DataFrame.unionByName, completed_dfs)


def _dot[T: (Column, np.ndarray)](left: Sequence[T], right: Sequence[T]) -> T:
    return left[0] * right[0] + left[1] * right[1]


def _squared_distance_to_segment[T: (Column, np.ndarray)](
    offset: Sequence[T], direction: Sequence[T], fraction: T
) -> T:
    """Return the squared distance from a point to the position ``fraction`` along its segment.

    Floating-point rounding is identical in Spark and NumPy.
    """
    residual = [offset[axis] - fraction * direction[axis] for axis in (0, 1)]
    return _dot(residual, residual)


def _distance_to(side: str) -> Column:
    columns = [*_POSITION_COLUMNS, *(f"{name}_{side}" for name in _POSITION_COLUMNS)]
    return great_circle_m(*map(col, columns))


def _douglas_peucker(
    tolerance: float, tracks: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Run vectorised Douglas-Peucker over a batch of tracks.

    Segments are split at their farthest point until all points are within ``tolerance``.
    """
    points = np.stack(
        [tracks["position_lon"].to_numpy(), tracks["position_lat"].to_numpy()]
    )
    vertex_indexes = np.union1d(bounds[:-1], bounds[1:] - 1)
    pending = np.delete(np.arange(len(tracks)), vertex_indexes)
    while len(pending):
        segment = vertex_indexes.searchsorted(pending)
        start = points[:, vertex_indexes[segment - 1]]
        offset = points[:, pending] - start
        direction = points[:, vertex_indexes[segment]] - start
        length_sq = _dot(direction, direction)
        fraction = np.divide(
            _dot(offset, direction),
            length_sq,
            out=np.zeros_like(length_sq),
            where=length_sq != 0,
        )
        distance_sq = _squared_distance_to_segment(
            offset, direction, fraction.clip(0, 1)
        )
        max_distance_sq = np.zeros(len(vertex_indexes))
        np.maximum.at(max_distance_sq, segment, distance_sq)
        pending_mask = max_distance_sq[segment] > tolerance**2
        farthest = np.flatnonzero(
            pending_mask & (distance_sq == max_distance_sq[segment])
        )
        split_indexes = farthest[np.diff(segment[farthest], prepend=-1) > 0]
        vertex_indexes = np.sort(
            np.concatenate([vertex_indexes, pending[split_indexes]])
        )
        pending_mask[split_indexes] = False
        pending = pending[pending_mask]
    return tracks.take(vertex_indexes)
