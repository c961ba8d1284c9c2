"""Ascent, descent and climb detection from noisy altitude data.

Elevation gain and climbs are both defined by a sequential scan of a recording. To avoid processing
a long recording in a single task, each chunk is scanned independently and reduced to a small
summary of the state that depends on neighbouring chunks. A second, much shorter pass merges those
summaries into the exact result.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from stridelake.analytics.timeline import TIME_ORDER, Timeline
from stridelake.functions.numbers import round_to_integer
from stridelake.functions.times import from_epoch_seconds
from stridelake.operators.blocks import apply_to_blocks
from stridelake.schemas import LONG, STRING, struct_of
from stridelake.scratch import materialize

_DM_PER_M = 10
_CHUNK_KEYS = ["activity_id", "chunk"]

_OUTCOMES_SCHEMA = struct_of(
    samples=LONG, first=LONG, marks=ArrayType(LONG), ascents=ArrayType(LONG)
)
_TURNING_POINTS_SCHEMA = struct_of(
    part=STRING, leg=LONG, second=LONG, height=LONG, index=LONG, samples=LONG
)
_CLIMBS_SCHEMA = struct_of(start=LONG, end=LONG, sample_count=LONG, gain=LONG)


def elevation_gain(timeline: Timeline, noise_m: int = 3) -> DataFrame:
    """Compute each recording's ascent and descent, using hysteresis to filter out noise.

    The reference altitude (``mark``) starts at the first sample. When a sample differs from it by
    at least ``noise_m``, the full difference is counted and that sample becomes the new reference.
    """
    noise = noise_m * _DM_PER_M
    chunk_outcomes = apply_to_blocks(
        _altitudes_dm(timeline),
        _CHUNK_KEYS,
        "second",
        partial(_compute_hysteresis_outcomes, noise),
        _OUTCOMES_SCHEMA,
    )
    recordings = chunk_outcomes.groupBy("activity_id").agg(
        F.sum("samples").alias("sample_count"),
        min_by("first", "chunk").alias("first"),
        sort_array(collect_list(struct("chunk", "first", "marks", "ascents"))).alias(
            "walk"
        ),
    )

    def merge_chunk(state: Column, chunk: Column) -> Column:
        delta = chunk["first"] - state["mark"]
        filtered_delta = when(F.abs(delta) >= noise, delta).otherwise(0)
        outcome_index = (noise - 1 - (delta - filtered_delta)).cast("int")
        ascent = (
            state["ascent"]
            + greatest(filtered_delta, lit(0))
            + chunk["ascents"][outcome_index]
        )
        return struct(
            chunk["marks"][outcome_index].alias("mark"), ascent.alias("ascent")
        )

    initial_state = struct(
        col("first").alias("mark"), lit(0).cast("long").alias("ascent")
    )
    ascent = col("end.ascent")
    net_gain = col("end.mark") - col("first")
    return recordings.withColumn(
        "end", aggregate("walk", initial_state, merge_chunk)
    ).select(
        "activity_id",
        "sample_count",
        (ascent / _DM_PER_M).alias("ascent_m"),
        ((ascent - net_gain) / _DM_PER_M).alias("descent_m"),
    )


def detect_climbs(
    timeline: Timeline, min_gain_m: int = 20, dip_m: int = 10
) -> DataFrame:
    """Find maximal intervals that gain at least ``min_gain_m`` without dropping by ``dip_m``.

    Drops of at least ``dip_m`` split a recording into legs. Each leg contains at most one climb,
    from its last minimum to its first maximum. Only the first and last legs of a chunk can cross a
    chunk boundary.
    """
    if min_gain_m < dip_m:
        raise ValueError("a climb must gain at least as much as the dip that ends it")
    min_gain = min_gain_m * _DM_PER_M
    dip = dip_m * _DM_PER_M
    turning_points = materialize(
        apply_to_blocks(
            _altitudes_dm(timeline),
            _CHUNK_KEYS,
            "second",
            partial(_find_chunk_turning_points, dip),
            _TURNING_POINTS_SCHEMA,
        )
    )
    inner_climbs = (
        turning_points.where(col("part") == "inner")
        .groupBy(*_CHUNK_KEYS, "leg")
        .agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            (F.max("index") - F.min("index") + 1).alias("sample_count"),
            (F.max("height") - F.min("height")).alias("gain"),
        )
    )
    chunk_offset = zeroifnull(F.sum("samples").over(TIME_ORDER.earlier_chunks()))
    boundary_points = turning_points.where(col("part") != "inner").select(
        "activity_id",
        "second",
        "height",
        "part",
        (col("index") + chunk_offset).alias("index"),
    )
    boundary_climbs = apply_to_blocks(
        boundary_points,
        ["activity_id"],
        "second",
        partial(_merge_boundary_climbs, dip),
        _CLIMBS_SCHEMA,
    )
    climbs = boundary_climbs.unionByName(inner_climbs.drop("chunk", "leg")).where(
        col("gain") >= min_gain
    )
    return climbs.select(
        "activity_id",
        from_epoch_seconds(col("start")).alias("start_time"),
        from_epoch_seconds(col("end")).alias("end_time"),
        "sample_count",
        (col("gain") / _DM_PER_M).alias("gain_m"),
    )


def _altitudes_dm(timeline: Timeline) -> DataFrame:
    """Convert altitudes to integer decimetres so that comparisons are exact."""
    height = round_to_integer(col("altitude") * _DM_PER_M).alias("height")
    return timeline.having("altitude").chunked().select(*_CHUNK_KEYS, "second", height)


def _compute_hysteresis_outcomes(
    noise: int, second: np.ndarray, height: np.ndarray
) -> dict[str, list]:
    """Compute a chunk's final reference altitude and ascent for each possible initial reference.

    After the first sample, the reference is within ``noise`` of it regardless of earlier chunks.
    The candidate references converge quickly, so one forward pass tracks them all. A backward pass
    then resolves the outcome of each.
    """
    altitudes = height.tolist()
    initial_refs = range(altitudes[0] - noise + 1, altitudes[0] + noise)
    refs, transitions = list(initial_refs), []
    for altitude in altitudes:
        if refs[0] <= altitude - noise or refs[-1] >= altitude + noise:
            low = bisect_right(refs, altitude - noise)
            high = bisect_left(refs, altitude + noise)
            transitions.append((altitude, refs[:low] + refs[high:]))
            refs = refs[low:high]
            insort(refs, altitude)
    outcomes = {ref: (ref, 0) for ref in refs}
    for altitude, replaced_refs in reversed(transitions):
        final_ref, ascent = outcomes[altitude]
        for ref in replaced_refs:
            outcomes[ref] = final_ref, ascent + max(altitude - ref, 0)
    final_refs, ascents = zip(*(outcomes[ref] for ref in initial_refs))
    return {
        "samples": [len(second)],
        "first": altitudes[:1],
        "marks": [final_refs],
        "ascents": [ascents],
    }


def _find_leg_extrema(
    dip: int, altitudes: list[int], restart_indexes: frozenset[int]
) -> Iterator[tuple[int, int]]:
    """Yield the indexes of each leg's last minimum and first maximum."""
    low = high = 0
    for index, altitude in enumerate(altitudes):
        if altitudes[high] - altitude >= dip or index in restart_indexes:
            yield low, high
            low = high = index
        elif altitude <= altitudes[low]:
            low = index
        elif altitude > altitudes[high]:
            high = index
    yield low, high


def _find_chunk_turning_points(
    dip: int, second: np.ndarray, height: np.ndarray
) -> dict[str, object]:
    """Return the lowest and highest sample of each leg in a chunk.

    ``part`` is "inner" for interior legs and "edge" for the first and last legs, except that
    "restart" marks the point where the last leg starts after a split. The chunk's sample count
    (``samples``) is set on the first turning point only.
    """
    legs = list(_find_leg_extrema(dip, height.tolist(), frozenset()))
    turning_points = []
    for leg, (low, high) in enumerate(legs):
        for index in sorted({low, high}):
            if 0 < leg < len(legs) - 1:
                part = "inner"
            else:
                part = "restart" if leg and index == min(low, high) else "edge"
            turning_points.append((part, leg, index))
    parts, leg_numbers, indexes = map(list, zip(*turning_points))
    return {
        "part": parts,
        "leg": leg_numbers,
        "second": second[indexes],
        "height": height[indexes],
        "index": indexes,
        "samples": [len(second)] + [0] * (len(turning_points) - 1),
    }


def _merge_boundary_climbs(
    dip: int,
    second: np.ndarray,
    height: np.ndarray,
    part: np.ndarray,
    index: np.ndarray,
) -> dict[str, np.ndarray]:
    """Merge a recording's chunk-boundary turning points (at most four per chunk) into climbs."""
    restart_indexes = frozenset(np.flatnonzero(part == "restart").tolist())
    low, high = np.array(
        list(_find_leg_extrema(dip, height.tolist(), restart_indexes))
    ).T
    return {
        "start": second[low],
        "end": second[high],
        "sample_count": index[high] - index[low] + 1,
        "gain": height[high] - height[low],
    }
