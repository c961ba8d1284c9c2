"""Single-linkage clustering of 3D points without comparing all neighbouring pairs.

Points are binned into cubes whose diagonal is the link distance, so all points in a cube are
connected. That leaves checking whether two nearby cubes have at least one pair of points within
that distance. Their bounding boxes and one representative point each nearly always decide this;
only the undecided pairs are subdivided and checked again.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
)

from stridelake.operators.components import label_components
from stridelake.scratch import ScratchDirectory, materialize, create_result_scratch_dir

_AXES = ("x", "y", "z")

# Coordinates are quantized to 2**36 integer steps per cube edge; cell keys are their high bits.
_CUBE_BITS = 36
_SCALED_RADIUS = math.sqrt(3) * 2**_CUBE_BITS
_BITS_PER_SPLIT = 3
_MAX_LEAF_POINTS = 64


def explode_to_grid_cells(
    df: DataFrame, spans: Mapping[str, tuple[Column, Column]], cell_size: float
) -> DataFrame:
    """Replicate each row into every grid cell that its span overlaps, with one column per axis."""
    for name, (low, high) in spans.items():
        cells = sequence(floor(low / cell_size), floor(high / cell_size))
        df = df.withColumn(name, explode(cells))
    return df


def cluster_nearby_points(
    points: DataFrame, scope_col: str, id_col: str, hop: float
) -> DataFrame:
    """Label points, given as ``x``, ``y`` and ``z``, with ``group_id`` and ``group_size``.

    Two points with the same ``scope_col`` are linked if they are at most ``hop`` apart. Each group
    is a connected component, identified by its lowest ``id_col`` value.
    """
    scaled_coords = [
        floor(col(axis) * (_SCALED_RADIUS / hop)).alias(axis) for axis in _AXES
    ]
    members = points.select(
        col(scope_col).alias("scope"), col(id_col).alias("id"), *scaled_coords
    )
    members = members.withColumn("part", _cell_key(_CUBE_BITS))
    cubes = materialize(_compute_bounding_boxes(members))
    nodes = cubes.select(
        "scope",
        "box.part",
        col("box.first_id").alias("node"),
        col("box.size").alias("weight"),
    )
    groups = label_components(
        nodes, _find_connected_cubes(_find_candidate_cube_pairs(cubes), members)
    )
    return members.join(groups, ["scope", "part"]).select(
        col("id").alias(id_col), col("scope").alias(scope_col), "group_id", "group_size"
    )


def _cell_key(bits: int) -> Column:
    return struct(*(shiftright(axis, bits).alias(axis) for axis in _AXES))


def _compute_bounding_boxes(members: DataFrame, *extra_keys: str) -> DataFrame:
    box = struct(
        "part",
        F.min("id").alias("first_id"),
        count("*").alias("size"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        struct(*(min_by(axis, "id").alias(axis) for axis in _AXES)).alias("witness"),
    )
    return (
        members.groupBy("scope", *extra_keys, "part").agg(box.alias("box")).drop("part")
    )


def _find_candidate_cube_pairs(cubes: DataFrame) -> DataFrame:
    """Find cube pairs that may be within link distance. A grid cell has at most 8 x 8 x 8 cubes."""
    cell_size = 8 * 2**_CUBE_BITS
    spans = {
        a: (col(f"a.low.{a}") - _SCALED_RADIUS, col(f"a.high.{a}") + _SCALED_RADIUS)
        for a in _AXES
    }
    grid_cell = {axis: floor(col(f"b.low.{axis}") / cell_size) for axis in _AXES}
    cube_a = col("a.first_id")
    cube_b = col("b.first_id")
    return (
        explode_to_grid_cells(cubes.toDF("scope", "a"), spans, cell_size)
        .join(cubes.toDF("scope", "b").withColumns(grid_cell), ["scope", *_AXES])
        .where(cube_a < cube_b)
        .select(
            "scope",
            struct(cube_a.alias("a"), cube_b.alias("b")).alias("cubes"),
            "a",
            "b",
        )
    )


def _is_within_radius(offsets: list[Column]) -> Column:
    return sum(F.pow(offset, 2) for offset in offsets) <= _SCALED_RADIUS**2


def _find_connected_cubes(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the cube pairs ``(a, b)`` with at least one pair of points within link distance."""
    a, b = col("a"), col("b")
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0)
        )
        for axis in _AXES
    ]
    is_confirmed = _is_within_radius(
        [a["witness"][axis] - b["witness"][axis] for axis in _AXES]
    )
    edges = pairs.select("cubes").limit(0)
    bits = _CUBE_BITS
    scratch = create_result_scratch_dir(pairs.sparkSession, "cubes")
    while True:
        candidates = scratch.materialize(
            pairs.where(_is_within_radius(gaps)), slot="possible"
        )
        edges = edges.union(candidates.where(is_confirmed).select("cubes")).distinct()
        undecided = candidates.where(~is_confirmed).join(edges, "cubes", "left_anti")
        # The loop terminates: once cells are single points, every candidate is also confirmed.
        if undecided.isEmpty():
            return edges.select("cubes.*")
        bits -= _BITS_PER_SPLIT
        undecided = scratch.materialize(undecided, slot="undecided")
        edges = scratch.materialize(edges, slot="links")
        members, pairs = _subdivide_cells(members, undecided, bits, scratch)


def _subdivide_cells(
    members: DataFrame, undecided: DataFrame, bits: int, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the cells of undecided pairs and pair up the child cells.

    Small cells are split directly into individual points.
    """
    cells = undecided.select("scope", inline(array("a", "b"))).select(
        "scope", "part", "size"
    )
    child_key = when(col("size") <= _MAX_LEAF_POINTS, _cell_key(0)).otherwise(
        _cell_key(bits)
    )
    members = members.join(cells.distinct(), ["scope", "part"]).select(
        "scope", "id", *_AXES, col("part").alias("parent"), child_key.alias("part")
    )
    members = scratch.materialize(members, slot="members")
    child_boxes = _compute_bounding_boxes(members, "parent")
    pairs = undecided.select(
        "scope", "cubes", *(col(f"{s}.part").alias(f"of_{s}") for s in "ab")
    )
    for side in "ab":
        pairs = pairs.join(
            child_boxes.toDF("scope", f"of_{side}", side), ["scope", f"of_{side}"]
        )
    return members, pairs.drop("of_a", "of_b")
