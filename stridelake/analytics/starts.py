"""Start location clustering and shared activity detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, struct

from stridelake.functions.geo import (
    cartesian_m,
    chord_m,
    great_circle_m,
    is_valid_coordinate,
)
from stridelake.functions.numbers import integer_divide
from stridelake.functions.times import MICROS_PER_SECOND, epoch_micros
from stridelake.operators.joins import join_across_owners
from stridelake.operators.proximity import cluster_nearby_points, explode_to_grid_cells

# Grid cell width in search radii. A start's search range overlaps 1.5 cells per axis on average.
_REACHES_PER_SLOT = 4


def cluster_start_locations(activities: DataFrame, radius_m: float = 150) -> DataFrame:
    """Cluster each account's start points, transitively linking those within ``radius_m``."""
    clusters = cluster_nearby_points(
        _with_cartesian_coords(activities),
        "account_id",
        "activity_id",
        chord_m(radius_m),
    )
    return clusters.withColumnsRenamed(
        {"group_id": "place_id", "group_size": "place_size"}
    )


def find_shared_activities(
    activities: DataFrame, radius_m: float = 200, max_gap_sec: int = 300
) -> DataFrame:
    """Find activity pairs from different accounts that started close together in space and time."""
    start_micros = epoch_micros(col("start_time_utc"))
    max_gap_micros = max_gap_sec * MICROS_PER_SECOND
    start = struct(
        "activity_id",
        "account_id",
        "start_lat",
        "start_lon",
        start_micros.alias("micros"),
    )
    # Normalise each axis so that the search radius is 1.
    axes = {
        "t": start_micros / max_gap_micros,
        **{axis: col(axis) / radius_m for axis in "xyz"},
    }
    starts = (
        _with_cartesian_coords(activities)
        .where(col("start_time_utc").isNotNull())
        .withColumns(axes)
    )

    def build_join_side(name: str) -> DataFrame:
        return starts.select(
            start.alias(name), col("account_id").alias(f"owner_{name}"), *axes
        )

    search_ranges = {axis: (col(axis) - 1, col(axis) + 1) for axis in axes}
    cell_coords = {axis: floor(col(axis) / _REACHES_PER_SLOT) for axis in axes}
    candidates = join_across_owners(
        explode_to_grid_cells(build_join_side("a"), search_ranges, _REACHES_PER_SLOT),
        build_join_side("b").withColumns(cell_coords),
        list(axes),
        "owner_a",
        "owner_b",
    )
    a, b = col("a"), col("b")
    gap_micros = F.abs(a["micros"] - b["micros"])
    distance_m = great_circle_m(
        a["start_lat"], a["start_lon"], b["start_lat"], b["start_lon"]
    )
    first, second = least(a, b), greatest(a, b)
    return candidates.where(
        (gap_micros <= max_gap_micros) & (distance_m <= radius_m)
    ).select(
        first["activity_id"].alias("activity_a"),
        second["activity_id"].alias("activity_b"),
        first["account_id"].alias("account_a"),
        second["account_id"].alias("account_b"),
        integer_divide(gap_micros, MICROS_PER_SECOND).alias("gap_sec"),
    )


def _with_cartesian_coords(activities: DataFrame) -> DataFrame:
    lat, lon = col("start_lat"), col("start_lon")
    return activities.where(is_valid_coordinate(lat, lon)).withColumns(
        cartesian_m(lat, lon)
    )
