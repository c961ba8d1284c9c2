"""Geospatial functions on a spherical Earth: distances, grid cells and map tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    shiftright,
    sin,
    sqrt,
    tan,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
CELLS_PER_DEGREE = 1000


def semicircles_to_degrees(semicircles: Column) -> Column:
    """Convert semicircles, the signed 32-bit angles that devices record, to degrees."""
    return semicircles.cast("double") * (180.0 / 2**31)


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are both non-null and in range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    clamped = greatest(least(haversine, lit(1.0)), lit(0.0))
    has_coordinates = (lat_a + lon_a + lat_b + lon_b).isNotNull()
    return when(has_coordinates, 2 * EARTH_RADIUS_M * asin(sqrt(clamped)))


def cartesian_m(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates in metres.

    A grid over these coordinates has no discontinuity at the antimeridian or the poles.
    """
    xy_radius = cos(radians(lat)) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_M,
    }


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def map_cell(lat: Column, lon: Column) -> Column:
    """Return the ID of the 0.001-degree grid cell containing a position.

    The low 16 bits encode the offset within a block of 256 by 256 cells, so nearby cells share
    their high bits.
    """
    row = floor(lat * CELLS_PER_DEGREE)
    column = floor(lon * CELLS_PER_DEGREE)
    block = shiftright(row, 8) * 2**16 + shiftright(column, 8)
    return block * 2**16 + row.bitwiseAND(255) * 256 + column.bitwiseAND(255)


def mercator_tile(lat: Column, lon: Column, zoom: int) -> dict[str, Column]:
    """Return the coordinates of the Web Mercator tile containing a position."""
    n_tiles = 2**zoom
    return {
        "tile_x": floor((lon + 180) / 360 * n_tiles).cast("int"),
        "tile_y": floor((1 - asinh(tan(radians(lat))) / math.pi) / 2 * n_tiles).cast(
            "int"
        ),
    }
