"""Geospatial analytics: heatmaps, map coverage and route similarity."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    shiftright,
    struct,
    when,
)

from stridelake.functions.geo import map_cell, mercator_tile
from stridelake.functions.times import year_month
from stridelake.operators.similar_sets import SetIndex

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_MIN_ROUTE_CELLS = 10


def heatmap_tiles(
    fit_records: DataFrame, zooms: Sequence[int] = (10, 13, 16)
) -> DataFrame:
    """Count samples and distinct activities per Web Mercator tile.

    Samples are counted once at the highest zoom level, then rolled up to lower levels by
    right-shifting the tile coordinates.
    """
    lat = col("position_lat")
    lon = col("position_lon")
    max_zoom = max(zooms)
    tile_counts = (
        fit_records.where(lat.between(-85, 85) & (lon >= -180) & (lon < 180))
        .withColumns(mercator_tile(lat, lon, max_zoom))
        .groupBy("activity_id", "tile_x", "tile_y")
        .count()
    )
    tiles = [
        struct(
            lit(zoom).alias("zoom"),
            *(
                shiftright(axis, max_zoom - zoom).alias(axis)
                for axis in ("tile_x", "tile_y")
            ),
        )
        for zoom in zooms
    ]
    return (
        tile_counts.select("activity_id", "count", inline(array(*tiles)))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("count").alias("sample_count"),
            count_distinct("activity_id").alias("activity_count"),
        )
    )


def explored_cells(fit_records: DataFrame, activities: DataFrame) -> DataFrame:
    """Estimate the distinct map cells each account visited per month, per year and overall.

    Samples are pre-aggregated into one HyperLogLog sketch per activity and month before any join
    or shuffle. The sketches are then merged for longer periods.
    """
    sketches = (
        _with_cell(fit_records)
        .where(col("timestamp").isNotNull())
        .withColumns(year_month(col("timestamp")))
        .groupBy("activity_id", "year", "month")
        .agg(
            count("*").alias("samples"),
            hll_sketch_agg("cell", _SKETCH_BITS).alias("cells"),
        )
    )
    period = concat_ws("-", col("year").cast("string"), lpad("month", 2, "0"))
    return (
        sketches.join(activities.select("activity_id", "account_id"), "activity_id")
        .groupingSets(
            [["account_id", "year", "month"], ["account_id", "year"], ["account_id"]],
            *("account_id", "year", "month"),
        )
        .agg(
            F.sum("samples").alias("sample_count"),
            hll_union_agg("cells").alias("cells"),
        )
        .select(
            "account_id",
            when(col("year").isNull(), "all").otherwise(period).alias("period"),
            "sample_count",
            hll_sketch_estimate("cells").alias("cell_estimate"),
        )
    )


def similar_routes(
    fit_records: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Find all recording pairs whose cells have a Jaccard similarity of at least ``threshold``."""
    pairs = _route_index(fit_records, threshold).pairs()
    return pairs.toDF("activity_a", "activity_b", "shared_cells", "similarity")


def route_families(
    fit_records: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Cluster similar routes into connected components, identified by their lowest activity ID."""
    groups = _route_index(fit_records, threshold).groups()
    return groups.toDF("activity_id", "cell_count", "family_id", "family_size")


def _with_cell(fit_records: DataFrame) -> DataFrame:
    lat = col("position_lat")
    lon = col("position_lon")
    gps_samples = fit_records.where(lat.isNotNull() & lon.isNotNull())
    return gps_samples.withColumn("cell", map_cell(lat, lon))


def _route_index(fit_records: DataFrame, threshold: Fraction) -> SetIndex:
    cells = _with_cell(fit_records).select("activity_id", "cell").toDF("id", "item")
    return SetIndex.build(cells, threshold, _MIN_ROUTE_CELLS)
