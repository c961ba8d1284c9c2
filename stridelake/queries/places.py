"""Location and route queries over a dataset's activities and recordings."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import maps, starts
from stridelake.sources.datasets import load


def heatmap_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count recorded positions per map tile at three zoom levels."""
    return maps.heatmap_tiles(load(spark, folder, "fit_records"))


def approx_explored_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's distinct visited map cells per month, per year and overall."""
    activities = load(spark, folder, "activities")
    return maps.explored_cells(load(spark, folder, "fit_records"), activities)


def similar_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of recordings with nearly identical routes."""
    return maps.similar_routes(load(spark, folder, "fit_records"))


def route_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group recordings by route so that repeated efforts can be compared."""
    return maps.route_families(load(spark, folder, "fit_records"))


def start_places(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster start positions to find each account's frequent start locations."""
    return starts.cluster_start_locations(load(spark, folder, "activities"))


def shared_outings(spark: SparkSession, folder: str) -> DataFrame:
    """Find activities from different accounts with close start times and locations."""
    return starts.find_shared_activities(load(spark, folder, "activities"))
