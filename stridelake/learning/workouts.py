"""Unsupervised workout clustering and similarity search."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, log, stddev_pop, struct

from stridelake.learning.fitting import SEED, as_vector, repartition_deterministically
from stridelake.operators.neighbours import nearest_neighbours
from stridelake.operators.shape import empty_frame
from stridelake.schemas import INT, LONG, struct_of
from stridelake.scratch import materialize

# Heart rate is first because it has the most ties; splits on later axes can rebalance the skew.
_FEATURE_COLUMNS = ("avg_hr", "distance_m", "duration_sec")
_CLUSTER_SCHEMA = struct_of(activity_id=LONG, cluster_id=INT, cluster_size=LONG)


def find_similar_workouts(activities_df: DataFrame, k: int = 5) -> DataFrame:
    """Find each activity's ``k`` nearest neighbours within the same account and sport.

    Features are log-transformed, so the same relative difference has equal weight in each.
    """
    keys = ["account_id", "activity_type"]
    features_df = (
        _filter_valid_features(activities_df)
        .where(col("activity_type").isNotNull())
        .select(
            col("activity_id").alias("id"),
            *keys,
            *(log(name).alias(name) for name in _FEATURE_COLUMNS)
        )
    )
    return nearest_neighbours(features_df, keys, _FEATURE_COLUMNS, k).withColumnRenamed(
        "id", "activity_id"
    )


def cluster_workouts(activities_df: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster activities with k-means on standardized log duration, log speed and heart rate."""
    features = [
        log("duration_sec"),
        log(col("distance_m") / col("duration_sec")),
        col("avg_hr"),
    ]
    valid_df = _filter_valid_features(activities_df)
    stat_exprs = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    row_count, *stats = valid_df.agg(count("*"), *stat_exprs).first()
    if not row_count:
        return empty_frame(activities_df.sparkSession, _CLUSTER_SCHEMA)
    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(features, stats)
    ]
    features_df = valid_df.select("activity_id", as_vector(scaled).alias("features"))

    model = KMeans(k=n_clusters, seed=SEED, maxIter=100, tol=0.01).fit(
        repartition_deterministically(features_df, row_count)
    )
    assignments_df = materialize(
        model.transform(features_df).select(
            "activity_id", col("prediction").alias("cluster_id")
        )
    )
    sizes_df = assignments_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return assignments_df.join(sizes_df, "cluster_id").select(*_CLUSTER_SCHEMA.names)


def _filter_valid_features(activities_df: DataFrame) -> DataFrame:
    for name in _FEATURE_COLUMNS:
        activities_df = activities_df.where(col(name) > 0)
    return activities_df
