"""Classify activities by sport to impute missing types and detect mislabelled ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, desc, floor, lit, log

from stridelake.functions.numbers import clamp, positive_or_null
from stridelake.learning.decision_tree import DecisionTree
from stridelake.learning.fitting import Predictions, split_train_predict

# Log features are clamped to this magnitude. Missing values get their own bin below all others.
_MAX_LOG = 16.0


def classify_sport(
    activities_df: DataFrame, depth: int = 7, min_leaf: int = 3
) -> Predictions:
    """Predict the sport of held-out and unlabelled activities, with a confidence score.

    The decision tree uses all training rows and classes, and has at most ``2 ** depth`` leaves
    regardless of the number of classes. The baseline predicts the most frequent training label.
    """
    label = F.col("activity_type").alias("label")
    features_df = activities_df.select(
        "activity_id", label, _bin_features().alias("bins")
    )
    train_df, inference_df = split_train_predict(
        features_df, F.col("label").isNotNull()
    )
    top_label = (
        train_df.groupBy("label").count().orderBy(desc("count"), "label").first().label
    )
    tree = DecisionTree.fit(train_df, depth, min_leaf)
    predictions_df = tree.predict(inference_df).select(
        "activity_id",
        F.col("label").alias("actual_type"),
        F.col("prediction").alias("predicted_type"),
        "confidence",
        lit(top_label).alias("baseline"),
    )

    def accuracy(predicted: Column) -> Column:
        return avg((predicted == F.col("actual_type")).cast("double"))

    return Predictions.assess(predictions_df, "predicted_type", "accuracy", accuracy)


def _bin_features() -> Column:
    """Discretize features into fixed-width log bins, avoiding a scan to compute bin edges."""

    def safe_log(col_name: str) -> Column:
        return log(positive_or_null(col_name))

    log_duration = safe_log("duration_sec")
    log_distance = safe_log("distance_m")
    bin_specs = [
        (log_duration, 0.1),
        (log_distance, 0.1),
        (log_distance - log_duration, 0.05),
        (safe_log("avg_hr"), 0.025),
        (safe_log("max_hr"), 0.025),
        (safe_log("calories") - log_duration, 0.05),
        (safe_log("elevation_gain_m") - log_distance, 0.1),
    ]
    bins = [
        floor(
            coalesce(clamp(feature, -_MAX_LOG, _MAX_LOG), lit(-_MAX_LOG - 1))
            / bin_width
        )
        for feature, bin_width in bin_specs
    ]
    return array(*(col.cast("int") for col in (*bins, F.col("start_lat").isNotNull())))
