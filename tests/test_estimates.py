"""Test models and sketches using holdout accuracy or comparison with exact results."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, when

from stridelake.analytics.timeline import Timeline
from stridelake.learning import calories, heart_rate, outliers, sports, workouts
from stridelake.operators.shape import conform_to_schema
from stridelake.queries import models, places
from stridelake.schemas import ACTIVITIES_SCHEMA, FIT_RECORDS_SCHEMA
from stridelake.sources.datasets import load
from tests.builders import NOON, make_df
from tests.compare import assert_rows, connect_duckdb, collect_sorted_rows

HOLDOUT_FILTER = "activity_id % 5 = 0"


@pytest.fixture(scope="module")
def activities(spark, data_dir):
    return load(spark, str(data_dir / "sf0.01"), "activities")


def perturb_holdout_labels(df, label_column, value):
    """Overwrite the holdout labels with ``value``, then repartition and reorder the rows."""
    relabelled = df.withColumn(
        label_column, when(expr(HOLDOUT_FILTER), value).otherwise(col(label_column))
    )
    return relabelled.repartition(3).sortWithinPartitions(desc("activity_id"))


def test_sport_classifier_beats_baseline_without_label_leakage(activities):
    predictions = sports.classify_sport(activities)
    pdf = predictions.rows.toPandas()
    labelled = pdf.dropna(subset="actual_type")
    assert (
        len(pdf)
        == activities.where(f"{HOLDOUT_FILTER} OR activity_type IS NULL").count()
    )
    assert (labelled.actual_type == labelled.predicted_type).mean() == pytest.approx(
        predictions.score
    )
    assert predictions.score >= predictions.baseline + 0.3
    assert pdf.predicted_type.notna().all() and pdf.confidence.between(0, 1).all()
    perturbed = sports.classify_sport(
        perturb_holdout_labels(activities, "activity_type", "juggling")
    ).rows
    assert_rows(
        perturbed.drop("actual_type"),
        collect_sorted_rows(predictions.rows.drop("actual_type")),
    )


def test_sport_classifier_learns_rare_class_among_many_classes(spark):
    is_rare = col("id") >= 2000
    synthetic_activities = spark.range(2015).select(
        col("id").alias("activity_id"),
        when(is_rare, "rare")
        .otherwise(expr("'sport ' || (id div 20)"))
        .alias("activity_type"),
        when(is_rare, 9000).otherwise(600).alias("duration_sec"),
        when(is_rare, 90_000).otherwise(1000).alias("distance_m"),
    )
    predictions = sports.classify_sport(
        conform_to_schema(synthetic_activities, ACTIVITIES_SCHEMA)
    ).rows
    assert (
        collect_sorted_rows(predictions.where("actual_type = 'rare'"), "predicted_type")
        == [("rare",)] * 3
    )


def test_calorie_model_beats_baseline_without_label_leakage(activities):
    predictions = calories.predict_calories(activities)
    eligible = activities.where(
        f"duration_sec > 0 AND ({HOLDOUT_FILTER} OR nvl(calories, 0) <= 0)"
    )
    assert predictions.rows.where("predicted_calories >= 0").count() == eligible.count()
    assert predictions.score <= 0.75 * predictions.baseline
    perturbed = calories.predict_calories(
        perturb_holdout_labels(activities, "calories", 1.0)
    ).rows
    assert_rows(
        perturbed.drop("actual_calories"),
        collect_sorted_rows(predictions.rows.drop("actual_calories")),
    )


def test_heart_rate_model_beats_baseline_without_label_leakage(spark, data_dir):
    samples = load(spark, str(data_dir / "sf0.01"), "fit_records")
    predictions = heart_rate.predict_heart_rate(Timeline(samples))
    eligible = samples.where(
        f"timestamp IS NOT NULL AND ({HOLDOUT_FILTER} OR nvl(heart_rate, 0) <= 0)"
    )
    estimates = predictions.rows.drop("actual_heart_rate")
    assert (
        estimates.where("predicted_heart_rate BETWEEN 30 AND 230").count()
        == eligible.count()
    )
    assert predictions.score <= 0.8 * predictions.baseline
    perturbed = heart_rate.predict_heart_rate(
        Timeline(perturb_holdout_labels(samples, "heart_rate", 50), 100)
    ).rows
    assert_rows(perturbed.drop("actual_heart_rate"), collect_sorted_rows(estimates))


@pytest.mark.parametrize(
    "query",
    [models.classify_activity_type, models.predict_calories, models.predict_heart_rate],
)
def test_edge_case_predictions_are_finite(spark, odd_folder, query, capsys):
    predicted = query(spark, odd_folder).toPandas().iloc[:, -1]
    assert "held-out" in capsys.readouterr().err
    assert len(predicted) and np.isfinite(predicted).all() and (predicted >= 0).all()


def test_empty_training_set_raises(activities):
    with pytest.raises(ValueError, match="no labelled row"):
        sports.classify_sport(activities.where(HOLDOUT_FILTER))


def test_clusters_are_converged_compact_and_deterministic(activities):
    clusters = workouts.cluster_workouts(activities)
    pdf = clusters.join(activities, "activity_id").toPandas()
    eligible = activities.where("duration_sec > 0 AND distance_m > 0 AND avg_hr > 0")
    assert len(pdf) == eligible.count()
    assert (
        pdf.cluster_size == pdf.groupby("cluster_id").cluster_id.transform("size")
    ).all()
    log_features = np.log([pdf.duration_sec, pdf.distance_m / pdf.duration_sec])
    points = np.column_stack([*log_features, pdf.avg_hr])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.cluster_id].sum() <= 0.45 * (points**2).sum()
    )
    assert_rows(
        workouts.cluster_workouts(activities.repartition(3)),
        collect_sorted_rows(clusters),
    )


def test_similar_workouts_match_exact_nearest_neighbours(spark, folder):
    expected = connect_duckdb(folder).sql("""
        WITH points AS (
            SELECT *, [ln(distance_m), ln(duration_sec), ln(avg_hr)] AS point
            FROM activities WHERE distance_m > 0 AND duration_sec > 0 AND avg_hr > 0
        )
        SELECT a.activity_id,
               row_number() OVER (
                   PARTITION BY a.activity_id ORDER BY list_distance(a.point, b.point)
               ) AS place,
               list_distance(a.point, b.point)
        FROM points a JOIN points b USING (account_id, activity_type)
        WHERE a.activity_id <> b.activity_id QUALIFY place <= 5
    """)
    assert_rows(
        models.comparable_workouts(spark, folder).drop("neighbour_id"),
        expected.fetchall(),
    )


def test_explored_cells_are_close_to_exact_counts(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT account_id, period, count(*),
               count(DISTINCT (floor(position_lat * 1000), floor(position_lon * 1000)))
        FROM (
            SELECT *,
                   unnest([strftime(timestamp, '%Y-%m'), year(timestamp)::TEXT, 'all']) AS period
            FROM fit_records WHERE timestamp IS NOT NULL AND position_lat + position_lon IS NOT NULL
        )
        JOIN activities USING (activity_id) GROUP BY ALL
    """)
    estimates = sorted(collect_sorted_rows(places.approx_explored_cells(spark, folder)))
    for estimate, expected in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(3, 0.05 * expected[3])


def test_flags_injected_outliers_but_not_consistently_slow_accounts(spark):
    def make_run(activity_id, account_id=1, seconds=3000.0, speed=3.0):
        metrics = dict(duration_sec=seconds, distance_m=seconds * speed, avg_hr=150.0)
        return dict(
            activity_id=activity_id,
            account_id=account_id,
            activity_type="run",
            **metrics,
        )

    typical_runs = [
        make_run(100 + i, seconds=2000.0 + 10 * i, speed=2.8 + i % 5 / 10)
        for i in range(200)
    ]
    slow_runs = [make_run(400 + i, account_id=2, speed=1.2) for i in range(25)]
    outlier_runs = [make_run(1, seconds=80_000.0), make_run(2, speed=19.0), make_run(3)]
    new_account_run = make_run(4, account_id=3, speed=1.2)
    empty_activity = dict(activity_id=5, account_id=4)
    df = make_df(
        spark,
        ACTIVITIES_SCHEMA,
        [*typical_runs, *slow_runs, *outlier_runs, new_account_run, empty_activity],
    )
    samples = make_df(spark, FIT_RECORDS_SCHEMA, [(3, None, 254), (100, None, 150)])
    scored = outliers.flag_unusual_activities(df, samples)
    assert scored.where("score >= 0").count() == df.count()
    reasons = collect_sorted_rows(scored.where("is_unusual"), "activity_id", "reason")
    assert dict(reasons) == {
        1: "left_running",
        2: "too_fast",
        3: "heart_rate_spikes",
        4: "too_slow",
    }


def test_outlier_detection_scores_rare_sports_and_identifies_sensor_faults(spark):
    def make_activity(activity_id, sport, seconds):
        return dict(
            activity_id=activity_id,
            account_id=1,
            activity_type=sport,
            duration_sec=seconds,
        )

    def make_samples(activity_id, heart_rates, gps_spike_indices=()):
        return [
            dict(
                activity_id=activity_id,
                timestamp=NOON + timedelta(seconds=i),
                heart_rate=heart_rate,
                position_lat=1.0 if i in gps_spike_indices else 0.0,
                position_lon=i * 1e-5,
            )
            for i, heart_rate in enumerate(heart_rates)
        ]

    runs = [make_activity(i, "run", 3000.0 + i) for i in range(1, 50)]
    rare_activities = [
        make_activity(50 + i, "curling", s)
        for i, s in enumerate([4e5, 3e3, 4e3, 5e3, 6e3])
    ]
    valid_heart_rates = [150] * 60
    samples = [
        *make_samples(1, valid_heart_rates + [None] * 40),
        *make_samples(2, valid_heart_rates + [0] * 40),
        *make_samples(3, valid_heart_rates, gps_spike_indices=(10, 30)),
        *make_samples(4, [None] * 100),
        *make_samples(5, valid_heart_rates + [0]),
    ]
    scored = outliers.flag_unusual_activities(
        make_df(spark, ACTIVITIES_SCHEMA, runs + rare_activities),
        make_df(spark, FIT_RECORDS_SCHEMA, samples),
    )
    flagged = collect_sorted_rows(
        scored.where("is_unusual"), "activity_id", "reason", "score"
    )
    assert [row[:2] for row in flagged] == [
        (1, "heart_rate_dropouts"),
        (2, "heart_rate_dropouts"),
        (3, "position_spikes"),
        (50, "left_running"),
    ]
    assert flagged[0][2] == flagged[1][2]
