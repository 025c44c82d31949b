"""Test models against held-out trips, injected anomalies and a local k-means baseline with random restarts."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from linkshed.plans.models import jobs, queries
from tests.support.compare import assert_same_rows, get_reference_rows
from tests.support.tables import format_gtfs_time, make_link, read_rows, write_tables


def timetable(data_dir, minutes_by_trip):
    """Write a timetable of two-stop trips from ``{(route, hour, run): minutes}``. Route n is about n + 1 km long."""
    routes = {route for route, _, _ in minutes_by_trip}
    stop_times = []
    for (route, hour, run), minutes in minutes_by_trip.items():
        start = format_gtfs_time(3600 * hour + run)
        end = format_gtfs_time(3600 * hour + run + int(60 * minutes))
        trip_id = f"{route}/{hour}/{run}"
        stop_times += [
            (trip_id, "depot", 1, start, start),
            (trip_id, f"end{route}", 2, end, end),
        ]
    return write_tables(
        data_dir,
        stop_times=stop_times,
        trips=[
            (f"{route}/{hour}/{run}", str(route), "s")
            for route, hour, run in minutes_by_trip
        ],
        routes=[(str(route), None, 3) for route in routes],
        stops=[("depot", 10, 0)]
        + [(f"end{route}", 10, 0.009 * (route + 1)) for route in routes],
    )


def test_duration_model_beats_constant_baseline_on_unseen_routes_and_reloads(
    spark, larger_sample_dir, tmp_path
):
    predictions = jobs.trip_duration_model(
        spark, larger_sample_dir, str(tmp_path)
    ).toPandas()
    model_error = (
        (predictions.predicted_minutes - predictions.actual_minutes).abs().median()
    )
    baseline_error = (
        (predictions.actual_minutes - predictions.actual_minutes.median())
        .abs()
        .median()
    )
    assert model_error < baseline_error / 2
    metrics = spark.read.parquet(str(tmp_path / "errors")).first()
    assert (metrics.model_error, metrics.constant_error) == pytest.approx(
        (model_error, baseline_error), rel=0.02
    )

    inference_columns = ("route_type", "call_count", "length_km", "start_hour")
    features_df = queries.trip_features(spark, larger_sample_dir).select(
        *inference_columns
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(features_df)
    assert (
        scored_df.where("predicted_minutes BETWEEN 0.001 AND 10000").count()
        == features_df.count()
    )


def test_predicts_every_trip_with_duration_despite_invalid_coordinates(
    spark, messy_dir
):
    route_ids = {route["route_id"] for route in read_rows(messy_dir, "routes")}
    valid_trip_ids = {
        trip["trip_id"]
        for trip in read_rows(messy_dir, "trips")
        if trip["route_id"] in route_ids
    }
    spans = [
        span
        for span in get_reference_rows("stream_trip_spans", messy_dir)
        if span["duration_secs"]
    ]
    predictions_df = jobs.trip_duration_model(spark, messy_dir).where(
        "predicted_minutes BETWEEN 0.001 AND 10000"
    )
    expected = [
        (span["trip_id"], span["duration_secs"] / 60)
        for span in spans
        if span["trip_id"] in valid_trip_ids
    ]
    assert_same_rows(predictions_df.select("trip_id", "actual_minutes"), expected)


@pytest.mark.parametrize("routes", [1, 12])
def test_route_labels_do_not_leak_into_own_predictions(spark, tmp_path, routes):
    def predict_first_route(duration_minutes):
        minutes_by_trip = {
            (route, hour, 0): 3 * route or duration_minutes
            for route in range(routes)
            for hour in (7, 12)
        }
        predictions_df = jobs.trip_duration_model(
            spark, timetable(tmp_path / str(duration_minutes), minutes_by_trip)
        )
        return predictions_df.where("route_id = '0'").select(
            "trip_id", "predicted_minutes"
        )

    assert_same_rows(predict_first_route(2), predict_first_route(500))


def test_flags_injected_anomalies_but_not_slow_routes_or_peak_hours(spark, tmp_path):
    rng = random.Random(13)
    minutes_by_trip = {
        (route, hour, run): (10 + 40 * (route % 3))
        * (1.6 if hour == 8 else 1)
        * rng.uniform(0.95, 1.05)
        for route in range(8)
        for hour in (6, 8, 11, 14)
        for run in range(6)
    }
    minutes_by_trip[1, 11, 2] *= 1.6
    minutes_by_trip[2, 8, 0] /= 2
    minutes_by_trip[3, 6, 5] = -30
    rows = queries.unusual_trips(spark, timetable(tmp_path, minutes_by_trip)).collect()
    assert len(rows) == len(minutes_by_trip)
    is_slow_by_trip = {
        row.trip_id: row.excess_minutes > 0 for row in rows if row.unusual
    }
    assert is_slow_by_trip == {"1/11/2": True, "2/8/0": False, "3/6/5": False}


def spread(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def predict_nearest_centroid(points, labels):
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    return cluster_ids[
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    ]


def test_service_cluster_inertia_is_close_to_best_local_kmeans_run(
    spark, larger_sample_dir, tmp_path
):
    links = pd.DataFrame(read_rows(larger_sample_dir, "published_links"))
    by_origin = links.assign(
        at_weekend=links.weekend * links.number_of_trips_per_day
    ).groupby("from_loc_code")
    trip_counts = by_origin.number_of_trips_per_day.sum()
    weekend_share = by_origin.at_weekend.sum() / trip_counts
    features = np.c_[
        by_origin.to_loc_code.nunique(),
        trip_counts,
        by_origin.travel_time_median.mean(),
        weekend_share,
    ]
    points = np.c_[np.log(features[:, :3]), features[:, 3]]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    result = (
        jobs.locality_service_clusters(spark, larger_sample_dir, str(tmp_path))
        .toPandas()
        .set_index("loc_code")
    )
    labels = result.loc[trip_counts.index].cluster.to_numpy()
    assert result.loc[trip_counts.index].drop(
        columns="cluster"
    ).to_numpy() == pytest.approx(features)
    assert (predict_nearest_centroid(points, labels) == labels).mean() >= 0.9

    best_inertia = np.inf
    for seed in range(100):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        local_labels = np.linalg.norm(
            points[:, None] - initial_centroids, axis=2
        ).argmin(axis=1)
        for _ in range(30):
            local_labels = predict_nearest_centroid(points, local_labels)
        best_inertia = min(best_inertia, spread(points, local_labels))
    assert spread(points, labels) <= 1.2 * best_inertia
    cluster_sizes_df = spark.read.parquet(str(tmp_path / "centres")).select(
        "cluster", "size"
    )
    assert_same_rows(cluster_sizes_df, enumerate(np.bincount(labels).tolist()))


def test_four_distinct_profiles_produce_four_clusters(spark, tmp_path):
    links = [
        make_link(f"o{i}", "hub", trips=trips)
        for i, trips in enumerate([1] * 30 + [1000, 1001, 1002])
    ]
    clusters_df = jobs.locality_service_clusters(
        spark, write_tables(tmp_path, published_links=links)
    )
    assert {row.cluster for row in clusters_df.collect()} == {0, 1, 2, 3}
