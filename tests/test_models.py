"""Tests for model accuracy on held-out trips, label leakage, and handling of unseen inputs."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame

from spokelake.models import queries, station_types
from spokelake.models.accuracy import compute_daily_accuracy
from spokelake.models.destination import CHOICES, DestinationModel
from spokelake.models.duration import DurationModel
from spokelake.models.forecast import backtest, forecast_week
from spokelake.models.rider_type import RiderTypeModel
from spokelake.models.station_types import usage_clusters
from spokelake.models.storage import MODELS, load_model, save_model
from spokelake.models.unusual import score_trips
from spokelake.operators.trips import cast_ids, with_partition_keys
from spokelake.ready_made import get_package_queries
from spokelake.sources.tables import read_published_trips
from tests.awkward import generate_edge_case_tables
from tests.building import make_published_df, make_raw_df, trip, write_tables
from tests.comparing import collect_rows, run_sql

TRAINING_FILTER = "start_time < TIMESTAMP '2024-04-01'"
UNSEEN_TRIPS = [
    trip(route=(998, 999), subscriber_type="Guest", bike_type="tandem", minutes=-1),
    trip(route=(None, None), subscriber_type=None, bike_type=None, minutes=None),
]


def test_duration_model_beats_median_baseline(spark, medium_sample):
    [(median, held_out_count)] = run_sql(
        medium_sample,
        f"SELECT median(duration_minutes) FILTER ({TRAINING_FILTER}), count_if(NOT {TRAINING_FILTER}) FROM rides",
    )
    rides = queries.trip_duration_model(spark, medium_sample).toPandas()
    mae = (rides.predicted_minutes - rides.duration_minutes).abs().mean()
    assert len(rides) == held_out_count
    assert mae < 0.8 * (median - rides.duration_minutes).abs().mean()


def test_rider_type_model_beats_majority_class_baseline(spark, medium_sample):
    majority_class_sql = f"SELECT mode(lower(trim(subscriber_type))) FROM loaded_trips WHERE {TRAINING_FILTER}"
    [(majority_class,)] = run_sql(medium_sample, majority_class_sql)
    trips = queries.subscriber_type_model(spark, medium_sample).toPandas()
    labelled = trips.dropna(subset="actual_type")
    accuracy = (labelled.predicted_type == labelled.actual_type).mean()
    assert trips.predicted_type.notna().all()
    assert accuracy > (labelled.actual_type == majority_class).mean() + 0.1


def test_destination_model_beats_top_three_popularity_baseline(spark, medium_sample):
    top_destinations_sql = f"""
        SELECT end_station_id FROM loaded_trips WHERE {TRAINING_FILTER} AND end_station_id IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC LIMIT 3"""
    trips = queries.destination_model(spark, medium_sample).toPandas()
    choices = trips[list(CHOICES)]
    baseline = trips.end_station_id.isin(
        [end for (end,) in run_sql(medium_sample, top_destinations_sql)]
    )
    assert (choices.nunique(axis=1) == 3).all()
    assert (
        choices.eq(trips.end_station_id, axis=0).any(axis=1).mean()
        > 1.5 * baseline.mean()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_sample):
    daily_starts_sql = """
        SELECT start_station_id, partition_date, count(*) FROM loaded_trips
        WHERE start_station_id IS NOT NULL GROUP BY ALL"""
    starts = {
        (station, day): count
        for station, day, count in run_sql(medium_sample, daily_starts_sql)
    }
    stations = sorted({station for station, day in starts if day < date(2024, 4, 22)})
    keys = [
        (station, date(2024, 4, day)) for station in stations for day in range(22, 29)
    ]
    forecast = collect_rows(queries.station_demand_forecast(spark, medium_sample))

    assert [row[:3] for row in forecast] == [(*key, starts.get(key, 0)) for key in keys]
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    naive_error = sum(
        abs(actual - starts.get((station, day - timedelta(7)), 0))
        for station, day, actual, _ in forecast
    )
    assert error < 0.9 * naive_error


def test_clusters_are_compact_and_report_distance_to_centroid(spark, medium_sample):
    start_hours_sql = """
        SELECT start_station_id, list(partition_hour) FROM loaded_trips
        WHERE start_station_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20 ORDER BY ALL"""
    stations = run_sql(medium_sample, start_hours_sql)
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in stations]
    )
    result = collect_rows(queries.station_usage_clusters(spark, medium_sample))
    clusters, distances = (
        np.array([row[column] for row in result]) for column in (2, 3)
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert [row[:2] for row in result] == [
        (station, len(hours)) for station, hours in stations
    ]
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(result)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).all()
    assert (distances**2).sum() < 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("name", "first_day", "answers", "predictions"),
    [
        (
            "trip_duration_model",
            "2024-04-01",
            {"duration_minutes": 777},
            ["predicted_minutes"],
        ),
        (
            "subscriber_type_model",
            "2024-04-01",
            {"subscriber_type": "Other"},
            ["predicted_type"],
        ),
        ("destination_model", "2024-04-01", {"end_station_id": "77"}, CHOICES),
        (
            "station_demand_forecast",
            "2024-04-22",
            {"start_station_id": 3},
            ["predicted_starts"],
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, name, first_day, answers, predictions
):
    trips = generate_edge_case_tables(seed=1)["trips"]
    training = [row for row in trips if str(row["start_time"]) < first_day]
    held_out = [
        trip(n, f"{first_day} 00:00", n, route=(n % 4, n % 3)) for n in range(1, 60)
    ]

    def predict(subdir, rows):
        data_dir = write_tables(tmp_path / subdir, trips=training + rows)
        return collect_rows(
            get_package_queries("models")[name](spark, data_dir).select(*predictions)
        )

    original = predict("a", held_out)
    relabelled = predict("b", [row | answers for row in held_out])
    assert original
    for original_row, relabelled_row in zip(original, relabelled, strict=True):
        assert original_row == pytest.approx(relabelled_row)


def test_duration_of_unseen_trips_is_finite_and_positive(spark):
    training = [trip(minutes=5, route=(1, 2))] * 30 + [
        trip(minutes=50, route=(1, 3))
    ] * 30
    model = DurationModel.fit(
        make_published_df(spark, training + [trip(minutes=43_200)])
    )
    trips = make_published_df(
        spark, [*UNSEEN_TRIPS, trip(route=(1, 2)), trip(route=(1, 3))]
    )
    minutes = dict(
        collect_rows(model.predict(trips).select("end_station_id", "predicted_minutes"))
    )
    geometric_mean = math.sqrt(5 * 50)
    assert minutes == pytest.approx(
        {None: geometric_mean, 999: geometric_mean, 2: 5, 3: 50}, rel=0.02
    )


def test_rider_type_of_unseen_trips_is_a_training_label(spark):
    labels = (" STAFF", "staff", "Guest's `x`", "", None)
    training = [trip(subscriber_type=label) for label in labels]
    predicted = RiderTypeModel.fit(make_published_df(spark, training)).predict(
        make_published_df(spark, UNSEEN_TRIPS)
    )
    assert collect_rows(predicted.select("predicted_type")) == [("staff",), ("staff",)]


def test_rider_type_model_learns_many_classes(spark):
    trips = [trip(n, route=(n, 1), subscriber_type=f"pass {n}") for n in range(40)]
    model = RiderTypeModel.fit(make_published_df(spark, trips * 5))
    predicted = model.predict(make_published_df(spark, trips)).select(
        "trip_id", "predicted_type"
    )
    assert collect_rows(predicted) == [(n, f"pass {n}") for n in range(40)]


def test_rider_type_model_learns_rare_class(spark):
    common = [
        trip(route=(n % 5, 1), subscriber_type=f"pass {n % 2}") for n in range(9_990)
    ]
    rare = trip(start="2024-04-29 03:00", route=(77, 1), subscriber_type="Night Porter")
    model = RiderTypeModel.fit(make_published_df(spark, common + [rare] * 10))
    predicted = model.predict(make_published_df(spark, [rare, common[0]]))
    assert collect_rows(predicted.select("predicted_type")) == [
        ("night porter",),
        ("pass 0",),
    ]


def test_predicts_most_frequent_label_when_all_labels_are_rare(spark):
    training = [trip(subscriber_type=f"notice {n}") for n in [*range(500), 77]]
    predicted = RiderTypeModel.fit(make_published_df(spark, training)).predict(
        make_published_df(spark, UNSEEN_TRIPS)
    )
    assert collect_rows(predicted.select("predicted_type")) == [
        ("notice 77",),
        ("notice 77",),
    ]


@pytest.mark.parametrize("tables", ["awkward", "no_rows"])
@pytest.mark.parametrize("kind", MODELS)
def test_save_load_round_trip_preserves_predictions(
    spark, request, tmp_path, kind, tables
):
    trained = MODELS[kind].fit(
        read_published_trips(spark, request.getfixturevalue(tables))
    )
    save_model(spark, trained, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))

    trips = make_published_df(spark, [*UNSEEN_TRIPS, trip()])
    assert collect_rows(loaded.predict(trips)) == collect_rows(trained.predict(trips))
    parts = [*vars(loaded).values(), *getattr(loaded, "effects", [])]
    files = [
        file
        for part in parts
        if isinstance(part, DataFrame)
        for file in part.inputFiles()
    ]
    assert files or tables == "no_rows"
    assert all(str(tmp_path) in file for file in files)


@pytest.mark.parametrize(
    ("kind", "error", "guess_error"),
    [("duration", 3, 5), ("rider-type", 0.25, 0.5), ("destination", 0.25, 0.5)],
)
def test_daily_accuracy_compares_model_with_constant_baseline(
    spark, kind, error, guess_error
):
    training = [
        trip(route=(1, 11), minutes=4, subscriber_type="Day Pass"),
        trip(route=(2, 12), minutes=4, subscriber_type="Day Pass"),
        trip(route=(3, 13), minutes=16, subscriber_type="Staff"),
        trip(route=(4, 14), minutes=16, subscriber_type="Staff"),
    ]
    outliers = {
        "duration": training[2] | {"duration_minutes": 4},
        "rider-type": training[2] | {"subscriber_type": "Guest"},
        "destination": training[2] | {"end_station_id": "99"},
    }
    unlabelled = trip(route=(1, None), minutes=None, subscriber_type=" ")
    held_out = [training[0], training[1], outliers[kind], training[3], unlabelled]

    model = MODELS[kind].fit(make_published_df(spark, training * 100))
    [(day, *metrics)] = collect_rows(
        compute_daily_accuracy(model, make_published_df(spark, held_out))
    )
    assert day == date(2024, 4, 29)
    assert metrics == pytest.approx(
        [4, error, guess_error, 1 - error / guess_error], rel=1e-4
    )


def test_every_model_beats_baseline_on_nearly_all_held_out_days(spark, medium_sample):
    accuracy = queries.daily_model_accuracy(spark, medium_sample).toPandas()
    assert accuracy.date.min() == queries.FIRST_HELD_OUT_DAY
    assert set(accuracy.model) == set(MODELS)
    assert ((accuracy.skill > 0).groupby(accuracy.model).mean() > 0.9).all()


def test_predicted_destinations_come_from_training_and_are_null_padded(spark):
    training = [trip(route=route) for route in [(1, 2), (1, 2), (4, 3)]]
    trips = make_published_df(spark, [trip(route=(start, 9)) for start in (2, 4, 998)])
    predicted = DestinationModel.fit(make_published_df(spark, training)).predict(trips)
    assert collect_rows(predicted.select("start_station_id", *CHOICES)) == [
        (2, 2, 3, None),
        (4, 3, 2, None),
        (998, 2, 3, None),
    ]


def test_forecast_ignores_days_before_station_opened(spark):
    trips = [
        trip(start=f"2024-04-{day} 08:00") for day in range(15, 22) for _ in range(4)
    ]
    forecast = forecast_week(make_published_df(spark, trips), date(2024, 4, 22))
    assert [row.predicted_starts for row in forecast.collect()] == pytest.approx(
        [4] * 7
    )


def test_backtest_forecasts_each_week_from_prior_data_only(spark):
    daily_starts = [4] * 14 + [6] * 7 + [50]
    trips = [
        trip(start=f"2024-04-{day:02} 08:00")
        for day, starts in enumerate(daily_starts, start=1)
        for _ in range(starts)
    ]
    steady, rising = collect_rows(
        backtest(make_published_df(spark, trips), date(2024, 4, 22), weeks=4)
    )
    assert (steady[0], rising[0]) == (date(2024, 4, 8), date(2024, 4, 15))
    assert steady[1:] == pytest.approx((7, 0, 0, 0))
    assert rising[1:] == pytest.approx((7, 2, 2, -2))


def test_fewer_stations_than_clusters(spark):
    trips = [trip(route=(1, 2))] * 20 + [trip(route=(2, 1))] * 19
    assert collect_rows(usage_clusters(make_published_df(spark, trips))) == [
        (1, 20, 0, 0.0)
    ]


def test_k_means_retries_or_raises_at_iteration_limit(
    spark, medium_sample, monkeypatch
):
    trips = read_published_trips(spark, medium_sample)
    converged = collect_rows(usage_clusters(trips).drop("distance"))
    monkeypatch.setattr(station_types, "_ITERATION_LIMITS", (1, 100))
    assert collect_rows(usage_clusters(trips).drop("distance")) == converged
    monkeypatch.setattr(station_types, "_ITERATION_LIMITS", (1,))
    with pytest.raises(RuntimeError, match="did not converge"):
        usage_clusters(trips)


def test_misuse_scores_higher_than_frequent_invalid_durations(spark):
    normal = [trip(100 + n, minutes=9 + n % 3) for n in range(2_940)]
    invalid = [trip(50, minutes=None), trip(51, minutes=0)] * 30
    misuse = [trip(1, minutes=300), trip(2, "2024-04-29 03:00", route=(1, 77))]
    scores = score_trips(make_published_df(spark, normal + invalid + misuse))
    highest = scores.orderBy("score", ascending=False).limit(2)
    assert collect_rows(highest.select("trip_id")) == [(1,), (2,)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    normal = [
        trip(100 + n, minutes=9 + n % 3, route=(1, 2 + n % 2)) for n in range(300)
    ]
    anomalies = {
        "route": trip(1, route=(1, 77)),
        "hour": trip(2, "2024-04-29 03:00"),
        "duration": trip(3, minutes=900),
        "rider": trip(4, subscriber_type="Staff"),
    }
    incomplete = [trip(5, minutes=0), trip(6, start=None)]
    raw_df = make_raw_df(spark, [*normal, *anomalies.values(), *incomplete])
    scores = score_trips(with_partition_keys(cast_ids(raw_df)))
    highest = (
        scores.orderBy("score", ascending=False)
        .limit(6)
        .select("trip_id", "main_reason")
    )
    assert collect_rows(highest) == [
        *enumerate(anomalies, start=1),
        (5, "invalid_duration"),
        (6, "hour"),
    ]


def test_every_row_gets_a_finite_score(spark, awkward):
    scores = [
        row.score for row in queries.unusual_trip_scores(spark, awkward).collect()
    ]
    assert len(scores) == len(generate_edge_case_tables(seed=1)["trips"])
    assert all(0 <= score < math.inf for score in scores)


@pytest.mark.parametrize("name", get_package_queries("models"))
def test_empty_input_returns_no_predictions(spark, no_rows, name):
    assert get_package_queries("models")[name](spark, no_rows).collect() == []
