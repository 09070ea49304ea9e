"""Queries that train models on a dataset's earlier trips and apply them to its later trips."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokelake.concurrency import run_concurrently
from spokelake.days import HISTORY
from spokelake.functions.text import clean_label
from spokelake.models.accuracy import compute_daily_accuracy
from spokelake.models.destination import DestinationModel
from spokelake.models.duration import DurationModel
from spokelake.models.forecast import backtest, forecast_week
from spokelake.models.rider_type import RiderTypeModel
from spokelake.models.station_types import usage_clusters
from spokelake.models.storage import MODELS
from spokelake.models.unusual import score_trips
from spokelake.operators.trips import (
    before,
    cast_ids,
    rides,
    since,
    filter_not_null,
    with_partition_keys,
)
from spokelake.schema import ROUTE
from spokelake.sources.tables import read_published_trips, read_raw_table

FIRST_HELD_OUT_DAY = date(2024, 4, 1)
FIRST_FORECAST_DAY = date(2024, 4, 22)


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trips = read_published_trips(spark, data_dir)
    return before(trips, FIRST_HELD_OUT_DAY), since(trips, FIRST_HELD_OUT_DAY)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for the held-out rides.

    Predictions estimate when a bike will be returned. The model is trained on the stations, hour,
    rider type and bike type of trips before `FIRST_HELD_OUT_DAY`.
    """
    train_df, test_df = _load_train_test_split(spark, data_dir)
    predictions = DurationModel.fit(train_df).predict(rides(test_df))
    return predictions.select(
        "trip_id", "start_time", "duration_minutes", "predicted_minutes"
    )


def subscriber_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual rider types for the held-out trips.

    Predictions can be used to impute types missing from the source. Only types seen before
    `FIRST_HELD_OUT_DAY` are predicted.
    """
    train_df, test_df = _load_train_test_split(spark, data_dir)
    predictions = RiderTypeModel.fit(train_df).predict(test_df)
    actual = clean_label("subscriber_type").alias("actual_type")
    return predictions.select("trip_id", "start_time", actual, "predicted_type")


def destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three predicted destinations and the actual one for the held-out trips.

    Predictions are available when a trip starts and show where docks will soon be needed. The model
    is trained only on trips before `FIRST_HELD_OUT_DAY`.
    """
    train_df, test_df = _load_train_test_split(spark, data_dir)
    trips_with_route = filter_not_null(test_df, *ROUTE).select(
        "trip_id", "start_time", *ROUTE
    )
    return DestinationModel.fit(train_df).predict(trips_with_route)


def daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of the duration, rider type and destination models on each held-out day.

    Each error is reported with that of a constant baseline. A ``skill`` that declines as the
    training data ages indicates that the model needs retraining.
    """
    train_df, test_df = _load_train_test_split(spark, data_dir)

    def evaluate_model(model_type: str) -> DataFrame:
        accuracy = compute_daily_accuracy(MODELS[model_type].fit(train_df), test_df)
        return accuracy.select(lit(model_type).alias("model"), "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, evaluate_model, MODELS, len(MODELS))
    )


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual daily starts per station.

    Bike rebalancing and staffing are planned a week ahead. The forecast uses only data from before
    `FIRST_FORECAST_DAY`.
    """
    return forecast_week(read_published_trips(spark, data_dir), FIRST_FORECAST_DAY)


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly forecast on each of the last twelve weeks of history.

    One good week can be due to chance. The backtest shows whether the forecast consistently beats
    repeating the previous week, and whether it lags seasonal trends.
    """
    return backtest(read_published_trips(spark, data_dir), HISTORY.last + timedelta(1))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly distribution of trip starts.

    Residential, office and park stations have different usage patterns, and stations in one cluster
    can share a rebalancing plan. Stations with fewer than twenty starts are excluded.
    """
    return usage_clusters(read_published_trips(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every source row, including rows without a start time.

    The highest scores should be reviewed for faults and misuse. ``main_reason`` identifies the most
    anomalous feature: route, rider type, hour or duration.
    """
    return score_trips(with_partition_keys(cast_ids(read_raw_table(spark, data_dir))))
