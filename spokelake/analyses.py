"""Run analyses by name on any date range of a stored dataset, including archived days.

Analyses share their names with the built-in queries, which read the source tables instead and use
fixed parameters.
"""

import inspect
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from spokelake.days import DayRange
from spokelake.demand import riding_time, trends
from spokelake.fleet import movements, usage
from spokelake.models import forecast, station_types, unusual
from spokelake.network import grouping, importance, paths, rebalancing
from spokelake.plans.history import TripHistory
from spokelake.quality import completeness, drift, plausibility, repairs, versions
from spokelake.sketches import estimates
from spokelake.sources.dataset import TripDataset
from spokelake.stations import activity, directory, flow, routes

Analysis = Callable[..., DataFrame]

_TRIP_ANALYSES: dict[str, Analysis] = {
    "duplicate_trip_removal": versions.one_row_per_trip,
    "report_cleaning_impact": versions.cleaning_impact,
    "overlapping_bike_trips": plausibility.overlapping_trips,
    "route_duration_outliers": plausibility.duration_outliers,
    "missing_end_station_repair": repairs.infer_end_stations,
    "station_id_recovery": repairs.stations_by_name,
    "daily_mix_drift": drift.mix_drift,
    "monthly_rider_mix": trends.rider_mix,
    "duration_histogram": riding_time.duration_bins,
    "peak_trips_under_way": riding_time.daily_peaks,
    "riding_minutes_per_hour": riding_time.minutes_per_hour,
    "station_directory": directory.directory,
    "station_name_history": directory.name_history,
    "monthly_station_ranking": activity.monthly_ranking,
    "station_peak_hours": activity.peak_hours,
    "station_duration_percentiles": activity.duration_percentiles,
    "station_hourly_flow": flow.hourly_flow,
    "station_stock_need": flow.stock_need,
    "route_matrix": routes.traffic_matrix,
    "top_destinations_per_station": routes.top_destinations,
    "bike_monthly_use": usage.monthly_use,
    "bike_service_dates": usage.service_dates,
    "bike_type_pace": usage.pace_by_type,
    "bike_relocations": movements.relocations,
    "bike_ride_chains": movements.ride_chains,
    "station_dwell_times": movements.dwell_times,
    "station_importance": importance.page_rank,
    "station_networks": grouping.networks,
    "station_service_zones": grouping.service_zones,
    "quickest_times_from_hub": paths.times_from_hub,
    "overnight_rebalancing_plan": rebalancing.moves_within_service_zones,
    "approx_bikes_per_station": estimates.bikes_per_station,
    "approx_duration_quantiles": estimates.daily_duration_quantiles,
    "approx_frequent_routes": estimates.frequent_routes,
    "station_usage_clusters": station_types.usage_clusters,
    "unusual_trip_scores": unusual.score_trips,
}
# These also report on days or hours without trips, so they take the date range as an argument.
_DATE_RANGE_ANALYSES: dict[str, Analysis] = {
    "missing_hour_gaps": completeness.empty_hours,
    "daily_trip_trend": trends.daily_trend,
    "weekday_hour_profile": trends.week_profile,
    "station_demand_anomalies": activity.demand_anomalies,
    "station_idle_spells": activity.idle_spells,
    "station_midnight_stock": movements.midnight_stock,
}
# These look back from an as-of date, which is the day after the range ends.
_AS_OF_DATE_ANALYSES: dict[str, Analysis] = {
    "missing_bikes": usage.unused_bikes,
    "station_demand_forecast": forecast.coming_week,
    "demand_forecast_backtest": forecast.backtest,
}
ANALYSES = _TRIP_ANALYSES | _DATE_RANGE_ANALYSES | _AS_OF_DATE_ANALYSES


def get_default_options(name: str) -> dict[str, float]:
    """Return the configurable parameters of an analysis and their defaults."""
    parameters = inspect.signature(ANALYSES[name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def run_analysis(
    name: str,
    dataset: TripDataset,
    days: DayRange | None = None,
    options: Mapping[str, float] | None = None,
) -> DataFrame:
    """Run an analysis on a date range, defaulting to all stored days.

    Partitions outside the range are pruned before file listing. If an analysis needs history, such
    as a bike's last trip or previous weeks, extend the range to cover the lookback period.
    """
    options = options or {}
    _validate_options(name, options)
    trips = TripHistory(dataset).read_published(days)
    if name in _TRIP_ANALYSES:
        return _TRIP_ANALYSES[name](trips, **options)
    days = days or _get_stored_range(dataset)
    if name in _DATE_RANGE_ANALYSES:
        return _DATE_RANGE_ANALYSES[name](trips, days, **options)
    return _AS_OF_DATE_ANALYSES[name](trips, days.last + timedelta(1), **options)


def _validate_options(name: str, options: Mapping[str, float]) -> None:
    defaults = get_default_options(name)
    for key, value in options.items():
        if key not in defaults:
            raise ValueError(f"{name} has no option {key}")
        if not value > 0:
            raise ValueError(f"{key} must be above 0, not {value}")
        if isinstance(defaults[key], int) and not isinstance(value, int):
            raise ValueError(f"{key} must be a whole number, not {value}")


def _get_stored_range(dataset: TripDataset) -> DayRange:
    days = TripHistory(dataset).stored_days()
    if not days:
        raise ValueError(f"{dataset.root} has no trips, so name the days to report on")
    return DayRange(days[0], days[-1])
