"""Entry points that run the station and route analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokelake.days import HISTORY
from spokelake.sources.scratch import new_scratch_path
from spokelake.sources.snapshots import store_snapshot
from spokelake.sources.tables import read_published_trips, read_raw_table
from spokelake.stations import activity, flow, register, routes
from spokelake.stations.directory import directory, name_history


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension table, write it as a snapshot and read it back.

    The source has no such table. Each row holds a station id, its latest valid name, its departure
    and arrival counts, and its first and last seen times.
    """
    stations = directory(read_published_trips(spark, data_dir))
    return store_snapshot(stations, new_scratch_path(spark, "directory"), "stations")


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's names with their validity periods.

    The standard reports count a renamed station as two; this history links the names. A version is
    valid until the next begins, and reverting to an earlier name creates a new version.
    """
    return name_history(read_published_trips(spark, data_dir))


def monthly_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five busiest stations with their previous month's rank.

    Shows month-over-month changes in popularity. Stations are grouped by id, so a rename does not
    split them, and ties share a rank.
    """
    return activity.monthly_ranking(read_published_trips(spark, data_dir))


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's peak hour on weekdays and on weekends.

    A station should be restocked just before this hour. All tied hours are returned, each with its
    share of the station's trips for that day type.
    """
    return activity.peak_hours(read_published_trips(spark, data_dir))


def station_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail durations per start station.

    Unlike the mean, these are robust to outliers such as lost bikes. Each percentile is an observed
    duration, with no interpolation.
    """
    return activity.duration_percentiles(read_published_trips(spark, data_dir))


def station_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a station has far more or fewer starts than in recent weeks.

    Anomalies suggest events, closures or missing records. A day is flagged if it is more than three
    Poisson standard deviations from the mean for that weekday over the previous four weeks.
    """
    return activity.demand_anomalies(read_published_trips(spark, data_dir), HISTORY)


def station_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a week or more in which a station had no starts.

    Either the station was closed or its records are missing. ``still_idle`` marks periods that
    extend to the end of the history.
    """
    return activity.idle_spells(read_published_trips(spark, data_dir), HISTORY)


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per station and clock hour.

    Net flow shows where and when stations lose or gain bikes. Only trips of 1 to 1,440 minutes are
    included, and an arrival is assigned to the hour in which the trip ends.
    """
    return flow.hourly_flow(read_published_trips(spark, data_dir))


def station_stock_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed to meet each day's demand.

    These are the overnight rebalancing targets: the largest deficit and surplus in the station's
    cumulative net flow since midnight.
    """
    return flow.stock_need(read_published_trips(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's trip count, mean duration and reverse trip count.

    A large directional imbalance means that vans must bring bikes back. Routes are keyed by station
    id, and routes without trips are omitted.
    """
    return routes.traffic_matrix(read_published_trips(spark, data_dir))


def top_destinations_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three most frequent destinations.

    These are most affected when the origin runs out of bikes. Round trips are included, and ties
    are broken by ascending station id.
    """
    return routes.top_destinations(read_published_trips(spark, data_dir))


def station_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily dock requirement with its capacity.

    A station that is often over capacity needs more docks or manual rebalancing. Includes stations
    missing from the register and registered stations without rides.
    """
    stations = read_raw_table(spark, data_dir, "stations")
    return register.check_dock_capacity(read_published_trips(spark, data_dir), stations)


def daily_distance_ridden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance in kilometres and mean speed by bike type.

    Both are lower bounds, as they use straight-line distances between stations. Round trips and
    trips at stations without coordinates cannot be measured; the counts show the coverage.
    """
    stations = read_raw_table(spark, data_dir, "stations")
    return register.compute_distance_ridden(
        read_published_trips(spark, data_dir), stations
    )


def station_closure_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether demand shifts to the three nearest stations while a station is idle.

    Compares each neighbour's mean daily starts during the idle period with the previous four weeks.
    No increase indicates that trips were lost to the closure.
    """
    stations = read_raw_table(spark, data_dir, "stations")
    return register.compute_closure_spillover(
        read_published_trips(spark, data_dir), stations, HISTORY
    )


def station_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the station register and how many trip endpoints each affects.

    Distances, neighbours and capacities all depend on the register's accuracy. Use ``trip_ends``
    to prioritize fixes.
    """
    stations = read_raw_table(spark, data_dir, "stations")
    return register.find_register_faults(
        read_published_trips(spark, data_dir), stations
    )


def too_fast_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose implied straight-line speed exceeds 45 km/h.

    Either the bike was moved by van, or a station id, timestamp or registered position is wrong.
    Many such trips at one station suggest incorrect coordinates.
    """
    stations = read_raw_table(spark, data_dir, "stations")
    return register.find_too_fast_trips(read_published_trips(spark, data_dir), stations)
