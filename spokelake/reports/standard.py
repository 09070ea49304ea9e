"""The nine standard reports.

Each takes ``tallies``, a DataFrame of additive measures: either ``with_trip_measures(trips)`` for
published trips, or a pre-aggregated table with the report's grouping keys. Counts include only rows
with a trip id. Means include all non-null durations, regardless of trip id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, month, year

from spokelake.operators.ranking import keep_top_ranked
from spokelake.operators.tallies import mean_minutes
from spokelake.schema import PARTITION_DATE, PARTITION_HOUR

# Stations are keyed by both id and name, so a renamed station counts as two.
START_STATION = ("start_station_id", "start_station_name")
NAMED_ROUTE = (*START_STATION, "end_station_id", "end_station_name")


def _date() -> Column:
    return col(PARTITION_DATE).alias("date")


def _hour() -> Column:
    return col(PARTITION_HOUR).alias("hour_of_the_day")


def _trips(name: str) -> Column:
    return F.sum("trip_count").alias(name)


def trips_per_day(tallies: DataFrame) -> DataFrame:
    """Count trips per day, omitting days with no rows."""
    return tallies.groupBy(_date()).agg(_trips("trip_count"))


def avg_duration_per_day(tallies: DataFrame) -> DataFrame:
    """Compute the mean duration per day. Consumers rely on the ``trip_trip_`` column prefix."""
    return tallies.groupBy(_date()).agg(
        mean_minutes().alias("trip_trip_duration_minutes")
    )


def top_start_stations(tallies: DataFrame, count: int = 5) -> DataFrame:
    """Return the top stations by starts, breaking ties by ascending id, then name, nulls first."""
    return select_top_stations(starts_per_station(tallies), count)


def starts_per_station(tallies: DataFrame) -> DataFrame:
    """Count trips per start station."""
    return tallies.groupBy(*START_STATION).agg(_trips("trip_start_count"))


def select_top_stations(start_counts: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows of `starts_per_station`, sorted as in `top_start_stations`."""
    return start_counts.orderBy(desc("trip_start_count"), *START_STATION).limit(count)


def avg_trips_per_hour(tallies: DataFrame) -> DataFrame:
    """Compute the mean trip count per hour of the day, over the days with a row in that hour."""
    average = F.sum("trip_count") / count_distinct(PARTITION_DATE)
    by_hour = tallies.groupBy(_hour()).agg(average.alias("average_trip_count"))
    return by_hour.orderBy("hour_of_the_day")


def most_common_route(tallies: DataFrame) -> DataFrame:
    """Return the most frequent directed route, including ties. Round trips are counted."""
    routes = tallies.groupBy(*NAMED_ROUTE).agg(_trips("trip_route_count"))
    return keep_top_ranked(routes, "trip_route_count")


def trips_per_month(tallies: DataFrame) -> DataFrame:
    """Count trips per calendar month, in chronological order."""
    month_keys = [
        year(PARTITION_DATE).alias("year"),
        month(PARTITION_DATE).alias("month"),
    ]
    return (
        tallies.groupBy(*month_keys)
        .agg(_trips("total_trip_count"))
        .orderBy("year", "month")
    )


def longest_avg_duration_station(tallies: DataFrame) -> DataFrame:
    """Return the top start station by mean duration, including ties, with no minimum trip count."""
    stations = tallies.groupBy(*START_STATION).agg(
        mean_minutes().alias("average_trip_duration")
    )
    return keep_top_ranked(stations, "average_trip_duration")


def busiest_hour(tallies: DataFrame) -> DataFrame:
    """Return the hour of the day with the most trip starts across all days, including ties."""
    hours = tallies.groupBy(_hour()).agg(_trips("total_trip_start_count"))
    return keep_top_ranked(hours, "total_trip_start_count")


def busiest_day(tallies: DataFrame) -> DataFrame:
    """Return the day with the most trips, including ties."""
    return keep_top_ranked(
        tallies.groupBy(_date()).agg(_trips("total_trip_count")), "total_trip_count"
    )
