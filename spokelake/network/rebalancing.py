"""Plan overnight rebalancing moves that offset each station's daily net flow of bikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lead, when

from spokelake.functions.clock import utc_date
from spokelake.network.grouping import service_zones
from spokelake.operators.lookups import materialize_lookup
from spokelake.stations.flow import build_dock_events


def moves_within_service_zones(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Run `plan_overnight_moves` with the `service_zones` derived from the same trips."""
    return plan_overnight_moves(trips, service_zones(trips, resolution))


def plan_overnight_moves(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the number of ``bikes`` to move between stations in each zone after each day.

    ``zones`` maps ``station_id`` to ``zone_id``. A zone's net surplus or deficit cannot be balanced
    internally, so it moves to or from the depot, represented by a null station id.

    Surpluses and deficits are matched on their cumulative sums within each zone, largest first.
    This needs at most one move per station and avoids pairwise station comparisons.
    """
    group_cols = ["date", "zone_id"]
    surplus = col("surplus")
    balances = (
        build_dock_events(trips)
        .groupBy("station_id", utc_date("instant").alias("date"))
        .agg(F.sum("change").alias("surplus"))
        .filter(surplus != 0)
        .join(materialize_lookup(zones.select("station_id", "zone_id")), "station_id")
    )
    imbalance_window = Window.partitionBy(*group_cols).orderBy(
        F.abs(surplus).desc(), "station_id"
    )
    cumulative_surplus = F.sum(when(surplus > 0, surplus)).over(imbalance_window)
    cumulative_deficit = F.sum(when(surplus < 0, -surplus)).over(imbalance_window)
    boundaries = (
        balances.withColumn(
            "number",
            when(surplus > 0, cumulative_surplus).otherwise(cumulative_deficit),
        )
        .groupBy(*group_cols, "number")
        .agg(
            F.max(when(surplus > 0, col("station_id"))).alias("giver"),
            F.max(when(surplus < 0, col("station_id"))).alias("taker"),
        )
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("number"))
    return boundaries.select(
        *group_cols,
        last("giver", ignorenulls=True)
        .over(descending_window)
        .alias("from_station_id"),
        last("taker", ignorenulls=True).over(descending_window).alias("to_station_id"),
        (col("number") - lead("number", 1, 0).over(descending_window)).alias("bikes"),
    )
