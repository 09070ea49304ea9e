"""Audit the daily job's run log against the schedule and the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, when

from spokelake.days import DAY_OFFSET, DayRange
from spokelake.functions.clock import utc_date
from spokelake.operators.calendar import calendar_days
from spokelake.operators.trips import filter_by_start_date


def audit_runs(
    source: DataFrame,
    run_log: DataFrame,
    run_dates: DayRange,
    day_offset: int = DAY_OFFSET,
) -> DataFrame:
    """Return the load attempt count, source row count and ``finding`` per scheduled run date.

    The finding is ``never_run``, ``load_unfinished`` if the latest load did not succeed,
    ``not_published`` if no registration succeeded after it, or ``complete``. Each registration
    publishes all days, so one from any run date counts. Retries only pick up ``load_unfinished``.
    """
    attempt_id = col("attempt_id")
    succeeded = col("outcome") == "success"
    is_load = col("task_name") == "load"
    is_registration = col("task_name") == "register"
    load_stats = run_log.groupBy("run_date").agg(
        count_if(is_load).alias("load_attempts"),
        F.max(when(is_load, attempt_id)).alias("last_tried"),
        F.max(when(is_load & succeeded, attempt_id)).alias("last_loaded"),
    )
    last_registered = (
        run_log.filter(is_registration & succeeded).select(F.max(attempt_id)).scalar()
    )
    source_counts = (
        filter_by_start_date(source, run_dates.shifted(day_offset))
        .groupBy(date_sub(utc_date("start_time"), day_offset).alias("run_date"))
        .agg(count("*").alias("source_rows"))
    )
    finding = (
        when(col("last_tried").isNull(), "never_run")
        .when(~col("last_tried").eqNullSafe(col("last_loaded")), "load_unfinished")
        .when(last_registered > col("last_loaded"), "complete")
        .otherwise("not_published")
    )
    return (
        calendar_days(source.sparkSession, run_dates)
        .toDF("run_date")
        .join(load_stats, "run_date", "left")
        .join(source_counts, "run_date", "left")
        .select("run_date", "load_attempts", "source_rows", finding.alias("finding"))
        .fillna(0)
    )
