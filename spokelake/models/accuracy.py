"""Evaluation of trained models on later trips, to detect when they need retraining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, try_divide

from spokelake.models.storage import TripModel
from spokelake.schema import PARTITION_DATE


def compute_daily_accuracy(model: TripModel, trips: DataFrame) -> DataFrame:
    """Compute the daily mean error of the model and of a constant baseline prediction.

    Errors are in minutes for durations and are misclassification rates otherwise. ``skill`` is the
    relative error reduction over the baseline; at or below 0, the model does not beat it.
    """
    return (
        model.errors(trips)
        .groupBy(col(PARTITION_DATE).alias("date"))
        .agg(
            count("*").alias("judged_rows"),
            avg("error").alias("mean_error"),
            avg("guess_error").alias("mean_guess_error"),
        )
        .withColumn("skill", 1 - try_divide("mean_error", "mean_guess_error"))
    )
