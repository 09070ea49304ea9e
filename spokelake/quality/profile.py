"""Profile raw source columns and measure the ids that a load would lose when casting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType

from spokelake.functions.clock import utc_date
from spokelake.functions.ids import is_number
from spokelake.functions.text import exact_text
from spokelake.operators.trips import cast_ids, filter_not_null
from spokelake.schema import TEXT_ID_COLUMNS


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, distinct and blank counts, top value frequency and max length.

    All columns are profiled in a single scan, with values pre-aggregated before the shuffle. Blank
    count and max length are null for non-string columns.
    """
    fields = df.schema.fields
    value, frequency = col("value"), col("count")
    unpivoted = df.select(
        posexplode(array(*map(exact_text, fields))).alias("position", "value")
    )
    placeholder_rows = df.sparkSession.range(0, len(fields), numPartitions=1).select(
        col("id").cast("int"), lit(None).cast("string"), lit(0).cast("long")
    )
    frequencies = unpivoted.groupBy("position", "value").count().union(placeholder_rows)

    def frequency_if(condition: Column) -> Column:
        return when(condition, frequency).otherwise(0)

    is_string = lit([isinstance(field.dataType, StringType) for field in fields])[
        col("position")
    ]
    return (
        frequencies.groupBy("position")
        .agg(
            lit(df.columns)[col("position")].alias("column_name"),
            F.sum(frequency).alias("row_count"),
            F.sum(frequency_if(value.isNull())).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(frequency_if(value.isNotNull())).alias("top_count"),
            when(is_string, F.sum(frequency_if(trim(value) == ""))).alias(
                "blank_count"
            ),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
        .drop("position")
    )


def count_id_loss_by_day(raw_trips: DataFrame) -> DataFrame:
    """Count successfully cast, missing, overflowing and malformed ids per day and string id column."""
    id_columns = {f"{name}_number": col(name) for name in TEXT_ID_COLUMNS}

    def count_cast_results(name: str) -> Column:
        cast_succeeded = col(f"{name}_number").isNotNull()
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("present"),
            count_if(cast_succeeded | is_number(col(name))).alias("well_formed"),
            count_if(cast_succeeded).alias("kept"),
        )

    total, non_null, well_formed, valid = map(
        col, ("rows", "present", "well_formed", "kept")
    )
    return (
        cast_ids(
            filter_not_null(raw_trips, "start_time").withColumns(id_columns),
            columns=list(id_columns),
        )
        .groupBy(utc_date("start_time").alias("date"))
        .agg(
            count("*").alias("rows"),
            array(*map(count_cast_results, TEXT_ID_COLUMNS)).alias("columns"),
        )
        .select("date", "rows", inline("columns"))
        .select(
            "date",
            "column_name",
            valid.alias("kept_count"),
            (total - non_null).alias("missing_count"),
            (well_formed - valid).alias("too_large_count"),
            (non_null - well_formed).alias("malformed_count"),
            ((total - valid) / total).alias("loss_share"),
        )
    )
