"""Normalisation of free-text fields in trip records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, trim, unix_micros
from pyspark.sql.types import StructField, TimestampType


def clean_name(text: Column | str) -> Column:
    """Trim surrounding spaces (U+0020), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def clean_label(text: Column | str) -> Column:
    """Trim and lowercase a rider or bike type, returning null if the result is empty."""
    return lower(clean_name(text))


def exact_text(field: StructField) -> Column:
    """Cast a column to string losslessly, so columns of different types can be unpivoted."""
    is_timestamp = isinstance(field.dataType, TimestampType)
    return (unix_micros(field.name) if is_timestamp else col(field.name)).cast("string")
