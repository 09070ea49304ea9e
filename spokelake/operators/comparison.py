"""Compare tables that have no primary key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def count_rows_by_side(columns: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct combination of ``columns`` in each named DataFrame.

    The comparison is null-safe. Aggregating instead of joining combines duplicates map-side.
    """
    tagged_dfs = [
        df.select(*columns, lit(index).alias("_side"))
        for index, df in enumerate(sides.values())
    ]
    side_counts = [
        count_if(col("_side") == index).alias(name) for index, name in enumerate(sides)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*columns).agg(*side_counts)
