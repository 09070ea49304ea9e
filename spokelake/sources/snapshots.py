"""Persisted results that are fully overwritten on each write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from spokelake.sources.partitioned import PartitionedDataset


class Snapshot:
    """A named result stored under ``<root>/table=<name>`` and fully overwritten on each write."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, schema: StructType
    ) -> None:
        if not name.isidentifier():
            raise ValueError(
                f"a snapshot is named with letters, digits and _, not {name!r}"
            )
        partitioned_schema = StructType([*schema, StructField("table", StringType())])
        self._dataset = PartitionedDataset(spark, root, partitioned_schema, ["table"])
        self._name = name

    def write(self, df: DataFrame) -> None:
        """Overwrite the snapshot. The old rows stay readable while the new ones are computed."""
        self._dataset.replace(df.withColumn("table", lit(self._name)), [self._name])

    def read(self) -> DataFrame:
        """Read the snapshot, which is empty before the first write."""
        return self._dataset.read([self._name]).drop("table")


def store_snapshot(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as a `Snapshot` and return a DataFrame that reads it back."""
    snapshot = Snapshot(df.sparkSession, root, name, df.schema)
    snapshot.write(df)
    return snapshot.read()
