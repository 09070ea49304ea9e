"""Idempotent sinks for ``foreachBatch``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from spokelake.operators.calendar import collect_distinct_dates
from spokelake.sources.dataset import TripDataset
from spokelake.sources.partitioned import PartitionedDataset

_BATCH_ID_COLUMN = "batch_id"


class AppendLog:
    """An append sink partitioned by batch id. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        log_schema = StructType([*schema, StructField(_BATCH_ID_COLUMN, LongType())])
        self._batches = PartitionedDataset(spark, root, log_schema, [_BATCH_ID_COLUMN])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        self._batches.replace(
            batch_df.withColumn(_BATCH_ID_COLUMN, lit(batch_id)), [batch_id]
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._batches.read().drop(_BATCH_ID_COLUMN)


class UpdateLog(AppendLog):
    """A merge-on-read upsert sink in which each batch writes only its changed rows.

    Every ``full_every`` batches, a full snapshot is written instead. Readers start from the latest
    snapshot and take the latest row per key, so older partitions can safely expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        full_every: int = 24,
    ) -> None:
        super().__init__(spark, root, schema)
        self._columns = schema.names
        self._keys = list(keys)
        self._full_every = full_every

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changed rows, or a full snapshot if one is due."""
        if batch_id > 0 and batch_id % self._full_every == 0:
            updates = batch_df.withColumn(_BATCH_ID_COLUMN, lit(batch_id))
            batch_df = self._newest(
                self._versions_up_to(batch_id - 1).unionByName(updates)
            )
        super().store(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        last_batch_id = max(map(int, self._batches.folder_keys()), default=0)
        return self._newest(self._versions_up_to(last_batch_id))

    def _versions_up_to(self, batch_id: int) -> DataFrame:
        return self._batches.read(
            range(batch_id - batch_id % self._full_every, batch_id + 1)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self._keys]
        latest_values = [
            max_by(name, _BATCH_ID_COLUMN).alias(name) for name in value_columns
        ]
        return versions.groupBy(*self._keys).agg(*latest_values).select(*self._columns)


class DeliveryAppender:
    """Appends batches of deliveries to a trip dataset, writing each ``delivery_id`` exactly once.

    Unlike Spark's file sink, it keeps no metadata log alongside the data, so the dataset can also
    be registered as a table, reloaded and compacted.
    """

    def __init__(self, dataset: TripDataset) -> None:
        self._dataset = dataset
        self._last_begun: int | None = None

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, deduplicating against stored rows only if it may be a replay."""
        is_new_batch = self._last_begun == batch_id - 1
        self._last_begun = batch_id
        if not is_new_batch and self._dataset.folder_keys():
            batch_df = batch_df.join(
                self._dataset.read(collect_distinct_dates(batch_df)),
                "delivery_id",
                "left_anti",
            )
        self._dataset.append(batch_df)
