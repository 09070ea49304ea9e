"""Run streaming jobs and read their output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokelake.session import fallback_settings, get_machine_settings

# State is unbounded without a watermark, so use RocksDB to keep it on executor disk, off the heap.
# With changelog checkpointing, each batch uploads only its own state changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` writer and a reader for the output.

    ``store`` must be idempotent: after a restart, Spark replays the unfinished micro-batch with the
    same batch id.
    """

    rows: DataFrame
    output_mode: str
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, checkpoint: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint. ``trigger`` is passed to ``writeStream.trigger``."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.store
        )
        if trigger:
            writer = writer.trigger(**trigger)
        spark = self.rows.sparkSession
        settings = _STATE_SETTINGS | get_machine_settings(spark.sparkContext.master)
        with fallback_settings(spark, settings):
            return writer.option("checkpointLocation", str(checkpoint)).start()

    def drain(self, checkpoint: str) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start(checkpoint, availableNow=True).awaitTermination()
        return self.read()
