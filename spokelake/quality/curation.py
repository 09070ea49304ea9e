"""Build a curated trip dataset for analysts, separate from the one that mirrors the source."""

from pyspark.sql import DataFrame

from spokelake.operators.trips import with_partition_keys
from spokelake.quality.repairs import with_repaired_stations
from spokelake.quality.versions import one_row_per_trip
from spokelake.schema import PARTITION_DATE
from spokelake.sources.partitioned import PartitionedDataset
from spokelake.sources.scratch import materialize


def curate(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and impute missing station ids, using all input rows as reference data."""
    deduplicated = materialize(one_row_per_trip(trips))
    return with_partition_keys(with_repaired_stations(deduplicated, evidence=trips))


def store_curated(trips: DataFrame, root: str) -> DataFrame:
    """Write the curated trips to a new date-partitioned dataset and read it back.

    Duplicates of a trip can be in any date partition, so this is always a full rebuild. The result
    has all published columns, so it supports the same reports and analyses as the trip dataset.
    """
    curated = curate(trips)
    dataset = PartitionedDataset(
        trips.sparkSession, root, curated.schema, [PARTITION_DATE]
    )
    if dataset.folder_keys():
        raise FileExistsError(
            f"{root} already holds trips; give each curated copy its own folder"
        )
    dataset.replace(curated)
    return dataset.read()
