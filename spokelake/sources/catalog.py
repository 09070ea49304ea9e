"""Register datasets as external tables in the catalog."""

import re
import threading

from pyspark.sql.types import StructType

from spokelake.sources import folders
from spokelake.sources.partitioned import PartitionedDataset

# DROP followed by CREATE is not atomic, so concurrent callers must be serialized.
_CATALOG_LOCK = threading.Lock()


def quote_table_name(name: str) -> str:
    """Quote an optionally qualified table name for SQL. Raise ``ValueError`` if it is invalid."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name):
        raise ValueError(f"not a table name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(dataset: PartitionedDataset, name: str) -> None:
    """Create or replace the external table ``name`` over a dataset's files.

    The table has the dataset's declared columns and all partitions discovered in storage. No data
    file is copied, modified or deleted, so registration is idempotent. All errors propagate.
    """
    spark = dataset.spark
    table = quote_table_name(name)
    if not folders.exists(spark, dataset.root):
        raise FileNotFoundError(f"no dataset at {dataset.root}")
    dataset.require_layout()
    stored_columns = (dataset.stored_name(column) for column in dataset.table_columns)
    schema = StructType([dataset.stored_schema[column] for column in stored_columns])
    # Qualify the path, or the catalog would resolve a relative one against the warehouse directory.
    file_system, root = folders.resolve(spark, dataset.root)
    location = file_system.makeQualified(root).toString()

    with _CATALOG_LOCK:
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not an external table; dropping it could lose data"
                )
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(dataset.folder_names)}) LOCATION {location!r}"
        )
        spark.catalog.recoverPartitions(table)
