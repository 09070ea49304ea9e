"""Model persistence, so that a model trained by one job can be reused by later inference jobs.

A model directory holds one Parquet table per model DataFrame, plus ``model.json`` with the
remaining parameters. That file is written last, so an incomplete model is never loaded.
"""

import itertools
import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spokelake.models.destination import DestinationModel
from spokelake.models.duration import DurationModel
from spokelake.models.rider_type import RiderTypeModel
from spokelake.operators.lookups import apply_join_hint
from spokelake.sources import folders

TripModel = DurationModel | RiderTypeModel | DestinationModel

MODELS: dict[str, type[TripModel]] = {
    "duration": DurationModel,
    "rider-type": RiderTypeModel,
    "destination": DestinationModel,
}

_METADATA_FILE = "model.json"


def save_model(spark: SparkSession, model: TripModel, path: str) -> None:
    """Save a model to a new directory. Raise if it exists, since a job may be reading it."""
    if folders.exists(spark, path):
        raise FileExistsError(
            f"{path} already exists; give each trained model its own folder"
        )
    table_ids = itertools.count()

    def write_table(table: DataFrame) -> dict[str, str]:
        name = f"table-{next(table_ids)}"
        table.write.options(**folders.WRITE_OPTIONS).parquet(f"{path}/{name}")
        return {"table": name}

    [model_type] = (
        key for key, model_class in MODELS.items() if isinstance(model, model_class)
    )
    metadata_json = json.dumps(
        {"kind": model_type, **vars(model)}, default=write_table, indent=2
    )
    folders.write_text(spark, f"{path}/{_METADATA_FILE}", metadata_json)


def load_model(spark: SparkSession, path: str) -> TripModel:
    """Load a saved model. Its tables are read lazily from the directory at prediction time."""
    if not folders.exists(spark, f"{path}/{_METADATA_FILE}"):
        raise FileNotFoundError(f"no trained model at {path}")

    def read_table(entry: dict[str, Any]) -> DataFrame | dict[str, Any]:
        if entry.keys() != {"table"}:
            return entry
        table = spark.read.parquet(f"{path}/{entry['table']}")
        # Row count does not bound the size of string columns, so let Spark use the file size.
        has_string_column = "string" in dict(table.dtypes).values()
        return table if has_string_column else apply_join_hint(table, table.count())

    fields = json.loads(
        folders.read_text(spark, f"{path}/{_METADATA_FILE}"), object_hook=read_table
    )
    return MODELS[fields.pop("kind")](**fields)
