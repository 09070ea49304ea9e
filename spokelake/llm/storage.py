"""Save and load fitted corpus models, so one job can train a model for later jobs to apply.

``model.json`` is written last as a commit marker, so a partially saved model is never loaded.
"""

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from spokelake.llm.language import LanguageModel
from spokelake.llm.quality import Cutoffs
from spokelake.llm.tables import with_join_hint
from spokelake.llm.toxicity import ToxicityModel
from spokelake.llm.urls import UrlModel
from spokelake.sources import folders

CorpusModel = LanguageModel | ToxicityModel | UrlModel | Cutoffs


def save_model(spark: SparkSession, model: CorpusModel, path: str) -> None:
    """Save a model to a new directory. Raise if it exists, since a job may be reading it."""
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} already exists; give each model its own folder")
    match model:
        case LanguageModel(languages, matrix):
            rows = pa.array(
                [row.astype("<f4").tobytes() for row in matrix], pa.binary()
            )
            arrow_table = pa.table(
                {"lang": pa.array(languages, pa.string()), "logs": rows}
            )
            model_df = spark.createDataFrame(arrow_table)
            metadata = {"kind": "language"}
        case ToxicityModel():
            model_df = None
            metadata = {"kind": "toxicity", **asdict(model)}
        case UrlModel(model_df, prior, trees):
            metadata = {"kind": "url", "prior": prior, "has_trees": trees is not None}
            if trees is not None:
                trees.save(f"{path}/trees")
        case Cutoffs(stratum_column, model_df):
            metadata = {"kind": "cutoffs", "stratum_column": stratum_column}
        case _:
            raise TypeError(f"not a corpus model: {type(model).__name__}")
    if model_df is not None:
        model_df.write.options(**folders.WRITE_OPTIONS).parquet(f"{path}/table")
    folders.write_text_atomically(spark, f"{path}/model.json", json.dumps(metadata))


def load_model(spark: SparkSession, path: str) -> CorpusModel:
    """Load a saved model. Suffix statistics and cutoffs are read lazily from its directory."""
    if not folders.exists(spark, f"{path}/model.json"):
        raise FileNotFoundError(f"no corpus model at {path}")
    metadata = json.loads(folders.read_text(spark, f"{path}/model.json"))
    kind = metadata.pop("kind")
    if kind == "toxicity":
        return ToxicityModel(**metadata)
    model_df = spark.read.parquet(f"{path}/table")
    if kind == "language":
        rows = sorted(model_df.collect())
        matrix = np.array([np.frombuffer(row.logs, "<f4") for row in rows])
        return LanguageModel(tuple(row.lang for row in rows), matrix)
    model_df = with_join_hint(model_df, model_df.count())
    if kind == "cutoffs":
        return Cutoffs(metadata["stratum_column"], model_df)
    trees = (
        GBTClassificationModel.load(f"{path}/trees") if metadata["has_trees"] else None
    )
    return UrlModel(model_df, metadata["prior"], trees)
