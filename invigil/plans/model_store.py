"""Trained models and their artefacts: train once per data folder and settings, load by path."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from invigil.operators.model import BoostingConfig
from invigil.operators.preprocess import FeaturePreprocessorModel


@dataclass
class TrainedModel:
    folder: str
    model_path: str
    preprocessor_path: str
    metrics_csv: str
    samples_path: str  # the typed samples it was trained on
    fitted: PipelineModel  # as trained, never saved and loaded


_TRAINED: dict[tuple[str, str, str], TrainedModel] = {}


def remember(spark: SparkSession, data_dir: str, config: BoostingConfig, trained: TrainedModel) -> None:
    _TRAINED[(spark.sparkContext.applicationId, os.path.abspath(data_dir), config.key())] = trained


def known(spark: SparkSession, data_dir: str, config: BoostingConfig) -> TrainedModel | None:
    return _TRAINED.get((spark.sparkContext.applicationId, os.path.abspath(data_dir), config.key()))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; a missing or unreadable artefact raises, never scores nothing."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no readable saved model at {path}") from exc


def load_artefacts(spark: SparkSession, folder: str) -> PipelineModel:
    """The model saved in ``folder`` by the training job, behind the preprocessor saved next to it."""
    model = load_model(spark, f"{folder}/model")
    try:
        preprocessor = FeaturePreprocessorModel.load(f"{folder}/preprocessor")
    except Exception as exc:
        raise FileNotFoundError(f"no readable preprocessor in {folder}") from exc
    return PipelineModel(stages=[preprocessor, *model.stages[1:]])


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
