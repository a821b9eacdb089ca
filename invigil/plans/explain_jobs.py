"""Jobs that tell reviewers why frames were flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invigil import schema
from invigil.operators.explain import explain_flagged, typical_values
from invigil.operators.frames import select_frames
from invigil.operators.model import BoostingConfig
from invigil.plans.model_jobs import fraud_model, training_samples
from invigil.sources.tables import read_table


def explain_flagged_frames(spark: SparkSession, data_dir: str, model_path: str | None = None, config: BoostingConfig = BoostingConfig()) -> DataFrame:
    """What made the model flag each frame: face, hands, head pose, phone or gaze.

    Typical values are those of the training samples.
    """
    model = fraud_model(spark, data_dir, config, model_path)
    samples = training_samples(spark, data_dir, config)
    try:
        typical = typical_values(samples.where("split = 'train'"))
    finally:
        samples.unpersist()
    return explain_flagged(model, select_frames(read_table(spark, data_dir, "exam_frames"), cap=None, keep=schema.FEATURES), typical)
