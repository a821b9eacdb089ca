"""The stand-in score: a fixed formula in place of the model, to test the flow around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invigil.functions.columns import standin_score
from invigil.operators.frames import DEFAULT_CAP, select_frames

STANDIN_INPUTS = ["phone_present", "no_of_face", "head_pose", "gaze_direction"]


def standin_timeline(frames: DataFrame, stride: int = 1, cap: int | None = DEFAULT_CAP,
                     with_key: bool = False) -> DataFrame:
    """Timeline rows (exam_id, frame_id, timestamp, fraud_probability) scored by the stand-in."""
    selected = select_frames(frames, stride, cap, keep=STANDIN_INPUTS)
    cols = ["frame_key"] if with_key else []
    return selected.select(
        *cols, "exam_id", "frame_id", "timestamp",
        standin_score("frame_id").alias("fraud_probability"))
