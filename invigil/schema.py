"""Column names and types shared by every stage.

The behaviour feature record has 37 fields in a fixed order. The order matters:
the preprocessing state and the classifier's input vector follow it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 37 extractor outputs, in training order, with their storage types.
FEATURE_TYPES: list[tuple[str, str]] = [
    ("face_present", "int"),
    ("no_of_face", "int"),
    ("face_x", "double"),
    ("face_y", "double"),
    ("face_w", "double"),
    ("face_h", "double"),
    ("left_eye_x", "double"),
    ("left_eye_y", "double"),
    ("right_eye_x", "double"),
    ("right_eye_y", "double"),
    ("nose_tip_x", "double"),
    ("nose_tip_y", "double"),
    ("mouth_x", "double"),
    ("mouth_y", "double"),
    ("face_conf", "double"),
    ("hand_count", "int"),
    ("left_hand_x", "double"),
    ("left_hand_y", "double"),
    ("right_hand_x", "double"),
    ("right_hand_y", "double"),
    ("hand_obj_interaction", "int"),
    ("head_pose", "string"),
    ("head_pitch", "double"),
    ("head_yaw", "double"),
    ("head_roll", "double"),
    ("phone_present", "int"),
    ("phone_loc_x", "double"),
    ("phone_loc_y", "double"),
    ("phone_conf", "double"),
    ("gaze_on_script", "int"),
    ("gaze_direction", "string"),
    ("gazePoint_x", "double"),
    ("gazePoint_y", "double"),
    ("pupil_left_x", "double"),
    ("pupil_left_y", "double"),
    ("pupil_right_x", "double"),
    ("pupil_right_y", "double"),
]

FEATURES: list[str] = [name for name, _ in FEATURE_TYPES]
FEATURE_TYPE: dict[str, str] = dict(FEATURE_TYPES)
CATEGORICAL: list[str] = [n for n, t in FEATURE_TYPES if t == "string"]
NUMERIC: list[str] = [n for n, t in FEATURE_TYPES if t != "string"]
INTEGER: list[str] = [n for n, t in FEATURE_TYPES if t == "int"]
DOUBLE: list[str] = [n for n, t in FEATURE_TYPES if t == "double"]

LABEL = "label"

# Text the labelled export uses for a missing value (the tokens pandas' CSV
# reader treats as null by default). A cell equal to one of them is null.
NULL_TOKENS: list[str] = [
    "", "NaN", "nan", "-NaN", "-nan", "None", "NULL", "null", "N/A", "n/a",
    "NA", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# Frame metadata carried by the exam_frames table ahead of the features.
FRAME_META: list[str] = [
    "frame_key", "exam_id", "frame_id", "position_ms", "captured_at", "ingested_at",
]

PREDICTION_COLUMNS: list[str] = [
    "prediction", "prediction_label", "fraud_probability", "legitimate_probability",
]

# Default value of each feature when the detector found nothing.
DEFAULT_CATEGORY = "None"


def spark_type(name: str) -> T.DataType:
    return {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}[name]


def feature_struct() -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t)) for n, t in FEATURE_TYPES])
