"""What made the model flag a frame: its score again with one group of features made ordinary."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invigil import schema
from invigil.operators.model import fraud_probability
from invigil.operators.preprocess import exact_medians, long_form

#: Groups of features by their first and last one.
GROUPS = {"face": ("face_present", "face_conf"), "hands": ("hand_count", "hand_obj_interaction"),
          "head_pose": ("head_pose", "head_roll"), "phone": ("phone_present", "phone_conf"),
          "gaze": ("gaze_on_script", "pupil_right_y")}
GROUP_OF = {name: group for group, (first, last) in GROUPS.items()
            for name in schema.FEATURES[schema.FEATURES.index(first):schema.FEATURES.index(last) + 1]}


def typical_values(samples: DataFrame) -> dict[str, float | str | None]:
    """Each feature's median or most frequent text (the first by code point among equals); None without any value."""
    texts = long_form(samples, schema.CATEGORICAL, "string").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    texts = texts.groupBy("column").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("typical"))
    return dict.fromkeys(schema.FEATURES) | {r[0]: r[1] for df in (exact_medians(samples, schema.NUMERIC), texts) for r in df.collect()}


def explain_flagged(model: PipelineModel, frames: DataFrame, typical: dict[str, float | str | None], above: float = 0.5) -> DataFrame:
    """Per frame scored over ``above``: by how much each group of features raises its score, and the group that does most.

    An effect is the frame's score less the score it would have with the whole group at its
    ``typical`` values; it can be negative. Only flagged frames are scored again, once per group.
    """
    keys = ["frame_key", "exam_id", "frame_id"]
    flagged = fraud_probability(model, frames.select(*keys, *schema.FEATURES)).where(F.col("fraud_probability") > above)
    trials = flagged.withColumnRenamed("fraud_probability", "score").withColumn("group", F.explode(F.array(*map(F.lit, GROUPS))))
    kind = lambda name: "string" if name in schema.CATEGORICAL else "double"
    trials = trials.select(*keys, "score", "group", *(
        F.when(F.col("group") == GROUP_OF[name], F.lit(typical[name]).cast(kind(name))).otherwise(F.col(name).cast(kind(name))).alias(name)
        for name in schema.FEATURES))
    effect = F.col("score") - F.col("fraud_probability")
    effects = fraud_probability(model, trials).groupBy(*keys, F.col("score").alias("fraud_probability")).agg(
        *(F.max(F.when(F.col("group") == group, effect)).alias(f"{group}_effect") for group in GROUPS))
    found = F.array(*(f"{group}_effect" for group in GROUPS))
    return effects.withColumn("main_reason", F.element_at(F.array(*map(F.lit, GROUPS)), F.array_position(found, F.array_max(found)).cast("int")))
