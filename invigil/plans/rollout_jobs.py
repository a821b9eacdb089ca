"""Jobs that help to decide about a model: what a new one would change, and where to set the alert."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil import schema
from invigil.functions.columns import RISK_BANDS, risk_level
from invigil.operators.frames import select_frames
from invigil.operators.model import BoostingConfig, fraud_probability
from invigil.plans import model_store as store
from invigil.plans.model_jobs import fraud_model, trained, training_samples
from invigil.plans.outputs import write_table
from invigil.sources.tables import read_table

#: Tree depth of the candidate that is trained when none is given.
CANDIDATE_DEPTH = 4


def model_change_impact(spark: SparkSession, data_dir: str, current: str | None = None, candidate: str | None = None) -> DataFrame:
    """How each exam's peak and risk level would change if the candidate replaced the current model.

    Both are folders of saved artefacts; without one, a model is trained on the data folder
    first. Both models score a frame in the same pass. ``level_change`` counts levels upwards.
    """
    config = BoostingConfig()
    folders = {"current": current or trained(spark, data_dir, config).folder,
               "candidate": candidate or trained(spark, data_dir, replace(config, depth=CANDIDATE_DEPTH)).folder}
    frames = select_frames(read_table(spark, data_dir, "exam_frames"), cap=None, keep=schema.FEATURES)
    for name, folder in folders.items():
        frames = fraud_probability(store.load_artefacts(spark, folder), frames).withColumnRenamed("fraud_probability", f"{name}_p")
    peaks = frames.groupBy("exam_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if((F.col("current_p") > 0.5) != (F.col("candidate_p") > 0.5)).alias("changed_frames"),
        *(F.max(f"{name}_p").alias(f"{name}_peak") for name in folders))
    levels = F.array(*(F.lit(level) for _, level, _ in RISK_BANDS))
    leveled = peaks.select("*", *(risk_level(F.col(f"{name}_peak")).alias(f"{name}_level") for name in folders))
    change = F.array_position(levels, F.col("candidate_level")) - F.array_position(levels, F.col("current_level"))
    return leveled.withColumn("level_change", change.cast("int"))


def passed_percent(p: Column) -> Column:
    """The greatest whole percentage below a probability: p > t / 100 holds for each t up to it, and for none above."""
    near = F.floor(p * 100)
    return (F.when(p > (near + 1) / 100, near + 1).when(p > near / 100, near).otherwise(near - 1)).cast("int")


def alert_threshold_plan(spark: SparkSession, data_dir: str, model_path: str | None = None, config: BoostingConfig = BoostingConfig()) -> DataFrame:
    """Precision and recall on Validation, and flagged frames and exams, for every alert threshold from 1 to 99 percent.

    Rows are counted by the highest threshold that they pass; thresholds then add up a table of
    at most a hundred counts.
    """
    model = fraud_model(spark, data_dir, config, model_path)
    passed = passed_percent(F.col("fraud_probability")).alias("passed")
    samples = training_samples(spark, data_dir, config)
    try:
        validation = fraud_probability(model, samples.where("split = 'validation'")).groupBy(passed).agg(
            F.count_if(F.col("label") == 1).alias("hits"), F.count_if(F.col("label") == 0).alias("misses"))
        validation = write_table(spark, validation, "validation_counts")
    finally:
        samples.unpersist()
    frames = fraud_probability(model, select_frames(read_table(spark, data_dir, "exam_frames"), cap=None, keep=schema.FEATURES))
    by_exam = write_table(spark, frames.groupBy("exam_id", passed).agg(F.count(F.lit(1)).alias("frames")), "exam_counts")
    exams = by_exam.groupBy("exam_id").agg(F.max("passed").alias("passed")).groupBy("passed").agg(F.count(F.lit(1)).alias("exams"))
    names = ("hits", "misses", "frames", "exams")
    counts = None
    for part in (validation, by_exam.groupBy("passed").agg(F.sum("frames").alias("frames")), exams):
        part = part.select("passed", *(F.col(n) if n in part.columns else F.lit(0).cast("long").alias(n) for n in names))
        counts = part if counts is None else counts.union(part)
    reached = counts.where("passed >= 1").select(F.explode(F.sequence(F.lit(1), F.least("passed", F.lit(99)))).alias("t"), *names)
    reached = reached.groupBy("t").agg(*(F.sum(n).alias(n) for n in names))
    found = spark.range(1, 100).select(F.col("id").cast("int").alias("threshold_percent")).join(reached, F.col("threshold_percent") == F.col("t"), "left")
    positives = F.lit(validation.agg(F.sum("hits")).first()[0] or 0)
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return found.select("threshold_percent", share(F.col("hits"), F.col("hits") + F.col("misses")).alias("precision"),
                        share(F.col("hits"), positives).alias("recall"), F.coalesce("frames", F.lit(0)).cast("long").alias("flagged_frames"),
                        F.coalesce("exams", F.lit(0)).cast("long").alias("flagged_exams"))
