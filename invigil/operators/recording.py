"""Quality of exam recordings: missing frames, pauses, late arrivals; episodes of suspicious frames.

Neighbouring frames are compared inside spans of a recording (an hour, or as many frames as an
hour has), and spans are then joined through their first and last frames. So the one long
sitting that holds a large share of all frames is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_FRAMES = 100_000
SPAN_US = 3_600_000_000


def _steps(frames: DataFrame, value: str, span: int) -> DataFrame:
    """Per exam, the differences between neighbouring values (``step``), zero for copies."""
    spans = frames.select("exam_id", F.col(value).alias("x"), F.floor(F.col(value) / span).alias("span"))
    inside = spans.select("exam_id", (F.col("x") - F.lag("x").over(Window.partitionBy("exam_id", "span").orderBy("x"))).alias("step"))
    ends = spans.groupBy("exam_id", "span").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    between = ends.select("exam_id", (F.col("low") - F.lag("high").over(Window.partitionBy("exam_id").orderBy("span"))).alias("step"))
    return inside.union(between).where("step IS NOT NULL")


def frame_gap_summary(frames: DataFrame, pause_s: float = 1.0) -> DataFrame:
    """Per exam: received and missing frames, runs of missing frame numbers, and pauses.

    A pause is a time of more than ``pause_s`` seconds between neighbouring captures. Replayed
    copies count once; frames without features count as received.
    """
    frames = frames.select("exam_id", "frame_key", "frame_id", F.unix_micros("captured_at").alias("at"))
    received = frames.groupBy("exam_id").agg(F.count_distinct("frame_key").alias("received_frames"))
    missing = F.col("step") - 1
    numbers = _steps(frames, "frame_id", SPAN_FRAMES).where("step > 1").groupBy("exam_id").agg(
        F.sum(missing).alias("missing_frames"), F.count(F.lit(1)).alias("frame_gaps"), F.max(missing).alias("longest_frame_gap"))
    times = _steps(frames, "at", SPAN_US).groupBy("exam_id").agg(
        (F.max("step") / 1e6).alias("longest_capture_gap_s"), F.count_if(F.col("step") > pause_s * 1e6).alias("pauses"))
    summary = received.join(numbers, "exam_id", "left").join(times, "exam_id", "left").na.fill(0)
    return summary.withColumn("paused", F.col("pauses") > 0)


def late_arrival_profile(frames: DataFrame, late_hours: float = 1.0) -> DataFrame:
    """Per exam: frames that arrived at least ``late_hours`` after capture or more than once.

    The longest delay is negative if every frame arrived before its capture time.
    """
    delay = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    each = frames.groupBy("exam_id", "frame_key").agg(F.count(F.lit(1)).alias("copies"), F.max(delay).alias("delay"))
    late, replayed = F.col("delay") >= late_hours * 3.6e9, F.col("copies") > 1
    return each.groupBy("exam_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(late).alias("late_frames"), F.count_if(replayed).alias("replayed_frames"),
        F.sum(F.col("copies") - 1).alias("replayed_rows"), F.count_if(late | replayed).alias("affected_frames"),
        (F.max("delay") / 1e6).alias("longest_delay_s"))


def suspicious_episodes(timeline: DataFrame, join_s: float = 2.0) -> DataFrame:
    """Join frames scored above 0.5 into episodes, numbered by time within each exam.

    ``timeline`` has one row per frame: exam_id, frame_id, captured_at, timestamp and
    fraud_probability. A frame captured at most ``join_s`` seconds after the suspicious frame
    before it belongs to the same episode.
    """
    at, apart = F.unix_micros("captured_at"), join_s * 1e6
    span = Window.partitionBy("exam_id", "span").orderBy("at")
    found = timeline.where("fraud_probability > 0.5").withColumn("at", at).withColumn("span", F.floor(F.col("at") / SPAN_US))
    found = found.withColumn("starts", F.coalesce(F.col("at") - F.lag("at").over(span) > apart, F.lit(False)).cast("int"))
    exam = Window.partitionBy("exam_id").orderBy("span")
    spans = found.groupBy("exam_id", "span").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.sum("starts").alias("inner"))
    spans = spans.withColumn("opens", F.coalesce(F.col("low") - F.lag("high").over(exam) > apart, F.lit(True)).cast("int"))
    # Number of the episode that a span's first frame belongs to.
    first = F.sum(F.col("opens") + F.col("inner")).over(exam.rowsBetween(Window.unboundedPreceding, 0)) - F.col("inner")
    numbered = found.withColumn("nth", F.sum("starts").over(span.rowsBetween(Window.unboundedPreceding, 0))).join(
        spans.select("exam_id", "span", first.alias("first")), ["exam_id", "span"])
    peak = F.max(F.struct("fraud_probability", (-F.col("frame_id")).alias("earliest")))
    return numbered.groupBy("exam_id", (F.col("first") + F.col("nth")).cast("int").alias("episode")).agg(
        F.min("timestamp").alias("start_s"), F.max("timestamp").alias("end_s"), F.count(F.lit(1)).alias("suspicious_frames"),
        peak["fraud_probability"].alias("peak_score"), (-peak["earliest"]).alias("peak_frame_id"))
