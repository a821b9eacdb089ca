"""Frame hygiene and selection: replay removal, sampling, per-exam caps, video timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invigil import schema
from invigil.functions.columns import has_features

DEFAULT_FPS = 25.0
DEFAULT_CAP = 300


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """One row per frame_key: replayed copies are exact copies, so any copy stands for all.

    Removing whole-row duplicates plans as a hash aggregate keyed by the row, with a
    map-side partial step that collapses replays within a split before the shuffle.
    (Keeping one row per key with ``first()`` over string columns would fall back to a
    sort-based aggregate and sort the whole table.)
    """
    return frames.distinct()


def select_frames(frames: DataFrame, stride: int = 1, cap: int | None = DEFAULT_CAP,
                  keep: list[str] | None = None) -> DataFrame:
    """The frames an exam review scores.

    Featureless frames are dropped, then every ``stride``-th frame id is kept, then each
    exam keeps its first ``cap`` frames by (frame_id, frame_key); replayed copies count
    once. Returns exam_id, frame_id, frame_key, timestamp (seconds) and the ``keep`` columns.

    With a cap, replay removal and the cap share one shuffle on exam_id: ``dense_rank``
    gives copies of a frame the same rank, and Spark's partial window group limit trims
    each exam to ``cap`` ranks per input split before the shuffle, so even an exam holding
    a large share of all frames moves at most ``cap`` frames per split.
    """
    if stride < 1:
        raise ValueError("stride must be at least 1")
    if cap is not None and cap < 0:
        raise ValueError("cap must be non-negative or None")
    keep = [c for c in (keep or []) if c not in ("exam_id", "frame_id", "frame_key", "position_ms")]
    f = frames.where(has_features([c for c in schema.FEATURES if c in frames.columns]))
    if stride > 1:
        f = f.where(F.col("frame_id") % F.lit(stride) == 0)
    f = f.select("exam_id", "frame_id", "frame_key", "position_ms", *keep)
    if cap is None:
        f = f.distinct()
    else:
        order = Window.partitionBy("exam_id").orderBy("frame_id", "frame_key")
        f = (f.withColumn("_rank", F.dense_rank().over(order))
             .where(F.col("_rank") <= F.lit(cap))
             .drop("_rank")
             .distinct())
    return f.select(
        "exam_id", "frame_id", "frame_key",
        (F.col("position_ms") / F.lit(1000.0)).alias("timestamp"),
        *keep)


def usable_fps(fps) -> F.Column:
    """The container's frame rate, or 25 when it is missing, zero or negative."""
    return F.when(fps.isNull() | (fps <= 0), F.lit(DEFAULT_FPS)).otherwise(fps).cast("double")


def exam_frame_timing(videos: DataFrame, frames: DataFrame) -> DataFrame:
    """Per exam: usable fps, frame size, reported and received frame counts, last position.

    Received frames count distinct frame keys (replays once). Exams appear when found in
    either table.
    """
    received = (frames.groupBy("exam_id")
                .agg(F.count_distinct("frame_key").alias("received_frames"),
                     (F.max("position_ms") / F.lit(1000.0)).alias("last_position_s")))
    meta = videos.select("exam_id", "fps", "width", "height", "reported_frames")
    joined = meta.join(received, "exam_id", "full_outer")
    return joined.select(
        "exam_id",
        usable_fps(F.col("fps")).alias("fps"),
        F.col("width").cast("int").alias("width"),
        F.col("height").cast("int").alias("height"),
        F.col("reported_frames").cast("bigint").alias("reported_frames"),
        F.coalesce(F.col("received_frames"), F.lit(0)).cast("bigint").alias("received_frames"),
        F.col("last_position_s").cast("double").alias("last_position_s"),
    )
