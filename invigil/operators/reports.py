"""Per-exam risk reports over a score timeline, and the reviewers' queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invigil.functions.columns import RISK_BANDS, recommendation, risk_level
from invigil.functions.ranking import global_row_number

REPORT_COLUMNS = [
    "exam_id", "peak_score", "risk_level", "peak_frame_id", "peak_frame_timestamp",
    "total_frames", "recommendation",
]


def exam_report(timeline: DataFrame, bands=RISK_BANDS) -> DataFrame:
    """Roll a timeline (exam_id, frame_id, timestamp, fraud_probability) up to one row per exam.

    The peak is the largest probability; among frames sharing it the smallest frame_id
    wins. It is one grouped aggregate with a map-side partial step, so an exam with a
    huge share of the frames is reduced per split before the shuffle.
    """
    agg = timeline.groupBy("exam_id").agg(
        F.max(F.struct(
            F.col("fraud_probability").alias("p"),
            (-F.col("frame_id")).alias("neg_frame"),
            F.col("timestamp").alias("ts"))).alias("peak"),
        F.count(F.lit(1)).alias("total_frames"))
    report = agg.select(
        "exam_id",
        F.col("peak.p").alias("peak_score"),
        (-F.col("peak.neg_frame")).alias("peak_frame_id"),
        F.col("peak.ts").alias("peak_frame_timestamp"),
        F.col("total_frames").cast("bigint").alias("total_frames"))
    return finish_report(report, bands)


def finish_report(report: DataFrame, bands=RISK_BANDS) -> DataFrame:
    """Add risk level and recommendation to (exam_id, peak_score, peak_frame_id, ...) rows."""
    level = risk_level(F.col("peak_score"), bands)
    return report.select(
        "exam_id", "peak_score", level.alias("risk_level"), "peak_frame_id",
        "peak_frame_timestamp", "total_frames",
        recommendation(level, bands).alias("recommendation"))


def with_peak_images(report: DataFrame, frame_images: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``peak_frame_image_path`` and ``peak_frame_image``, the picture of each exam's peak frame, or null.

    ``frame_images`` (exam_id, frame_id, path) tells which file shows a frame; ``files`` holds
    (path, content). ``report`` should be a stored table: peaks are then known before any
    picture is read, paths are looked up without contents, and contents join last, so what
    moves between tasks are the pictures of peaks and not those of all frames.
    """
    shown = frame_images.select("exam_id", F.col("frame_id").alias("peak_frame_id"), F.col("path").alias("peak_frame_image_path"))
    peaks = report.join(shown, ["exam_id", "peak_frame_id"], "left")
    wanted = peaks.select(F.col("peak_frame_image_path").alias("path")).where("path IS NOT NULL").distinct()
    pictures = files.select("path", "content").join(wanted, "path", "left_semi")
    found = peaks.join(pictures, peaks["peak_frame_image_path"] == pictures["path"], "left")
    return found.select(*report.columns, "peak_frame_image_path", F.col("content").alias("peak_frame_image"))


def review_queue(report: DataFrame, videos: DataFrame,
                 levels: tuple[str, ...] = ("HIGH", "CRITICAL")) -> DataFrame:
    """Exams reviewers must look at, ranked from 1 by peak score (desc), peak time, exam id."""
    flagged = report.where(F.col("risk_level").isin(*levels))
    meta = videos.select("exam_id", "candidate_ref", "course_code")
    flagged = flagged.join(meta, "exam_id", "left")
    ranked = global_row_number(
        flagged,
        [F.col("peak_score").desc(), F.col("peak_frame_timestamp").asc(), F.col("exam_id").asc()],
        "review_rank")
    return ranked.select(
        F.col("review_rank").cast("int").alias("review_rank"), "exam_id", "candidate_ref",
        "course_code", "peak_score", "risk_level", "peak_frame_id", "peak_frame_timestamp")
