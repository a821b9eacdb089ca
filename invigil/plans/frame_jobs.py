"""Jobs over extracted frames that need no model: hygiene, selection, timing, stand-in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from invigil.functions.columns import has_features, prediction_columns, standin_score
from invigil.operators import frames as fr
from invigil.operators import overlay
from invigil.operators.verdict import verdict_columns
from invigil.schema import FEATURES
from invigil.operators.reports import exam_report, review_queue, with_peak_images
from invigil.operators.standin import standin_timeline
from invigil.plans.outputs import write_table
from invigil.sources.tables import read_table


def deduplicate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """exam_frames with replayed copies removed: one row per frame_key, all columns."""
    return fr.deduplicate_frames(read_table(spark, data_dir, "exam_frames"))


def select_scored_frames(spark: SparkSession, data_dir: str, stride: int = 1,
                         cap: int | None = fr.DEFAULT_CAP) -> DataFrame:
    """The frames a review scores: with features, every stride-th, first cap per exam."""
    return fr.select_frames(read_table(spark, data_dir, "exam_frames"), stride, cap)


def exam_frame_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-exam video timing from the recorder metadata and the received frames."""
    return fr.exam_frame_timing(read_table(spark, data_dir, "exam_videos"),
                                read_table(spark, data_dir, "exam_frames"))


def standin_exam_timeline(spark: SparkSession, data_dir: str, stride: int = 1,
                          cap: int | None = fr.DEFAULT_CAP) -> DataFrame:
    """Score timeline of every exam with the stand-in score in place of the model."""
    return standin_timeline(read_table(spark, data_dir, "exam_frames"), stride, cap)


def standin_exam_report(spark: SparkSession, data_dir: str, stride: int = 1,
                        cap: int | None = fr.DEFAULT_CAP, output: str | None = None) -> DataFrame:
    """Per-exam risk report over the stand-in timeline, written as a table."""
    report = exam_report(standin_timeline(read_table(spark, data_dir, "exam_frames"), stride, cap))
    return write_table(spark, report, "standin_exam_report", output)


def exam_report_with_images(report: DataFrame, frame_images: DataFrame, files: DataFrame, output: str | None = None) -> DataFrame:
    """A stored per-exam report with the picture of each peak frame, written as a table."""
    return write_table(report.sparkSession, with_peak_images(report, frame_images, files), "exam_report_with_images", output)


def exam_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH and CRITICAL exams of the stand-in report, ranked for reviewers."""
    report = exam_report(standin_timeline(read_table(spark, data_dir, "exam_frames")))
    return review_queue(report, read_table(spark, data_dir, "exam_videos"))


# DuckDB statements that state the same results over the tables registered as views
# under their own names; the tests compare each job with its statement.
HAS_FEATURES_SQL = " OR ".join(f"{c} IS NOT NULL" for c in FEATURES)

STANDIN_SCORE_SQL = (
    "(1 + 24 * coalesce((phone_present = 1)::INT, 0) + 16 * coalesce((no_of_face <> 1)::INT, 0)"
    " + 8 * coalesce((head_pose IN ('left', 'right') AND gaze_direction <> 'down')::INT, 0)"
    " + frame_id % 14) / 64.0")

DEDUPLICATED_FRAMES_SQL = "SELECT DISTINCT ON (frame_key) * FROM exam_frames"

SELECTED_FRAMES_SQL = f"""
WITH f AS (
  SELECT DISTINCT exam_id, frame_id, frame_key, position_ms, phone_present, no_of_face,
         head_pose, gaze_direction
  FROM exam_frames WHERE {HAS_FEATURES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY frame_id, frame_key) AS rn FROM f)
SELECT exam_id, frame_id, frame_key, position_ms / 1000.0 AS timestamp FROM r WHERE rn <= 300
"""

FRAME_TIMING_SQL = """
WITH r AS (
  SELECT exam_id, count(DISTINCT frame_key) AS received_frames,
         max(position_ms) / 1000.0 AS last_position_s
  FROM exam_frames GROUP BY exam_id)
SELECT coalesce(v.exam_id, r.exam_id) AS exam_id,
       CASE WHEN v.fps IS NULL OR v.fps <= 0 THEN 25.0 ELSE v.fps END AS fps,
       v.width, v.height, v.reported_frames,
       coalesce(r.received_frames, 0) AS received_frames, r.last_position_s
FROM exam_videos v FULL OUTER JOIN r ON v.exam_id = r.exam_id
"""

def standin_timeline_sql(cap: int | None = fr.DEFAULT_CAP, with_key: bool = False) -> str:
    """The stand-in timeline as DuckDB SQL, with or without a per-exam cap."""
    limit = f"WHERE rn <= {cap}" if cap is not None else ""
    key = "frame_key, " if with_key else ""
    return f"""
WITH f AS (
  SELECT DISTINCT exam_id, frame_id, frame_key, position_ms, phone_present, no_of_face,
         head_pose, gaze_direction
  FROM exam_frames WHERE {HAS_FEATURES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY frame_id, frame_key) AS rn FROM f)
SELECT {key}exam_id, frame_id, position_ms / 1000.0 AS timestamp, {STANDIN_SCORE_SQL} AS fraud_probability
FROM r {limit}
"""


def standin_report_sql(cap: int | None = fr.DEFAULT_CAP) -> str:
    """The stand-in exam report as DuckDB SQL."""
    return f"""
WITH t AS ({standin_timeline_sql(cap)}),
a AS (SELECT exam_id, max(fraud_probability) AS peak_score, count(*) AS total_frames FROM t GROUP BY exam_id),
p AS (SELECT exam_id, frame_id, timestamp,
             row_number() OVER (PARTITION BY exam_id ORDER BY fraud_probability DESC, frame_id) AS rn
      FROM t),
b AS (
  SELECT a.exam_id, a.peak_score,
         CASE WHEN a.peak_score < 0.2 THEN 'MINIMAL' WHEN a.peak_score < 0.4 THEN 'LOW'
              WHEN a.peak_score < 0.6 THEN 'MODERATE' WHEN a.peak_score < 0.8 THEN 'HIGH'
              ELSE 'CRITICAL' END AS risk_level,
         p.frame_id AS peak_frame_id, p.timestamp AS peak_frame_timestamp, a.total_frames
  FROM a JOIN p ON a.exam_id = p.exam_id AND p.rn = 1)
SELECT b.*, CASE risk_level
  WHEN 'MINIMAL' THEN 'No action needed; the sitting looks normal.'
  WHEN 'LOW' THEN 'No action needed; spot-check if time allows.'
  WHEN 'MODERATE' THEN 'Review the peak frame when convenient.'
  WHEN 'HIGH' THEN 'Review the flagged frames before results are released.'
  ELSE 'Review the sitting urgently; the peak frame shows likely misconduct.' END AS recommendation
FROM b
"""


STANDIN_TIMELINE_SQL = standin_timeline_sql()
STANDIN_REPORT_SQL = standin_report_sql()
STREAMED_STANDIN_SCORES_SQL = standin_timeline_sql(None, with_key=True)
STREAMED_STANDIN_REPORT_SQL = standin_report_sql(None)

REVIEW_QUEUE_SQL = f"""
WITH r AS ({STANDIN_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY r.peak_score DESC, r.peak_frame_timestamp, r.exam_id) AS INT)
         AS review_rank,
       r.exam_id, v.candidate_ref, v.course_code, r.peak_score, r.risk_level, r.peak_frame_id,
       r.peak_frame_timestamp
FROM r LEFT JOIN exam_videos v ON r.exam_id = v.exam_id
WHERE r.risk_level IN ('HIGH', 'CRITICAL')
"""


def verdict_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classification verdict text of every frame with features, for the stand-in score."""
    frames = read_table(spark, data_dir, "exam_frames").where(has_features(FEATURES))
    scored = frames.select("frame_key", standin_score("frame_id").alias("fraud_probability"))
    return fr.deduplicate_frames(scored).select(
        "frame_key", "fraud_probability",
        *prediction_columns(F.col("fraud_probability"))[:2],
        *verdict_columns(F.col("fraud_probability")))

VERDICT_TEXT_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (frame_key) frame_key, {STANDIN_SCORE_SQL} AS p
  FROM exam_frames WHERE {HAS_FEATURES_SQL}),
d AS (SELECT frame_key, p, CAST(p AS DECIMAL(18, 6)) AS pd, CAST(1 - p AS DECIMAL(18, 6)) AS qd FROM f)
SELECT frame_key, p AS fraud_probability, CAST(p > 0.5 AS INT) AS prediction,
       CASE WHEN p > 0.5 THEN 'Fraud' ELSE 'Legitimate' END AS prediction_label,
       CAST(round(greatest(pd, qd), 4) AS VARCHAR) AS confidence,
       CAST(round(qd, 4) AS VARCHAR) || ' (' || CAST(round(qd * 100, 2) AS VARCHAR) || '%)' AS legitimate_text,
       CAST(round(pd, 4) AS VARCHAR) || ' (' || CAST(round(pd * 100, 2) AS VARCHAR) || '%)' AS fraud_text,
       CASE WHEN p > 0.5 THEN 'FRAUD DETECTED' ELSE 'LEGITIMATE' END AS interpretation
FROM d
"""


def overlay_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes and captions to draw over every frame with features (one row per shape)."""
    frames = read_table(spark, data_dir, "exam_frames").where(has_features(FEATURES))
    frames = fr.deduplicate_frames(frames.select("frame_key", "exam_id", "frame_id", *FEATURES))
    heights = read_table(spark, data_dir, "exam_videos").select("exam_id", F.col("height").alias("_h"))
    frames = frames.join(heights, "exam_id", "left")
    return overlay.overlay_shapes(frames, F.coalesce(F.col("_h"), F.lit(480)))


def _overlay_sql() -> str:
    def shape(name, cond, x, y, colour, w="NULL", h="NULL", r="NULL", text="NULL"):
        return (f"SELECT frame_key, '{name}' AS shape, CAST(trunc({x}) AS INT) AS x, CAST(trunc({y}) AS INT) AS y, "
                f"CAST(trunc({w}) AS INT) AS w, CAST(trunc({h}) AS INT) AS h, CAST({r} AS INT) AS radius, "
                f"'{colour}' AS colour, CAST({text} AS VARCHAR) AS text FROM f WHERE {cond}")

    def value(c):
        return f"CASE WHEN isnan({c}) THEN 'n/a' ELSE CAST({c} AS VARCHAR) END"

    parts = [
        shape("face_box", "coalesce(face_present = 1, false)", "face_x", "face_y", "0,255,0", "face_w", "face_h"),
        shape("face_caption", "coalesce(face_present = 1, false)", "face_x", "face_y - 10", "0,255,0",
              text=f"'Face: ' || {value('face_conf')}"),
        shape("left_eye", "coalesce(left_eye_x > 0, false)", "left_eye_x", "left_eye_y", "255,0,0", r="5"),
        shape("right_eye", "coalesce(right_eye_x > 0, false)", "right_eye_x", "right_eye_y", "255,0,0", r="5"),
        shape("left_wrist", "coalesce(left_hand_x > 0, false)", "left_hand_x", "left_hand_y", "0,0,255", r="10"),
        shape("right_wrist", "coalesce(right_hand_x > 0, false)", "right_hand_x", "right_hand_y", "0,0,255",
              r="10"),
        shape("gaze_point", "coalesce(gazePoint_x > 0, false)", "gazePoint_x", "gazePoint_y", "255,255,0", r="8"),
        shape("gaze_caption", "coalesce(gazePoint_x > 0, false)", "10", "30", "255,255,0",
              text="'Gaze: ' || coalesce(gaze_direction, 'None')"),
        shape("phone", "coalesce(phone_present = 1, false)", "phone_loc_x", "phone_loc_y", "0,0,255", r="15"),
        shape("phone_caption", "coalesce(phone_present = 1, false)", "10", "coalesce(vh, 480) - 20", "0,0,255",
              text=f"'Phone: ' || {value('phone_conf')}"),
        shape("pose_caption", "true", "10", "60", "255,255,255",
              text="'Head pose: ' || coalesce(head_pose, 'None')"),
    ]
    return (f"WITH f AS (SELECT e.*, v.height AS vh FROM (SELECT DISTINCT ON (frame_key) * FROM exam_frames "
            f"WHERE {HAS_FEATURES_SQL}) e LEFT JOIN exam_videos v ON e.exam_id = v.exam_id)\n"
            + "\nUNION ALL\n".join(parts))


OVERLAY_SHAPES_SQL = _overlay_sql()
