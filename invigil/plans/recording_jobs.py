"""Jobs on the quality of recordings and on the clips that reviewers watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invigil.functions.columns import standin_score
from invigil.operators import recording
from invigil.operators.frames import select_frames
from invigil.operators.standin import STANDIN_INPUTS
from invigil.plans.frame_jobs import HAS_FEATURES_SQL, STANDIN_SCORE_SQL
from invigil.sources.tables import read_table


def frame_gap_summary(spark: SparkSession, data_dir: str, pause_s: float = 1.0) -> DataFrame:
    """Per exam, dropped frames and pauses of the recording."""
    return recording.frame_gap_summary(read_table(spark, data_dir, "exam_frames"), pause_s)


FRAME_GAPS_SQL = """
WITH n AS (
  SELECT exam_id, frame_id - lag(frame_id) OVER (PARTITION BY exam_id ORDER BY frame_id) - 1 AS gap
  FROM (SELECT DISTINCT exam_id, frame_id FROM exam_frames)),
t AS (
  SELECT exam_id, (epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (PARTITION BY exam_id ORDER BY captured_at)) / 1e6 AS gap
  FROM (SELECT DISTINCT exam_id, frame_key, captured_at FROM exam_frames)),
ns AS (
  SELECT exam_id, CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_frames, count(*) FILTER (gap > 0) AS frame_gaps,
         coalesce(max(gap), 0) AS longest_frame_gap
  FROM n GROUP BY exam_id),
ts AS (
  SELECT exam_id, count(*) AS received_frames, coalesce(max(gap), 0) AS longest_capture_gap_s, count(*) FILTER (gap > 1) AS pauses
  FROM t GROUP BY exam_id)
SELECT exam_id, received_frames, missing_frames, frame_gaps, longest_frame_gap, longest_capture_gap_s, pauses, pauses > 0 AS paused
FROM ns JOIN ts USING (exam_id)
"""


def late_arrival_profile(spark: SparkSession, data_dir: str, late_hours: float = 1.0) -> DataFrame:
    """Per exam, frames that arrived hours late or were replayed."""
    return recording.late_arrival_profile(read_table(spark, data_dir, "exam_frames"), late_hours)


LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT exam_id, frame_key, count(*) AS copies, max(epoch_us(ingested_at) - epoch_us(captured_at)) / 1e6 AS delay
  FROM exam_frames GROUP BY exam_id, frame_key)
SELECT exam_id, count(*) AS frames, count(*) FILTER (delay >= 3600) AS late_frames, count(*) FILTER (copies > 1) AS replayed_frames,
       CAST(sum(copies) - count(*) AS BIGINT) AS replayed_rows, count(*) FILTER (delay >= 3600 OR copies > 1) AS affected_frames,
       max(delay) AS longest_delay_s
FROM f GROUP BY exam_id
"""


def suspicious_episodes(spark: SparkSession, data_dir: str, join_s: float = 2.0) -> DataFrame:
    """Episodes of frames that the stand-in score finds suspicious."""
    frames = select_frames(read_table(spark, data_dir, "exam_frames"), cap=None, keep=["captured_at", *STANDIN_INPUTS])
    return recording.suspicious_episodes(frames.withColumn("fraud_probability", standin_score("frame_id")), join_s)


SUSPICIOUS_EPISODES_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (frame_key) exam_id, frame_id, epoch_us(captured_at) AS us, position_ms / 1000 AS s, {STANDIN_SCORE_SQL} AS p
  FROM exam_frames WHERE {HAS_FEATURES_SQL}),
l AS (SELECT *, coalesce(us - lag(us) OVER (PARTITION BY exam_id ORDER BY us, frame_id) > 2000000, true) AS starts FROM f WHERE p > 0.5),
e AS (SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY exam_id ORDER BY us, frame_id ROWS UNBOUNDED PRECEDING) AS INT) AS episode FROM l)
SELECT exam_id, episode, min(s) AS start_s, max(s) AS end_s, count(*) AS suspicious_frames, max(p) AS peak_score,
       min(frame_id) FILTER (p = peak) AS peak_frame_id
FROM (SELECT *, max(p) OVER (PARTITION BY exam_id, episode) AS peak FROM e) GROUP BY exam_id, episode
"""
