"""Frame hygiene, selection, timing and stand-in reports against DuckDB statements."""

from __future__ import annotations

from pyspark.sql import functions as F

from invigil.operators.frames import select_frames
from invigil.plans import frame_jobs as jobs
from tests.oracle import assert_same


def test_deduplicate_frames(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        df = jobs.deduplicate_frames(spark, d)
        assert_same(df, d, jobs.DEDUPLICATED_FRAMES_SQL, key=["frame_key"])


def test_select_scored_frames(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.select_scored_frames(spark, d), d, jobs.SELECTED_FRAMES_SQL,
                    key=["frame_key"])


def test_frame_timing(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.exam_frame_timing(spark, d), d, jobs.FRAME_TIMING_SQL, key=["exam_id"])


def test_standin_timeline_and_report(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.standin_exam_timeline(spark, d), d, jobs.STANDIN_TIMELINE_SQL,
                    key=["exam_id", "frame_id"])
        assert_same(jobs.standin_exam_report(spark, d), d, jobs.STANDIN_REPORT_SQL, key=["exam_id"])


def test_review_queue(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.exam_review_queue(spark, d), d, jobs.REVIEW_QUEUE_SQL, key=["review_rank"])


def test_stride_cap_and_featureless(spark):
    # Ten frames of one exam: stride 2, cap 3, frame 4 featureless, frame 6 replayed.
    rows = []
    for i in range(1, 11):
        present = None if i == 4 else 1
        rows.append((i, "E1", i, 40.0 * (i - 1), present))
    rows.append((6, "E1", 6, 200.0, 1))
    df = spark.createDataFrame(rows, "frame_key long, exam_id string, frame_id long, position_ms double, face_present int")
    for c in ["no_of_face"]:
        df = df.withColumn(c, F.lit(None).cast("int"))
    out = select_frames(df.select("frame_key", "exam_id", "frame_id", "position_ms", "face_present"),
                        stride=2, cap=3, keep=[])
    got = sorted(r.frame_id for r in out.collect())
    assert got == [2, 6, 8]
    uncapped = select_frames(df, stride=1, cap=None)
    assert uncapped.count() == 9


def test_verdict_text(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.verdict_text(spark, d), d, jobs.VERDICT_TEXT_SQL, key=["frame_key"])


def test_overlay_shapes(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.overlay_shapes(spark, d), d, jobs.OVERLAY_SHAPES_SQL, key=["frame_key", "shape"])


def test_verdict_caption_shape(spark):
    from invigil.operators import overlay
    df = spark.createDataFrame([(1, 0.75), (2, 0.5)], "frame_key long, p double")
    for c in ["face_present", "phone_present"]:
        df = df.withColumn(c, F.lit(0))
    for c in ["left_eye_x", "right_eye_x", "left_hand_x", "right_hand_x", "gazePoint_x", "face_x", "face_y",
              "face_w", "face_h", "left_eye_y", "right_eye_y", "left_hand_y", "right_hand_y", "gazePoint_y",
              "phone_loc_x", "phone_loc_y", "face_conf", "phone_conf"]:
        df = df.withColumn(c, F.lit(0.0))
    df = df.withColumn("head_pose", F.lit("forward")).withColumn("gaze_direction", F.lit("center"))
    rows = {(r["frame_key"], r["shape"]): r for r in overlay.overlay_shapes(df, F.lit(480), F.col("p")).collect()}
    assert rows[(1, "verdict_caption")]["colour"] == "0,0,255" and rows[(1, "verdict_caption")]["y"] == 440
    assert rows[(2, "verdict_caption")]["colour"] == "0,255,0"
    assert rows[(1, "verdict_caption")]["text"] == "FRAUD 75.00%"
