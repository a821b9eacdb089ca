"""Detection geometry, pose fits and feature profiles."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from invigil.operators import detections as dt
from invigil.operators import extract as ex
from invigil.operators.pose import MODEL_POINTS, fit_poses
from invigil.plans import detection_jobs as jobs
from tests.oracle import assert_same

CASES = [
    ("landmarks_to_pixels", "LANDMARK_PIXELS_SQL", ["frame_key", "idx"]),
    ("face_summary", "FACE_SUMMARY_SQL", ["frame_key"]),
    ("face_part_centres", "FACE_PART_CENTRES_SQL", ["frame_key"]),
    ("keypoint_landmarks", "KEYPOINT_LANDMARKS_SQL", ["frame_key"]),
    ("hands_by_side", "HANDS_BY_SIDE_SQL", ["frame_key"]),
    ("hands_by_position", "HANDS_BY_POSITION_SQL", ["frame_key"]),
    ("hand_near_face", "HAND_NEAR_FACE_SQL", ["frame_key"]),
    ("phone_detection", "PHONE_DETECTION_SQL", ["frame_key"]),
    ("matrix_head_pose", "MATRIX_HEAD_POSE_SQL", ["frame_key"]),
    ("planar_head_pose", "PLANAR_HEAD_POSE_SQL", ["frame_key"]),
    ("planar_gaze", "PLANAR_GAZE_SQL", ["frame_key"]),
    ("extract_features_planar", "EXTRACT_PLANAR_SQL", ["frame_key"]),
    ("extract_features_keypoint", "EXTRACT_KEYPOINT_SQL", ["frame_key"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_geometry_matches_sql(spark, small_dir, odd_dir, name, sql, key):
    for d in (small_dir, odd_dir):
        assert_same(getattr(jobs, name)(spark, d), d, getattr(jobs, sql), key=key)


def _rot(a, b, g):
    ca, sa, cb, sb, cg, sg = (math.cos(a), math.sin(a), math.cos(b), math.sin(b), math.cos(g), math.sin(g))
    rx = np.array([[1, 0, 0], [0, ca, -sa], [0, sa, ca]])
    ry = np.array([[cb, 0, sb], [0, 1, 0], [-sb, 0, cb]])
    rz = np.array([[cg, -sg, 0], [sg, cg, 0], [0, 0, 1]])
    return rz @ ry @ rx


def _mesh_for(pitch, yaw, roll, t, w=640, h=480):
    """A 478-point mesh whose six model landmarks are the projection of the head model."""
    R = _rot(*map(math.radians, (pitch, yaw, roll)))
    cam = MODEL_POINTS @ R.T + np.array(t)
    pts = [(0.5, 0.5, 0.0)] * 478
    pts = [list(p) for p in pts]
    for idx, c in zip([1, 152, 33, 263, 61, 291], cam):
        pts[idx] = [float((w * c[0] / c[2] + w / 2) / w), float((w * c[1] / c[2] + h / 2) / h), 0.0]
    pts[4] = list(pts[1])
    return [tuple(p) for p in pts]


def test_pose_round_trip(spark):
    rng = np.random.default_rng(7)
    rows, truth = [], {}
    for k in range(40):
        pitch = 180 + rng.uniform(-40, 40) + 0.5
        yaw = rng.uniform(-45, 45) + 0.5
        roll = rng.uniform(-25, 25) + 0.5
        t = (rng.uniform(-40, 40), rng.uniform(-40, 40), rng.uniform(400, 900))
        rows.append((k, 640, 480, _mesh_for(pitch, yaw, roll, t)))
        truth[k] = (pitch, yaw, roll, t)
    rows.append((99, 640, 480, None))
    df = spark.createDataFrame(rows, "frame_key long, width int, height int, mesh array<struct<x:double,y:double,z:double>>")
    fitted = ex.with_fits(df, (1,))
    cols = ex.pose_3d_cols(F.col("_fit1"))
    out = {r["frame_key"]: r for r in fitted.select(
        "frame_key", F.col("_fit1.success").alias("ok"), *[v.alias(k) for k, v in cols.items()]).collect()}
    assert out[99]["ok"] is False
    for k, (pitch, yaw, roll, t) in truth.items():
        r = out[k]
        assert r["ok"]
        got_pitch = r["head_pitch"] % 360
        assert abs(got_pitch - pitch % 360) < 1e-6
        assert abs(r["head_yaw"] - yaw) < 1e-6 and abs(r["head_roll"] - roll) < 1e-6
        assert abs(r["tz"] - t[2]) < 1e-6 * t[2]


def test_frontal_fixture():
    uv = np.array([[[320, 240], [320, 306.456], [275.732, 206.569], [364.268, 206.569],
                    [290.364, 269.636], [349.636, 269.636]]], float)
    ok, R, t = fit_poses(uv, np.array([640.0]), np.array([480.0]))
    assert ok[0]
    assert abs(abs(math.degrees(math.atan2(R[0, 2, 1], R[0, 2, 2]))) - 180) < 0.01
    assert abs(t[0, 2] - 600) < 0.01


def test_hand_and_phone_rules(spark):
    hand = "struct<handedness:string, landmarks:array<struct<x:double,y:double>>>"
    obj = "struct<cls:int, conf:double, x1:double, y1:double, x2:double, y2:double>"
    df = spark.createDataFrame(
        [(1, 100, 100, [("Left", [(0.1, 0.2)]), ("Left", [(0.3, 0.4)])],
          [(67, 0.4, 10.0, 10.0, 21.0, 31.0), (67, 0.9, 0.0, 0.0, 2.0, 2.0)]),
         (2, 100, 100, None, [(1, 0.4, 1.0, 1.0, 2.0, 2.0)])],
        f"frame_key long, width int, height int, hands array<{hand}>, objects array<{obj}>")
    side = {r["frame_key"]: r for r in dt.project(df, dt.hands_by_side_cols()).collect()}
    assert side[1]["left_hand_x"] == pytest.approx(30.0) and side[1]["right_hand_x"] == 0.0
    assert side[2]["hand_count"] == 0
    ph = {r["frame_key"]: r for r in dt.project(df, dt.phone_cols()).collect()}
    assert ph[1]["phone_conf"] == 0.4 and ph[1]["phone_loc_x"] == 15.0 and ph[1]["phone_loc_y"] == 20.0
    assert ph[2]["phone_present"] == 0


def test_gaze_points_beyond_integers_are_truncated(spark):
    from pyspark.sql import functions as F

    from invigil.operators.extract import truncated
    rows = spark.createDataFrame([(-3.7e12 - 0.5,), (2.9,), (-2.9,), (None,)], "x double").select(truncated(F.col("x"))).collect()
    assert [r[0] for r in rows] == [-3.7e12, 2.0, -2.0, None]
