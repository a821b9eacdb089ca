"""Gaze rules, projected axes and the default feature profile on frames whose head pose is known."""

from __future__ import annotations

import math

import numpy as np
import pytest

from invigil import schema
from invigil.plans import detection_jobs as jobs
from tests.test_detections import _mesh_for, _rot

W, H = 640, 480
# Pitch, yaw, roll and translation of made-up heads; both looking sides, up, down and just off the centre.
POSES = [(180, 0, 0, (0, 0, 900)), (180, 8, 0, (0, 0, 900)), (180, -8, 0, (10, 5, 900)), (172, 0, 5, (0, 0, 900)), (188, 0, 0, (0, 0, 900)),
         (180, 30, 0, (20, -30, 1200)), (165, -35, 10, (0, 0, 1500)), (205, 12, -5, (0, 40, 1100)), (180, 3, 0, (40, 0, 900)), (176, 4, 0, (0, 30, 800))]
IRIS = [0.4 + i * 0.01 for i in range(10)]


@pytest.fixture(scope="module")
def detections(spark, small_dir, tmp_path_factory):
    """A folder whose frame_detections are the poses above and a frame without a mesh."""
    rows = []
    for key, pose in enumerate([*POSES, None]):
        mesh = None
        if pose:
            mesh = _mesh_for(*pose)
            for i, at in enumerate(IRIS):
                mesh[468 + i] = (at, at + key / 50, 0.0)
        phone = [(67, 0.4, 10.0, 20.0, 30.0, 60.0), (67, 0.75, 110.0, 20.0, 130.0, 60.0), (3, 0.9, 0.0, 0.0, 1.0, 1.0)] if key == 1 else None
        rows.append((key, "E", key + 1, None, W, H, [(100.0, 100.0, 80.0, 90.0, 0.8)] if key != 3 else [], mesh, None, None, phone))
    folder = tmp_path_factory.mktemp("detections")
    like = spark.read.parquet(f"{small_dir}/frame_detections.parquet").schema
    spark.createDataFrame(rows, like).write.parquet(f"{folder}/frame_detections.parquet")
    return str(folder)


def projected(pose, point):
    x, y, z = _rot(*map(math.radians, pose[:3])) @ np.array(point) + np.array(pose[3])
    return W * x / z + W / 2, W * y / z + H / 2


def by_key(df):
    return {r.frame_key: r for r in df.collect()}


def test_projected_axes(spark, detections):
    found = by_key(jobs.project_pose_axes(spark, detections))
    assert found.keys() == set(range(len(POSES)))
    for key, pose in enumerate(POSES):
        want = [v for p in ((50, 0, 0), (0, 50, 0), (0, 0, 50), (0, 0, 1000)) for v in projected(pose, p)]
        assert found[key][1:] == pytest.approx(want, abs=0.1, rel=1e-3)


def iris_direction(dx, dy):
    if abs(dx) < 80 and abs(dy) < 80:
        return "center"
    return "down" if dy > 100 else "up" if dy < -100 else "right" if dx > 100 else "left"


def test_iris_gaze(spark, detections):
    found, seen = by_key(jobs.iris_gaze(spark, detections)), set()
    for key, pose in enumerate(POSES):
        x, y = projected(pose, (0, 0, 1000))
        look = iris_direction(x - W / 2, y - H / 2)
        seen.add(look)
        left, right = (sum(part) / 5 for part in (IRIS[:5], IRIS[5:]))
        pupils = [left * W, (left + key / 50) * H, right * W, (right + key / 50) * H]
        gaze = [(pupils[0] + pupils[2]) / 2, (pupils[1] + pupils[3]) / 2]
        assert found[key][1:7] == pytest.approx([*pupils, *gaze])
        assert found[key][7:] == (look, int(look == "down" or gaze[1] > 0.6 * H))
    assert seen == {"center", "down", "up", "right", "left"}
    assert found[len(POSES)][1:] == (0, 0, 0, 0, 0, 0, "None", 0)


def test_ray_gaze(spark, detections):
    found, seen = by_key(jobs.ray_gaze(spark, detections)), set()
    for key, pose in enumerate(POSES):
        x, y = (math.trunc(v + math.copysign(1e-6, v)) for v in projected(pose, (0, 0, 1000)))
        dx, dy = x - W / 2, y - H / 2
        look = "center" if abs(dx) < 40 and abs(dy) < 40 else ("right" if dx > 0 else "left") if abs(dx) > abs(dy) else "down" if dy > 0 else "up"
        seen.add(look)
        pupils = [int(IRIS[0] * W), int((IRIS[0] + key / 50) * H), int(IRIS[5] * W), int((IRIS[5] + key / 50) * H)]
        assert found[key][1:5] == pytest.approx(pupils, abs=1) and found[key][5:7] == pytest.approx((x, y), abs=1)
        assert found[key][7:] == (look, int(look == "down" and y > 0.65 * H))
    assert len(seen) == 5
    assert found[len(POSES)][1:] == (0, 0, 0, 0, 0, 0, "None", 0)


def test_default_profile_joins_its_parts(spark, detections):
    found = by_key(jobs.extract_features_pnp(spark, detections))
    iris, pose, phone = (by_key(job(spark, detections)) for job in (jobs.iris_gaze, jobs.head_pose_3d, jobs.phone_detection))
    for key in range(len(POSES) + 1):
        row = found[key].asDict()
        assert list(row) == ["frame_key", *schema.FEATURES]
        assert {k: row[k] for k in iris[key].asDict()} == iris[key].asDict()
        if key in pose:
            assert all(row[k] == pytest.approx(pose[key][k]) for k in ("head_pitch", "head_yaw", "head_roll", "head_pose"))
        else:
            assert (row["head_pitch"], row["head_yaw"], row["head_roll"], row["head_pose"]) == (0, 0, 0, "None")
        assert (row["face_present"], row["no_of_face"]) == ((0, 0) if key == 3 else (1, 1))
        assert (row["phone_present"], row["phone_conf"]) == (phone[key].phone_present, phone[key].phone_conf) and row["phone_present"] == (key == 1)
        assert row["face_conf"] == pytest.approx(0 if key == 3 else 80)
