"""Jobs over raw detector output: per-frame geometry, pose fits, feature profiles, exam reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invigil.operators import detections as dt
from invigil.operators import extract as ex
from invigil.operators import model as mdl
from invigil.operators import pose
from invigil.operators.frames import DEFAULT_CAP, usable_fps
from invigil.operators.reports import exam_report
from invigil.plans.model_jobs import fraud_model
from invigil.plans.outputs import write_table
from invigil.sources.tables import read_table


def _det(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_detections")


def landmarks_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mesh landmark of every frame in integer pixels."""
    return dt.landmarks_to_pixels(_det(spark, data_dir))


def face_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Face presence, count, first box and its confidence (0-100) per frame."""
    return dt.project(_det(spark, data_dir), dt.face_summary_cols(100.0))


def face_part_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eye, nose and mouth centres per frame from the face mesh."""
    return dt.project(_det(spark, data_dir), dt.face_part_cols(truncate_nose=False))


def keypoint_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keypoint profile's single landmarks as integer pixels, with its gaze codes."""
    return dt.project(_det(spark, data_dir), dt.keypoint_cols())


def hands_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrists placed by handedness label; the last hand with a label wins."""
    return dt.project(_det(spark, data_dir), dt.hands_by_side_cols())


def hands_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrists placed by list position (first left, second right), integer pixels."""
    return dt.project(_det(spark, data_dir), dt.hands_by_position_cols())


def hand_near_face(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag frames where a wrist is vertically near the face."""
    face = dt.face_summary_cols(100.0)
    hands = dt.hands_by_side_cols()
    flag = dt.hand_near_face(face["face_present"], face["face_y"], face["face_h"],
                             hands["left_hand_y"], hands["right_hand_y"])
    return _det(spark, data_dir).select("frame_key", flag.alias("hand_obj_interaction"))


def phone_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first phone among detected objects: presence, centre under both rounding rules, confidence."""
    return dt.project(_det(spark, data_dir), dt.phone_cols())


def matrix_head_pose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head pose read from the face transform matrix diagonal."""
    return dt.project(_det(spark, data_dir), dt.matrix_pose_cols())


def planar_head_pose(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D head pitch, yaw, roll (radians) and direction label from mesh geometry."""
    return dt.project(_det(spark, data_dir), dt.planar_pose_cols())


def planar_gaze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaze point, direction and on-script flag from eye centres."""
    parts = dt.face_part_cols()
    det = _det(spark, data_dir).select("*", *[v.alias(f"_p_{k}") for k, v in parts.items()])
    return dt.project(det, dt.planar_gaze_cols({k: F.col(f"_p_{k}") for k in parts}),
                      ["gazePoint_x", "gazePoint_y", "gaze_direction", "gaze_on_script",
                       "pupil_left_x", "pupil_left_y", "pupil_right_x", "pupil_right_y"])


def head_pose_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-point 3-D head pose per frame with a mesh: angles in degrees, label, translation."""
    det = ex.with_fits(_det(spark, data_dir).where(dt.has_mesh()), (1,))
    cols = ex.pose_3d_cols(F.col("_fit1"))
    return det.select("frame_key", F.col("_fit1.success").alias("success"),
                      *[cols[k].alias(k) for k in ("head_pitch", "head_yaw", "head_roll", "head_pose",
                                                   "tx", "ty", "tz")])


def project_pose_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel projections of the three 50-unit pose axes and the gaze ray for every fitted frame."""
    det = ex.with_fits(_det(spark, data_dir).where(dt.has_mesh()), (1,))
    det = det.where(F.col("_fit1.success"))
    cols = []
    for name, point in [*pose.AXES.items(), ("ray", pose.GAZE_RAY)]:
        x, y = pose.project_point(F.col("_fit1"), point)
        cols += [x.alias(f"{name}_x"), y.alias(f"{name}_y")]
    return det.select("frame_key", *cols)


def iris_gaze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pupils from iris landmarks and gaze direction from the projected gaze ray."""
    det = ex.with_fits(_det(spark, data_dir), (4,))
    return dt.project(det, ex.iris_gaze_cols(F.col("_fit4")),
                      ["pupil_left_x", "pupil_left_y", "pupil_right_x", "pupil_right_y",
                       "gazePoint_x", "gazePoint_y", "gaze_direction", "gaze_on_script"])


def ray_gaze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected gaze ray as gaze point, with the stricter on-script rule."""
    det = ex.with_fits(_det(spark, data_dir), (1,))
    return dt.project(det, ex.ray_gaze_cols(F.col("_fit1")),
                      ["pupil_left_x", "pupil_left_y", "pupil_right_x", "pupil_right_y",
                       "gazePoint_x", "gazePoint_y", "gaze_direction", "gaze_on_script"])


def extract_features_pnp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 features under the default profile (3-D pose, iris gaze, phone)."""
    return ex.extract_features(_det(spark, data_dir), "pnp")


def extract_features_planar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 features under the planar profile (2-D pose, eye-centre gaze, no phone)."""
    return ex.extract_features(_det(spark, data_dir), "planar")


def extract_features_keypoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 features under the keypoint profile (integer landmarks, matrix pose)."""
    return ex.extract_features(_det(spark, data_dir), "keypoint")


def detections_exam_report(spark: SparkSession, data_dir: str, cap: int | None = DEFAULT_CAP,
                           profile: str = "pnp", model_path: str | None = None) -> DataFrame:
    """Full video flow: first ``cap`` frames per exam, extract features, score, report per exam.

    The cap is applied before extraction, so frames past it are never fitted or scored;
    Spark trims each exam to ``cap`` frames per input split before the shuffle.
    """
    det = _det(spark, data_dir)
    if cap is not None:
        order = Window.partitionBy("exam_id").orderBy("frame_id", "frame_key")
        det = det.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= cap).drop("_rn")
    videos = read_table(spark, data_dir, "exam_videos").select("exam_id", usable_fps(F.col("fps")).alias("_fps"))
    det = det.join(videos, "exam_id", "left")
    features = ex.extract_features(det, profile, keep=["exam_id", "frame_id", "_fps"])
    timestamp = (F.col("frame_id") - 1) / F.coalesce(F.col("_fps"), F.lit(25.0))
    scored = mdl.fraud_probability(fraud_model(spark, data_dir, model_path=model_path), features.withColumn("timestamp", timestamp))
    report = exam_report(scored.select("exam_id", "frame_id", "timestamp", "fraud_probability"))
    return write_table(spark, report, "detections_exam_report")


# --- DuckDB statements stating the same results (lists are 1-based there) -------------

def _sql_px(i: int, axis: str) -> str:
    size = "width" if axis == "x" else "height"
    return f"(mesh[{i + 1}].{axis} * {size})"


def _sql_centroid(indices: list[int], axis: str) -> str:
    return "((" + " + ".join(_sql_px(i, axis) for i in indices) + f") / {float(len(indices))})"


_FACE = "coalesce(len(faces) > 0, false)"
_MESH = "coalesce(len(mesh) > 0, false)"
_PARTS = f"{_FACE} AND {_MESH}"

LANDMARK_PIXELS_SQL = """
SELECT frame_key, CAST(u.i - 1 AS INT) AS idx, CAST(trunc(u.p.x * width) AS INT) AS px,
       CAST(trunc(u.p.y * height) AS INT) AS py, u.p.z AS z
FROM frame_detections, LATERAL (SELECT unnest(mesh) AS p, generate_subscripts(mesh, 1) AS i) u
WHERE mesh IS NOT NULL
"""

FACE_SUMMARY_SQL = f"""
SELECT frame_key, CAST({_FACE} AS INT) AS face_present, CAST(coalesce(len(faces), 0) AS INT) AS no_of_face,
       CASE WHEN {_FACE} THEN faces[1].x ELSE 0.0 END AS face_x,
       CASE WHEN {_FACE} THEN faces[1].y ELSE 0.0 END AS face_y,
       CASE WHEN {_FACE} THEN faces[1].w ELSE 0.0 END AS face_w,
       CASE WHEN {_FACE} THEN faces[1].h ELSE 0.0 END AS face_h,
       CASE WHEN {_FACE} THEN faces[1].score * 100.0 ELSE 0.0 END AS face_conf
FROM frame_detections
"""

FACE_PART_CENTRES_SQL = f"""
SELECT frame_key,
  CASE WHEN {_PARTS} THEN {_sql_centroid(dt.LEFT_EYE, 'x')} ELSE 0.0 END AS left_eye_x,
  CASE WHEN {_PARTS} THEN {_sql_centroid(dt.LEFT_EYE, 'y')} ELSE 0.0 END AS left_eye_y,
  CASE WHEN {_PARTS} THEN {_sql_centroid(dt.RIGHT_EYE, 'x')} ELSE 0.0 END AS right_eye_x,
  CASE WHEN {_PARTS} THEN {_sql_centroid(dt.RIGHT_EYE, 'y')} ELSE 0.0 END AS right_eye_y,
  CASE WHEN {_PARTS} THEN {_sql_px(4, 'x')} ELSE 0.0 END AS nose_tip_x,
  CASE WHEN {_PARTS} THEN {_sql_px(4, 'y')} ELSE 0.0 END AS nose_tip_y,
  CASE WHEN {_PARTS} THEN {_sql_centroid(dt.MOUTH, 'x')} ELSE 0.0 END AS mouth_x,
  CASE WHEN {_PARTS} THEN {_sql_centroid(dt.MOUTH, 'y')} ELSE 0.0 END AS mouth_y
FROM frame_detections
"""

KEYPOINT_LANDMARKS_SQL = "SELECT frame_key, " + ", ".join(
    f"CASE WHEN {_MESH} THEN CAST(trunc({_sql_px(i, a)}) AS INT) ELSE 0 END AS {name}_{a}"
    for name, i in dt.KEYPOINTS.items() for a in ("x", "y")) + (
    f", CAST({_MESH} AS INT) AS gaze_on_script, '0' AS gaze_direction FROM frame_detections")

HANDS_BY_SIDE_SQL = """
WITH h AS (
  SELECT frame_key, width, height, hands,
         list_filter(hands, lambda x: x.handedness = 'Left')[-1] AS lh,
         list_filter(hands, lambda x: x.handedness = 'Right')[-1] AS rh
  FROM frame_detections)
SELECT frame_key, CAST(coalesce(len(hands), 0) AS INT) AS hand_count,
       coalesce(lh.landmarks[1].x * width, 0.0) AS left_hand_x,
       coalesce(lh.landmarks[1].y * height, 0.0) AS left_hand_y,
       coalesce(rh.landmarks[1].x * width, 0.0) AS right_hand_x,
       coalesce(rh.landmarks[1].y * height, 0.0) AS right_hand_y
FROM h
"""

HANDS_BY_POSITION_SQL = """
SELECT frame_key, CAST(coalesce(len(hands), 0) AS INT) AS hand_count,
       coalesce(CAST(trunc(hands[1].landmarks[1].x * width) AS INT), 0) AS left_hand_x,
       coalesce(CAST(trunc(hands[1].landmarks[1].y * height) AS INT), 0) AS left_hand_y,
       coalesce(CAST(trunc(hands[2].landmarks[1].x * width) AS INT), 0) AS right_hand_x,
       coalesce(CAST(trunc(hands[2].landmarks[1].y * height) AS INT), 0) AS right_hand_y,
       CAST(coalesce(len(hands), 0) > 0 AS INT) AS hand_obj_interaction
FROM frame_detections
"""

HAND_NEAR_FACE_SQL = f"""
WITH f AS ({FACE_SUMMARY_SQL}), h AS ({HANDS_BY_SIDE_SQL})
SELECT f.frame_key, CAST(coalesce(f.face_present = 1 AND (
  (h.left_hand_y > 0 AND abs(h.left_hand_y - (f.face_y + f.face_h / 2.0)) < 1.5 * f.face_h) OR
  (h.right_hand_y > 0 AND abs(h.right_hand_y - (f.face_y + f.face_h / 2.0)) < 1.5 * f.face_h)), false) AS INT)
  AS hand_obj_interaction
FROM f JOIN h ON f.frame_key = h.frame_key
"""

PHONE_DETECTION_SQL = """
WITH p AS (SELECT frame_key, list_filter(objects, lambda o: o.cls = 67)[1] AS ph FROM frame_detections)
SELECT frame_key, CAST(ph IS NOT NULL AS INT) AS phone_present,
       coalesce(CAST(trunc((ph.x1 + ph.x2) / 2.0) AS DOUBLE), 0.0) AS phone_loc_x,
       coalesce(CAST(trunc((ph.y1 + ph.y2) / 2.0) AS DOUBLE), 0.0) AS phone_loc_y,
       coalesce(ph.conf, 0.0) AS phone_conf,
       coalesce(floor((trunc(ph.x1) + trunc(ph.x2)) / 2.0), 0.0) AS phone_loc_x_keypoint,
       coalesce(floor((trunc(ph.y1) + trunc(ph.y2)) / 2.0), 0.0) AS phone_loc_y_keypoint
FROM p
"""

MATRIX_HEAD_POSE_SQL = """
SELECT frame_key,
       CASE WHEN coalesce(len(face_matrix) > 0, false) THEN face_matrix[1][1] ELSE 0.0 END AS head_pitch,
       CASE WHEN coalesce(len(face_matrix) > 0, false) THEN face_matrix[2][2] ELSE 0.0 END AS head_yaw,
       CASE WHEN coalesce(len(face_matrix) > 0, false) THEN face_matrix[3][3] ELSE 0.0 END AS head_roll,
       CASE WHEN coalesce(len(face_matrix) > 0, false) THEN '1' ELSE '0' END AS head_pose
FROM frame_detections
"""

PLANAR_HEAD_POSE_SQL = f"""
WITH g AS (
  SELECT frame_key, {_PARTS} AS ok,
         mesh[153].x - mesh[5].x AS vx, mesh[153].y - mesh[5].y AS vy,
         (mesh[34].x + mesh[363].x + mesh[62].x + mesh[292].x) / 4.0 - 0.5 AS off,
         atan2(mesh[363].y - mesh[34].y, mesh[363].x - mesh[34].x) AS roll
  FROM frame_detections),
p AS (SELECT *, CASE WHEN vx = 0 THEN 0.0 ELSE atan2(vy, abs(vx)) END AS pitch FROM g)
SELECT frame_key,
       CASE WHEN ok THEN pitch ELSE 0.0 END AS head_pitch,
       CASE WHEN ok THEN off / 2.0 ELSE 0.0 END AS head_yaw,
       CASE WHEN ok THEN roll ELSE 0.0 END AS head_roll,
       CASE WHEN NOT ok THEN 'None'
            WHEN abs(pitch) > 0.1 THEN CASE WHEN pitch > 0 THEN 'down' ELSE 'up' END
            WHEN abs(off) > 0.15 THEN CASE WHEN off > 0 THEN 'right' ELSE 'left' END
            ELSE 'forward' END AS head_pose
FROM p
"""

PLANAR_GAZE_SQL = f"""
WITH c AS ({FACE_PART_CENTRES_SQL}),
g AS (
  SELECT c.*, d.width, d.height, {_FACE} AND c.left_eye_x > 0 AND c.right_eye_x > 0 AS ok,
         (c.left_eye_x + c.right_eye_x) / 2.0 AS gx, (c.left_eye_y + c.right_eye_y) / 2.0 AS gy
  FROM c JOIN frame_detections d ON c.frame_key = d.frame_key),
k AS (SELECT *, gx - width / 2.0 AS dx, gy - height / 2.0 AS dy FROM g),
r AS (SELECT *, CASE WHEN abs(dx) < 50 AND abs(dy) < 50 THEN 'center'
                     WHEN abs(dx) > abs(dy) THEN CASE WHEN dx > 0 THEN 'right' ELSE 'left' END
                     ELSE CASE WHEN dy > 0 THEN 'bottom_right' ELSE 'top_left' END END AS dir FROM k)
SELECT frame_key,
       CASE WHEN ok THEN gx ELSE 0.0 END AS gazePoint_x, CASE WHEN ok THEN gy ELSE 0.0 END AS gazePoint_y,
       CASE WHEN ok THEN dir ELSE 'None' END AS gaze_direction,
       CASE WHEN ok THEN CAST(dir = 'bottom_right' OR gy > 0.6 * height AS INT) ELSE 0 END AS gaze_on_script,
       CASE WHEN ok THEN left_eye_x ELSE 0.0 END AS pupil_left_x,
       CASE WHEN ok THEN left_eye_y ELSE 0.0 END AS pupil_left_y,
       CASE WHEN ok THEN right_eye_x ELSE 0.0 END AS pupil_right_x,
       CASE WHEN ok THEN right_eye_y ELSE 0.0 END AS pupil_right_y
FROM r
"""

EXTRACT_PLANAR_SQL = f"""
SELECT f.frame_key, f.face_present, f.no_of_face, f.face_x, f.face_y, f.face_w, f.face_h,
       c.left_eye_x, c.left_eye_y, c.right_eye_x, c.right_eye_y, c.nose_tip_x, c.nose_tip_y,
       c.mouth_x, c.mouth_y, f.face_conf, h.hand_count, h.left_hand_x, h.left_hand_y,
       h.right_hand_x, h.right_hand_y, n.hand_obj_interaction, p.head_pose, p.head_pitch,
       p.head_yaw, p.head_roll, 0 AS phone_present, 0.0 AS phone_loc_x, 0.0 AS phone_loc_y,
       0.0 AS phone_conf, g.gaze_on_script, g.gaze_direction, g.gazePoint_x, g.gazePoint_y,
       g.pupil_left_x, g.pupil_left_y, g.pupil_right_x, g.pupil_right_y
FROM ({FACE_SUMMARY_SQL}) f
JOIN ({FACE_PART_CENTRES_SQL}) c USING (frame_key)
JOIN ({HANDS_BY_SIDE_SQL}) h USING (frame_key)
JOIN ({HAND_NEAR_FACE_SQL}) n USING (frame_key)
JOIN ({PLANAR_HEAD_POSE_SQL}) p USING (frame_key)
JOIN ({PLANAR_GAZE_SQL}) g USING (frame_key)
"""

EXTRACT_KEYPOINT_SQL = f"""
SELECT f.frame_key, f.face_present, f.no_of_face, f.face_x, f.face_y, f.face_w, f.face_h,
       CAST(k.left_eye_x AS DOUBLE) AS left_eye_x, CAST(k.left_eye_y AS DOUBLE) AS left_eye_y,
       CAST(k.right_eye_x AS DOUBLE) AS right_eye_x, CAST(k.right_eye_y AS DOUBLE) AS right_eye_y,
       CAST(k.nose_tip_x AS DOUBLE) AS nose_tip_x, CAST(k.nose_tip_y AS DOUBLE) AS nose_tip_y,
       CAST(k.mouth_x AS DOUBLE) AS mouth_x, CAST(k.mouth_y AS DOUBLE) AS mouth_y,
       f.face_conf / 100.0 AS face_conf, h.hand_count,
       CAST(h.left_hand_x AS DOUBLE) AS left_hand_x, CAST(h.left_hand_y AS DOUBLE) AS left_hand_y,
       CAST(h.right_hand_x AS DOUBLE) AS right_hand_x, CAST(h.right_hand_y AS DOUBLE) AS right_hand_y,
       h.hand_obj_interaction, m.head_pose, m.head_pitch, m.head_yaw, m.head_roll,
       p.phone_present, p.phone_loc_x_keypoint AS phone_loc_x, p.phone_loc_y_keypoint AS phone_loc_y,
       p.phone_conf, k.gaze_on_script, k.gaze_direction,
       CAST(k.gazePoint_x AS DOUBLE) AS gazePoint_x, CAST(k.gazePoint_y AS DOUBLE) AS gazePoint_y,
       CAST(k.pupil_left_x AS DOUBLE) AS pupil_left_x, CAST(k.pupil_left_y AS DOUBLE) AS pupil_left_y,
       CAST(k.pupil_right_x AS DOUBLE) AS pupil_right_x, CAST(k.pupil_right_y AS DOUBLE) AS pupil_right_y
FROM ({FACE_SUMMARY_SQL}) f
JOIN ({KEYPOINT_LANDMARKS_SQL}) k USING (frame_key)
JOIN ({HANDS_BY_POSITION_SQL}) h USING (frame_key)
JOIN ({MATRIX_HEAD_POSE_SQL}) m USING (frame_key)
JOIN ({PHONE_DETECTION_SQL}) p USING (frame_key)
"""
