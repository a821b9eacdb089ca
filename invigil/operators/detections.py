"""Per-frame geometry from raw detections: faces, mesh landmarks, hands, phones, planar pose and gaze.

Each function returns named column expressions over one frame_detections row, so the
feature profiles can combine them in a single projection. Index sets are unrolled into
plain sums of ``get`` calls: higher-order array functions run interpreted, unrolled
arithmetic stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Face-mesh landmark indices (0-based) whose centroids locate each part.
LEFT_EYE = [7, 33, 133, 144, 145, 153, 154, 155, 157, 158, 159, 160, 161, 163, 173, 246]
RIGHT_EYE = [249, 263, 362, 373, 374, 380, 381, 382, 384, 385, 386, 387, 388, 390, 398, 466]
MOUTH = [13, 14, 308, 318, 324]
NOSE_TIP = 4
# Single landmarks read by the keypoint profile.
KEYPOINTS = {"left_eye": 33, "right_eye": 263, "nose_tip": 1, "mouth": 13, "gazePoint": 168,
             "pupil_left": 468, "pupil_right": 473}
# Iris rings: left 468-472, right 473-477.
LEFT_IRIS = [468, 469, 470, 471, 472]
RIGHT_IRIS = [473, 474, 475, 476, 477]
PHONE_CLASS = 67



def W() -> Column:
    """Frame width in pixels."""
    return F.col("width")


def H() -> Column:
    """Frame height in pixels."""
    return F.col("height")


def nonempty(c: Column) -> Column:
    return F.coalesce(F.size(c) > 0, F.lit(False))


def has_face() -> Column:
    return nonempty(F.col("faces"))


def has_mesh() -> Column:
    return nonempty(F.col("mesh"))


def lm(i: int) -> Column:
    """Normalised mesh point i (null when absent)."""
    return F.get(F.col("mesh"), i)


def px(i: int) -> tuple[Column, Column]:
    """Mesh point i in pixels, not truncated."""
    p = lm(i)
    return p["x"] * W(), p["y"] * H()


def centroid(indices: list[int]) -> tuple[Column, Column]:
    """Mean pixel position over an index set."""
    xs = [px(i)[0] for i in indices]
    ys = [px(i)[1] for i in indices]
    n = float(len(indices))
    total_x, total_y = xs[0], ys[0]
    for x, y in zip(xs[1:], ys[1:]):
        total_x, total_y = total_x + x, total_y + y
    return total_x / F.lit(n), total_y / F.lit(n)


def zero_unless(cond: Column, value: Column, zero=0.0) -> Column:
    return F.when(cond, value).otherwise(F.lit(zero))


def landmarks_to_pixels(det: DataFrame) -> DataFrame:
    """One row per mesh point: frame_key, idx, px, py (truncated toward zero), z."""
    points = det.where(F.col("mesh").isNotNull()).select(
        "frame_key", "width", "height", F.posexplode("mesh").alias("idx", "p"))
    return points.select(
        "frame_key", F.col("idx").cast("int").alias("idx"),
        (F.col("p.x") * W()).cast("int").alias("px"), (F.col("p.y") * H()).cast("int").alias("py"),
        F.col("p.z").alias("z"))


def face_summary_cols(conf_scale: float = 100.0) -> dict[str, Column]:
    """Presence, count and the first box (list order) with its score × conf_scale; 0 without a face."""
    face = has_face()
    first = F.get(F.col("faces"), 0)
    return {
        "face_present": face.cast("int"),
        "no_of_face": F.coalesce(F.size("faces"), F.lit(0)).cast("int"),
        "face_x": zero_unless(face, first["x"]),
        "face_y": zero_unless(face, first["y"]),
        "face_w": zero_unless(face, first["w"]),
        "face_h": zero_unless(face, first["h"]),
        "face_conf": zero_unless(face, first["score"] * F.lit(conf_scale)),
    }


def face_part_cols(truncate_nose: bool = False) -> dict[str, Column]:
    """Eye, nose and mouth centres in pixels; every output 0 without both a face and a mesh."""
    ok = has_face() & has_mesh()
    lx, ly = centroid(LEFT_EYE)
    rx, ry = centroid(RIGHT_EYE)
    mx, my = centroid(MOUTH)
    nx, ny = px(NOSE_TIP)
    if truncate_nose:
        nx, ny = nx.cast("int").cast("double"), ny.cast("int").cast("double")
    cols = {"left_eye_x": lx, "left_eye_y": ly, "right_eye_x": rx, "right_eye_y": ry,
            "nose_tip_x": nx, "nose_tip_y": ny, "mouth_x": mx, "mouth_y": my}
    return {k: zero_unless(ok, v) for k, v in cols.items()}


def keypoint_cols() -> dict[str, Column]:
    """Single named landmarks as integer pixels; gaze codes 1 and '0' with a mesh, else 0 and '0'."""
    mesh = has_mesh()
    cols: dict[str, Column] = {}
    for name, i in KEYPOINTS.items():
        x, y = px(i)
        cols[f"{name}_x"] = zero_unless(mesh, x.cast("int"), 0)
        cols[f"{name}_y"] = zero_unless(mesh, y.cast("int"), 0)
    cols["gaze_on_script"] = mesh.cast("int")
    cols["gaze_direction"] = F.lit("0")
    return cols


def _wrist(hand: Column) -> tuple[Column, Column]:
    w = F.get(hand["landmarks"], 0)
    return w["x"] * W(), w["y"] * H()


def hands_by_side_cols() -> dict[str, Column]:
    """Wrist per handedness label; the last hand with a label wins; unset sides are 0."""
    hands = F.col("hands")
    left = F.try_element_at(F.filter(hands, lambda h: h["handedness"] == "Left"), F.lit(-1))
    right = F.try_element_at(F.filter(hands, lambda h: h["handedness"] == "Right"), F.lit(-1))
    lx, ly = _wrist(left)
    rx, ry = _wrist(right)
    return {
        "hand_count": F.coalesce(F.size(hands), F.lit(0)).cast("int"),
        "left_hand_x": F.coalesce(lx, F.lit(0.0)), "left_hand_y": F.coalesce(ly, F.lit(0.0)),
        "right_hand_x": F.coalesce(rx, F.lit(0.0)), "right_hand_y": F.coalesce(ry, F.lit(0.0)),
    }


def hands_by_position_cols() -> dict[str, Column]:
    """First hand counts as left, second as right, wrists truncated to int pixels."""
    hands = F.col("hands")
    lx, ly = _wrist(F.get(hands, 0))
    rx, ry = _wrist(F.get(hands, 1))
    count = F.coalesce(F.size(hands), F.lit(0))
    return {
        "hand_count": count.cast("int"),
        "left_hand_x": F.coalesce(lx.cast("int"), F.lit(0)), "left_hand_y": F.coalesce(ly.cast("int"), F.lit(0)),
        "right_hand_x": F.coalesce(rx.cast("int"), F.lit(0)), "right_hand_y": F.coalesce(ry.cast("int"), F.lit(0)),
        "hand_obj_interaction": (count > 0).cast("int"),
    }


def hand_near_face(face_present: Column, face_y: Column, face_h: Column,
                   left_y: Column, right_y: Column) -> Column:
    """1 when a face is present and a wrist (y > 0) lies within 1.5 face heights of the face's middle."""
    mid = face_y + face_h / F.lit(2.0)

    def near(y):
        return (y > 0) & (F.abs(y - mid) < F.lit(1.5) * face_h)

    return F.coalesce((face_present == 1) & (near(left_y) | near(right_y)), F.lit(False)).cast("int")


def phone_cols() -> dict[str, Column]:
    """The first object of the phone class: centre under two rounding rules, and confidence."""
    phone = F.get(F.filter(F.col("objects"), lambda o: o["cls"] == PHONE_CLASS), 0)
    found = phone.isNotNull()
    cx = ((phone["x1"] + phone["x2"]) / F.lit(2.0)).cast("int").cast("double")
    cy = ((phone["y1"] + phone["y2"]) / F.lit(2.0)).cast("int").cast("double")
    kx = F.floor((phone["x1"].cast("int") + phone["x2"].cast("int")) / F.lit(2)).cast("double")
    ky = F.floor((phone["y1"].cast("int") + phone["y2"].cast("int")) / F.lit(2)).cast("double")
    return {
        "phone_present": found.cast("int"),
        "phone_loc_x": zero_unless(found, cx), "phone_loc_y": zero_unless(found, cy),
        "phone_conf": zero_unless(found, phone["conf"]),
        "phone_loc_x_keypoint": zero_unless(found, kx), "phone_loc_y_keypoint": zero_unless(found, ky),
    }


def matrix_pose_cols() -> dict[str, Column]:
    """Pitch, yaw, roll read from the face transform's diagonal; head_pose '1', or 0s and '0'."""
    m = F.col("face_matrix")
    ok = nonempty(m)
    return {
        "head_pitch": zero_unless(ok, F.get(F.get(m, 0), 0)),
        "head_yaw": zero_unless(ok, F.get(F.get(m, 1), 1)),
        "head_roll": zero_unless(ok, F.get(F.get(m, 2), 2)),
        "head_pose": F.when(ok, F.lit("1")).otherwise(F.lit("0")),
    }


def planar_pose_cols() -> dict[str, Column]:
    """2-D head angles in radians from normalised mesh points, with a direction label."""
    ok = has_face() & has_mesh()
    vx = lm(152)["x"] - lm(4)["x"]
    vy = lm(152)["y"] - lm(4)["y"]
    pitch = F.when(vx == 0, F.lit(0.0)).otherwise(F.atan2(vy, F.abs(vx)))
    off = (lm(33)["x"] + lm(362)["x"] + lm(61)["x"] + lm(291)["x"]) / F.lit(4.0) - F.lit(0.5)
    roll = F.atan2(lm(362)["y"] - lm(33)["y"], lm(362)["x"] - lm(33)["x"])
    label = (F.when(F.abs(pitch) > 0.1, F.when(pitch > 0, F.lit("down")).otherwise(F.lit("up")))
             .when(F.abs(off) > 0.15, F.when(off > 0, F.lit("right")).otherwise(F.lit("left")))
             .otherwise(F.lit("forward")))
    return {
        "head_pitch": zero_unless(ok, pitch), "head_yaw": zero_unless(ok, off / F.lit(2.0)),
        "head_roll": zero_unless(ok, roll),
        "head_pose": F.when(ok, label).otherwise(F.lit("None")),
    }


def planar_gaze_cols(parts: dict[str, Column]) -> dict[str, Column]:
    """Gaze from eye centres: midpoint, direction by offset from the frame centre, on-script flag."""
    lx, ly, rx, ry = parts["left_eye_x"], parts["left_eye_y"], parts["right_eye_x"], parts["right_eye_y"]
    ok = has_face() & (lx > 0) & (rx > 0)
    gx = (lx + rx) / F.lit(2.0)
    gy = (ly + ry) / F.lit(2.0)
    dx = gx - W() / F.lit(2.0)
    dy = gy - H() / F.lit(2.0)
    direction = (F.when((F.abs(dx) < 50) & (F.abs(dy) < 50), F.lit("center"))
                 .when(F.abs(dx) > F.abs(dy), F.when(dx > 0, F.lit("right")).otherwise(F.lit("left")))
                 .otherwise(F.when(dy > 0, F.lit("bottom_right")).otherwise(F.lit("top_left"))))
    on_script = ((direction == "bottom_right") | (gy > F.lit(0.6) * H())).cast("int")
    return {
        "gazePoint_x": zero_unless(ok, gx), "gazePoint_y": zero_unless(ok, gy),
        "gaze_direction": F.when(ok, direction).otherwise(F.lit("None")),
        "gaze_on_script": zero_unless(ok, on_script, 0),
        "pupil_left_x": zero_unless(ok, lx), "pupil_left_y": zero_unless(ok, ly),
        "pupil_right_x": zero_unless(ok, rx), "pupil_right_y": zero_unless(ok, ry),
    }


def project(df: DataFrame, cols: dict[str, Column], order: list[str] | None = None) -> DataFrame:
    names = order or list(cols)
    return df.select("frame_key", *[cols[n].alias(n) for n in names])
