"""The 37 behaviour features from raw detections, under three named profiles.

A profile is an ordered set of stages, each writing some features; later stages
overwrite earlier ones, starting from the defaults. Everything is one projection of the
detections table, except the pose fits, which run once per frame in Arrow batches.

- ``pnp`` (default): 3-D head pose in degrees, iris gaze from a projected gaze ray, phone.
- ``planar``: 2-D pose angles in radians, gaze from eye centres, no phone.
- ``keypoint``: single landmarks as integers, head pose from the face transform matrix,
  constant gaze codes, phone centre from truncated corners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invigil import schema
from invigil.operators import detections as dt
from invigil.operators import pose

PROFILES = ("pnp", "planar", "keypoint")


def defaults(category_default: str = schema.DEFAULT_CATEGORY) -> dict[str, Column]:
    out = {}
    for name, kind in schema.FEATURE_TYPES:
        out[name] = F.lit(category_default) if kind == "string" else F.lit(0).cast(kind)
    return out


def pose_3d_cols(fit: Column) -> dict[str, Column]:
    """head_pose_3d outputs from a fit struct: angles, label and translation (null on failure)."""
    e = pose.euler_degrees(fit)
    ok = fit["success"]
    out = {k: F.when(ok, v) for k, v in e.items()}
    out.update({k: F.when(ok, fit[k]) for k in ("tx", "ty", "tz")})
    return out


def iris_gaze_cols(fit4: Column) -> dict[str, Column]:
    """Pupils from iris rings, direction from the gaze ray of a fit with the nose at landmark 4."""
    mesh = dt.has_mesh()
    plx, ply = dt.centroid(dt.LEFT_IRIS)
    prx, pry = dt.centroid(dt.RIGHT_IRIS)
    gx = (plx + prx) / F.lit(2.0)
    gy = (ply + pry) / F.lit(2.0)
    rx, ry = pose.project_point(fit4, pose.GAZE_RAY)
    fitted = fit4["success"] & rx.isNotNull() & ry.isNotNull()
    dx = rx - dt.W() / F.lit(2.0)
    dy = ry - dt.H() / F.lit(2.0)
    direction = (F.when((F.abs(dx) < 80) & (F.abs(dy) < 80), F.lit("center"))
                 .when(dy > 100, F.lit("down"))
                 .when(dy < -100, F.lit("up"))
                 .when(dx > 100, F.lit("right"))
                 .otherwise(F.lit("left")))
    on_script = ((direction == "down") | (gy > F.lit(0.6) * dt.H())).cast("int")
    good = mesh & fitted
    return {
        "pupil_left_x": dt.zero_unless(mesh, plx), "pupil_left_y": dt.zero_unless(mesh, ply),
        "pupil_right_x": dt.zero_unless(mesh, prx), "pupil_right_y": dt.zero_unless(mesh, pry),
        "gazePoint_x": dt.zero_unless(mesh, gx), "gazePoint_y": dt.zero_unless(mesh, gy),
        "gaze_direction": F.when(good, direction).otherwise(F.lit("None")),
        "gaze_on_script": F.when(good, on_script).otherwise(F.lit(0)),
    }


def truncated(c: Column) -> Column:
    """Whole part of a double, as a double.

    A gaze ray nearly parallel to the image meets it far outside the range of integers.
    """
    return c - c % F.lit(1.0)


def ray_gaze_cols(fit1: Column) -> dict[str, Column]:
    """The projected gaze ray itself as gaze point (truncated), with a stricter on-script rule."""
    rx, ry = pose.project_point(fit1, pose.GAZE_RAY)
    good = dt.has_mesh() & fit1["success"] & rx.isNotNull() & ry.isNotNull()
    gx, gy = truncated(rx), truncated(ry)
    dx = gx - dt.W() / F.lit(2.0)
    dy = gy - dt.H() / F.lit(2.0)
    direction = (F.when((F.abs(dx) < 40) & (F.abs(dy) < 40), F.lit("center"))
                 .when(F.abs(dx) > F.abs(dy), F.when(dx > 0, F.lit("right")).otherwise(F.lit("left")))
                 .otherwise(F.when(dy > 0, F.lit("down")).otherwise(F.lit("up"))))
    on_script = ((direction == "down") & (gy > F.lit(0.65) * dt.H())).cast("int")
    lx, ly = dt.px(468)
    rx2, ry2 = dt.px(473)
    return {
        "pupil_left_x": dt.zero_unless(good, lx.cast("int").cast("double")),
        "pupil_left_y": dt.zero_unless(good, ly.cast("int").cast("double")),
        "pupil_right_x": dt.zero_unless(good, rx2.cast("int").cast("double")),
        "pupil_right_y": dt.zero_unless(good, ry2.cast("int").cast("double")),
        "gazePoint_x": dt.zero_unless(good, gx), "gazePoint_y": dt.zero_unless(good, gy),
        "gaze_direction": F.when(good, direction).otherwise(F.lit("None")),
        "gaze_on_script": F.when(good, on_script).otherwise(F.lit(0)),
    }


def with_fits(det: DataFrame, noses: tuple[int, ...] = (1, 4)) -> DataFrame:
    """Add one pose-fit struct per nose landmark (``_fit1``, ``_fit4``) to the detections."""
    for n in noses:
        det = det.withColumn(f"_fit{n}", pose.pose_fit(n))
    return det


def extract_features(det: DataFrame, profile: str = "pnp", keep: list[str] | None = None) -> DataFrame:
    """frame_key (plus ``keep``) and the 37 features, named and typed as the frame table."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; choose one of {PROFILES}")
    keep = keep or []
    cols = defaults("0" if profile == "keypoint" else schema.DEFAULT_CATEGORY)
    if profile in ("pnp", "planar"):
        # Base features go into columns first, so later stages reference them instead of
        # re-expanding the landmark sums (keeps generated code small and compiled).
        base = {**dt.face_summary_cols(100.0), **dt.face_part_cols(truncate_nose=profile == "pnp"),
                **dt.hands_by_side_cols()}
        det = det.select("*", *[v.alias(f"_b_{k}") for k, v in base.items()])
        base = {k: F.col(f"_b_{k}") for k in base}
    if profile == "pnp":
        det = with_fits(det)
        cols.update(base)
        cols["hand_obj_interaction"] = dt.hand_near_face(
            cols["face_present"], cols["face_y"], cols["face_h"], cols["left_hand_y"], cols["right_hand_y"])
        fit = F.col("_fit1")
        angles = pose.euler_degrees(fit)
        ok = fit["success"]
        for k in ("head_pitch", "head_yaw", "head_roll"):
            cols[k] = F.when(ok, angles[k]).otherwise(F.lit(0.0))
        cols["head_pose"] = F.when(ok, angles["head_pose"]).otherwise(F.lit(schema.DEFAULT_CATEGORY))
        cols.update(iris_gaze_cols(F.col("_fit4")))
        phone = dt.phone_cols()
        cols.update({k: phone[k] for k in ("phone_present", "phone_loc_x", "phone_loc_y", "phone_conf")})
    elif profile == "planar":
        cols.update(base)
        parts = base
        cols["hand_obj_interaction"] = dt.hand_near_face(
            cols["face_present"], cols["face_y"], cols["face_h"], cols["left_hand_y"], cols["right_hand_y"])
        cols.update(dt.planar_pose_cols())
        cols.update(dt.planar_gaze_cols(parts))
    else:
        cols.update(dt.face_summary_cols(1.0))
        cols.update(dt.keypoint_cols())
        cols.update(dt.hands_by_position_cols())
        cols.update(dt.matrix_pose_cols())
        phone = dt.phone_cols()
        cols.update({"phone_present": phone["phone_present"], "phone_loc_x": phone["phone_loc_x_keypoint"],
                     "phone_loc_y": phone["phone_loc_y_keypoint"], "phone_conf": phone["phone_conf"]})
    return det.select("frame_key", *keep, *[
        cols[n].cast(kind).alias(n) for n, kind in schema.FEATURE_TYPES])
