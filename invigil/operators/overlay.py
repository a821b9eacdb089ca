"""Annotation shapes and captions that would be drawn over a frame, as rows instead of pixels.

One narrow projection: each frame becomes an array of optional shape structs, nulls are
dropped and the array is inlined into rows. Colours are 'B,G,R'; coordinates are
truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GREEN, BLUE, RED, CYAN, WHITE = "0,255,0", "255,0,0", "0,0,255", "255,255,0", "255,255,255"


def _shape(name: str, x, y, colour: str, w=None, h=None, radius=None, text=None) -> Column:
    def as_int(v):
        return F.lit(None).cast("int") if v is None else (F.lit(v) if isinstance(v, int) else v).cast("int")
    return F.struct(
        F.lit(name).alias("shape"), as_int(x).alias("x"), as_int(y).alias("y"),
        as_int(w).alias("w"), as_int(h).alias("h"), as_int(radius).alias("radius"),
        F.lit(colour).alias("colour"),
        (F.lit(None).cast("string") if text is None else text).alias("text"))


def _value_text(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit("n/a")).otherwise(c.cast("string"))


def overlay_shapes(frames: DataFrame, height: Column, fraud_probability: Column | None = None) -> DataFrame:
    """One row per shape: frame_key, shape, x, y, w, h, radius, colour, text."""
    return frames.select("frame_key", F.inline(shape_array(height, fraud_probability)))


def shape_array(height: Column, fraud_probability: Column | None = None) -> Column:
    """The frame's shapes as an array of structs; with a score, the verdict caption is added."""
    c = F.col
    face = F.coalesce(c("face_present") == 1, F.lit(False))
    gaze = F.coalesce(c("gazePoint_x") > 0, F.lit(False))
    phone = F.coalesce(c("phone_present") == 1, F.lit(False))

    def when(cond, shape):
        return F.when(cond, shape)

    shapes = F.array(
        when(face, _shape("face_box", c("face_x"), c("face_y"), GREEN, w=c("face_w"), h=c("face_h"))),
        when(face, _shape("face_caption", c("face_x"), c("face_y") - 10, GREEN,
                          text=F.concat(F.lit("Face: "), _value_text(c("face_conf"))))),
        when(F.coalesce(c("left_eye_x") > 0, F.lit(False)),
             _shape("left_eye", c("left_eye_x"), c("left_eye_y"), BLUE, radius=5)),
        when(F.coalesce(c("right_eye_x") > 0, F.lit(False)),
             _shape("right_eye", c("right_eye_x"), c("right_eye_y"), BLUE, radius=5)),
        when(F.coalesce(c("left_hand_x") > 0, F.lit(False)),
             _shape("left_wrist", c("left_hand_x"), c("left_hand_y"), RED, radius=10)),
        when(F.coalesce(c("right_hand_x") > 0, F.lit(False)),
             _shape("right_wrist", c("right_hand_x"), c("right_hand_y"), RED, radius=10)),
        when(gaze, _shape("gaze_point", c("gazePoint_x"), c("gazePoint_y"), CYAN, radius=8)),
        when(gaze, _shape("gaze_caption", 10, 30, CYAN,
                          text=F.concat(F.lit("Gaze: "), F.coalesce(c("gaze_direction"), F.lit("None"))))),
        when(phone, _shape("phone", c("phone_loc_x"), c("phone_loc_y"), RED, radius=15)),
        when(phone, _shape("phone_caption", 10, height - 20, RED,
                           text=F.concat(F.lit("Phone: "), _value_text(c("phone_conf"))))),
        _shape("pose_caption", 10, 60, WHITE,
               text=F.concat(F.lit("Head pose: "), F.coalesce(c("head_pose"), F.lit("None")))),
    )
    if fraud_probability is not None:
        fraud = fraud_probability > F.lit(0.5)
        caption = F.concat(F.when(fraud, F.lit("FRAUD")).otherwise(F.lit("LEGITIMATE")), F.lit(" "),
                           F.format_string("%.2f", fraud_probability * F.lit(100.0)), F.lit("%"))
        verdict = F.when(fraud, _shape("verdict_caption", 10, height - 40, RED, text=caption)).otherwise(
            _shape("verdict_caption", 10, height - 40, GREEN, text=caption))
        shapes = F.concat(shapes, F.array(F.when(fraud_probability.isNotNull(), verdict)))
    return F.array_compact(shapes)
