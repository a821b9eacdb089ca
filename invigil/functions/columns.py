"""Reusable column expressions (built-in functions only, so they stay in whole-stage codegen)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from invigil import schema


def utc_day(time: Column) -> Column:
    """Days from 1970-01-01 to a timestamp's date in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")


def trunc_int(c: Column) -> Column:
    """Truncate a double toward zero and return an int (null stays null)."""
    return c.cast("int")


def num0(c: Column) -> Column:
    """Treat null as 0 in a numeric test."""
    return F.coalesce(c, F.lit(0))


def has_features(cols: list[str] | None = None) -> Column:
    """True when at least one of the 37 features is present."""
    cols = cols or schema.FEATURES
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])


def all_features_null(cols: list[str] | None = None) -> Column:
    """True when every one of the 37 features is null (nothing was extracted)."""
    return ~has_features(cols)


# Risk bands of an exam's peak fraud probability: (lower bound, level, advice to reviewers).
RISK_BANDS: list[tuple[float, str, str]] = [
    (0.0, "MINIMAL", "No action needed; the sitting looks normal."),
    (0.2, "LOW", "No action needed; spot-check if time allows."),
    (0.4, "MODERATE", "Review the peak frame when convenient."),
    (0.6, "HIGH", "Review the flagged frames before results are released."),
    (0.8, "CRITICAL", "Review the sitting urgently; the peak frame shows likely misconduct."),
]


def risk_level(score: Column, bands: list[tuple[float, str, str]] = RISK_BANDS) -> Column:
    """Map a peak score to its band: each cut point is the lower bound of its band (inclusive)."""
    expr = F.lit(bands[0][1])
    for cut, level, _ in bands[1:]:
        expr = F.when(score >= F.lit(cut), F.lit(level)).otherwise(expr)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr)


def recommendation(level: Column, bands: list[tuple[float, str, str]] = RISK_BANDS) -> Column:
    expr = F.lit(None).cast("string")
    for _, name, text in bands:
        expr = F.when(level == F.lit(name), F.lit(text)).otherwise(expr)
    return expr


def standin_score(id_col: str) -> Column:
    """A fixed, model-free fraud score used to test everything around the model.

    p = (1 + 24·[phone] + 16·[not exactly one face] + 8·[looking sideways and not down]
    + id mod 14) / 64. A null input makes its bracket 0. All values are multiples of
    1/64, so sums and comparisons are exact.
    """
    phone = F.coalesce((F.col("phone_present") == 1).cast("int"), F.lit(0))
    faces = F.coalesce((F.col("no_of_face") != 1).cast("int"), F.lit(0))
    away = F.coalesce(
        (F.col("head_pose").isin("left", "right") & (F.col("gaze_direction") != "down")).cast("int"),
        F.lit(0))
    return ((F.lit(1) + 24 * phone + 16 * faces + 8 * away + F.pmod(F.col(id_col), F.lit(14)))
            .cast("double") / F.lit(64.0))


def prediction_columns(p: Column) -> list[Column]:
    """The four scoring columns from a fraud probability: class 1 iff p > 0.5."""
    pred = (p > F.lit(0.5)).cast("int")
    return [
        pred.alias("prediction"),
        F.when(pred == 1, F.lit("Fraud")).otherwise(F.lit("Legitimate")).alias("prediction_label"),
        p.alias("fraud_probability"),
        (F.lit(1.0) - p).alias("legitimate_probability"),
    ]
