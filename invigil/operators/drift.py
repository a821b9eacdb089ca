"""Whether what is recorded still looks like what the model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invigil import schema
from invigil.functions.columns import utc_day
from invigil.functions.running import in_value_ranges, range_totals, running_counts


def feature_shift(samples: DataFrame, frames: DataFrame) -> DataFrame:
    """One row for each of the 37 features: the share of missing values on either side, and how far the others moved.

    ``shift`` is the largest distance between the two cumulative distributions of a numeric
    feature, and half the sum of absolute differences between the shares of a category's texts.
    It is null if a side has no values. Null and NaN are missing, 0 and the text 'None' are not.
    """
    values = []
    for name, kind in schema.FEATURE_TYPES:
        number = F.lit(None).cast("double") if kind == "string" else F.col(name).cast("double")
        text = F.col(name) if kind == "string" else F.lit(None).cast("string")
        values.append(F.struct(F.lit(name).alias("feature"), F.when(~F.isnan(number), number).alias("number"), text.alias("text")))
    sides = [df.select(F.lit(side).alias("side"), F.inline(F.array(*values))) for side, df in (("samples", samples), ("frames", frames))]
    counts = sides[0].union(sides[1]).groupBy("feature", "number", "text").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in ("samples", "frames")))
    placed = in_value_ranges(counts, "feature", "number")

    numbers = placed.where("number IS NOT NULL")
    counted = running_counts(numbers, range_totals(numbers, "feature", ["samples", "frames"]), "feature", "number", ["samples", "frames"])
    share = lambda n: F.try_divide(F.col(f"{n}_upto"), F.col(f"{n}_all"))
    moved = counted.groupBy("feature").agg(F.max(F.abs(share("samples") - share("frames"))).alias("shift"))

    texts = placed.where("text IS NOT NULL")
    totals = texts.groupBy("feature").agg(F.sum("samples").alias("all_samples"), F.sum("frames").alias("all_frames"))
    part = lambda n: F.try_divide(F.col(n), F.col(f"all_{n}"))
    changed = texts.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        (F.sum(F.abs(part("samples") - part("frames"))) / 2).alias("shift"))

    missing = lambda n: F.try_divide(F.sum(F.when(F.col("number").isNull() & F.col("text").isNull(), F.col(n)).otherwise(0)), F.sum(n))
    shares = placed.groupBy("feature").agg(missing("samples").alias("samples_missing"), missing("frames").alias("frames_missing"))
    names = placed.sparkSession.createDataFrame([(n,) for n in schema.FEATURES], "feature string")
    return (names.join(shares, "feature", "left").join(moved.union(changed), "feature", "left")
            .select("feature", "samples_missing", "frames_missing", "shift"))


def week_start(time: Column) -> Column:
    """The Monday, in UTC, of a timestamp's week, whatever the session's time zone."""
    day = utc_day(time)
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def flagged_by_course(scored: DataFrame, videos: DataFrame) -> DataFrame:
    """Per course and week: frames, those flagged (probability over 0.5), their share, and its change since the week before.

    ``scored`` has exam_id, captured_at and fraud_probability. Frames are counted per exam and
    week before courses are looked up. Exams without a video row form a course without a code.
    """
    counts = scored.groupBy("exam_id", week_start(F.col("captured_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(F.col("fraud_probability") > 0.5).alias("flagged_frames"))
    weeks = counts.join(videos.select("exam_id", "course_code"), "exam_id", "left").groupBy("course_code", "week_start").agg(
        F.sum("frames").alias("frames"), F.sum("flagged_frames").alias("flagged_frames"))
    share = F.col("flagged_frames") / F.col("frames")
    before = F.lag(share).over(Window.partitionBy("course_code").orderBy("week_start"))
    return weeks.select("course_code", "week_start", "frames", "flagged_frames", share.alias("flagged_share"), (share - before).alias("share_change"))
