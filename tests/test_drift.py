"""Feature shift and weekly drift."""

from __future__ import annotations

import datetime as dt

import pytest

from invigil import schema
from invigil.functions.running import in_value_ranges, range_totals, running_counts
from invigil.operators import drift
from invigil.plans import drift_jobs
from tests.oracle import assert_same


def test_feature_shift_matches_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(drift_jobs.feature_shift_report(spark, d), d, drift_jobs.FEATURE_SHIFT_SQL, key=["feature"])


def test_shift_of_missing_and_moved_values(spark):
    ddl = ", ".join(f"{n} {t}" for n, t in schema.FEATURE_TYPES)
    row = lambda **values: tuple(values.get(n) for n in schema.FEATURES)
    samples = [row(face_x=float(i), head_pose="left", face_y=float("nan")) for i in range(10)]
    frames = [row(face_x=5.0 + i, head_pose="left" if i < 4 else "Left", face_y=1.0) for i in range(10)]
    found = {r.feature: r[1:] for r in drift.feature_shift(spark.createDataFrame(samples, ddl), spark.createDataFrame(frames, ddl)).collect()}
    assert len(found) == 37
    assert found["face_x"] == (0, 0, pytest.approx(0.5)) and found["head_pose"] == (0, 0, pytest.approx(0.6))
    assert found["face_y"] == (1, 0, None) and found["phone_loc_x"] == (1, 1, None)


def test_weeks_begin_on_monday_in_utc(spark):
    utc = lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc)
    monday = utc(2026, 9, 7)
    rows = [("a", monday - dt.timedelta(microseconds=1), 0.9), ("a", monday, 0.5), ("a", monday + dt.timedelta(days=6), 0.6),
            ("b", monday, 0.1), ("c", monday + dt.timedelta(days=21), 0.7)]
    scored = spark.createDataFrame(rows, "exam_id string, captured_at timestamp, fraud_probability double")
    videos = spark.createDataFrame([("a", "X"), ("c", "X")], "exam_id string, course_code string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        found = sorted(map(tuple, drift.flagged_by_course(scored, videos).collect()), key=lambda r: (r[0] is None, r[1]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = monday.date()
    week = dt.timedelta(days=7)
    assert found == [("X", day - week, 1, 1, 1.0, None), ("X", day, 2, 1, 0.5, -0.5), ("X", day + 3 * week, 1, 1, 1.0, 0.5), (None, day, 1, 0, 0.0, None)]


def test_running_counts_over_many_ranges(spark):
    counts = spark.createDataFrame([(g, float(v), v % 3) for g in "ab" for v in range(500)], "g string, v double, n long")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small ranges apart
    try:
        placed = in_value_ranges(counts, "g", "v")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert placed.select("_range").distinct().count() > 4
    found = running_counts(placed, range_totals(placed, "g", ["n"]), "g", "v", ["n"]).collect()
    assert {(r.g, r.v): r.n_upto for r in found} == {(g, float(v)): sum(i % 3 for i in range(v + 1)) for g in "ab" for v in range(500)}
