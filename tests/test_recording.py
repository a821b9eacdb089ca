"""Recording quality and suspicious episodes against DuckDB statements, and at the edges of their rules."""

from __future__ import annotations

import pytest

from invigil.operators import recording
from invigil.plans import recording_jobs as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("span", [None, 7])
def test_jobs_equal_their_statements(spark, small_dir, odd_dir, monkeypatch, span):
    if span:  # many short spans must give the same result as few long ones
        monkeypatch.setattr(recording, "SPAN_FRAMES", span)
        monkeypatch.setattr(recording, "SPAN_US", span * 1_000_000)
    for d in (small_dir, odd_dir):
        assert_same(jobs.frame_gap_summary(spark, d), d, jobs.FRAME_GAPS_SQL, key=["exam_id"])
        assert_same(jobs.late_arrival_profile(spark, d), d, jobs.LATE_ARRIVALS_SQL, key=["exam_id"])
        assert_same(jobs.suspicious_episodes(spark, d), d, jobs.SUSPICIOUS_EPISODES_SQL, key=["exam_id", "episode"])


def test_limits_of_pauses_lateness_and_episodes(spark):
    rows = [("a", 1, 1, 0.0, 0.9), ("a", 2, 2, 1.0, 0.8), ("a", 3, 5, 3.0, 0.9), ("a", 4, 6, 5.1, 0.7), ("b", 5, 9, 0.0, 0.5)]
    frames = spark.createDataFrame(rows, "exam_id string, frame_key long, frame_id long, timestamp double, fraud_probability double")
    frames = frames.selectExpr("*", "timestamp_micros(bigint(timestamp * 1000000)) AS captured_at",
                               "timestamp_micros(bigint((timestamp + 3599 + frame_key) * 1000000)) AS ingested_at")
    gaps = {r.exam_id: tuple(r)[1:] for r in recording.frame_gap_summary(frames).collect()}
    assert gaps == {"a": (4, 2, 1, 2, 2.1, 2, True), "b": (1, 0, 0, 0, 0.0, 0, False)}
    late = {r.exam_id: r.late_frames for r in recording.late_arrival_profile(frames, 3601 / 3600).collect()}
    assert late == {"a": 3, "b": 1}
    episodes = sorted(tuple(r) for r in recording.suspicious_episodes(frames).collect())
    assert episodes == [("a", 1, 0.0, 3.0, 3, 0.9, 1), ("a", 2, 5.1, 5.1, 1, 0.7, 6)]
