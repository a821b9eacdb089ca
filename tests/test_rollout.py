"""Decisions about models, and error reports for clients, against plain recounts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from invigil import schema
from invigil.operators import model as mdl
from invigil.operators.frames import select_frames
from invigil.plans import model_jobs, rollout_jobs

TINY = mdl.BoostingConfig(trees=2)


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory):
    out = [str(tmp_path_factory.mktemp("models") / name) for name in ("deep", "flat")]
    model_jobs.train_fraud_model(spark, small_dir, TINY, out[0])
    model_jobs.train_fraud_model(spark, small_dir, mdl.BoostingConfig(trees=2, depth=1, seed=7), out[1])
    return out


def test_thresholds_pass_exactly(spark):
    values = [t / 100 for t in range(101)] + [t / 100 + d for t in range(1, 100) for d in (1e-16, -1e-16, 0.004)]
    found = spark.createDataFrame([(v,) for v in values], "p double").select("p", rollout_jobs.passed_percent(F.col("p")).alias("t")).collect()
    assert all(r.t == max((t for t in range(101) if r.p > t / 100), default=-1) for r in found)


def test_threshold_plan(spark, small_dir, folders):
    rows = rollout_jobs.alert_threshold_plan(spark, small_dir, f"{folders[0]}/model", TINY).orderBy("threshold_percent").collect()
    model = model_jobs.fraud_model(spark, small_dir, model_path=f"{folders[0]}/model")
    samples = model_jobs.split_samples(spark, small_dir, TINY.seed)
    judged = [(r.label, r.fraud_probability) for r in mdl.fraud_probability(model, samples.where("split = 'validation'")).collect()]
    samples.unpersist()
    frames = select_frames(spark.read.parquet(f"{small_dir}/exam_frames.parquet"), cap=None, keep=schema.FEATURES)
    scores = [(r.exam_id, r.fraud_probability) for r in mdl.fraud_probability(model, frames).collect()]
    assert [r.threshold_percent for r in rows] == list(range(1, 100))
    for r in rows:
        t = r.threshold_percent / 100
        flagged = [label for label, p in judged if p > t]
        assert r.precision == pytest.approx(sum(flagged) / len(flagged) if flagged else 0)
        assert r.recall == pytest.approx(sum(flagged) / sum(label for label, _ in judged))
        over = [exam for exam, p in scores if p > t]
        assert (r.flagged_frames, r.flagged_exams) == (len(over), len(set(over)))


def test_change_of_models(spark, small_dir, folders):
    deep, flat = folders
    found = {r.exam_id: r for r in rollout_jobs.model_change_impact(spark, small_dir, deep, flat).collect()}
    turned = {r.exam_id: r for r in rollout_jobs.model_change_impact(spark, small_dir, flat, deep).collect()}
    same = rollout_jobs.model_change_impact(spark, small_dir, deep, deep).collect()
    assert found.keys() == turned.keys() == {r.exam_id for r in same} and any(r.changed_frames for r in found.values())
    assert all(r.changed_frames == r.level_change == 0 for r in same)
    order = ["MINIMAL", "LOW", "MODERATE", "HIGH", "CRITICAL"]
    for exam, r in found.items():
        assert r.level_change == order.index(r.candidate_level) - order.index(r.current_level) == -turned[exam].level_change
        assert (r.current_peak, r.candidate_peak) == (turned[exam].candidate_peak, turned[exam].current_peak)
    with pytest.raises(FileNotFoundError):
        rollout_jobs.model_change_impact(spark, small_dir, deep, deep + "-missing")
