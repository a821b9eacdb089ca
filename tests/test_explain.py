"""Reasons of flagged frames against scores of frames that were changed one group at a time."""

from __future__ import annotations

from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from invigil import schema
from invigil.operators import explain
from invigil.operators import model as mdl
from invigil.operators.frames import select_frames
from invigil.plans import explain_jobs, model_jobs

TINY = mdl.BoostingConfig(trees=3)


def test_groups_cover_the_features_in_order():
    groups = list(explain.GROUP_OF.values())
    assert list(explain.GROUP_OF) == schema.FEATURES
    assert list(dict.fromkeys(groups)) == list(explain.GROUPS) and [groups.count(g) for g in explain.GROUPS] == [15, 6, 4, 4, 8]


def test_reasons_of_flagged_frames(spark, small_dir, tmp_path):
    model_jobs.train_fraud_model(spark, small_dir, TINY, str(tmp_path / "model"))
    path = f"{tmp_path}/model/model"
    found = explain_jobs.explain_flagged_frames(spark, small_dir, path, TINY).collect()

    samples = model_jobs.split_samples(spark, small_dir, TINY.seed)
    train = samples.where("split = 'train'").collect()
    samples.unpersist()
    typical = {}
    for name in schema.FEATURES:
        values = [r[name] for r in train if r[name] is not None and r[name] == r[name]]
        counts = Counter(values)
        typical[name] = min(counts, key=lambda v: (-counts[v], v)) if name in schema.CATEGORICAL else median(values)

    model = model_jobs.fraud_model(spark, small_dir, model_path=path)
    frames = select_frames(spark.read.parquet(f"{small_dir}/exam_frames.parquet"), cap=None, keep=schema.FEATURES)
    score = lambda df: {r.frame_key: r.fraud_probability for r in mdl.fraud_probability(model, df).collect()}
    scores = score(frames)
    assert {r.frame_key: r.fraud_probability for r in found} == {k: p for k, p in scores.items() if p > 0.5} and found
    for group in explain.GROUPS:
        changed = score(frames.withColumns({n: F.lit(typical[n]) for n, g in explain.GROUP_OF.items() if g == group}))
        for r in found:
            assert r[f"{group}_effect"] == pytest.approx(scores[r.frame_key] - changed[r.frame_key], abs=1e-12)
    for r in found:
        assert r.main_reason == max(explain.GROUPS, key=lambda g: r[f"{g}_effect"])


def test_samples_of_a_trained_model_are_not_typed_again(spark, small_dir):
    model_jobs.fraud_model(spark, small_dir, TINY)
    again = model_jobs.training_samples(spark, small_dir, TINY)
    typed = model_jobs.split_samples(spark, small_dir, TINY.seed)
    try:
        assert not [f for f in again.inputFiles() if "behaviour_samples" in f]
        assert again.count() == typed.count() and again.exceptAll(typed).isEmpty()
    finally:
        again.unpersist()
        typed.unpersist()
