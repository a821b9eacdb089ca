"""Training, scoring and persistence of the fraud classifier (small tree count for speed)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from invigil import schema
from invigil.operators import model as mdl
from invigil.plans import detection_jobs
from invigil.plans import model_jobs as jobs
from invigil.plans import model_store as store
from invigil.sources import csv_files
from invigil.sources.samples import typed_records, typed_samples

SMALL = mdl.BoostingConfig(trees=10)


def test_train_score_and_reload(spark, mid_dir, tmp_path):
    table = jobs.train_fraud_model(spark, mid_dir, SMALL, output_dir=str(tmp_path / "artefacts"))
    rows = table.collect()
    assert [r["Metric"] for r in rows] == ["Accuracy", "Precision", "Recall", "F1-Score", "AUC-ROC"]
    assert all(r["Train"] is None for r in rows[1:]) and rows[0]["Train"] is not None
    for r in rows:
        for split in ("Test", "Validation"):
            assert 0.0 <= r[split] <= 1.0
    assert rows[0]["Test"] >= 0.9 and rows[4]["Test"] >= 0.9
    csv = spark.read.option("header", True).csv(str(tmp_path / "artefacts" / "metrics_csv"))
    assert csv.count() == 5

    model = store.load_model(spark, str(tmp_path / "artefacts" / "model"))
    frames = spark.read.parquet(f"{mid_dir}/exam_frames.parquet").distinct()
    scored = mdl.score(model, frames)
    bad = scored.where(F.abs(F.col("fraud_probability") + F.col("legitimate_probability") - 1) > 1e-12)
    assert bad.count() == 0
    assert scored.where((F.col("prediction") == 1) != (F.col("fraud_probability") > 0.5)).count() == 0
    again = mdl.fraud_probability(store.load_model(spark, str(tmp_path / "artefacts" / "model")),
                                  frames.select("frame_key", *schema.FEATURES))
    joined = scored.select("frame_key", "fraud_probability").join(
        again.withColumnRenamed("fraud_probability", "p2"), "frame_key")
    assert joined.where(F.col("fraud_probability") != F.col("p2")).count() == 0


def test_missing_model_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.load_model(spark, str(tmp_path / "nothing-here"))


def test_timeline_rows_are_the_selected_frames(spark, small_dir):
    from invigil.plans import frame_jobs
    timeline = jobs.model_timeline(spark, small_dir, config=SMALL)
    selected = frame_jobs.select_scored_frames(spark, small_dir)
    got = sorted((r["exam_id"], r["frame_id"], r["timestamp"]) for r in timeline.collect())
    want = sorted((r["exam_id"], r["frame_id"], r["timestamp"]) for r in selected.collect())
    assert got == want
    assert timeline.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    report = {r["exam_id"]: r for r in jobs.exam_risk_report(spark, small_dir, config=SMALL).collect()}
    counts = {r["exam_id"]: r["count"] for r in selected.groupBy("exam_id").count().collect()}
    assert {k: v["total_frames"] for k, v in report.items()} == counts


def test_model_depends_on_data_and_seed_only(spark, mid_dir):
    """Fits under different shuffle settings give the same metrics and scores."""
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("4", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            samples = jobs.split_samples(spark, mid_dir, SMALL.seed)
            model = mdl.fit_fraud_pipeline(samples.where("split = 'train'"), SMALL)
            found.append({r["sample_id"]: r["fraud_probability"] for r in mdl.fraud_probability(model, samples).collect()})
            samples.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0].keys() == found[1].keys()
    assert max(abs(p - found[1][k]) for k, p in found[0].items()) < 1e-9


def test_tuning_chooses_on_validation_and_saves_the_choice(spark, mid_dir, tmp_path):
    config, out = mdl.BoostingConfig(trees=3), str(tmp_path / "tuned")
    rows = jobs.tune_fraud_model(spark, mid_dir, [(6, 0.1), (1, 0.1), (6, 0.1)], config, out).collect()
    assert [(r.max_depth, r.learning_rate) for r in rows] == [(1, 0.1), (6, 0.1)]
    best = max(rows, key=lambda r: r.validation_auc)
    assert [r.chosen for r in rows] == [r is best for r in rows] == [r.test_auc is not None for r in rows]
    metrics = {r["Metric"]: r for r in jobs.train_fraud_model(spark, mid_dir, config).collect()}
    assert rows[1].validation_accuracy == metrics["Accuracy"]["Validation"]
    assert rows[1].validation_auc == pytest.approx(metrics["AUC-ROC"]["Validation"], abs=1e-12)
    assert best is not rows[1] or best.test_auc == pytest.approx(metrics["AUC-ROC"]["Test"], abs=1e-12)
    assert store.load_artefacts(spark, out).stages[-1].getMaxDepth() == best.max_depth


def test_feature_files_are_scored_by_column_name(spark, mid_dir, tmp_path):
    """The texts are made up for the test: they hold everything that a careless CSV reader loses."""
    samples = spark.read.parquet(f"{mid_dir}/behaviour_samples.parquet").limit(60)
    odd = F.element_at(F.array(*map(F.lit, ["a,b", 'say "x"', "two\nlines", " edge ", "\r\n", '"', "None", "left"])), (F.col("sample_id") % 8 + 1).cast("int"))
    samples = samples.withColumn("head_pose", odd).withColumn("note, with comma", odd)
    csv_files.write_csv(samples, str(tmp_path / "plain"))
    csv_files.write_csv(samples.select(*reversed(samples.columns)).drop("label").withColumn("prediction", F.lit("9")), str(tmp_path / "turned"))
    back = csv_files.read_csv(spark, str(tmp_path / "plain"))
    assert back.exceptAll(samples.withColumn("sample_id", F.col("sample_id").cast("string"))).count() == 0 and back.count() == 60

    jobs.train_fraud_model(spark, mid_dir, mdl.BoostingConfig(trees=2), output_dir=str(tmp_path / "out"))
    out = jobs.score_feature_file(spark, str(tmp_path / "plain"), str(tmp_path / "out"), str(tmp_path / "scored"))
    assert out.columns == ["sample_id", *schema.FEATURES, "label", "note, with comma", *schema.PREDICTION_COLUMNS]
    scores = lambda df: sorted((r.sample_id, r.fraud_probability, r.prediction) for r in df.collect())
    found = scores(out)
    assert len(found) == 60 and found == scores(jobs.score_feature_file(spark, str(tmp_path / "turned"), str(tmp_path / "out")))
    typed = typed_samples(samples)
    assert out.select(typed.columns).exceptAll(typed).count() == 0
    assert scores(mdl.score(store.load_model(spark, str(tmp_path / "out" / "model")), typed)) == found
    written = csv_files.read_csv(spark, str(tmp_path / "scored"))
    assert sorted((int(r.sample_id), float(r.fraud_probability), int(r.prediction)) for r in written.collect()) == found

    with pytest.raises(ValueError, match="phone_conf"):
        typed_records(back.drop("phone_conf"))
    for missing in ("nothing", "out/model"):
        with pytest.raises(FileNotFoundError):
            jobs.score_feature_file(spark, str(tmp_path / "plain"), str(tmp_path / missing))


def test_loss_curve_ends_at_the_loss_of_the_scores(spark, mid_dir):
    rows = jobs.training_loss_curve(spark, mid_dir, SMALL).collect()
    assert [r["round"] for r in rows] == list(range(1, SMALL.trees + 1))
    assert all(a.train_logloss > b.train_logloss for a, b in zip(rows, rows[1:]))
    samples = jobs.split_samples(spark, mid_dir, SMALL.seed)
    p = F.col("fraud_probability")
    loss = -F.avg(F.log(F.when(F.col("label") == 1, p).otherwise(1 - p)))
    found = {r["split"]: r["loss"] for r in mdl.fraud_probability(jobs.fraud_model(spark, mid_dir, SMALL), samples).groupBy("split").agg(loss.alias("loss")).collect()}
    samples.unpersist()
    assert (rows[-1].train_logloss, rows[-1].test_logloss) == pytest.approx((found["train"], found["test"]))


def test_comparison_judges_all_models_on_test(spark, small_dir):
    rows = {r.model: r for r in jobs.model_comparison(spark, small_dir, SMALL).collect()}
    assert rows.keys() == {"boosted_trees", "random_forest", "linear_svm", "neural_net"}
    assert all(0 <= v <= 1 for r in rows.values() for v in r[1:5]) and all(r.fit_seconds > 0 for r in rows.values())
    metrics = {r["Metric"]: r["Test"] for r in jobs.train_fraud_model(spark, small_dir, SMALL).collect()}
    assert rows["boosted_trees"][1:5] == pytest.approx([metrics[m] for m in ("Accuracy", "Precision", "Recall", "F1-Score")])


def test_report_from_detections(spark, small_dir, tmp_path):
    """The report equals one made by hand from the extracted features and the saved model."""
    jobs.train_fraud_model(spark, small_dir, mdl.BoostingConfig(trees=2), output_dir=str(tmp_path / "out"))
    path = str(tmp_path / "out" / "model")
    found = {r.exam_id: r for r in detection_jobs.detections_exam_report(spark, small_dir, cap=5, model_path=path).collect()}
    scores = {r.frame_key: r.fraud_probability for r in mdl.fraud_probability(store.load_model(spark, path), detection_jobs.extract_features_pnp(spark, small_dir)).collect()}
    fps = {r.exam_id: r.fps for r in spark.read.parquet(f"{small_dir}/exam_videos.parquet").collect()}
    exams = {}
    for r in spark.read.parquet(f"{small_dir}/frame_detections.parquet").select("exam_id", "frame_id", "frame_key").collect():
        exams.setdefault(r.exam_id, []).append((r.frame_id, r.frame_key))
    assert found.keys() == exams.keys()
    for exam, frames in exams.items():
        first = sorted(frames)[:5]
        peak = min(first, key=lambda f: (-scores[f[1]], f[0]))
        rate = fps.get(exam) if (fps.get(exam) or 0) > 0 else 25.0
        r = found[exam]
        assert (r.total_frames, r.peak_frame_id) == (len(first), peak[0])
        assert (r.peak_score, r.peak_frame_timestamp) == pytest.approx((scores[peak[1]], (peak[0] - 1) / rate))
