"""Typed scan, preprocessing fits, split and stand-in evaluation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from invigil import schema
from invigil.operators import evaluation as ev
from invigil.operators import preprocess as pp
from invigil.operators.split import stratified_split
from invigil.plans import sample_jobs as jobs
from invigil.plans.model_jobs import split_samples
from invigil.sources.samples import typed_samples
from tests.oracle import assert_same, duck


def test_typed_scan(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.typed_feature_scan(spark, d), d, jobs.TYPED_SAMPLES_SQL)


def test_vocabulary_and_medians(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.fit_category_vocabulary(spark, d), d, jobs.CATEGORY_VOCABULARY_SQL,
                    key=["column", "value"])
        assert_same(jobs.fit_median_imputer(spark, d), d, jobs.MEDIANS_SQL, key=["column"])


def test_approx_medians_within_rank_error(spark, odd_dir):
    approx = {r["column"]: r["median"] for r in jobs.approx_median_imputer(spark, odd_dir).collect()}
    _, rows = duck(odd_dir, f"SELECT * FROM ({jobs.LABELLED_SAMPLES_SQL}) s")
    names, _ = duck(odd_dir, f"SELECT * FROM ({jobs.LABELLED_SAMPLES_SQL}) s LIMIT 0")
    for c, m in approx.items():
        i = names.index(c)
        vals = sorted(float(r[i]) for r in rows if r[i] is not None and r[i] == r[i])
        n = len(vals)
        if n == 0:
            assert m is None
            continue
        assert m in vals
        ranks = [k + 1 for k, v in enumerate(vals) if v == m]
        assert min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_edge_fit(spark):
    df = spark.createDataFrame(
        [("up", 1.0, 5.0), (None, 2.0, 5.0), ("down", 3.0, 5.0), ("down", 10.0, 5.0)],
        "head_pose string, x double, c double")
    model = pp.FeaturePreprocessor(featureCols=["head_pose", "x", "c"], categoricalCols=["head_pose"]).fit(df)
    st = model.fitted_state()
    assert st["categories"]["head_pose"] == ["Unknown", "down", "up"]
    assert st["medians"]["x"] == 2.5
    assert abs(st["stds"]["x"] - 3.5355339059327378) < 1e-12
    assert st["scales"]["c"] == 1.0
    out = model.transform(spark.createDataFrame([("sideways", None, 5.0)], "head_pose string, x double, c double"))
    r = out.first()
    assert r["c"] == 0.0
    assert abs(r["x"] - (2.5 - 4.0) / 3.5355339059327378) < 1e-12
    assert abs(r["head_pose"] - (0 - st["means"]["head_pose"]) / st["scales"]["head_pose"]) < 1e-12


def test_transform_before_fit_is_error(spark):
    with pytest.raises(RuntimeError):
        pp.FeaturePreprocessorModel().transform(spark.range(1))


def test_state_round_trip(spark, small_dir, tmp_path):
    model = pp.FeaturePreprocessor().fit(jobs._labelled(spark, small_dir))
    model.write().overwrite().save(str(tmp_path / "pp"))
    again = pp.FeaturePreprocessorModel.load(str(tmp_path / "pp"))
    assert again.state_table() == model.state_table()


def test_stratified_split_counts(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        out = jobs.stratified_split(spark, d)
        counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
        for label in (0, 1):
            n = sum(v for (lab, _), v in counts.items() if lab == label)
            hold = -(-3 * n // 10)
            val = -(-hold // 2)
            assert counts.get((label, "validation"), 0) == val
            assert counts.get((label, "test"), 0) == hold - val
            assert counts.get((label, "train"), 0) == n - hold
        again = jobs.stratified_split(spark, d).repartition(3)
        a = {r["sample_id"]: r["split"] for r in out.collect()}
        b = {r["sample_id"]: r["split"] for r in again.collect()}
        assert a == b


def test_split_small_buckets(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("sample_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    out = stratified_split(df, buckets=7)
    c = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    n1 = 333
    hold = -(-3 * n1 // 10)
    assert c[(1, "validation")] == -(-hold // 2)


def test_standin_evaluation(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.dataset_profile(spark, d), d, jobs.DATASET_PROFILE_SQL, key=["split", "label"])
        assert_same(jobs.confusion_matrix(spark, d), d, jobs.CONFUSION_MATRIX_SQL,
                    key=["split", "actual", "predicted"])
        assert_same(jobs.classification_metrics(spark, d), d, jobs.CLASSIFICATION_METRICS_SQL, key=["split"])
        assert_same(jobs.exact_auc(spark, d), d, jobs.EXACT_AUC_SQL, key=["split"])
        assert_same(jobs.classification_report(spark, d), d, jobs.CLASSIFICATION_REPORT_SQL, key=["row"])
        assert_same(jobs.metrics_table(spark, d), d, jobs.METRICS_TABLE_SQL, key=["Metric"])


def test_auc_edge_cases(spark):
    same = spark.createDataFrame([("a", 1, 0.3), ("a", 0, 0.3), ("a", 1, 0.3), ("b", 1, 0.9)],
                                 "split string, label int, score double")
    got = {r["split"]: r["auc"] for r in ev.exact_auc(same).collect()}
    assert got == {"a": 0.5, "b": None}
    none_pred = spark.createDataFrame([("a", 1, 0), ("a", 0, 0)], "split string, label int, prediction int")
    m = ev.classification_metrics(none_pred).first()
    assert m["precision"] == 0.0 and m["f1"] == 0.0


def test_golden_metrics(spark):
    # Label/prediction counts that reproduce a published metrics file: test 391/0/2/432,
    # validation 390/1/3/431.
    rows = []
    for split, tp, fp, fn, tn in [("Test", 391, 0, 2, 432), ("Validation", 390, 1, 3, 431)]:
        rows += [(split, 1, 1)] * tp + [(split, 0, 1)] * fp + [(split, 1, 0)] * fn + [(split, 0, 0)] * tn
    df = spark.createDataFrame(rows, "split string, label int, prediction int")
    got = {r["split"]: r for r in ev.classification_metrics(df).collect()}
    assert round(got["Test"]["accuracy"], 6) == 0.997576
    assert round(got["Test"]["recall"], 6) == 0.994911
    assert round(got["Validation"]["precision"], 6) == 0.997442
    assert round(got["Validation"]["f1"], 6) == 0.994898


def test_encode_categories(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.encode_categories(spark, d), d, jobs.ENCODED_CATEGORIES_SQL, key=["frame_key"])


def test_transform_features_against_state(spark, odd_dir):
    from invigil import schema
    state = pp.FeaturePreprocessor().fit(jobs._labelled(spark, odd_dir)).fitted_state()
    got = {r["frame_key"]: r for r in jobs.transform_features(spark, odd_dir).collect()}
    frames = {r["frame_key"]: r for r in spark.read.parquet(f"{odd_dir}/exam_frames.parquet").collect()}
    assert set(got) == set(frames)
    for key, f in frames.items():
        for n in schema.FEATURES:
            v = f[n]
            if n in state["categories"]:
                value = v if v is not None else "Unknown"
                filled = float(state["categories"][n].index(value)) if value in state["categories"][n] else 0.0
            else:
                filled = state["medians"][n] if v is None or v != v else float(v)
            want = (filled - state["means"][n]) / state["scales"][n]
            assert abs(got[key][n] - want) <= 1e-9 * max(1.0, abs(want)), (key, n)


def test_feature_roles(spark):
    df = spark.createDataFrame([(1, 2.0, "a", "b", 0)], "x int, y double, head_pose string, note string, label int")
    cats, nums = pp.feature_roles(df)
    assert cats == ["head_pose"] and nums == ["x", "y"]


def test_each_text_is_parsed_once(spark, capsys):
    """Also where a whole number is tested for its fraction and range first."""
    raw = spark.range(1).select(F.col("id").alias("sample_id"), *(F.format_string(" %d.0 ", "id").alias(c) for c in [*schema.FEATURES, schema.LABEL]))
    typed_samples(raw).select("no_of_face", "face_conf").explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 2


def test_split_reads_samples_that_are_typed_already(spark, small_dir, capsys):
    samples = split_samples(spark, small_dir, 42)
    try:
        samples.explain()
        plan = capsys.readouterr().out
        assert "FileScan" in plan and "regexp_extract(" not in plan
    finally:
        samples.unpersist()


def test_wide_rows_are_compiled_unless_the_session_chose(spark, small_dir):
    key, fresh, chosen = "spark.sql.codegen.hugeMethodLimit", spark.newSession(), spark.newSession()
    chosen.conf.set(key, "20000")
    for session in (fresh, chosen):
        split_samples(session, small_dir, 42).unpersist()
    assert (fresh.conf.get(key), chosen.conf.get(key)) == ("8000", "20000")
