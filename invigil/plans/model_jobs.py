"""Jobs that train the fraud classifier or score with it.

Scoring jobs load the saved model of the training job from the shared work folder
(training first when this session has not trained one for the same data and settings).
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil import schema
from invigil.operators import evaluation as ev
from invigil.operators import model as mdl
from invigil.operators.frames import DEFAULT_CAP, deduplicate_frames, select_frames
from invigil.operators.reports import exam_report
from invigil.operators.split import stratified_split
from invigil.plans import model_store as store
from invigil.plans.outputs import write_table
from invigil.session import compile_wide_rows, fresh_work_path
from invigil.sources.csv_files import read_csv, write_csv
from invigil.sources.samples import labelled_samples, typed_records
from invigil.sources.tables import read_table

SPLIT_NAMES = {"train": "Train", "test": "Test", "validation": "Validation"}


def split_samples(spark: SparkSession, data_dir: str, seed: int, path: str | None = None) -> DataFrame:
    """Labelled samples with their stratified split, kept on executors for the fit.

    The split reads them twice, so they are typed once and written first, to ``path`` if given.
    """
    compile_wide_rows(spark)
    labelled = labelled_samples(read_table(spark, data_dir, "behaviour_samples"))
    return _split(write_table(spark, labelled, "labelled_samples", path), seed)


def _split(labelled: DataFrame, seed: int) -> DataFrame:
    return stratified_split(labelled, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)


def training_samples(spark: SparkSession, data_dir: str, config: mdl.BoostingConfig) -> DataFrame:
    """The split samples that this session's model learnt from, as they were typed for it; without a model, typed now."""
    found = store.known(spark, data_dir, config)
    if found is None:
        return split_samples(spark, data_dir, config.seed)
    return _split(spark.read.parquet(found.samples_path), config.seed)


def _named_split(df: DataFrame) -> DataFrame:
    name = F.when(F.col("split") == "train", "Train").when(F.col("split") == "test", "Test").otherwise("Validation")
    return df.withColumn("split", name)


def train_fraud_model(spark: SparkSession, data_dir: str, config: mdl.BoostingConfig = mdl.BoostingConfig(),
                      output_dir: str | None = None) -> DataFrame:
    """Split, fit preprocessing on Train only, fit boosted trees, evaluate, save everything.

    Returns the metrics table (Accuracy, Precision, Recall, F1-Score, AUC-ROC by split;
    Train holds Accuracy only), which is also written as a headed CSV next to the saved
    pipeline model and preprocessor.
    """
    out = output_dir or fresh_work_path(spark, "fraud_model")
    samples_path = fresh_work_path(spark, "labelled_samples")
    samples = split_samples(spark, data_dir, config.seed, samples_path)
    try:
        model = mdl.fit_fraud_pipeline(samples.where(F.col("split") == "train"), config)
        model.write().save(f"{out}/model")
        model.stages[0].write().save(f"{out}/preprocessor")
        scored = _named_split(mdl.fraud_probability(model, samples)).withColumn(
            "prediction", (F.col("fraud_probability") > 0.5).cast("int"))
        scored = scored.select("split", "label", "prediction", F.col("fraud_probability").alias("score"))
        scored = write_table(spark, scored, "training_scores", f"{out}/scores")
        table = ev.metrics_table(ev.classification_metrics(scored), ev.exact_auc(scored))
        table = write_table(spark, table.coalesce(1), "metrics", f"{out}/metrics").orderBy(
            F.array_position(F.array(*[F.lit(m) for m in ev.METRIC_ORDER]), F.col("Metric")))
        write_csv(table.coalesce(1), f"{out}/metrics_csv")
    finally:
        samples.unpersist()
    store.remember(spark, data_dir, config, store.TrainedModel(
        out, f"{out}/model", f"{out}/preprocessor", f"{out}/metrics_csv", samples_path, model))
    return table


#: Tree depth and learning rate of the settings that are tried by default.
GRID = tuple((depth, rate) for depth in (4, 6) for rate in (0.05, 0.1))


def tune_fraud_model(spark: SparkSession, data_dir: str, grid: Sequence[tuple[int, float]] = GRID,
                     config: mdl.BoostingConfig = mdl.BoostingConfig(), output_dir: str | None = None,
                     side_by_side: int = 4) -> DataFrame:
    """Choose the boosted trees' depth and learning rate by AUC on Validation and save that model.

    Preprocessing is fitted once, on Train, and all settings learn from the same stored vectors,
    several at a time: one fit alone leaves most of a cluster idle between its many short jobs.
    Returns one row per setting; ``test_auc`` is given for the chosen one only, as Test takes no
    part in the choice. Ties go to the smaller depth, then the smaller rate. The folder
    ``output_dir`` then holds ``model`` and ``preprocessor``, as after training.
    """
    out = output_dir or fresh_work_path(spark, "tuned_model")
    settings = [replace(config, depth=depth, rate=rate) for depth, rate in sorted(set(grid))]
    samples = split_samples(spark, data_dir, config.seed)
    try:
        prep, vectors = mdl.prepare_training(samples.where(F.col("split") == "train"), config)
        judged = {name: mdl.materialize(prep.transform(samples.where(F.col("split") == name)).select(mdl.VECTOR, schema.LABEL))
                  for name in ("validation", "test")}
        with ThreadPoolExecutor(side_by_side) as pool:
            fits = [pool.submit(inheritable_thread_target(spark)(lambda s=s: mdl.boosted_trees(s).fit(vectors))) for s in settings]
            models = [f.result() for f in fits]

        def measured(name: str, chosen: Sequence[int]) -> dict[int, tuple[float, float]]:
            scored = [mdl.fraud_probability(PipelineModel(stages=[models[i]]), judged[name]).select(
                F.lit(i).alias("split"), "label", F.col("fraud_probability").alias("score")) for i in chosen]
            scored = reduce(DataFrame.union, scored).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
            scored = write_table(spark, scored, "tuning_scores")
            rows = ev.classification_metrics(scored).join(ev.exact_auc(scored), "split").collect()
            return {r["split"]: (r["accuracy"], r["auc"]) for r in rows}

        found = measured("validation", range(len(settings)))
        # Settings are in ascending order, so the first of the largest values wins ties.
        best = max(found, key=lambda i: (-1.0 if found[i][1] is None else found[i][1], -i))
        test_auc = measured("test", [best])[best][1]
        model = PipelineModel(stages=[*prep.stages, models[best]])
        model.write().save(f"{out}/model")
        model.stages[0].write().save(f"{out}/preprocessor")
        for part in (vectors, *judged.values()):
            part.unpersist()
    finally:
        samples.unpersist()
    rows = [(s.depth, s.rate, *found[i], i == best, test_auc if i == best else None) for i, s in enumerate(settings)]
    return spark.createDataFrame(rows, "max_depth int, learning_rate double, validation_accuracy double, validation_auc double, "
                                       "chosen boolean, test_auc double")


def trained(spark: SparkSession, data_dir: str, config: mdl.BoostingConfig = mdl.BoostingConfig()
            ) -> store.TrainedModel:
    found = store.known(spark, data_dir, config)
    if found is None:
        train_fraud_model(spark, data_dir, config)
        found = store.known(spark, data_dir, config)
    return found


def fraud_model(spark: SparkSession, data_dir: str, config: mdl.BoostingConfig = mdl.BoostingConfig(),
                model_path: str | None = None) -> PipelineModel:
    """The saved model at ``model_path``, an error if there is none; without a path, one trained on ``data_dir``."""
    compile_wide_rows(spark)
    if model_path is not None:
        return store.load_model(spark, model_path)
    return store.load_model(spark, trained(spark, data_dir, config).model_path)


def batch_score_features(spark: SparkSession, data_dir: str, output: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """Every extracted frame (one per frame_key) with its four prediction columns, also as CSV."""
    model = fraud_model(spark, data_dir, model_path=model_path)
    frames = deduplicate_frames(read_table(spark, data_dir, "exam_frames"))
    scored = write_table(spark, mdl.score(model, frames), "scored_frames")
    write_csv(scored, output or fresh_work_path(spark, "scored_frames_csv"))
    return scored


def score_feature_file(spark: SparkSession, path: str, artefacts: str, output: str | None = None) -> DataFrame:
    """Score a headed CSV file of features with the model and preprocessor saved in folder ``artefacts``.

    Every record is returned, and written to a headed CSV at ``output``, with its columns typed
    and the four prediction columns added; predictions that the file already holds are replaced.
    Columns are found by name. A missing artefact or feature column is an error.
    """
    model = store.load_artefacts(spark, artefacts)
    scored = write_table(spark, mdl.score(model, typed_records(read_csv(spark, path))), "scored_records")
    write_csv(scored, output or fresh_work_path(spark, "scored_records_csv"))
    return scored


def model_timeline(spark: SparkSession, data_dir: str, stride: int = 1, cap: int | None = DEFAULT_CAP,
                   with_key: bool = False, config: mdl.BoostingConfig = mdl.BoostingConfig(),
                   model_path: str | None = None) -> DataFrame:
    model = fraud_model(spark, data_dir, config, model_path)
    selected = select_frames(read_table(spark, data_dir, "exam_frames"), stride, cap, keep=schema.FEATURES)
    scored = mdl.fraud_probability(model, selected)
    cols = ["frame_key"] if with_key else []
    return scored.select(*cols, "exam_id", "frame_id", "timestamp", "fraud_probability")


def exam_score_timeline(spark: SparkSession, data_dir: str, stride: int = 1,
                        cap: int | None = DEFAULT_CAP, model_path: str | None = None) -> DataFrame:
    """Model fraud probability of every selected frame, one timeline row per frame."""
    return model_timeline(spark, data_dir, stride, cap, model_path=model_path)


def exam_risk_report(spark: SparkSession, data_dir: str, stride: int = 1, cap: int | None = DEFAULT_CAP,
                     output: str | None = None, config: mdl.BoostingConfig = mdl.BoostingConfig(),
                     model_path: str | None = None) -> DataFrame:
    """Per-exam risk report from model scores, written as a table."""
    report = exam_report(model_timeline(spark, data_dir, stride, cap, config=config, model_path=model_path))
    return write_table(spark, report, "exam_risk_report", output)


def training_loss_curve(spark: SparkSession, data_dir: str,
                        config: mdl.BoostingConfig = mdl.BoostingConfig()) -> DataFrame:
    """Mean log loss on Train and Test after each boosting round."""
    model = fraud_model(spark, data_dir, config)
    samples = training_samples(spark, data_dir, config)
    try:
        prep = PipelineModel(stages=model.stages[:-1])
        gbt: GBTClassificationModel = model.stages[-1]
        losses = {}
        for name in ("train", "test"):
            vectors = mdl.materialize(prep.transform(samples.where(F.col("split") == name))
                                      .select(mdl.VECTOR, schema.LABEL))
            # Spark's logistic loss is twice the mean binary log loss.
            losses[name] = [x / 2.0 for x in gbt.evaluateEachIteration(vectors)]
    finally:
        samples.unpersist()
    rows = [(i + 1, tr, te) for i, (tr, te) in enumerate(zip(losses["train"], losses["test"]))]
    return spark.createDataFrame(rows, "round int, train_logloss double, test_logloss double")


def model_comparison(spark: SparkSession, data_dir: str, config: mdl.BoostingConfig = mdl.BoostingConfig()
                     ) -> DataFrame:
    """Boosted trees, random forest, linear SVM and a neural net on the same split, scored on Test."""
    samples = split_samples(spark, data_dir, config.seed)
    rows = []
    try:
        prep, train_v = mdl.prepare_training(samples.where(F.col("split") == "train"), config)
        test = samples.where(F.col("split") == "test")
        test_v = mdl.materialize(prep.transform(test).select(mdl.VECTOR, schema.LABEL))
        candidates = {"boosted_trees": mdl.boosted_trees(config), **mdl.other_classifiers(config.seed)}
        for name, estimator in candidates.items():
            start = time.perf_counter()
            fitted = estimator.fit(train_v)
            seconds = time.perf_counter() - start
            pred = fitted.transform(test_v).select(
                F.lit("Test").alias("split"), schema.LABEL, F.col(mdl.CLASS).cast("int").alias("prediction"))
            m = ev.classification_metrics(pred).first()
            rows.append((name, m["accuracy"], m["precision"], m["recall"], m["f1"], seconds))
        train_v.unpersist()
        test_v.unpersist()
    finally:
        samples.unpersist()
    return spark.createDataFrame(
        rows, "model string, accuracy double, precision double, recall double, f1 double, fit_seconds double")


def saved_model_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score frames with the in-memory pipeline and with the same pipeline reloaded in a new session."""
    info = trained(spark, data_dir)
    in_memory = info.fitted
    fresh = spark.newSession()
    reloaded = store.load_model(fresh, info.model_path)
    frames = deduplicate_frames(read_table(fresh, data_dir, "exam_frames").select("frame_key", *schema.FEATURES))
    a = mdl.fraud_probability(in_memory, frames)
    b = mdl.fraud_probability(reloaded, a.withColumnRenamed("fraud_probability", "_p_memory"))
    return b.select("frame_key", F.col("_p_memory").alias("fraud_probability"),
                    F.col("fraud_probability").alias("fraud_probability_reloaded"))

