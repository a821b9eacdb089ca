"""The fraud classifier: preprocessing, feature vector and boosted trees as one Spark ML pipeline.

Scoring is a narrow projection (no shuffle): the fitted preprocessing is literals, the
vector assembler and the tree ensemble are per-row expressions that Spark ships to the
executors with the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LinearSVC, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invigil import schema
from invigil.functions.columns import prediction_columns
from invigil.operators.preprocess import FeaturePreprocessor
from invigil.session import ensure_checkpoint_dir

SCALED_SUFFIX = "__scaled"
VECTOR = "_features"
PROBABILITY = "_probability"
RAW = "_raw_prediction"
CLASS = "_class"

#: Training rows are laid out in partitions of this size, and in no fewer than the second number.
ROWS_PER_PARTITION, LEAST_PARTITIONS = 200_000, 8


@dataclass(frozen=True)
class BoostingConfig:
    """Boosted-tree settings: 100 trees, depth 6, rate 0.1, 0.8 row and feature sampling.

    ``partitions`` is the number of partitions that training rows are laid out in; by default
    it follows from the number of rows. Rows are sampled by partition and position, so the
    model depends on it, but not on the session.
    """

    trees: int = 100
    depth: int = 6
    rate: float = 0.1
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42
    median_method: str = "exact"
    partitions: int | None = None

    def key(self) -> str:
        return (f"t{self.trees}-d{self.depth}-r{self.rate}-s{self.row_sampling}-"
                f"f{self.feature_sampling}-seed{self.seed}-{self.median_method}-p{self.partitions}")


def preprocessing_stages(config: BoostingConfig, missing: str = "error"):
    pre = FeaturePreprocessor(medianMethod=config.median_method, outputSuffix=SCALED_SUFFIX,
                              missing=missing)
    assembler = VectorAssembler(inputCols=[c + SCALED_SUFFIX for c in schema.FEATURES],
                                outputCol=VECTOR)
    return [pre, assembler]


def boosted_trees(config: BoostingConfig) -> GBTClassifier:
    gbt = GBTClassifier(
        featuresCol=VECTOR, labelCol=schema.LABEL, predictionCol=CLASS,
        maxIter=config.trees, maxDepth=config.depth, stepSize=config.rate,
        subsamplingRate=config.row_sampling,
        featureSubsetStrategy=str(config.feature_sampling), seed=config.seed,
        lossType="logistic")
    return gbt.setProbabilityCol(PROBABILITY).setRawPredictionCol(RAW)


def fraud_pipeline(config: BoostingConfig = BoostingConfig()) -> Pipeline:
    """Preprocessing, vector assembly and the boosted-tree classifier as one pipeline."""
    return Pipeline(stages=[*preprocessing_stages(config), boosted_trees(config)])


def fixed_layout(samples: DataFrame, config: BoostingConfig) -> DataFrame:
    """The rows in partitions and an order that follow from their number and ``sample_id`` alone."""
    partitions = config.partitions or max(LEAST_PARTITIONS, -(-samples.count() // ROWS_PER_PARTITION))
    return samples.repartition(partitions, "sample_id").sortWithinPartitions("sample_id")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder (cutting lineage) and keep in memory for iterative fits.

    Iterative learners run hundreds of jobs over their input; without a cut, every task
    would carry and replay the whole upstream plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def prepare_training(train: DataFrame, config: BoostingConfig) -> tuple[PipelineModel, DataFrame]:
    """Preprocessing fitted on ``train``, and its rows as materialised vectors in their fixed layout."""
    train = fixed_layout(train, config)
    prep = Pipeline(stages=preprocessing_stages(config)).fit(train)
    return prep, materialize(prep.transform(train).select(VECTOR, schema.LABEL))


def fit_fraud_pipeline(train: DataFrame, config: BoostingConfig = BoostingConfig()) -> PipelineModel:
    """Fit preprocessing, then boosted trees on the materialised vectors.

    The trees make several passes per boosting round. The assembled vectors are
    checkpointed to the shared checkpoint folder (so the scan, typed parse and split are
    neither recomputed nor shipped with every task, and a lost executor re-reads them)
    and kept in memory, spilling to disk.
    """
    prep, vectors = prepare_training(train, config)
    try:
        trees = boosted_trees(config).fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[*prep.stages, trees])


def other_classifiers(seed: int = 42) -> dict:
    """Comparison models trained on the same features."""
    n = len(schema.FEATURES)
    common = dict(featuresCol=VECTOR, labelCol=schema.LABEL, predictionCol=CLASS)
    return {
        "random_forest": RandomForestClassifier(numTrees=100, maxDepth=8, seed=seed,
                                                probabilityCol=PROBABILITY, rawPredictionCol=RAW, **common),
        "linear_svm": LinearSVC(maxIter=50, regParam=0.01, rawPredictionCol=RAW, **common),
        "neural_net": MultilayerPerceptronClassifier(layers=[n, 32, 16, 2], maxIter=300, seed=seed,
                                                     probabilityCol=PROBABILITY, rawPredictionCol=RAW,
                                                     **common),
    }


def fraud_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``fraud_probability`` (its other columns unchanged)."""
    keep = df.columns
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array(F.col(PROBABILITY))[1].alias("fraud_probability"))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus prediction, prediction_label, fraud_probability, legitimate_probability."""
    keep = [c for c in df.columns if c not in schema.PREDICTION_COLUMNS]
    with_p = fraud_probability(model, df.select(*keep))
    return with_p.select(*keep, *prediction_columns(F.col("fraud_probability")))
