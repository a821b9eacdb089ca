"""Jobs over the labelled export: typed scan, preprocessing fits, split and stand-in evaluation.

The stand-in jobs replace the model with a fixed score and a fixed split (by sample id),
so the evaluation operators can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil import schema
from invigil.functions.columns import standin_score
from invigil.operators import evaluation as ev
from invigil.operators import preprocess as pp
from invigil.operators.frames import deduplicate_frames
from invigil.operators.split import stratified_split as split_op
from invigil.session import fresh_work_path
from invigil.sources.csv_files import write_csv
from invigil.sources.samples import labelled_samples, typed_samples
from invigil.sources.tables import read_table


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_samples(read_table(spark, data_dir, "behaviour_samples"))


def _positions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(schema.FEATURES, start=1)],
                                 "column string, position int")


def typed_feature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled export with every feature and the label typed; null tokens become null."""
    return typed_samples(read_table(spark, data_dir, "behaviour_samples"))


def fit_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code tables of head_pose and gaze_direction fitted on the labelled samples."""
    return pp.category_vocabulary(_labelled(spark, data_dir), schema.CATEGORICAL)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames' head pose and gaze direction encoded with the fitted code tables (unseen -> 0)."""
    state = pp.fit_state(_labelled(spark, data_dir), schema.CATEGORICAL, schema.CATEGORICAL)
    frames = deduplicate_frames(read_table(spark, data_dir, "exam_frames").select("frame_key", *schema.CATEGORICAL))
    return frames.select(
        "frame_key",
        pp.encode_expr(F.col("head_pose"), state["categories"]["head_pose"]).cast("int").alias("head_pose_code"),
        pp.encode_expr(F.col("gaze_direction"), state["categories"]["gaze_direction"]).cast("int")
        .alias("gaze_direction_code"))


def fit_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric feature over the labelled samples."""
    med = pp.exact_medians(_labelled(spark, data_dir), schema.NUMERIC)
    return med.join(_positions(spark), "column").select("column", "position", "median")


def approx_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians from mergeable sketches, for inputs too large for exact ranks."""
    med = pp.approx_medians(_labelled(spark, data_dir), schema.NUMERIC)
    return med.join(_positions(spark), "column").select("column", "position", "median")


def _fitted_model(spark: SparkSession, data_dir: str) -> pp.FeaturePreprocessorModel:
    return pp.FeaturePreprocessor().fit(_labelled(spark, data_dir))


def fit_standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std and scale of every filled, encoded feature."""
    state = _fitted_model(spark, data_dir).fitted_state()
    rows = [(n, i, state["means"][n], state["stds"][n], state["scales"][n])
            for i, n in enumerate(state["features"], start=1)]
    return spark.createDataFrame(rows, "column string, position int, mean double, std double, scale double")


def fit_preprocessor(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the preprocessing state, save it, reload it and list the reloaded state."""
    model = _fitted_model(spark, data_dir)
    target = path or fresh_work_path(spark, "preprocessor")
    model.write().save(target)
    reloaded = pp.FeaturePreprocessorModel.load(target)
    return spark.createDataFrame(
        reloaded.state_table(),
        "column string, position int, kind string, classes array<string>, median double, "
        "mean double, scale double")


def transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames (one per frame_key) as the 37 standardised doubles in training order."""
    model = _fitted_model(spark, data_dir)
    frames = deduplicate_frames(read_table(spark, data_dir, "exam_frames").select("frame_key", *schema.FEATURES))
    return model.transform(frames).select(
        "frame_key", *schema.FEATURES)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each labelled sample's split: 70/15/15 within each class, reproducible by seed."""
    return split_op(_labelled(spark, data_dir).select("sample_id", "label"), seed=seed).select(
        "sample_id", "label", "split")


# --- stand-in evaluation -------------------------------------------------------------

def standin_split(id_col: str = "sample_id"):
    m = F.col(id_col) % 20
    return F.when(m < 14, F.lit("Train")).when(m < 17, F.lit("Test")).otherwise(F.lit("Validation"))


def standin_scored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples with the stand-in split, score and predicted class."""
    s = _labelled(spark, data_dir)
    p = standin_score("sample_id")
    return s.select("sample_id", "label", standin_split().alias("split"), p.alias("score"),
                    (p > 0.5).cast("int").alias("prediction"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per split and class (plus 'All' per class) with the feature count."""
    s = _labelled(spark, data_dir).select("label", standin_split().alias("split"))
    per = s.groupBy("split", "label").agg(F.count(F.lit(1)).alias("samples"))
    total = per.groupBy("label").agg(F.sum("samples").alias("samples")).withColumn("split", F.lit("All"))
    return per.unionByName(total).select(
        "split", F.col("label").cast("int").alias("label"),
        F.col("samples").cast("bigint").alias("samples"),
        F.lit(len(schema.FEATURES)).cast("int").alias("features"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(standin_scored_samples(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(standin_scored_samples(spark, data_dir))


def exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.exact_auc(standin_scored_samples(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    test = standin_scored_samples(spark, data_dir).where(F.col("split") == "Test")
    return ev.classification_report(test)


def metrics_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The five headline metrics by split for the stand-in predictions, also written as CSV."""
    scored = standin_scored_samples(spark, data_dir).cache()
    table = ev.metrics_table(ev.classification_metrics(scored), ev.exact_auc(scored))
    write_csv(table.coalesce(1), path or fresh_work_path(spark, "standin_metrics_csv"))
    return table


# --- DuckDB statements stating the same results (tables registered as views) ----------

def _sql_tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in schema.NULL_TOKENS)


def _sql_double(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN {c} IS NULL OR {c} IN ({_sql_tokens()}) THEN NULL "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _sql_int(c: str) -> str:
    d = _sql_double(c)
    return (f"CASE WHEN ({d}) = floor({d}) AND abs({d}) <= 2147483647 "
            f"THEN CAST({d} AS INTEGER) END")


def _sql_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_sql_tokens()}) THEN NULL ELSE {c} END"


def _typed_select() -> str:
    parts = ["CAST(sample_id AS BIGINT) AS sample_id"]
    for n, kind in schema.FEATURE_TYPES:
        f = {"int": _sql_int, "double": _sql_double, "string": _sql_text}[kind]
        parts.append(f'{f(n)} AS "{n}"')
    parts.append(f"{_sql_int('label')} AS label")
    return "SELECT " + ",\n  ".join(parts) + "\nFROM behaviour_samples"


TYPED_SAMPLES_SQL = _typed_select()

LABELLED_SAMPLES_SQL = (f"SELECT DISTINCT ON (sample_id) * FROM ({TYPED_SAMPLES_SQL}) t "
                        "WHERE label IN (0, 1)")

CATEGORY_VOCABULARY_SQL = f"""
WITH s AS ({LABELLED_SAMPLES_SQL}),
v AS (SELECT DISTINCT 'head_pose' AS "column", coalesce(head_pose, 'Unknown') AS value FROM s
      UNION SELECT DISTINCT 'gaze_direction', coalesce(gaze_direction, 'Unknown') FROM s)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY encode(value)) - 1 AS INT) AS code
FROM v
"""

MEDIANS_SQL = f"""
WITH s AS ({LABELLED_SAMPLES_SQL}),
l AS (UNPIVOT (SELECT {", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in schema.NUMERIC)} FROM s)
      ON {", ".join(f'"{c}"' for c in schema.NUMERIC)} INTO NAME "column" VALUE v),
p AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {schema.FEATURES.index(c) + 1})" for c in schema.NUMERIC)})
      AS t("column", position))
SELECT p."column", CAST(p.position AS INT) AS position, median(l.v) FILTER (WHERE NOT isnan(l.v)) AS median
FROM p LEFT JOIN l ON p."column" = l."column" GROUP BY p."column", p.position
"""

STANDIN_SAMPLES_SQL = f"""
SELECT sample_id, label,
       CASE WHEN sample_id % 20 < 14 THEN 'Train' WHEN sample_id % 20 < 17 THEN 'Test'
            ELSE 'Validation' END AS split,
       {"(1 + 24 * coalesce((phone_present = 1)::INT, 0) + 16 * coalesce((no_of_face <> 1)::INT, 0)"
        " + 8 * coalesce((head_pose IN ('left', 'right') AND gaze_direction <> 'down')::INT, 0)"
        " + sample_id % 14) / 64.0"} AS score
FROM ({LABELLED_SAMPLES_SQL}) s
"""

DATASET_PROFILE_SQL = f"""
WITH s AS ({STANDIN_SAMPLES_SQL})
SELECT split, CAST(label AS INT) AS label, count(*) AS samples, 37 AS features FROM s GROUP BY split, label
UNION ALL
SELECT 'All', CAST(label AS INT), count(*), 37 FROM s GROUP BY label
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS (SELECT split, label, CAST(score > 0.5 AS INT) AS pred FROM ({STANDIN_SAMPLES_SQL}) x),
sp AS (SELECT DISTINCT split FROM s),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT sp.split, CAST(cells.actual AS INT) AS actual, CAST(cells.predicted AS INT) AS predicted,
       (SELECT count(*) FROM s WHERE s.split = sp.split AND s.label = cells.actual
        AND s.pred = cells.predicted) AS count
FROM sp, cells
"""

_COUNTS_SQL = f"""
SELECT split,
       count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
       count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
       count(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (WHERE label = 0 AND score <= 0.5) AS tn,
       count(*) AS n
FROM ({STANDIN_SAMPLES_SQL}) s GROUP BY split
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
m AS (SELECT split, (tp + tn) / n::DOUBLE AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall FROM c)
SELECT split, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

EXACT_AUC_SQL = f"""
WITH s AS ({STANDIN_SAMPLES_SQL}),
pairs AS (
  SELECT p.split, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS good
  FROM s p JOIN s n ON p.split = n.split AND p.label = 1 AND n.label = 0 GROUP BY p.split),
c AS (SELECT split, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives FROM s GROUP BY split)
SELECT c.split,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL
            ELSE pairs.good / (positives::DOUBLE * negatives) END AS auc,
       positives, negatives
FROM c LEFT JOIN pairs ON c.split = pairs.split
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({_COUNTS_SQL}) x WHERE split = 'Test'),
k AS (SELECT *,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS p1,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS r1,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn)::DOUBLE END AS p0,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp)::DOUBLE END AS r0,
        tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
                CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0 FROM k)
SELECT 'Legitimate' AS "row", p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT 'Fraud', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / n::DOUBLE, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f1_0 * s0 + f1_1 * s1) / n, n FROM f
"""

METRICS_TABLE_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}), a AS ({EXACT_AUC_SQL}),
j AS (SELECT m.*, a.auc FROM m LEFT JOIN a ON m.split = a.split),
names AS (SELECT * FROM (VALUES (0, 'Accuracy'), (1, 'Precision'), (2, 'Recall'), (3, 'F1-Score'),
                                (4, 'AUC-ROC')) t(i, "Metric"))
SELECT "Metric",
  (SELECT CASE WHEN i = 0 THEN accuracy END FROM j WHERE split = 'Train') AS "Train",
  (SELECT CASE i WHEN 0 THEN accuracy WHEN 1 THEN precision WHEN 2 THEN recall WHEN 3 THEN f1 ELSE auc END
   FROM j WHERE split = 'Test') AS "Test",
  (SELECT CASE i WHEN 0 THEN accuracy WHEN 1 THEN precision WHEN 2 THEN recall WHEN 3 THEN f1 ELSE auc END
   FROM j WHERE split = 'Validation') AS "Validation"
FROM names ORDER BY i
"""

ENCODED_CATEGORIES_SQL = f"""
WITH v AS ({CATEGORY_VOCABULARY_SQL}),
f AS (SELECT DISTINCT ON (frame_key) frame_key, head_pose, gaze_direction FROM exam_frames)
SELECT f.frame_key, CAST(coalesce(h.code, 0) AS INT) AS head_pose_code,
       CAST(coalesce(g.code, 0) AS INT) AS gaze_direction_code
FROM f
LEFT JOIN v h ON h."column" = 'head_pose' AND h.value = coalesce(f.head_pose, 'Unknown')
LEFT JOIN v g ON g."column" = 'gaze_direction' AND g.value = coalesce(f.gaze_direction, 'Unknown')
"""
