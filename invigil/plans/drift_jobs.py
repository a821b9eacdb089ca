"""Jobs that tell when recordings drift away from what the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invigil import schema
from invigil.operators import drift
from invigil.operators.frames import deduplicate_frames, select_frames
from invigil.operators.model import fraud_probability
from invigil.plans.model_jobs import fraud_model
from invigil.plans.sample_jobs import LABELLED_SAMPLES_SQL
from invigil.sources.samples import labelled_samples
from invigil.sources.tables import read_table


def feature_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the recorded frames has moved from the training samples."""
    samples = labelled_samples(read_table(spark, data_dir, "behaviour_samples"))
    frames = deduplicate_frames(read_table(spark, data_dir, "exam_frames").select("frame_key", *schema.FEATURES))
    return drift.feature_shift(samples, frames)


def label_drift_by_course(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Share of frames that the model calls fraud, per course and week, over all frames with features."""
    frames = select_frames(read_table(spark, data_dir, "exam_frames"), cap=None, keep=["captured_at", *schema.FEATURES])
    scored = fraud_probability(fraud_model(spark, data_dir, model_path=model_path), frames)
    return drift.flagged_by_course(scored, read_table(spark, data_dir, "exam_videos"))


def _feature_values(table: str) -> str:
    rows = [f"SELECT '{n}' AS feature, {'NULL::DOUBLE' if t == 'string' else f'CAST({n} AS DOUBLE)'} AS x, {n if t == 'string' else 'NULL::VARCHAR'} AS t FROM {table}"
            for n, t in schema.FEATURE_TYPES]
    return " UNION ALL ".join(rows)


FEATURE_SHIFT_SQL = f"""
WITH s AS ({LABELLED_SAMPLES_SQL}), f AS (SELECT DISTINCT ON (frame_key) * FROM exam_frames),
v AS (SELECT feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x, t, 1 AS a, 0 AS b FROM ({_feature_values('s')})
      UNION ALL SELECT feature, CASE WHEN isnan(x) THEN NULL ELSE x END, t, 0, 1 FROM ({_feature_values('f')})),
m AS (SELECT feature, sum(a) FILTER (x IS NULL AND t IS NULL) / sum(a) AS am, sum(b) FILTER (x IS NULL AND t IS NULL) / sum(b) AS bm FROM v GROUP BY feature),
c AS (SELECT feature, x, t, sum(a) AS a, sum(b) AS b FROM v WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY feature, x, t),
r AS (SELECT feature, t, a / sum(a) OVER w AS pa, b / sum(b) OVER w AS pb,
             sum(a) OVER o / sum(a) OVER w AS ca, sum(b) OVER o / sum(b) OVER w AS cb
      FROM c WINDOW w AS (PARTITION BY feature), o AS (PARTITION BY feature ORDER BY x)),
d AS (SELECT feature, CASE WHEN any_value(t) IS NULL THEN max(abs(ca - cb)) ELSE sum(abs(pa - pb)) / 2 END AS shift FROM r GROUP BY feature)
SELECT feature, coalesce(am, 0) AS samples_missing, coalesce(bm, 0) AS frames_missing, shift FROM m LEFT JOIN d USING (feature)
"""
