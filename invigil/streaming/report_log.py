"""The log of running exam reports, and its compaction into snapshots of one row per exam.

Micro-batch N of the stream writes its changed exams to partition ``batch_id=N`` or, repeated
after a failure, overwrites it with the same rows. The newest row of an exam is its report.

Compaction folds the log into a new snapshot and then adds one line to a manifest that names
the snapshot and the last batch in it. Readers follow the newest line: they read its snapshot
and only the batches after it. Until the line is written, they see the state before; a
compaction that was cut off leaves a snapshot that nobody reads, and can be repeated at any
time. Nothing is overwritten or deleted, so readers and the stream go on meanwhile.
``folded_batches`` lists the partitions that storage may drop.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from invigil.operators.reports import REPORT_COLUMNS, finish_report
from invigil.sources.tables import read_if_written

LOG_ROWS = ("exam_id string, peak_score double, risk_level string, peak_frame_id bigint, peak_frame_timestamp double, "
            "total_frames bigint, recommendation string, batch_id bigint")
_MANIFEST = "folded_to bigint, snapshot string"
_FOLDER = "_compaction"  # readers of the log pass over names that begin with an underscore


def upsert_batches(report_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: write the micro-batch's changed report rows as partition batch_id=N."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish_report(batch.select(
            "exam_id", F.col("peak.p").alias("peak_score"), (-F.col("peak.neg_frame")).alias("peak_frame_id"),
            F.col("peak.ts").alias("peak_frame_timestamp"), F.col("total_frames").cast("bigint").alias("total_frames")))
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(report_dir))
    return write


def _newest_line(spark: SparkSession, report_dir: str) -> Row:
    """The manifest's line in force; before the first compaction, one that folds nothing."""
    lines = read_if_written(spark, _MANIFEST, f"{report_dir}/{_FOLDER}/manifest")
    return lines.orderBy(F.desc("folded_to"), "snapshot").first() or Row(folded_to=-1, snapshot=None)


def _newest_rows(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("exam_id").agg(F.max_by(F.struct(*(c for c in rows.columns if c != "exam_id")), "batch_id").alias("r"))
    return newest.select("exam_id", "r.*").select(rows.columns)


def _snapshot(spark: SparkSession, report_dir: str, line: Row) -> DataFrame:
    if line.snapshot is None:
        return spark.createDataFrame([], LOG_ROWS)
    return spark.read.schema(LOG_ROWS).parquet(f"{report_dir}/{_FOLDER}/{line.snapshot}")


def compact_report(spark: SparkSession, report_dir: str) -> int:
    """Fold all finished batches of the log into a new snapshot; return the last batch folded, -1 for none.

    Without new batches nothing is written.
    """
    line = _newest_line(spark, report_dir)
    log = read_if_written(spark, LOG_ROWS, report_dir).where(F.col("batch_id") > line.folded_to)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return line.folded_to
    name = f"snapshot-{uuid.uuid4().hex}"
    rows = _snapshot(spark, report_dir, line).union(log.where(F.col("batch_id") <= newest))
    _newest_rows(rows).write.parquet(f"{report_dir}/{_FOLDER}/{name}")
    spark.createDataFrame([(newest, name)], _MANIFEST).coalesce(1).write.mode("append").parquet(f"{report_dir}/{_FOLDER}/manifest")
    return newest


def compacted_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Each exam's report as of the last compaction: a table of one row per exam."""
    return _snapshot(spark, report_dir, _newest_line(spark, report_dir)).select(REPORT_COLUMNS)


def current_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Each exam's newest report: the last snapshot, and the batches since."""
    line = _newest_line(spark, report_dir)
    log = read_if_written(spark, LOG_ROWS, report_dir).where(F.col("batch_id") > line.folded_to)
    return _newest_rows(_snapshot(spark, report_dir, line).union(log)).select(REPORT_COLUMNS)


def folded_batches(spark: SparkSession, report_dir: str) -> list[int]:
    """Batches whose partitions no reader needs any more."""
    line = _newest_line(spark, report_dir)
    log = read_if_written(spark, LOG_ROWS, report_dir).where(F.col("batch_id") <= line.folded_to)
    return sorted(r.batch_id for r in log.select("batch_id").distinct().collect())
