"""Frames scored as they arrive, and per-exam risk reports kept current, with Structured Streaming.

The frame stream is any streaming DataFrame with the frame table's columns (a folder of
arriving parquet files in the jobs below). Each frame is scored independently; replayed
copies are dropped with streaming de-duplication on frame_key, whose state lives in the
checkpoint, so a copy arriving in a later micro-batch or after a restart is still
recognised. Late frames are scored like any other: no watermark drops them.

The running report is a streaming aggregation by exam_id (one small state row per exam).
Each micro-batch's changed exams go to a log (``report_log``), and the current report is the
newest row per exam.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from invigil import schema
from invigil.functions.columns import has_features, prediction_columns, standin_score
from invigil.operators.model import fraud_probability
from invigil.streaming.report_log import current_report, upsert_batches

__all__ = ["current_report", "frame_stream", "model_probability", "report_state", "run_report", "run_to_table", "new_frames", "scored_stream",
           "standin_probability", "upsert_batches", "use_rocksdb_state", "with_predictions"]

SCORED = "frame_key bigint, exam_id string, frame_id bigint, timestamp double, fraud_probability double"
#: Frame numbers in an exam's first stretch; the keys of a stretch share a row of state.
STRETCH_FRAMES = 4096

#: A stream keeps its state in so many partitions for each core, and in no fewer than the second number.
STATE_PARTITIONS_PER_CORE, LEAST_STATE_PARTITIONS = 3, 32

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def frame_stream(spark: SparkSession, source_dir: str, frame_schema, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A streaming read of parquet frame files landing in ``source_dir``."""
    reader = spark.readStream.schema(frame_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large de-duplication state in RocksDB unless the session already chose a provider.

    A micro-batch then stores the state that it changed, not a snapshot of all files, unless the session chose that too.
    """
    for key, value in (("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER),
                       ("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")):
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Streams that first start in here keep their state in ``partitions`` partitions.

    Every micro-batch opens and commits all of them, however few rows they get. By default there
    are therefore a few for each core, or as many as the session shuffles into if those are fewer.
    A stream takes the number along when it starts, and keeps it after restarts.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    enough = max(LEAST_STATE_PARTITIONS, STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    spark.conf.set(key, str(partitions or min(int(before), enough)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_frames(scored: DataFrame) -> DataFrame:
    """The rows (frame_key, exam_id, frame_id, timestamp, fraud_probability) whose frame_key has not been seen yet.

    Keys seen are kept in the stream's state: not in a row for each frame, but packed, 8 bytes
    each, in one row for every stretch of an exam's frame numbers. Copies of a frame have the
    same number, so they meet there, however late they arrive. Each stretch is wider than the one
    before, by twice the first one's width: a recording with 1,500 times as many numbers has 39
    stretches, as each costs the same in every micro-batch, however few frames it gets.
    """
    def unseen(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.int64) if state.exists else np.empty(0, np.int64)
        for rows in batches:
            keys, first = np.unique(rows["frame_key"].to_numpy(np.int64), return_index=True)
            unseen_keys = ~np.isin(keys, seen)
            seen = np.concatenate([seen, keys[unseen_keys]])
            if unseen_keys.any():
                yield rows.iloc[np.sort(first[unseen_keys])].drop(columns="stretch")
        state.update((seen.tobytes(),))

    stretch = F.floor(F.sqrt(F.greatest(F.col("frame_id"), F.lit(0)) / F.lit(STRETCH_FRAMES)))
    return scored.withColumn("stretch", stretch).groupBy("exam_id", "stretch").applyInPandasWithState(
        unseen, SCORED, "seen binary", "append", GroupStateTimeout.NoTimeout)


def scored_stream(frames: DataFrame, probability: Callable[[DataFrame], DataFrame], stride: int = 1
                  ) -> DataFrame:
    """frame_key, exam_id, frame_id, timestamp and fraud_probability for each new frame.

    Frames with features, every ``stride``-th id, count; each frame_key once across the whole
    stream. ``probability`` adds a ``fraud_probability`` column to a frame DataFrame (the
    stand-in formula or the trained pipeline); it must be a row-wise transformation. It comes
    first, so that only narrow rows pass the state.
    """
    selected = frames.where(has_features([c for c in schema.FEATURES if c in frames.columns]))
    if stride > 1:
        selected = selected.where(F.col("frame_id") % F.lit(stride) == 0)
    scored = probability(selected.withColumn("timestamp", F.col("position_ms") / F.lit(1000.0)))
    return new_frames(scored.select("frame_key", "exam_id", "frame_id", "timestamp", "fraud_probability"))


def with_predictions(scored: DataFrame) -> DataFrame:
    return scored.select("frame_key", "exam_id", "frame_id", "timestamp",
                         *prediction_columns(F.col("fraud_probability")))


def run_to_table(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True,
                 query_name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append the stream to a parquet table; the file sink's log makes the append exactly once.

    ``state_partitions`` counts at the first start only; state for billions of frames needs more than the default.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_partitions(stream.sparkSession, state_partitions):
        return writer.start()


def report_state(scored: DataFrame) -> DataFrame:
    """Streaming aggregate per exam: the peak (largest score, smallest frame_id) and frame count."""
    return scored.groupBy("exam_id").agg(
        F.max(F.struct(
            F.col("fraud_probability").alias("p"), (-F.col("frame_id")).alias("neg_frame"),
            F.col("timestamp").alias("ts"))).alias("peak"),
        F.count(F.lit(1)).alias("total_frames"))


def run_report(scored: DataFrame, report_dir: str, checkpoint_dir: str, available_now: bool = True,
               state_partitions: int | None = None) -> StreamingQuery:
    """Keep the per-exam report current: update-mode aggregation upserted per micro-batch.

    ``state_partitions`` is that of ``run_to_table``.
    """
    writer = (report_state(scored).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert_batches(report_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_partitions(scored.sparkSession, state_partitions):
        return writer.start()


def standin_probability(df: DataFrame) -> DataFrame:
    """Add the stand-in score as fraud_probability."""
    return df.withColumn("fraud_probability", standin_score("frame_id"))


def model_probability(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """Add the trained pipeline's fraud_probability (row-wise, so it runs on streams too)."""
    def apply(df: DataFrame) -> DataFrame:
        return fraud_probability(model, df)
    return apply

