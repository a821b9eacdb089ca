"""Distributed global numbering of a sorted DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invigil.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..n in ``order`` without funnelling them through one task.

    A window without PARTITION BY moves every row into a single partition. Instead the
    rows are range-partitioned and sorted (a distributed sort), numbered inside each
    partition, and offset by the row counts of the partitions before them. The sorted
    rows are checkpointed to the shared checkpoint folder so partition numbers and
    positions stay fixed between the counting pass and the numbering pass, even if an
    executor is lost. The offsets table has one row per partition, a proven small size,
    so it is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    shift = 8589934592  # 2**33: monotonically_increasing_id keeps the partition index above this bit
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = sorted_df.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(
        name, F.col("_off") + (F.col("_mid") - F.col("_part").cast("bigint") * F.lit(shift)) + 1)
    return numbered.drop("_part", "_mid", "_off")
