"""Exact stratified train/test/validation split without funnelling a class through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16384


def stratified_split(df: DataFrame, label: str = "label", key: str = "sample_id", seed: int = 42,
                     hold_out: float = 0.3, buckets: int = BUCKETS) -> DataFrame:
    """Add ``split`` ('train', 'test', 'validation'): 70/15/15 within each class by default.

    For a class of n rows, hold = ceil(hold_out·n) rows are held out, validation =
    ceil(hold/2) of them and test the rest. Rows are ordered inside their class by a
    seeded hash of the key, so membership depends only on the seed and the values. To
    rank a whole class without one giant window, rows are spread over ``buckets`` hash
    buckets; bucket sizes (a table of classes × buckets) give each bucket its offset,
    and a window ranks rows only inside their bucket.
    """
    if not 0 <= hold_out <= 1:
        raise ValueError("hold_out must lie in [0, 1]")
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        label, "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(label)).alias("_class_n"))
    # At most (classes × buckets) rows: a proven bound, so the offsets are broadcast.
    ranked = keyed.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(
            Window.partitionBy(label, "_b").orderBy("_h", key)))
    permille = int(round(hold_out * 1000))
    hold = F.floor((F.col("_class_n") * F.lit(permille) + F.lit(999)) / F.lit(1000))
    validation = F.floor((hold + 1) / 2)
    split = (F.when(F.col("_rank") <= validation, F.lit("validation"))
             .when(F.col("_rank") <= hold, F.lit("test"))
             .otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("_h", "_b", "_off", "_class_n", "_rank")
