"""Writing job results to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invigil.session import fresh_work_path


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as parquet (to ``path`` or a fresh folder in the shared work folder) and read it back.

    Reading back returns a DataFrame whose lineage starts at the written files, so a
    lost executor never forces the whole job to recompute. An existing target is an
    error: jobs never replace data they did not write.
    """
    target = path or fresh_work_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
