"""Running counts over values in order, without a task that holds all values of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invigil.session import ensure_checkpoint_dir


def in_value_ranges(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Deal counted values over ranges of (group, value) of about equal size; ``_range`` numbers them in order.

    Rows are checkpointed, so that they stay in the range that totals are taken from.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    return counts.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()).checkpoint()


def range_totals(placed: DataFrame, group: str, numbers: list[str]) -> DataFrame:
    """For each range and group: the sum of each number in it (``_own``), before it (``_before``) and in the whole group (``_all``).

    A group's ranges follow each other, so there are fewer rows than ranges and groups together.
    """
    sums = placed.groupBy(group, "_range").agg(*(F.sum(n).alias(f"{n}_own") for n in numbers))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("*", *(F.coalesce(F.sum(f"{n}_own").over(before), F.lit(0)).alias(f"{n}_before") for n in numbers),
                       *(F.sum(f"{n}_own").over(whole).alias(f"{n}_all") for n in numbers))


def running_counts(placed: DataFrame, totals: DataFrame, group: str, value: str, numbers: list[str]) -> DataFrame:
    """Rows of ``placed`` in the ranges of ``totals``, with each number summed up to and including the value (``_upto``)."""
    within = Window.partitionBy("_range", group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = placed.join(F.broadcast(totals), [group, "_range"])
    return joined.select("*", *((F.col(f"{n}_before") + F.sum(n).over(within)).alias(f"{n}_upto") for n in numbers))
