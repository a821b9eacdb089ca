"""Exact duplicates by sorting texts by content, with built-in functions only.

Texts are compared without their white space. The rows are range-partitioned at sampled
splitters and sorted within each partition, spilling to disk as needed, so that equal texts
become neighbours; full comparisons of neighbouring texts then form the groups. Splitters
hold the leading characters and a hash instead of whole texts, which bounds what sampling
brings to the driver and lets them fall between long texts that share an opening.

A text that a large share of all rows repeats would fill one partition. Such texts show in a
small sample; their rows are spread by a hash of the id, and the few groups found for each
of them are merged by the text's digest afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invigil.session import ensure_checkpoint_dir
from invigil.sources.tables import read_table

#: Characters that comparisons ignore: space and the control characters 9 to 13.
IGNORED = " \t\n\x0b\f\r"
#: Leading characters that a splitter holds.
HEAD_CHARS = 32
#: Sampled rows for each shuffle partition; a text seen half as often is spread.
SAMPLE_PER_PARTITION = 100
#: Parts that a frequent text's rows are spread over.
SPREAD = 8192


def normalised(text: Column) -> Column:
    """The text without ignored characters; null counts as empty."""
    return reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), IGNORED, F.coalesce(text, F.lit("")))


def frequent_texts(docs: DataFrame) -> list[int]:
    """Hashes of the texts that fill about half a shuffle partition or more, from a sample.

    At most two for each shuffle partition. The answer steers the layout only, not the result.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = SAMPLE_PER_PARTITION * partitions
    rows = docs.count()
    sample = docs.sample(min(1.0, wanted / max(rows, 1)), seed=11)
    often = (sample.groupBy(F.xxhash64(normalised(F.col("text"))).alias("hash")).count()
             .where(F.col("count") >= SAMPLE_PER_PARTITION // 2))
    return [r["hash"] for r in often.select("hash").collect()]


def group_exact_duplicates(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Returns ``row`` (a struct of ``columns``), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space, UTF-8). Of each group the row with the
    longest original text stays, then the one with the smallest ``doc_id``, null ids last;
    exactly one row stays even if ids repeat. Null texts count as empty and equal each other.
    """
    frequent = frequent_texts(docs.select("text"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("doc_id").alias("id"),
                       F.char_length(text).alias("n_chars"), normalised(text).alias("norm"))
    rows = rows.withColumns({"head": F.substring("norm", 1, HEAD_CHARS), "hash": F.xxhash64("norm")})
    keys = ["head", "hash"]
    if frequent:
        spread = F.when(F.col("hash").isin(frequent), F.pmod(F.xxhash64("id"), F.lit(SPREAD))).otherwise(F.lit(-1))
        rows, keys = rows.withColumn("part", spread), [*keys, "part"]
    rows = rows.repartitionByRange(*keys)

    # The window compares each row's whole text with its neighbour's; the range partitioning
    # already keeps equal keys together, so it adds a sort but no exchange.
    group = Window.partitionBy(*keys, "norm")
    ranked = group.orderBy(F.col("n_chars").desc(), F.col("id").asc_nulls_last())
    found = rows.select(
        "row", *keys[2:], F.first("id").over(ranked).alias("keep_id"), F.first("n_chars").over(ranked).alias("keep_chars"),
        F.count(F.lit(1)).over(group).alias("group_size"), (F.row_number().over(ranked) == 1).alias("kept"),
        F.sha2("norm", 256).alias("text_sha256"))
    if frequent:
        found = _merge_parts(found)
    return found.select("row", "keep_id", "group_size", "kept", "text_sha256")


def _merge_parts(found: DataFrame) -> DataFrame:
    """Merge the groups that spreading made of one frequent text."""
    ensure_checkpoint_dir(found.sparkSession)
    found = found.checkpoint()  # read twice below, sorted once
    rank = F.struct((-F.col("keep_chars")).alias("longest"), F.col("keep_id").isNull().alias("unnamed"), F.col("keep_id").alias("id"))
    merged = (found.where((F.col("part") >= 0) & F.col("kept")).groupBy("text_sha256")
              .agg(F.min(rank).alias("best"), F.sum("group_size").alias("total")))
    # One row for each frequent text, at most two for each shuffle partition.
    found = found.join(F.broadcast(merged), "text_sha256", "left")
    spread = F.col("part") >= 0
    return found.select(
        "row", F.when(spread, F.col("best.id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(spread, F.col("total")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & (~spread | F.col("keep_id").eqNullSafe(F.col("best.id")))).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    return group_exact_duplicates(docs, docs.columns).where("kept").select("row.*")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which copy stays, how many copies there are, and the text's digest."""
    docs = read_table(spark, data_dir, "documents")
    return group_exact_duplicates(docs, ["doc_id"]).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
