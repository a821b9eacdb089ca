"""Token ids of documents in ORC files, in document order, and their readers.

Ids are stored as integer lists, which ORC run-length encodes in stripes that tasks read
independently. Row indexes and Bloom filters on ``doc_id`` let a reader of few documents
skip the other stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invigil.llm.piece_encoding import id_lists
from invigil.llm.pretokens import encoder
from invigil.llm.token_counts import vocabulary_path
from invigil.session import fresh_work_path
from invigil.sources.tables import read_table

#: Id that ends every document.
END_ID = 1
#: Layout of the files: row index entries cover few documents, as one document has many ids.
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20)}


def token_ids(text: Column, path: str) -> Column:
    """Ids of each text as the tokenizers library gives them; null counts as empty."""
    return F.arrow_udf(lambda texts: id_lists(encoder(path).encode(texts.to_pylist())), "array<int>")(text)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write (doc_id, ids) in ascending ``doc_id`` order, null ids first, to a new ``folder``.

    Files follow each other in that order, and ``part`` and ``place`` state a row's file and
    position, so that repeated ids keep a fixed order too.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered = ordered.select("doc_id", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    ids = F.concat(token_ids(F.col("text"), vocabulary), F.array(F.lit(end_id)))
    ordered.select("doc_id", "part", "place", ids.alias("ids")).write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, part, place, ids) of the files in ``folder``; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id long, part int, place long, ids array<int>").orc(folder)


def document_offsets(tokens: DataFrame) -> DataFrame:
    """Per document of ``read_token_files``: ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Running sums stay within a file; totals of the files before it, one row each, are added.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            bounds, data = lists.offsets.to_pylist(), memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
            sizes = [b - a for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["place"], pa.array(sizes, pa.int64()),
                                              pa.array(sums, pa.int64())], ["doc_id", "part", "place", "n_tokens", "ids_crc32"])

    rows = tokens.mapInArrow(checksums, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    totals = tokens.groupBy("part").agg(F.sum(F.size("ids")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("upto", F.sum("n_tokens").over(within)).join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files and read back where each document lies."""
    folder = fresh_work_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary_path())
    return document_offsets(read_token_files(spark, folder))
