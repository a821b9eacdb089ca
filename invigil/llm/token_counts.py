"""Token counts of whole documents, with a shortcut for words that are one token.

Which vocabulary strings encode alone as one token is proven once for each worker, before
any text is read. Matching pre-tokens then count one each, and only the rest is merged.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil.llm.pretokens import encoder
from invigil.sources.tables import read_table

#: Vocabulary file in the tokenizer folder.
VOCABULARY = "word_bpe_49k.json"
#: Tokens that fit a training sequence.
TOKEN_LIMIT = 2048


def vocabulary_path(name: str = VOCABULARY, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of each text as the tokenizers library gives them; null counts as empty."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(path).count(texts.to_pylist()), pa.int64())

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id`` with ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``, one row per row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path())
