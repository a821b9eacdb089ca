"""Documents scored by how much closer they are to a target domain than to the whole corpus.

Two byte n-gram models are counted: one from the target domain, one from every document. They
share one vocabulary, every n-gram that occurs, and are matched in weight, so unseen n-grams
cost the same under both. A document's score is its mean loss per byte under the target model
less that under the background model: negative for texts like the target.

The counts are never gathered in one place. Documents are dealt into chunks by their ids, and a
chunk's different n-grams are counted. They meet to be summed over all chunks, and the sums
return to the chunks that need them. What a task holds thus depends on the size of a chunk and
not on that of the corpus or its vocabulary, and texts move between machines only once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invigil.llm.textblocks import text_blocks
from invigil.llm.toxicity import held_out
from invigil.sources.tables import read_table

#: Bytes of text in a chunk, about; there is a chunk for each shuffle partition at least.
CHUNK_BYTES = 1 << 23
#: Longest n-gram; each order falls back on the next shorter one.
ORDER = 4
#: Weight of the shorter order's estimate, in occurrences of the context.
BACKOFF = 4.0
#: Occurrences that every byte has before anything is counted.
FLOOR = 0.5

_COUNTS = "chunk long, gram long, n_target long, n_corpus long"
_SCORES = "doc_id long, n_bytes long, target_loss double, background_loss double"


def _windows(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The four bytes up to each byte, the last one lowest; A-Z count as a-z.

    Bytes before a text's beginning count as zero.
    """
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    out = lower.copy()
    for back in range(1, ORDER):
        out[back:] |= lower[:-back] << np.uint32(8 * back)
    starts = np.concatenate([[0], ends[:-1]])
    for place in range(ORDER - 1):
        at = starts + place
        out[at[at < len(out)]] &= np.uint32((1 << 8 * (place + 1)) - 1)
    return out


def _grams(windows: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` bytes of each window, marked with their number."""
    return (windows & np.uint32((1 << 8 * n) - 1)).astype(np.int64) | n << 32


def _count_grams(windows: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different n-grams of all orders, how often they end in a ``target`` byte, and how often in any.

    The empty n-gram, 0, counts all bytes. Contexts are listed even if they don't occur
    themselves, as those at a text's beginning.
    """
    seen, n_corpus = np.unique(windows, return_counts=True)
    some, n_some = np.unique(windows[target], return_counts=True)
    n_target = np.zeros_like(n_corpus)
    n_target[np.searchsorted(seen, some)] = n_some
    orders = range(ORDER + 1)
    listed = [np.zeros(1, np.int64), *(_grams(seen >> np.uint32(8), n) for n in orders[1:-1])]
    grams, at = np.unique(np.concatenate([*(_grams(seen, n) for n in orders), *listed]), return_inverse=True)
    none = np.zeros(sum(map(len, listed)))
    sums = (np.bincount(at, np.concatenate([*[n] * len(orders), none]), len(grams)) for n in (n_target, n_corpus))
    return grams, *(s.astype(np.int64) for s in sums)


def _losses(windows: np.ndarray, grams: np.ndarray, counts: np.ndarray, total: float) -> np.ndarray:
    """Loss of each window's last byte given those before it, from the counts of sorted ``grams``."""
    count = lambda w, n: counts[np.searchsorted(grams, _grams(w, n))]
    chance = (count(windows, 1) + FLOOR) / (total + 256 * FLOOR)
    for n in range(2, ORDER + 1):
        context = count(windows >> np.uint32(8), n - 1)
        chance = (np.minimum(count(windows, n), context) + BACKOFF * chance) / (context + BACKOFF)
    return -np.log(chance)


def _finder(known: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the places of windows in ``known``, which is sorted and holds them all."""
    bits = min(max(len(known).bit_length() + 3, 8), 24)
    slot = lambda w: (w * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    table = np.zeros(1 << bits, np.int32)
    table[slot(known)] = np.arange(len(known))

    def find(windows: np.ndarray) -> np.ndarray:
        at = table[slot(windows)]
        shared = np.flatnonzero(known[at] != windows)  # another window took the slot
        at[shared] = np.searchsorted(known, windows[shared])
        return at

    return find


def in_chunks(docs: DataFrame, good: DataFrame, chunk_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, text) and ids ``good`` with their ``chunk``, the same for equal ids."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(n_bytes // chunk_bytes, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chunk = lambda key: F.pmod(F.xxhash64(key), F.lit(chunks)).alias("chunk")
    return (docs.select(chunk(F.coalesce("doc_id", F.xxhash64("text"))), "doc_id", "text"),
            good.select(chunk(F.col("doc_id")), F.col("doc_id").alias("good_id")))


def count_chunks(texts: DataFrame, good: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the ``good`` documents and in all documents of each chunk."""

    def count(key: tuple[pa.Scalar], texts: pa.Table, good: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("chunk", "gram", "n_target", "n_corpus")})
        target = pc.is_in(texts["doc_id"], value_set=good["good_id"].combine_chunks()).to_numpy()
        windows, wanted = [np.empty(0, np.uint32)], [np.empty(0, bool)]
        for row, stop, data, ends in text_blocks(texts["text"]):
            if len(data):
                windows.append(_windows(data, ends))
                wanted.append(np.repeat(target[row:stop], np.diff(ends, prepend=0)))
        found = _count_grams(np.concatenate(windows), np.concatenate(wanted))
        return pa.table([np.full(len(found[0]), key[0].as_py()), *found], ["chunk", "gram", "n_target", "n_corpus"])

    return texts.groupBy("chunk").cogroup(good.groupBy("chunk")).applyInArrow(count, _COUNTS)


def _score(texts: pa.Table, grams: pa.Table) -> pa.Table:
    """Scores of a chunk's texts, from the whole corpus's counts of the n-grams in it."""
    grams = grams.sort_by("gram")
    codes = grams["gram"].to_numpy()
    windows = (codes[codes >= ORDER << 32] & 0xFFFFFFFF).astype(np.uint32)
    counts = [grams[n].to_numpy() for n in ("n_target", "n_corpus")]
    totals = [float(c[0]) for c in counts]
    scales = [1.0, totals[0] / max(totals[1], 1.0)]
    losses = [_losses(windows, codes, c * by, totals[0]) for c, by in zip(counts, scales)]
    find = _finder(windows)
    out: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)]]
    for _, _, data, ends in text_blocks(texts["text"]):
        sizes = np.diff(ends, prepend=0)
        out[0].append(sizes)
        at = find(_windows(data, ends)) if len(data) else None
        for k, column in enumerate(out[1:]):
            sums = np.zeros(1) if at is None else np.concatenate([[0.0], np.cumsum(losses[k][at])])
            column.append((sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1))
    return pa.table([texts["doc_id"], *(np.concatenate(c) for c in out)], ["doc_id", "n_bytes", "target_loss", "background_loss"])


def score_documents(docs: DataFrame, good: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Length and mean loss per byte under both models of rows (doc_id, text).

    The target model is counted from the documents whose ids are in ``good``, the background
    model from all, scaled to the target's size. Null and empty texts have losses 0.
    """
    texts, good = in_chunks(docs, good, chunk_bytes)
    everywhere = Window.partitionBy("gram")
    grams = count_chunks(texts, good).select("chunk", "gram", *(F.sum(n).over(everywhere).alias(n) for n in ("n_target", "n_corpus")))
    return texts.groupBy("chunk").cogroup(grams.groupBy("chunk")).applyInArrow(_score, _SCORES)


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good, but for those held out."""
    return labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against the domain of documents labelled as good; lower is closer."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, good_documents(read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_bytes", "target_loss", "background_loss",
                         (F.col("target_loss") - F.col("background_loss")).alias("difference"))
