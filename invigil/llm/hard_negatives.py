"""Hard negatives: rows of other labels that lie almost as near to an anchor as its positives.

Every row is compared with every anchor, in blocks. To save most of the exact products, vectors
are rotated at random and described by one-bit codes: the signs of the components, then the
signs of what those leave over, and so on. Each code is stored with its alignment, the share of
the vector that lies along it, and the last remainder with its length. Bit counts of a row's
codes and an anchor's components estimate their product, and by the Cauchy-Schwarz inequality
the remainders' lengths bound the error. Only rows whose interval reaches into the range asked
for are scored, with integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invigil.llm.stored import stored
from invigil.session import fresh_work_path

#: Vector components count as whole multiples of 1 / SCALE, and no larger than LARGEST multiples.
SCALE, LARGEST = 256, 1 << 20
#: One-bit codes of each row, and bits of an anchor's components that are counted against them.
CODES, BITS = 4, 5
#: Anchors compared in one pass over all rows; they are sent to every executor.
ANCHORS_AT_ONCE = 1 << 14
#: Anchors and rows of a block.
TILE = (128, 1024)

NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_INDEX = "vec_id long, label long, anchor boolean, vector binary, codes binary, bounds binary"


@lru_cache(maxsize=1)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(20_260_901).standard_normal((size, size)))[0]


def _whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Components as whole multiples; missing ones at the end of shorter vectors are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.repeat(np.arange(len(vectors)), lengths)
    out = np.zeros((len(vectors), size), dtype=np.int64)
    values = np.clip(np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE), -LARGEST, LARGEST)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each row, and its bounds: the alignments, the coded part's length and the remainder's."""
    rest = vectors @ _rotation(vectors.shape[1])
    whole = np.linalg.norm(rest, axis=1)
    codes, bounds = [], []
    for _ in range(CODES):
        positive = rest > 0
        aligned = np.abs(rest).mean(axis=1)
        codes.append(np.packbits(positive, axis=1))
        bounds.append(aligned)
        rest = rest - np.where(positive, aligned[:, None], -aligned[:, None])
    left = np.linalg.norm(rest, axis=1)
    return np.concatenate(codes, axis=1), np.stack([*bounds, whole + left, left], axis=1)


def code_vectors(vectors: DataFrame, anchor: Column) -> DataFrame:
    """The codes of all rows (vec_id, embedding, label) that can be compared, as a stored table.

    Rows with a null label or vector, or with a component that is null or not finite, take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchor, F.lit(False)).alias("anchor"), "embedding")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    size = -(-longest // 64) * 64

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _whole_numbers(batch["embedding"], size)
            packed = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (numbers.astype("<i4"), *_encode(numbers))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["anchor"], *packed],
                                             ["vec_id", "label", "anchor", "vector", "codes", "bounds"])

    return stored(rows.mapInArrow(encode, _INDEX), "vector-codes")


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class Anchors:
    """Anchors of one pass, with their components as bit planes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors

    def prepare(self) -> None:
        size = self.vectors.shape[1]
        rotated = self.vectors @ _rotation(size)
        self.low = rotated.min(axis=1, initial=0)
        self.step = np.maximum((rotated.max(axis=1, initial=0) - self.low) / (2 ** BITS - 1), 1e-9)
        steps = np.rint((rotated - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.sums = steps.sum(axis=1, dtype=np.int64)
        self.planes = np.stack([np.packbits(steps >> b & 1, axis=1).view(np.uint64) for b in range(BITS)], axis=1)
        self.missed = np.linalg.norm(rotated - self.low[:, None] - self.step[:, None] * steps, axis=1)
        self.length = np.linalg.norm(rotated, axis=1)

    def intervals(self, some: slice, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible product of some anchors with rows, as matrices."""
        size, words = self.vectors.shape[1], self.vectors.shape[1] // 64
        low, step, sums = (x[some, None] for x in (self.low, self.step, self.sums))
        estimate = np.zeros((len(low), len(codes)))
        for code in range(CODES):
            bits = codes[:, code * words:(code + 1) * words]
            counted = np.zeros(estimate.shape, dtype=np.int32)
            for plane in range(BITS):
                for word in range(words):
                    common = np.bitwise_count(self.planes[some, plane, word][:, None] & bits[None, :, word])
                    counted += common.astype(np.int32) << plane
            ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            estimate += bounds[:, code] * (low * (2 * ones - size) + step * (2 * counted - sums))
        coded, left = bounds[:, CODES], bounds[:, CODES + 1]
        error = self.missed[some, None] * coded + self.length[some, None] * left
        error += 1 + 1e-9 * self.length[some, None] * coded  # rounding
        return estimate - error, estimate + error


def _first(slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first k entries of each slot, by score, then id, sorted by slot."""
    order = np.lexsort((ids, -scores, slots))
    ordered = slots[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def best_partners(index: DataFrame, anchors: Anchors, least: np.ndarray, most: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """For each range of each anchor, the first k rows with a score in it: (slot, score, vec_id, rank).

    ``least`` and ``most`` hold the ranges, ends included, one row for each anchor; a slot is the
    position of a range in them. Partners have the anchor's label or, if not ``same_label``,
    another one, and never its id. Higher scores come first, ties by smaller id. Each task sends
    on at most k rows for each slot.
    """
    width = least.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, ...]] = {}
        reach = least.copy()  # the k-th best score so far, below which nothing counts any more
        for batch in batches:
            if not best:
                anchors.prepare()
            ids, labels = (batch[c].to_numpy() for c in ("vec_id", "label"))
            vectors, codes, bounds = (_matrix(batch[c], t) for c, t in (("vector", "<i4"), ("codes", "<u8"), ("bounds", "<f8")))
            for rows in (slice(i, i + TILE[1]) for i in range(0, len(ids), TILE[1])):
                for start in range(0, len(anchors.ids), TILE[0]):
                    some = slice(start, start + TILE[0])
                    low, high = anchors.intervals(some, codes[rows], bounds[rows])
                    fits = ((anchors.labels[some, None] == labels[rows]) == same_label) & (anchors.ids[some, None] != ids[rows])
                    floor = reach[some].min(axis=1)
                    if start not in best and width == 1 and low.shape[1] >= k:
                        # As many as k products reach the k-th greatest lower bound.
                        floor = np.maximum(floor, np.partition(np.where(fits & (high <= most[some]), low, -np.inf), -k, axis=1)[:, -k])
                    a, r = np.nonzero(fits & (high >= floor[:, None]) & (low <= most[some].max(axis=1)[:, None]))
                    scores = np.einsum("ij,ij->i", anchors.vectors[some][a], vectors[rows][r].astype(np.int64))
                    found = [best.get(start, (np.empty(0, np.int64),) * 3)]
                    for n in range(width):
                        inside = (scores >= reach[some][a, n]) & (scores <= most[some][a, n])
                        found.append((a[inside] * width + n, scores[inside], ids[rows][r[inside]]))
                    slots, scores, partners = (np.concatenate(x) for x in zip(*found))
                    kept = _first(slots, scores, partners, k)
                    slots, scores, partners = best[start] = slots[kept], scores[kept], partners[kept]
                    last = np.flatnonzero(slots[k - 1:] == slots[:len(slots) - k + 1]) + k - 1  # k-th of their slots
                    reach[some].reshape(-1)[slots[last]] = scores[last]
        for start, (slots, scores, partners) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (slots + start * width, scores, partners)], ["slot", "score", "vec_id"])

    first = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    found = index.select("vec_id", "label", "vector", "codes", "bounds").mapInArrow(search, "slot long, score long, vec_id long")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def _read_anchors(rows: DataFrame) -> Anchors:
    table = rows.select("vec_id", "label", "vector").toArrow()
    vectors = _matrix(table["vector"], "<i4").astype(np.int64) if len(table) else np.zeros((0, 64), np.int64)
    return Anchors(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                        share: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of the rows (vec_id, embedding, label) where ``anchor`` is true.

    An anchor's positives are its ``positives`` nearest rows of the same label. For each, the
    ``negatives`` nearest rows of other labels are returned whose score lies between the two
    percentages ``share`` of the positive's. Scores are inner products of vectors of whole
    numbers. Shorter vectors are filled up with 0; with repeated ids, each row counts. Anchors
    are taken in passes of bounded size, so what an executor is sent doesn't grow with the table.
    """
    spark = vectors.sparkSession
    index = code_vectors(vectors, anchor)
    chosen = index.where("anchor")
    passes = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))
    path = fresh_work_path(spark, "hard-negatives")
    for turn in range(passes):
        anchors = _read_anchors(chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn))
        any_score = np.full((len(anchors.ids), 1), np.iinfo(np.int64).max)
        near = best_partners(index, anchors, -any_score, any_score, positives, True).toPandas()
        place = near["slot"].to_numpy(np.int64), near["rank"].to_numpy(np.int64) - 1
        pairs = np.zeros((2, len(anchors.ids), positives), np.int64)
        pairs[0][place], pairs[1][place] = near["vec_id"], near["score"]
        least, most = np.repeat(any_score, positives, axis=1), np.repeat(-any_score, positives, axis=1)  # no score at all
        least[place], most[place] = -(-pairs[1][place] * share[0] // 100), pairs[1][place] * share[1] // 100
        slots = spark.createDataFrame(pa.table({"slot": np.arange(least.size), "anchor_id": np.repeat(anchors.ids, positives),
                                                "positive_id": pairs[0].reshape(-1), "positive_score": pairs[1].reshape(-1)}))
        found = best_partners(index, anchors, least, most, negatives, False).join(F.broadcast(slots), "slot")
        found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(NEGATIVES).parquet(path)
