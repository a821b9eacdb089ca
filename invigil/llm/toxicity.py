"""Toxicity scores from two class-conditional language models with shared backoff.

One model describes toxic documents and one ordinary documents. Each word's probability
under a class comes from the number of that class's documents that hold it, with Kneser-Ney
style absolute discounting: what a class has beyond the counts shared by both classes is
discounted by a noise margin, and the discounted mass goes back to the shared counts. A rare
word therefore gets the same probability under both models, unless the words that begin with
the same letters tell the classes apart; those counts are its backoff.

A document's evidence is its length-normalised log-likelihood ratio and the ratio of its
strongest single expression, so that one insult in a long text still counts. A logistic
curve turns both into a score from 0 to 1. It is fitted on the training documents with
each document's own counts left out.

Texts are never shuffled: counting emits one row per term and batch, scoring is a projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil.llm.textblocks import span_hasher, text_blocks, word_spans
from invigil.sources.tables import read_table

#: Labelled documents that the models learn from, at most; a hash of the id picks them.
MAX_LABELLED = 20_000
#: Leading bytes of a word that its backoff count is about.
LEADING_BYTES = 5
#: Standard deviations that a class count may differ from the shared one by chance.
NOISE_MARGIN = 3.5
#: Weight of the shared counts, in documents.
SHARED_WEIGHT = 2.0
#: Documents score from 0 to 1; those at or above this are called toxic.
TOXIC_FROM = 0.3

_LEADING = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class ToxicityModel:
    """Document counts per term (a word or its leading letters) and the score's curve."""

    terms: np.ndarray
    toxic: np.ndarray
    ordinary: np.ndarray
    toxic_docs: int
    ordinary_docs: int
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def ratios(self, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
        """Log-likelihood ratios, toxic against ordinary, of terms with these document counts."""
        share = self.toxic_docs / max(self.toxic_docs + self.ordinary_docs, 1)
        both = (toxic + ordinary).astype(float)
        shared = both * share
        beyond = toxic - shared
        margin = NOISE_MARGIN * np.sqrt(shared * (1 - share) + 0.25)
        kept = np.clip(shared + np.sign(beyond) * np.maximum(np.abs(beyond) - margin, 0), 0, both)
        k = SHARED_WEIGHT
        return (np.log((kept + k * share) / (shared + k * share))
                - np.log((both - kept + k * (1 - share)) / (both - shared + k * (1 - share))))

    def evidence(self, data: np.ndarray, ends: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Per text: mean log-likelihood ratio of its words, and that of its strongest word.

        ``own`` holds the class of training texts, whose own count is then left out.
        """
        words, leading, counts = _terms(data, ends)
        if not len(self.terms) or not len(words):
            return np.zeros(len(ends)), np.zeros(len(ends))
        classes = None if own is None else np.repeat(own, counts)
        ratio = self._ratio_of(words, classes)
        ratio = np.where(ratio != 0, ratio, self._ratio_of(leading, classes))
        sums = np.concatenate([[0.0], np.cumsum(ratio)])
        stops = np.cumsum(counts)
        mean = (sums[stops] - sums[stops - counts]) / np.maximum(counts, 1)
        top = np.zeros(len(ends))
        full = counts > 0
        top[full] = np.maximum.reduceat(ratio, (stops - counts)[full])
        return mean, np.maximum(top, 0)

    def _ratio_of(self, terms: np.ndarray, classes: np.ndarray | None) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        if classes is None:
            table = self.ratios(self.toxic, self.ordinary)
            return np.where(known, table[at], 0.0)
        less = [self.ratios(np.maximum(self.toxic - (c == 1), 0), np.maximum(self.ordinary - (c == 0), 0)) for c in (0, 1)]
        return np.where(known, np.where(classes == 1, less[1][at], less[0][at]), 0.0)

    def score(self, mean: np.ndarray, top: np.ndarray) -> np.ndarray:
        a, b, c = self.curve
        return 1 / (1 + np.exp(-np.clip(a + b * top + c * _spread(mean), -30, 30)))


def _spread(mean: np.ndarray) -> np.ndarray:
    """Mean ratios of a few hundredths matter as much as large ones: use their signed root."""
    return np.sign(mean) * np.sqrt(np.abs(mean))


def _terms(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, stops, counts = word_spans(data, ends)
    hashed = span_hasher(data)
    return hashed(starts, stops), hashed(starts, np.minimum(stops, starts + LEADING_BYTES)) ^ _LEADING, counts


def held_out(doc_id: Column) -> Column:
    """Documents that the models never learn from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Training rows (text, toxic): labelled, not held out, at most about ``max_labelled`` of them.

    Documents with several labels count as toxic if any label says so; null labels are left out.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    n = known.count()
    if n > max_labelled:
        parts = 1 << 20
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < int(parts * max_labelled / n))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (text, toxic 0/1).

    Without rows of both classes the model knows no terms and gives every text one low score.
    """
    counts = (labelled.mapInArrow(_count_terms, "term long, toxic long, ordinary long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    sizes = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic_docs, ordinary_docs = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    nothing = ToxicityModel(*(np.empty(0, t) for t in (np.uint64, np.int64, np.int64)), toxic_docs, ordinary_docs)
    if not toxic_docs or not ordinary_docs:
        return nothing
    share = toxic_docs / (toxic_docs + ordinary_docs)
    shared = (F.col("toxic") + F.col("ordinary")) * share
    # Only terms that may tell the classes apart leave Spark.
    telling = counts.where(F.abs(F.col("toxic") - shared) + 1 > NOISE_MARGIN * F.sqrt(shared * (1 - share) + 0.25))
    rows = telling.toArrow()
    terms = rows["term"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(terms)
    model = replace(nothing, terms=terms[order], toxic=rows["toxic"].to_numpy()[order], ordinary=rows["ordinary"].to_numpy()[order])

    spread = labelled.sparkSession.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["toxic"].to_numpy(zero_copy_only=False)
            for a, b, data, ends in text_blocks(batch["text"]):
                mean, top = spread.value.evidence(data, ends, own[a:b])
                yield pa.RecordBatch.from_arrays([pa.array(own[a:b], pa.int32()), pa.array(mean), pa.array(top)], ["toxic", "mean", "top"])

    seen = labelled.mapInArrow(evidence, "toxic int, mean double, top double").toArrow()
    columns = [seen[c].to_numpy() for c in ("toxic", "mean", "top")]
    return replace(model, curve=_fit_curve(*columns))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch: every term with its number of toxic and ordinary documents."""
    for batch in batches:
        own = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        for a, b, data, ends in text_blocks(batch["text"], 1 << 22):
            words, leading, counts = _terms(data, ends)
            doc = np.tile(np.repeat(np.arange(b - a), counts), 2)
            terms, index = np.unique(np.concatenate([words, leading]), return_inverse=True)
            if not len(terms):
                continue
            pairs = np.unique(index * np.int64(b - a) + doc)
            term, toxic = pairs // (b - a), own[a:b][pairs % (b - a)]
            held = [np.bincount(term[toxic == c], minlength=len(terms)) for c in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (terms.view(np.int64), *held)], ["term", "toxic", "ordinary"])


def _fit_curve(toxic: np.ndarray, mean: np.ndarray, top: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on the two kinds of evidence by Newton steps, with a small ridge."""
    x = np.column_stack([np.ones(len(top)), top, _spread(mean)])
    w, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def toxicity_of(text: Column, spark: SparkSession, model: ToxicityModel) -> Column:
    """Toxicity of a text from 0 to 1, higher where toxic is likelier; null and empty texts get the curve's base value."""
    spread = spark.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        parts = [spread.value.score(*spread.value.evidence(data, ends)) for _, _, data, ends in text_blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return F.arrow_udf(scored, "double")(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; documents held out from training are marked."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", toxicity_of(F.col("text"), spark, model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without the rows whose toxicity is ``toxic_from`` or more; all columns stay, whatever their names."""
    model = fit_toxicity(labelled_documents(docs, labels))
    return docs.where(toxicity_of(F.col("text"), docs.sparkSession, model) < toxic_from)
