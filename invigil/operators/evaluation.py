"""Classifier evaluation as aggregations: confusion matrix, headline metrics, exact AUC, reports.

Input rows carry a split name, the true label (0/1), the predicted class and a score.
Everything is grouped by split, so the work spreads over the cluster and only a few
numbers per split come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invigil.functions.running import in_value_ranges, range_totals, running_counts

METRIC_ORDER = ["Accuracy", "Precision", "Recall", "F1-Score", "AUC-ROC"]


def _ratio(num: Column, den: Column) -> Column:
    """num/den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, split: str = "split", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per split: tp, fp, fn, tn and n in one grouped aggregate."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(split).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, split: str = "split", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row per split and (actual, predicted) cell, zero cells included."""
    c = confusion_counts(df, split, label, prediction)
    cells = F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count"))))
    return c.select(F.col(split).alias("split"), cells.alias("cell")).select(
        "split", F.col("cell.actual").cast("int").alias("actual"),
        F.col("cell.predicted").cast("int").alias("predicted"),
        F.col("cell.count").cast("bigint").alias("count"))


def metrics_from_counts(c: DataFrame, split: str = "split") -> DataFrame:
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return c.select(
        F.col(split).alias("split"),
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"))


def classification_metrics(df: DataFrame, split: str = "split", label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Per split: accuracy, precision, recall, F1 of class 1; a zero denominator gives 0."""
    return metrics_from_counts(confusion_counts(df, split, label, prediction))


def exact_auc(df: DataFrame, split: str = "split", label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per split: the share of (positive, negative) pairs ordered right, ties half.

    Rows are first counted per (split, score), so ties collapse. Each distinct score needs the
    number of negatives with a lower score: a running count over ranges of scores of about equal
    size, however crowded the scores are. Null when a split lacks either class.
    """
    by_score = (df.select(F.col(split).alias("split"), F.col(score).cast("double").alias("s"), F.col(label).alias("y"))
                .where(F.col("s").isNotNull())
                .groupBy("split", "s")
                .agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")))
    placed = in_value_ranges(by_score, "split", "s")
    counted = running_counts(placed, range_totals(placed, "split", ["neg"]), "split", "s", ["neg"])
    agg = counted.groupBy("split").agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") / 2.0)).alias("good"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None)).otherwise(
        F.col("good") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select("split", auc.cast("double").alias("auc"),
                      F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          names: tuple[str, str] = ("Legitimate", "Fraud")) -> DataFrame:
    """Per-class precision/recall/F1/support, then accuracy, macro and weighted averages."""
    c = confusion_counts(df.withColumn("_all", F.lit("all")), "_all", label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = (tp + fn), (tn + fp)
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    weighted = lambda a, b: _ratio(a * s0 + b * s1, n)
    rows = F.array(
        row(names[0], p0, r0, f1_0, s0),
        row(names[1], p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n))
    return c.select(F.inline(rows))


def metrics_table(metrics: DataFrame, auc: DataFrame,
                  splits: tuple[str, str, str] = ("Train", "Test", "Validation")) -> DataFrame:
    """Five headline metrics by split (Metric, Train, Test, Validation); Train keeps only Accuracy."""
    joined = metrics.join(auc.select("split", "auc"), "split", "left")
    long = joined.select("split", F.inline(F.array(
        F.struct(F.lit(0).alias("i"), F.col("accuracy").alias("v")),
        F.struct(F.lit(1).alias("i"), F.col("precision").alias("v")),
        F.struct(F.lit(2).alias("i"), F.col("recall").alias("v")),
        F.struct(F.lit(3).alias("i"), F.col("f1").alias("v")),
        F.struct(F.lit(4).alias("i"), F.col("auc").alias("v")))))
    long = long.where((F.col("split") != splits[0]) | (F.col("i") == 0))
    wide = long.groupBy("i").pivot("split", list(splits)).agg(F.first("v"))
    names = F.element_at(F.array(*[F.lit(m) for m in METRIC_ORDER]), F.col("i") + 1)
    all_rows = long.sparkSession.range(len(METRIC_ORDER)).select(F.col("id").cast("int").alias("i"))
    return (all_rows.join(wide, "i", "left")
            .select(names.alias("Metric"), *[F.col(s).cast("double").alias(s) for s in splits], "i")
            .orderBy("i").drop("i"))
