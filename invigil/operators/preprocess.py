"""Feature preprocessing as a Spark ML estimator: encode categories, impute, standardise.

Fitting makes two passes over the data. The first finds each categorical column's sorted
vocabulary and each numeric column's median; the second, over the filled values, finds
means and population standard deviations. The fitted state is a handful of numbers per
column; applying it is a single projection of literals, so scoring never shuffles.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invigil import schema
from invigil.functions.running import in_value_ranges, range_totals, running_counts

UNKNOWN = "Unknown"


def long_form(df: DataFrame, cols: list[str], value_type: str = "double") -> DataFrame:
    """(column, value) rows for the given columns, nulls and NaN dropped."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols]))
    out = df.select(pairs.alias("kv")).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    if value_type == "double":
        out = out.where(~F.isnan("value"))
    return out


def null_nan(c: Column) -> Column:
    """NaN counts as missing."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def feature_roles(df: DataFrame, target: str | None = "label",
                  categorical: list[str] | None = None) -> tuple[list[str], list[str]]:
    """Split a table's columns into (categorical, numeric) features by name and type.

    The target column is left out; numeric features are the columns of a numeric type,
    categorical ones the listed names that are present.
    """
    categorical = categorical if categorical is not None else schema.CATEGORICAL
    cats = [c for c in categorical if c in df.columns and c != target]
    nums = [f.name for f in df.schema.fields
            if f.name != target and f.name not in cats and isinstance(f.dataType, T.NumericType)]
    return cats, nums


def category_vocabulary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, value, code) with nulls as 'Unknown', values in code-point order from 0.

    Spark orders strings by their UTF-8 bytes, which is code-point order, so upper case
    sorts before lower case. Distinct values are found with a distributed aggregate; only
    the vocabulary itself is numbered.
    """
    cols = cols or schema.CATEGORICAL
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias("value"))
        for c in cols]))
    distinct = df.select(pairs.alias("kv")).select("kv.column", "kv.value").distinct()
    code = F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    return distinct.select("column", "value", code.cast("int").alias("code"))


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, median) over non-null, non-NaN values; an even count averages the middle pair.

    Values are counted and dealt over ranges. The ranges' totals tell which of them holds a
    column's middle ranks, and only there are values counted up in order.
    """
    counts = long_form(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = in_value_ranges(counts, "column", "value")
    lo, hi = F.floor((F.col("n_all") + 1) / 2), F.floor(F.col("n_all") / 2) + 1
    middle = range_totals(placed, "column", ["n"]).where((F.col("n_before") < hi) & (F.col("n_before") + F.col("n_own") >= lo))
    picked = running_counts(placed, middle, "column", "value", ["n"]).groupBy("column").agg(
        F.min(F.when(F.col("n_upto") >= lo, F.col("value"))).alias("lo_value"),
        F.min(F.when(F.col("n_upto") >= hi, F.col("value"))).alias("hi_value"))
    found = picked.select("column", ((F.col("lo_value") + F.col("hi_value")) / 2).alias("median"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(found, "column", "left")


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """(column, median) from mergeable quantile sketches: rank error at most n/accuracy.

    Each task sketches its split and sketches merge, so memory stays bounded whatever the
    row count. The result is always one of the column's values.
    """
    found = long_form(df, cols).groupBy("column").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(found, "column", "left")


def encode_expr(c: Column, vocabulary: list[str]) -> Column:
    """Code of a value in a sorted vocabulary; null is 'Unknown'; unseen values get 0."""
    if not vocabulary:
        return F.lit(0)
    pairs = []
    for i, v in enumerate(vocabulary):
        pairs.extend([F.lit(v), F.lit(i)])
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, F.coalesce(c.cast("string"), F.lit(UNKNOWN))), F.lit(0))


def filled_expr(name: str, state: dict) -> Column:
    """The value of a feature after encoding (categorical) or median filling (numeric)."""
    if name in state["categories"]:
        return encode_expr(F.col(name), state["categories"][name]).cast("double")
    median = state["medians"].get(name)
    v = null_nan(F.col(name).cast("double"))
    return F.coalesce(v, F.lit(median).cast("double")) if median is not None else v


class _PreprocessorParams(Params):
    featureCols = Param(Params._dummy(), "featureCols", "features in training order",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical features",
                            typeConverter=TypeConverters.toListString)
    medianMethod = Param(Params._dummy(), "medianMethod", "'exact' or 'approx'",
                         typeConverter=TypeConverters.toString)
    missing = Param(Params._dummy(), "missing",
                    "'error' raises on an absent feature column; 'zero' gives 0 after scaling",
                    typeConverter=TypeConverters.toString)
    outputSuffix = Param(Params._dummy(), "outputSuffix",
                         "suffix of the output columns; empty replaces the features in place",
                         typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featureCols=list(schema.FEATURES), categoricalCols=list(schema.CATEGORICAL),
                         medianMethod="exact", missing="error", outputSuffix="")


class FeaturePreprocessor(Estimator, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of the preprocessing state (vocabularies, medians, means, scales)."""

    @keyword_only
    def __init__(self, *, featureCols=None, categoricalCols=None, medianMethod=None, missing=None,
                 outputSuffix=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "FeaturePreprocessorModel":
        state = fit_state(dataset, self.getOrDefault("featureCols"),
                          self.getOrDefault("categoricalCols"),
                          self.getOrDefault("medianMethod"))
        model = FeaturePreprocessorModel(state=json.dumps(state),
                                         missing=self.getOrDefault("missing"),
                                         outputSuffix=self.getOrDefault("outputSuffix"))
        return model


class FeaturePreprocessorModel(Model, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preprocessing; transform replaces each feature with its standardised double."""

    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, missing=None, outputSuffix=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def fitted_state(self) -> dict:
        if not self.isSet("state"):
            raise RuntimeError("the preprocessor has not been fitted")
        return json.loads(self.getOrDefault("state"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.fitted_state()
        features = state["features"]
        missing = [c for c in features if c not in dataset.columns]
        if missing and self.getOrDefault("missing") != "zero":
            raise ValueError(f"missing feature columns: {missing}")
        suffix = self.getOrDefault("outputSuffix")
        out = []
        for name in features:
            if name in missing:
                out.append(F.lit(0.0).alias(name + suffix))
                continue
            scaled = (filled_expr(name, state) - F.lit(state["means"][name])) / F.lit(state["scales"][name])
            out.append(scaled.cast("double").alias(name + suffix))
        replaced = {name + suffix for name in features}
        others = [F.col(c) for c in dataset.columns if c not in replaced]
        return dataset.select(*others, *out)

    def output_columns(self) -> list[str]:
        return [n + self.getOrDefault("outputSuffix") for n in self.fitted_state()["features"]]

    def state_table(self):
        """One row per feature: kind, classes, median, mean, scale (as the state stores them)."""
        state = self.fitted_state()
        rows = []
        for i, name in enumerate(state["features"], start=1):
            cat = name in state["categories"]
            rows.append((name, i, "categorical" if cat else "numeric",
                         state["categories"].get(name) if cat else None,
                         None if cat else state["medians"].get(name),
                         state["means"][name], state["scales"][name]))
        return rows


def fit_state(df: DataFrame, features: list[str], categorical: list[str], median_method: str = "exact") -> dict:
    """Fit vocabularies, medians, means and scales; all-null numeric columns are an error.

    The fit makes three passes (vocabularies, medians, moments); an input that is not
    already cached is kept in memory (spilling to disk) for their duration.
    """
    cached = df.storageLevel.useMemory or df.storageLevel.useDisk
    if not cached:
        df = df.select(*features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_state(df, features, categorical, median_method)
    finally:
        if not cached:
            df.unpersist()


def _fit_state(df: DataFrame, features: list[str], categorical: list[str], median_method: str) -> dict:
    numeric = [c for c in features if c not in categorical]
    cats = [c for c in features if c in categorical]
    vocab_rows = category_vocabulary(df, cats).collect() if cats else []
    categories = {c: [] for c in cats}
    for r in sorted(vocab_rows, key=lambda r: (r["column"], r["code"])):
        categories[r["column"]].append(r["value"])
    medians = {}
    if numeric:
        med_df = exact_medians(df, numeric) if median_method == "exact" else approx_medians(df, numeric)
        medians = {r["column"]: r["median"] for r in med_df.collect()}
    empty = [c for c in numeric if medians.get(c) is None]
    if empty:
        raise ValueError(f"numeric columns without any value: {empty}")
    state = {"features": list(features), "categories": categories, "medians": medians}
    filled = df.select(*[filled_expr(c, {**state, "means": {}, "scales": {}}).alias(c) for c in features])
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    moments = filled.agg(*aggs).first()
    state["means"] = {c: moments[f"{c}__mean"] for c in features}
    state["stds"] = {c: moments[f"{c}__std"] for c in features}
    state["scales"] = {
        c: 1.0 if moments[f"{c}__min"] == moments[f"{c}__max"] or not moments[f"{c}__std"]
        else moments[f"{c}__std"] for c in features}
    return state
