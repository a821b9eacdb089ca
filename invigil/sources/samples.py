"""The labelled training export: every value stored as text, typed here.

The exporter writes missing values as one of the null tokens, sometimes pads numbers
with white space, writes integer flags as ``1.0`` and now and then leaves unparseable
text. Parsing is a projection of built-in string functions, so it runs inside the scan's
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invigil import schema

# A decimal number, optionally signed, with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The same number with white space allowed around it; group 1 is the number.
PADDED_DECIMAL = r"^\s*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def is_null_token(c: Column, tokens: list[str] = schema.NULL_TOKENS) -> Column:
    return c.isNull() | c.isin(*tokens) if tokens else c.isNull()


def parse_double(c: Column, tokens: list[str] = schema.NULL_TOKENS) -> Column:
    """Text to double: non-decimal text becomes null; edge white space is ignored.

    One anchored regular expression per value, evaluated once: other text leaves an empty
    match, which no number can be read from. No null token is a decimal number, so the
    tokens need no separate test here.
    """
    return F.regexp_extract(c, PADDED_DECIMAL, 1).try_cast("double")


def integral_to_int(d: Column) -> Column:
    """A double with zero fraction, inside the int range, as int; anything else null."""
    ok = (d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647.0))
    return F.when(ok, d.cast("int")).cast("int")


def parse_text(c: Column, tokens: list[str] = schema.NULL_TOKENS) -> Column:
    return F.when(is_null_token(c, tokens), F.lit(None).cast("string")).otherwise(c)


def _typed_columns(tokens: list[str]) -> dict[str, Column]:
    """Typed columns by name; those of whole numbers are still doubles."""
    cols = {"sample_id": F.col("sample_id").cast("bigint").alias("sample_id")}
    for name, kind in [*schema.FEATURE_TYPES, (schema.LABEL, "int")]:
        parser = parse_text if kind == "string" else parse_double
        cols[name] = parser(F.col(name), tokens).alias(name)
    return cols


def _with_ints(parsed: DataFrame) -> DataFrame:
    """Whole numbers as int. In a projection of its own, so that no text is parsed again for each test of its number."""
    ints = [name for name, kind in [*schema.FEATURE_TYPES, (schema.LABEL, "int")] if kind == "int" and name in parsed.columns]
    return parsed.withColumns({name: integral_to_int(F.col(name)) for name in ints})


def typed_samples(raw: DataFrame, tokens: list[str] = schema.NULL_TOKENS) -> DataFrame:
    """Type every feature and the label; one row per input row (repeats kept)."""
    return _with_ints(raw.select(*_typed_columns(tokens).values()))


def typed_records(raw: DataFrame, tokens: list[str] = schema.NULL_TOKENS) -> DataFrame:
    """As ``typed_samples`` for a table where id and label may be missing; further columns stay text, at the end."""
    absent = [c for c in schema.FEATURES if c not in raw.columns]
    if absent:
        raise ValueError(f"missing feature columns: {absent}")
    known = ["sample_id", *schema.FEATURES, schema.LABEL]
    typed, further = _typed_columns(tokens), [f"`{c}`" for c in raw.columns if c not in known]
    return _with_ints(raw.select(*(typed[c] for c in known if c in raw.columns), *further))


def labelled_samples(raw: DataFrame, tokens: list[str] = schema.NULL_TOKENS) -> DataFrame:
    """Typed samples whose label is 0 or 1, one per sample_id (repeated records are identical).

    Repeats are exact copies, so whole-row duplicate removal (a hash aggregate) keeps one.
    """
    typed = typed_samples(raw, tokens)
    return typed.where(F.col(schema.LABEL).isin(0, 1)).distinct()
