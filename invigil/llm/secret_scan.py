"""Secrets in whole texts: assigned passwords and keys, access key ids, long hex strings, checked tokens.

One automaton finds every keyword of a text in a single pass. Only where it hits, an expression
anchored there decides what the secret is and how far it reaches, so ordinary prose costs no
more than that pass. Any string of hex digits begins with four of them, so these are keywords
too. Tokens that embed a checksum of themselves count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil.sources.tables import read_table

#: Kinds of secrets found by their form alone, in the order that ranks equal starts.
FORM_KINDS = ("assign", "access", "hex")
KINDS = (*FORM_KINDS, "checked")
SPANS = "array<struct<kind:string,start:long,end:long>>"

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]+")
# Tokens of code and package hosts: thirty random characters, then their CRC-32 in base 62.
_CHECKED = re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "hex": tuple(map("".join, product("0123456789abcdef", repeat=4))),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}


def checksum(random: str) -> str:
    """The six characters that end a token whose random part is ``random``."""
    value, digits = zlib.crc32(random.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


#: For each kind, the expression that is tried at a keyword and what a match must fulfil.
_RULES: tuple[tuple[re.Pattern, Callable[[re.Match], bool]], ...] = (
    (_ASSIGN, lambda m: m.end() - m.start(1) >= 8),
    (_ACCESS, lambda m: m.end() - m.start() >= 16),
    (_HEX, lambda m: m.end() - m.start() >= 32),
    (_CHECKED, lambda m: checksum(m[1]) == m[2]),
)


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (len(word) - 1, KINDS.index(kind)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Secrets of a text as (start, end, index in ``KINDS``), in this order; offsets count code points.

    Matches of one kind don't overlap: as in a search from the left, one that is too short to
    be a secret still takes its characters. A null text has none.
    """
    if not text:
        return []
    # Lower case finds keywords of any case. Only this letter would change a text's length.
    folded = text.replace("İ", "I").lower()
    free = [0] * len(KINDS)  # where the next match of each kind may start
    found = []
    for last, (before, kind) in _keywords().iter(folded):
        start = last - before
        if start < free[kind]:
            continue
        pattern, holds = _RULES[kind]
        match = pattern.match(text, start)
        if match:
            free[kind] = match.end()
            if holds(match):
                found.append((start, match.end(), kind))
    found.sort(key=lambda s: (s[0], s[2]))
    return found


def secret_spans(text: Column) -> Column:
    """The secrets of each text as an array of (kind, start, end), ordered by start, then kind."""

    def scan(texts: pa.Array) -> pa.Array:
        found = [find_secrets(t) for t in texts.to_pylist()]
        flat = np.array([s for spans in found for s in spans], dtype=np.int64).reshape(-1, 3)
        kinds = pa.array(KINDS).take(pa.array(flat[:, 2]))
        spans = pa.StructArray.from_arrays([kinds, pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), spans)

    return F.arrow_udf(scan, SPANS)(text)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with ``mask`` in place of every secret; overlapping ones are covered by one mask."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(s: Column, span: Column) -> Column:
        between = F.substring(text, (s["at"] + 1).cast("int"), F.greatest(span["start"] - s["at"], F.lit(0)).cast("int"))
        done = F.when(span["start"] >= s["at"], F.concat(s["done"], between, F.lit(mask))).otherwise(s["done"])
        return F.struct(done.alias("done"), F.greatest(s["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, secrets of each form, a digest of those, and all spans as text."""
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in FORM_KINDS),
                        F.sha2(_listed(of(*FORM_KINDS)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return count_secrets(read_table(spark, data_dir, "documents"))
