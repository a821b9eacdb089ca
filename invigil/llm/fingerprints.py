"""Document fingerprints that tell which passages two versions differ in.

A fingerprint is an invertible Bloom lookup table: the digest of every passage is added to
three cells, each of which holds a count and the exclusive-or of its digests. Subtracting two
documents' tables leaves only the passages they don't share. Cells left with a single digest
give it away; removing it from its other cells uncovers the next, until all are recovered. If
that gets stuck, larger tables with other places are tried.

Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What texts are cut into first: words, or parts of long ones, with the white space after them.
TOKEN = r"[^ \t\n]{1,12}[ \t\n]*+|[ \t\n]++"
#: In texts of less than twice as many characters, every token is marked.
MARK_CHARS = 64
#: Cells in each of the three parts of a fingerprint.
WIDTH = 8
#: When a table is too small, cells in each part for each digest of the two texts, tried in turn.
RETRY_WIDTHS = (0.6, 1, 2, 4, 8, 16, 32)
#: Rounds of recovery in one table.
ROUNDS = 8

_CHECK = 0xFFFFFF  # low bits of a digest that check the others, so a mixed cell shows as one


def _checked(hashed: Column) -> Column:
    high = hashed.bitwiseAND(F.lit(~_CHECK))
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(_CHECK)))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def passage_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's passages; null and empty texts have none.

    A passage ends where a marked token occurs for the first time. Which tokens are marked
    follows from their hashes, so an edit only changes the passages around it. The share that is
    marked halves each time that texts get twice as long, so long texts have long passages.
    """
    def marked(tokens: Column, mask: Column) -> Column:
        return F.array_distinct(F.filter(tokens, lambda t: F.xxhash64(t).bitwiseAND(mask) == 0))

    def between(tokens: Column, ends: Column) -> Column:
        return F.array_distinct(F.transform(ends, lambda end, i: _bound(
            F.when(i == 0, 0).otherwise(F.get(ends, i - 1)), lambda start: _checked(F.xxhash64(F.slice(tokens, start + 1, end - start))))))

    def cut(tokens: Column) -> Column:
        share = F.floor(F.log2(F.greatest(F.char_length(text) / MARK_CHARS, F.lit(1)))).cast("int")
        ends = F.transform(_bound(F.pow(F.lit(2), share).cast("long") - 1, lambda mask: marked(tokens, mask)), lambda t: F.array_position(tokens, t).cast("int"))
        return _bound(F.array_sort(F.array_union(ends, F.array(F.size(tokens)))), lambda found: between(tokens, found))

    digests = _bound(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), cut)
    return F.when(F.char_length(text) > 0, digests).otherwise(F.array().cast("array<bigint>"))


def _cell(n: Column, digest: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.alias("digest"))


def _placed(cell: Column, width: Column, salt: Column) -> Column:
    """A cell's content with its place in each part of a table."""
    places = _bound(F.xxhash64(cell["digest"], salt), lambda h: F.array(*(
        (F.shiftrightunsigned(h, 21 * p).bitwiseAND(F.lit(0x1FFFFF)) % width).cast("int") for p in range(3))))
    return F.struct(cell["n"].alias("n"), cell["digest"].alias("digest"), places.alias("places"))


def _add(table: Column, items: Column, width: Column, salt: Column, sign: int) -> Column:
    """``table``, an array of cells for each part, after ``items`` have been added to or taken out of their places."""
    place = F.transform(items, lambda c: _placed(c, width, salt))
    return _bound(place, lambda placed: F.transform(table, lambda part, p: F.transform(part, lambda cell, i: F.aggregate(
        F.filter(placed, lambda c: F.get(c["places"], p) == i), cell,
        lambda s, c: _cell(s["n"] + sign * c["n"], s["digest"].bitwiseXOR(c["digest"]))))))


def cells(digests: Column, width: Column | None = None, salt: Column | None = None) -> Column:
    """The table of ``digests``: three parts of ``width`` cells."""
    width, salt = F.lit(WIDTH) if width is None else width, F.lit(0) if salt is None else salt
    empty = F.array_repeat(F.array_repeat(_cell(F.lit(0), F.lit(0).cast("long")), width), 3)
    return _add(empty, F.transform(digests, lambda d: _cell(F.lit(1), d)), width, salt, 1)


def recover(left: Column, right: Column, width: Column | None = None, salt: Column | None = None) -> Column:
    """Digests that only one of two tables holds, or null if the tables are too small to tell."""
    width, salt = F.lit(WIDTH) if width is None else width, F.lit(0) if salt is None else salt
    subtracted = F.zip_with(left, right, lambda a, b: F.zip_with(a, b, lambda c, d: _cell(c["n"] - d["n"], c["digest"].bitwiseXOR(d["digest"]))))
    state = F.struct(subtracted.alias("table"), F.array().cast("array<bigint>").alias("found"))

    def peel(s: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(F.flatten(s["table"]), lambda c: (F.abs(c["n"]) == 1) & (_checked(c["digest"]) == c["digest"])))
        return _bound(single, lambda one: F.when(F.size(one) == 0, s).otherwise(F.struct(
            _add(s["table"], one, width, salt, -1).alias("table"), F.concat(s["found"], F.transform(one, lambda c: c["digest"])).alias("found"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, peel,
                       lambda s: F.when(F.forall(F.flatten(s["table"]), lambda c: (c["n"] == 0) & (c["digest"] == 0)), s["found"]))


def differing_digests(left: Column, right: Column, left_table: Column, right_table: Column) -> Column:
    """Digests of the passages that only one of two documents has.

    ``left`` and ``right`` are their digests, from which larger tables are built where the
    fingerprints ``left_table`` and ``right_table`` don't suffice. The last tables are so large
    that getting stuck in all of them, which would give null, isn't expected in any corpus.
    """
    def larger(found: Column, share: Column) -> Column:
        width = F.ceil((F.size(left) + F.size(right)) * share).cast("int") + 2
        return F.coalesce(found, _bound(width, lambda w: recover(cells(left, w, w), cells(right, w, w), w, w)))

    return F.aggregate(F.array(*map(F.lit, RETRY_WIDTHS)), recover(left_table, right_table), larger)


def likeness(left: Column, right: Column, differing: Column) -> Column:
    """Shared share of two documents' passages, 0 to 1; two documents without any are alike."""
    both = F.size(left) + F.size(right)
    return _bound(F.size(differing), lambda n: F.when(both == 0, 1.0).otherwise((both - n) / (both + n)))


def fingerprint_text(table: Column) -> Column:
    """A fingerprint as text: count and digest of each cell in hexadecimal."""
    return F.array_join(F.transform(F.flatten(table), lambda c: F.concat(F.hex(c["n"]), F.lit("."), F.lower(F.hex(c["digest"])))), ":")
