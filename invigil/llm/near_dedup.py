"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

1. Each document's shingle set is reduced to many minima under universal hash functions.
   Documents with equal sets form one node from here on, however many copies there are.
2. Bands of four minima are bucket keys: similar sets share a bucket almost surely (with 32
   bands, a pair at the threshold is missed once in 20 million).
3. In each bucket, members are compared with its smallest and its largest member only, by
   signature first and then by their full sets. Connected components of the links join nearly
   everything that belongs together without ever listing a bucket's pairs.
4. What is left are buckets whose members lie in several components. There, members outside
   the bucket's largest component are compared with every member of another component, so no
   link between components is lost. This happens inside tasks, on blocks of bounded size: parity
   sketches give a lower bound of the difference of two sets, and only pairs within reach become
   rows, which are then confirmed as before. The components of all links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil.llm.components import connected_components
from invigil.llm.stored import stored
from invigil.llm.textblocks import hash_words, mix, text_blocks
from invigil.sources.tables import read_table

#: Words in a shingle, and the least similarity of two linked documents in per cent.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
#: Bands of a signature, and minima in a band.
BANDS, BAND_ROWS = 32, 4
#: Share of equal minima below which a pair isn't similar: over five standard deviations under 0.8.
LEAST_AGREEMENT = 0.6
#: Cells of a parity sketch, and members of a bucket that one block holds on average.
PARITY_CELLS, BLOCK_ROWS = 2048, 1024

_NEXT = np.uint64(0xD6E8FEB86659FD93)
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)[:, None]


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, counts = hash_words(data, ends)
    joined, length = words, len(words)
    for k in range(1, size):
        joined = mix(joined[:max(length - k, 0)] * _NEXT + words[k:])
    start = 0
    for n in counts.tolist():
        if n >= size:
            yield np.unique(joined[start:start + n - size + 1])
        elif n:
            whole = words[start:start + 1]
            for k in range(1, n):
                whole = mix(whole * _NEXT + words[start + k])
            yield whole ^ np.uint64(n)
        else:
            yield np.empty(0, np.uint64)
        start += n


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima of the shingles under universal hash functions."""
    return np.min([(_FACTORS * part + _SHIFTS).min(axis=1) for part in np.split(shingles, range(2048, len(shingles), 2048))], axis=0)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell: whether an odd number of the shingles falls into it.

    Two sketches differ in at most as many cells as their sets differ in shingles.
    """
    cells = np.bincount((shingles % np.uint64(PARITY_CELLS)).astype(np.int64), minlength=PARITY_CELLS)
    return np.packbits((cells & 1).astype(bool))


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            for first, stop, data, ends in text_blocks(batch["text"]):
                sizes, digests, keys, signs, parities = [], [], [], [], []
                for shingles in shingle_sets(data, ends, size):
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    if not len(shingles):
                        keys.append(None)
                        signs.append(None)
                        parities.append(None)
                        continue
                    minima = signature(shingles)
                    key = band
                    for column in minima.reshape(BANDS, BAND_ROWS).T:
                        key = mix(key * _NEXT + column)
                    keys.append(key.view(np.int64))
                    signs.append((minima >> np.uint64(48)).astype(np.uint16).tobytes())
                    parities.append(parity_sketch(shingles).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, stop - first), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(signs, pa.binary()), pa.array(parities, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "bands", "signature", "parity"])
    return sketch


def _full_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, ends in text_blocks(batch["text"]):
                found = [s.view(np.int64) for s in shingle_sets(data, ends, size)]
                yield pa.RecordBatch.from_arrays([batch["node"].slice(first, stop - first), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])
    return sets


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal minima of two signature columns."""
    a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(len(c), -1) for c in (left, right))
    return pa.array((a == b).mean(axis=1) if len(a) else np.empty(0))


def _similar(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar: by size, by signature, then by their full sets."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("signature").alias(f"s_{side}")), side)
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    pairs = pairs.where(F.arrow_udf(_agreement, "double")("s_a", "s_b") >= LEAST_AGREEMENT).select("a", "b", "n_a", "n_b")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _block_pairs(percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("n_shingles")
        node, component, size = (rows[c].to_numpy() for c in ("node", "component", "n_shingles"))
        parity = np.frombuffer(b"".join(rows["parity"].to_pylist()), np.uint64).reshape(len(rows), -1)
        others = np.flatnonzero(rows["role"].to_numpy() != "outside")
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for x in np.flatnonzero(rows["role"].to_numpy() == "outside"):
            near = others[np.searchsorted(size[others], size[x] * percent / 100 - 1e-6):np.searchsorted(size[others], size[x] * 100 / percent + 1e-6)]
            near = near[component[near] != component[x]]
            apart = np.bitwise_count(parity[near] ^ parity[x]).sum(axis=1, dtype=np.int64)
            near = near[(100 + percent) * apart <= (100 - percent) * (size[near] + size[x])]
            left.append(np.full(len(near), node[x]))
            right.append(node[near])
        return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})
    return compare


def _within_reach(placed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket, lie in different components and may be similar.

    ``placed`` has the ``component`` of each bucket's members. A large bucket is cut into blocks
    by a hash; each block of its members outside the main component meets each block of all.
    """
    sizes = placed.groupBy("key", "component").count().groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"), F.max("count").alias("largest"), F.sum("count").alias("count"))
    mixed = sizes.where("largest < count").select(
        "key", "main", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"), F.ceil((F.col("count") - F.col("largest")) / BLOCK_ROWS).alias("outer"))
    members = placed.join(stored(mixed, "mixed-buckets"), "key").join(nodes.select("node", "n_shingles", "parity"), "node")
    columns = ["key", "node", "component", "n_shingles", "parity"]
    block = F.xxhash64("node")
    every = members.select(*columns, F.lit("member").alias("role"), F.pmod(block, "blocks").alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1)).alias("against"))
    outside = members.where("component <> main").select(
        *columns, F.lit("outside").alias("role"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(block, "outer").alias("against"))
    pairs = every.union(outside).groupBy("key", "block", "against").applyInArrow(_block_pairs(percent), "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (its group's smallest doc_id) and ``kept``.

    The document with the smallest id of each group stays. Texts without words are in no
    group. A row without id can join a group, which then drops it; other rows without id stay.
    Rows that repeat an id count as one document.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary, parity binary"),
                      "sketches")
    nodes = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "signature", "parity")]).where("node IS NOT NULL"), "shingle-sets")

    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(keys.join(stored(shared, "buckets"), "key"), "bucket-members")
    candidates = members.select("node").distinct()
    sets = stored(texts.withColumnRenamed("doc_id", "node").join(candidates, "node").dropDuplicates(["node"])
                  .mapInArrow(_full_sets(shingle_words), "node long, shingles array<long>"), "full-sets")

    ends = [members.where(F.col("node") != F.col(end)).select(F.col("node").alias("a"), F.col(end).alias("b")) for end in ("low", "high")]
    links = stored(_similar(ends[0].union(ends[1]).distinct(), nodes, sets, percent), "links")
    groups = stored(connected_components(links), "groups")

    across = _within_reach(members.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")), nodes, percent)
    more = stored(_similar(across, nodes, sets, percent), "links")
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    found = sketches.select("doc_id", "n_shingles", "digest").join(stored(named, "named-groups"), "digest", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component.isNull() | component.eqNullSafe(F.col("doc_id"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id.

    Rows are told apart by a stored key and not by their ids, so rows without id and rows that
    repeat one are judged by their own texts. A row without id stays only if its whole group
    has none. Rows without words all stay.
    """
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed-documents")
    groups = near_duplicates(keyed.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, percent)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(keyed.select("row", "doc.doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row"))["row"].alias("row"))
    return keyed.join(first.select("row"), "row", "left_semi").select("doc.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are similar in their pairs of neighbouring words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
