"""Best-fit packing of documents into training sequences that mix sources and avoid copies.

A sequence (bin) takes at most one document of each source and of each cluster of copies.
Documents are dealt over independent groups of bounded size by a hash of the id, so a hot
source or cluster is spread evenly. In each group, longest first, a document goes to the
fullest bin that it fits in and that has none of its source or cluster: bins are ordered by
the room left, and the search goes on to the next roomier bin until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil.llm.exact_dedup import normalised
from invigil.sources.tables import read_table

#: Length of a training sequence, in the unit of the documents' lengths.
CAPACITY = 8192
#: Documents that one packing group holds on average.
GROUP_ROWS = 2048

PACKED = "doc_id long, piece int, start long, length long, bin long, place int"


def best_fit(lengths: Iterable[int], sources: Iterable, clusters: Iterable, capacity: int) -> list[int]:
    """Bin of each item, none longer than ``capacity``; equal lengths keep their order."""
    lengths = list(lengths)
    source_bits, cluster_bits = ([1 << int(c) for c in pd.factorize(np.asarray(keys, dtype=object), use_na_sentinel=False)[0]]
                                 for keys in (list(sources), list(clusters)))
    room: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[list[int]] = []  # bitmaps of each bin's sources and clusters
    out = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        source, cluster = source_bits[item], cluster_bits[item]
        at = bisect_left(room, (lengths[item], -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append([0, 0])
        held[chosen][0] |= source
        held[chosen][1] |= cluster
        out[item] = chosen
        insort(room, (left - lengths[item], chosen))
    return out


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows (doc_id, length, source, cluster) into bins of ``capacity``.

    Returns one row for each piece of a document: ``piece``, its ``start`` and ``length`` in
    the document, its ``bin`` and its ``place`` (order) there. A longer document first fills
    bins of its own; its remainder is packed with the others. A document of length 0 or null
    has one empty piece. Null sources, and null clusters, count as one value each. Repeated
    rows are packed each.
    """
    groups = max(1, -(-items.count() // GROUP_ROWS))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "length"], kind="stable")
        length = rows["length"].to_numpy(np.int64)
        whole = np.where(length > 0, (length - 1) // capacity, 0)  # bins that the document fills alone
        rest = length - whole * capacity
        bins = np.array(best_fit(rest.tolist(), rows["source"], rows["cluster"], capacity), dtype=np.int64)
        row = np.repeat(np.arange(len(rows)), whole + 1)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(whole + 1) - whole - 1, whole + 1)
        last = piece == whole[row]
        packed = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row], "piece": piece, "start": piece * capacity,
                               "length": np.where(last, rest[row], capacity)})
        own = bins.max(initial=-1) + np.cumsum(~last)
        packed["bin"] = (key[0] << 40) + np.where(last, bins[row], own)
        packed["place"] = packed.groupby("bin").cumcount()
        return packed

    group = F.pmod(F.xxhash64("doc_id", "length"), F.lit(groups)).alias("group")
    ready = items.select("doc_id", F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("length"),
                         F.col("source").cast("string").alias("source"), F.col("cluster").cast("string").alias("cluster"))
    return ready.withColumn("group", group).groupBy("group").applyInPandas(pack_group, PACKED)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents by their UTF-8 length, equal texts (but for white space) being copies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return pack(docs.select("doc_id", F.octet_length(text).alias("length"), "source",
                            F.xxhash64(normalised(text)).alias("cluster")), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
