"""Prefix trie of conversations: which beginnings they share, and the tokens that sharing saves.

Sorted conversations that begin alike lie next to each other, so a node of the trie is an
interval of them. Each task takes a range of the sorted conversations and notes how many turns
neighbours share. Where a conversation goes beyond what it shares with the one before, its
prefixes are new nodes; a search by bisection over a sparse table of range minima finds how far
each reaches to the right, and how far its parent reaches to the left. What a node sums up over
its members follows from running sums at the interval's ends.

Nodes that reach over the border of a range are found in parts, at most two for each depth and
range, which are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invigil.llm.stored import stored
from invigil.session import ensure_checkpoint_dir

#: Turns that a task holds on average, at 24 bytes each.
TURNS_PER_TASK = 2_000_000

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
#: A node found whole has no ``node``; one that has no ``parent`` knows its parent's smallest member.
_FOUND = ("node string, parent string, part int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends string")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_TURN = 16  # bytes that stand for a turn's role and text


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row (conv_id, turns) for each conversation of a table (conv_id, turn, role, text).

    ``turns`` lists a digest of role and text and the text's UTF-8 bytes, ordered by turn, null
    first; texts themselves are not moved. Null roles and texts count as empty. Turns of equal
    number are ordered by role, then digest. Rows without conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.char_length(role), role, text))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    listed = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes"))).alias("turns"))


def _sorted(conversations: DataFrame) -> DataFrame:
    """Conversations (part, conv_id, path, bytes) in ranges of tasks, sorted by path: their turns' digests in a row.

    Equal paths are sorted by conv_id, so a range may end between copies of one conversation.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    rows = stored(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.bytes").alias("bytes")), "conversation-paths")
    total = rows.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    ranges = max(int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // (_TURN * TURNS_PER_TASK) + 1)
    rows = rows.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return rows.select(F.spark_partition_id().alias("part"), "conv_id", "path", "bytes").checkpoint()


def shared_at_borders(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each range shares with the last conversation before it and the first after it; -1 if there is none."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.slice(0, 1), batch.slice(batch.num_rows - 1)
        if first:
            yield pa.RecordBatch.from_arrays([first["part"], first["path"], last["path"]], ["part", "first", "last"])

    found = sorted(rows.select("part", "path").mapInArrow(ends, "part int, first binary, last binary").collect())
    shared = [-1]
    for (_, _, a), (_, b, _) in zip(found, found[1:]):
        turns = range(0, min(len(a), len(b)), _TURN)
        shared.append(next((i // _TURN for i in turns if a[i:i + _TURN] != b[i:i + _TURN]), len(turns)))
    return {row[0]: (before, after) for row, before, after in zip(found, shared, [*shared[1:], -1])}


class RangeMinima:
    """Sparse table of the minima of all stretches whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """The farthest position to the right (step 1) or left (-1) of ``start`` with no smaller value than ``least`` between.

        Value i lies between positions i - 1 and i. The distance is found by bisection.
        """
        at, size = start.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            first = at + 1 if step > 0 else at + 1 - (1 << k)
            room = (first >= 1) & (first + (1 << k) <= size)
            at += step * (room & (self.levels[k][np.where(room, first, 0)] >= least)).astype(np.int64) << k
        return at


def _shared_turns(paths: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before; 0 for the first."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(row)) - starts[row]
    shared = np.minimum(sizes, np.concatenate([[0], sizes[:-1]]))
    both = np.flatnonzero(depth < shared[row])
    differ = both[(paths[both] != paths[starts[row[both] - 1] + depth[both]]).any(axis=1)]
    rows, first = np.unique(row[differ], return_index=True)
    shared[rows] = depth[differ[first]]
    return shared


def find_nodes(part: int, ids: np.ndarray, paths: list[bytes], turn_bytes: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """Nodes of a range of sorted conversations; ``before`` and ``after`` as in ``shared_at_borders``."""
    n = len(ids)
    sizes = np.fromiter(map(len, paths), np.int64, n) // _TURN
    starts = np.cumsum(sizes) - sizes
    shared = _shared_turns(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), starts, sizes)
    minima = RangeMinima(shared)

    # Each conversation's prefixes beyond what it shares with the one before; the root belongs to the first.
    lowest = shared + 1
    lowest[0] = 0
    offset = np.cumsum(sizes + 1 - lowest) - (sizes + 1 - lowest)
    left = np.repeat(np.arange(n), sizes + 1 - lowest)
    depth = np.arange(len(left)) - offset[left] + lowest[left]
    right = minima.reach(left, depth, 1)
    owner = minima.reach(left, depth - 1, -1)
    parent = offset[owner] + depth - 1 - lowest[owner]
    parent[0] = -1
    old = (left == 0) & (depth <= before)  # counted in an earlier range
    is_open = old | ((right == n - 1) & (depth <= after))

    # Sums over members and over the nodes below, from running sums.
    sums = np.concatenate([[0], np.cumsum(turn_bytes)])
    upto = lambda row, turns: sums[starts[row] + turns] - sums[starts[row]]
    rows = np.arange(n)
    total = upto(rows, sizes)
    fresh = total - upto(rows, shared)
    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    all_bytes, fresh_bytes, leaves = map(running, (total, fresh, np.append(shared[1:], after) < sizes))
    above = np.maximum(depth - 1, 0)
    members = right - left + 1
    in_members = all_bytes[right + 1] - all_bytes[left] - members * upto(left, above)
    counted_above = np.where(left == 0, np.minimum(np.maximum(above, before), sizes[0]), above)
    in_nodes = fresh_bytes[right + 1] - fresh_bytes[left + 1] + total[left] - upto(left, counted_above)
    smallest = RangeMinima(ids).of(left, right)

    # Conversations that end at a node follow each other, in the order of their ids.
    begins = np.flatnonzero(np.append(True, (shared[1:] < sizes[1:]) | (sizes[:-1] < sizes[1:])))
    ends: list[str | None] = [""] * len(left)
    for at, first, last in zip((offset + sizes - lowest)[begins].tolist(), begins, [*begins[1:], n]):
        ends[at] = ",".join(map(str, ids[first:last].tolist()))
    ends = [e if o else hashlib.sha256(e.encode()).hexdigest() for e, o in zip(ends, is_open.tolist())]

    # Names by which parts of the same node meet: digests of the path so far.
    names: list[str | None] = [None] * len(left)
    for row, mine in ((0, np.flatnonzero(old)), (n - 1, np.flatnonzero(is_open & ~old))):
        digest, done = hashlib.md5(), 0
        for at in mine[np.argsort(depth[mine])].tolist():
            digest.update(paths[row][done:int(depth[at]) * _TURN])
            done = int(depth[at]) * _TURN
            names[at] = digest.hexdigest()
    parents = [names[p] if p >= 0 else None for p in parent.tolist()]
    known = np.array([p is None for p in parents]) & (parent >= 0)
    children = np.bincount(parent[~old & (parent >= 0)], minlength=len(left))
    columns = [pa.array(names, pa.string()), pa.array(parents, pa.string()), pa.array(np.full(len(left), part, np.int32)), pa.array(smallest),
               pa.array(depth), pa.array(smallest[parent], mask=~known), pa.array(members), pa.array(children),
               pa.array(leaves[right + 1] - leaves[left]), pa.array(in_members - in_nodes), pa.array(ends, pa.string())]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _FOUND.split(", ")])


def _add_up(parts: DataFrame) -> DataFrame:
    """Join the parts of nodes that reach over several ranges: rows arrive sorted by node and range."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.string()), ("parent", pa.string()), *((c, pa.int64()) for c in ("conv_id", "depth", *_SUMS)), ("ends_sha256", pa.string())])
        for rows in _by_node(row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist([rows], schema)

    ordered = parts.repartition("node").sortWithinPartitions("node", "part")
    return ordered.mapInArrow(add, "node string, parent string, conv_id long, depth long, " + ", ".join(f"{c} long" for c in _SUMS) + ", ends_sha256 string")


def _by_node(parts: Iterable[dict]) -> Iterator[dict]:
    """Ids that end at a node are hashed as they come, so a very common conversation needs no more memory."""
    node, ends, written = None, hashlib.sha256(), False
    for part in parts:
        if node and part["node"] == node["node"]:
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for c in _SUMS:
                node[c] += part[c]
        else:
            if node:
                yield node | {"ends_sha256": ends.hexdigest()}
            node, ends, written = part, hashlib.sha256(), False
        if part["ends"]:
            ends.update((b"," if written else b"") + part["ends"].encode())
            written = True
    if node:
        yield node | {"ends_sha256": ends.hexdigest()}


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of conversations (conv_id, turns), with ``turns`` as ``gather_turns`` lists them.

    One row for each different beginning, from the root of none to whole conversations:
    ``conv_id``, the smallest of its members, stands for it together with its ``depth``;
    ``parent_conv_id`` does so for the beginning one turn shorter. ``n_convs`` members start so;
    ``n_children`` different turns follow; ``n_leaves`` different conversations in the subtree go
    no further. ``saved_tokens`` is what the subtree saves, in bytes of text, when each beginning
    is processed once instead of once for each member. ``ends_sha256`` digests the ids of the
    members that end here. Conversations without turns are members of the root; each row counts
    as a conversation, also with an id that repeats. Without conversations there are no nodes.
    """
    rows = _sorted(conversations)
    borders = shared_at_borders(rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            part = table["part"][0].as_py()
            turn_bytes = np.concatenate([b["bytes"].flatten().to_numpy() for b in held])
            yield find_nodes(part, table["conv_id"].to_numpy(), table["path"].to_pylist(), turn_bytes, *borders[part])

    found = stored(rows.mapInArrow(search, _FOUND), "conversation-nodes")
    joined = stored(_add_up(found.where("node IS NOT NULL")), "conversation-nodes")
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    whole = found.where("node IS NULL").drop("node", "part").withColumnRenamed("ends", "ends_sha256")
    rest = whole.where("parent IS NOT NULL").drop("parent_conv_id").unionByName(joined.where("parent IS NOT NULL").drop("node"))
    rest = rest.join(parents, "parent").withColumnRenamed("above", "parent_conv_id")
    root = joined.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    return whole.where("parent IS NULL").select(columns).union(rest.select(columns)).union(root.select(columns))
