"""Conversation tries against a plain version; the chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from invigil.llm.conversation_trie import RangeMinima, gather_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def plain(conversations):
    """``conversations``: (id, list of (role, text)) pairs."""
    members = defaultdict(list)
    for i, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((i, len(turns)))
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    out = []

    def walk(path):
        saved, leaves = (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0), not children[path]
        for child in children[path]:
            more = walk(child)
            saved, leaves = saved + more[0], leaves + more[1]
        ends = ",".join(str(i) for i, n in sorted(members[path]) if n == len(path))
        parent = min(members[path[:-1]])[0] if path else None
        out.append((min(members[path])[0], len(path), parent, len(members[path]), len(children[path]), int(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
        return saved, leaves

    if members:
        walk(())
    return sorted(out, key=str)


def chats(seed, n):
    r = random.Random(seed)
    texts = ["hi", "", None, "éa", "longer words", "ok"]
    common = [("user", "hi"), ("bot", "ok"), ("user", None)]
    out = []
    for i in range(n):
        turns = common[:] if i % 3 == 0 else [(r.choice(["user", "bot", None]), r.choice(texts)) for _ in range(r.randint(1, 4))]
        out.append((i, turns + ([("bot", "more")] if i % 30 == 0 else [])))
    return [*out, (n, [("user", "x" * 100_000)] * 60)]


@pytest.mark.parametrize("ranges", [1, 8, 60])
def test_tries_equal_a_plain_one(spark, ranges):
    cases = chats(ranges, 400)
    rows = [(i, t or None, *turn, "p") for i, turns in cases for t, turn in enumerate(turns)]  # turn 0 has no number
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "lost", "p"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = [tuple(r) for r in prefix_trie(gather_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(found, key=str) == plain([(i, [(a or "", b or "") for a, b in turns]) for i, turns in cases])


def test_conversations_without_turns_belong_to_the_root(spark):
    schema = "conv_id long, turns array<struct<digest:string,bytes:long>>"
    rows = [(5, []), (3, []), (None, [])]
    assert [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, schema)).collect()] == plain([(5, []), (3, [])])
    rows.append((7, [("0" * 32, 4)]))
    found = sorted(tuple(r)[:7] for r in prefix_trie(spark.createDataFrame(rows, schema)).collect())
    assert found == [(3, 0, None, 3, 1, 1, 0), (7, 1, 3, 1, 0, 1, 0)]
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_reach_of_range_minima():
    r = np.random.default_rng(2)
    values = r.integers(0, 5, 77)
    minima, at = RangeMinima(values), np.arange(77)
    for least in range(5):
        right, left = (minima.reach(at, np.full(77, least), step) for step in (1, -1))
        for i in at:
            assert (values[i + 1:right[i] + 1] >= least).all() and (right[i] == 76 or values[right[i] + 1] < least)
            assert (values[left[i] + 1:i + 1] >= least).all() and (left[i] == 0 or values[left[i]] < least)
    assert (minima.of(at, np.full(77, 76)) == np.minimum.accumulate(values[::-1])[::-1]).all()
