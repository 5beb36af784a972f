"""The trie against a plain dictionary of prefixes, on made-up chat turns."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from creatorlens.llm.conversation_trie import perfect_slots, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def plain_trie(conversations):
    """Rows for {id: list of (role, text)}."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    rows = []
    for prefix, own in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        parents = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        joined = ",".join(map(str, sorted(ends.get(prefix, []))))
        rows.append((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own),
                     sum(len(p) == len(prefix) + 1 for p in below), sum(p not in parents for p in below), saved,
                     sha256(joined.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_rows", [1, 7, 10_000])
def test_trie_equals_plain_dictionary(spark, shard_rows):
    # Made-up turns: few distinct texts, so that many conversations share beginnings; one id is far longer than a shard.
    draw = random.Random(5)
    talks = {i: [(draw.choice("ab"), draw.choice(["", "x", "x y", "ü  z\n"])) for _ in range(draw.randrange(6))] for i in range(120)}
    talks |= {200 + i: [("a", "x")] * 4 for i in range(40)} | {500: [("b", "long talk")] * 60, 12345678901: [("a", "x")] * 2}
    rows = [(i, n, *turn, "other") for i, turns in talks.items() for n, turn in enumerate(turns)]
    draw.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), shard_rows=shard_rows,
                            conversations=spark.createDataFrame([(i,) for i in talks], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == plain_trie(talks)


def test_nulls_ties_and_empty_tables(spark):
    # Made-up turns: a null turn comes first, null role and text are empty, rows without an id are ignored.
    rows = [(1, None, None, "hello", None), (1, 2, "a", None, None), (2, 0, "", "hello", "x"), (2, 0, "a", "", None), (None, 1, "a", "b", None)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r["n_convs"] for r in found if r["depth"] == 0) == 2 and len(found) in (3, 5)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_perfect_and_minimal():
    draw = np.random.default_rng(3)
    digests = draw.integers(0, 40, (5000, 2)).astype(np.uint64)
    slots, count = perfect_slots(digests)
    pairs = {(tuple(d), s) for d, s in zip(digests.tolist(), slots.tolist())}
    assert count == len(pairs) == len({d for d, _ in pairs}) and {s for _, s in pairs} == set(range(count))
