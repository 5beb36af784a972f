"""Trie of conversation prefixes: who shares which beginning, and what storing it once saves.

Each prefix of a conversation has a digest, chained from turn to turn.  Conversations
that begin alike meet in the same digests, so one aggregate finds the nodes and their
members.  The member with the smallest id owns a node; its other nodes lie below, so
every owner holds the end of its own path.

Sums over subtrees are taken in shards of whole paths.  A shard enumerates its distinct
digests in a minimal perfect hash table, scatters the owned nodes' counts into flat
arrays by slot and adds them up from the deepest nodes to their parents' slots.
Shards then add what they found for the same node.  A popular beginning is thus never
in one task, and a path longer than a shard goes on in the next one.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.mixing import word_count
from creatorlens.llm.words import mix
from creatorlens.session import materialize, ship_package

#: Rows of paths in a shard, about 100 bytes each.
SHARD_ROWS = 200_000
#: Characters of ids that are joined before a node's digest takes them up.
PIECE_CHARS = 1 << 20

_ROOT = bytes(16)
_PATHS = "conv long, depth int, node binary, parent binary, words long, last boolean"


def _chain(batches):
    """Digests of all prefixes, from rows in order of conversation and turn.  A row
    without a turn only says that its conversation exists."""
    conv, held = None, []
    for batch in batches:
        rows = held
        for own, item, words in zip(*(batch.column(c).to_pylist() for c in ("conv", "item", "words"))):
            if own != conv:
                if rows:
                    rows[-1][5] = True
                conv, depth, node = own, 0, _ROOT
                rows.append([conv, 0, _ROOT, None, 0, False])
            if item is not None:
                depth, parent, node = depth + 1, node, blake2b(node + item, digest_size=16).digest()
                rows.append([conv, depth, node, parent, words, False])
        held = rows[-1:]
        if len(rows) > 1:
            yield _path_rows(rows[:-1])
    if held:
        held[0][5] = True
        yield _path_rows(held)


def _path_rows(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["conv", "depth", "node", "parent", "words", "last"])


def perfect_slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each row of two 64-bit words, equal ones in the same slot, and the
    number of slots, none of which stays empty.

    Rows are hashed into a table twice their number.  Each cell keeps one digest, and
    the rows that compare equal to it take its slot; the others try again."""
    slots, todo, used, turn = np.full(len(digests), -1), np.arange(len(digests)), 0, 0
    while len(todo):
        turn += 1
        cells = (mix(digests[todo, 0] * np.uint64(2 * turn + 1) ^ digests[todo, 1]) % np.uint64(2 * len(todo))).astype(np.int64)
        holder = np.full(2 * len(todo), -1)
        holder[cells] = todo
        own = (digests[todo] == digests[holder[cells]]).all(axis=1)
        number = np.cumsum(holder >= 0) - 1 + used
        slots[todo[own]] = number[cells[own]]
        used, todo = int(number[-1]) + 1, todo[~own]
    return slots, used


class _Shard:
    """Subtree sums of the nodes on some paths, each from its end to the root."""

    def __init__(self, table: pa.Table, carried: np.ndarray):
        conv, depth = (table[c].to_numpy() for c in ("conv", "depth"))
        digests = np.frombuffer(b"".join(table["node"].to_pylist()), np.uint64).reshape(-1, 2)
        slots, count = perfect_slots(digests)
        self.first = np.empty(count, np.int64)
        self.first[slots] = np.arange(len(slots))
        self.totals = np.zeros((count, 3), np.int64)
        values = np.stack([table[c].to_numpy() for c in ("leaves", "saved")], axis=1)
        np.add.at(self.totals[:, :2], slots, values)
        self.totals[slots[0]] += carried
        follows = conv[1:] == conv[:-1]
        parents = np.full(count, -1)
        parents[slots[:-1][follows]] = slots[1:][follows]
        owned = table["owned"].to_numpy()[:-1] & follows
        np.add.at(self.totals[:, 2], slots[1:][owned], 1)
        level = np.empty(count, np.int64)
        level[slots] = depth
        order = np.argsort(-level, kind="stable")
        for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
            nodes = nodes[parents[nodes] >= 0]
            np.add.at(self.totals[:, :2], parents[nodes], self.totals[nodes, :2])
        # A path that is cut here goes on in the next shard, with its sums unless another path took them up already.
        end = slots[-1]
        child = table["owned"][-1].as_py() and depth[-1] > 0
        self.carry = np.array([*(self.totals[end, :2] if parents[end] < 0 and depth[-1] > 0 else (0, 0)), child], np.int64)
        self.nodes = table["node"].take(pa.array(self.first))

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([self.nodes.combine_chunks(), *map(pa.array, self.totals.T)],
                                          ["node", "n_leaves", "saved", "n_children"])


def _subtrees(shard_rows: int):
    def run(batches):
        waiting, size, carried = [], 0, np.zeros(3, np.int64)
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= shard_rows:
                shard = _Shard(pa.Table.from_batches(waiting), carried)
                yield shard.rows()
                waiting, size, carried = [], 0, shard.carry
        if size:
            yield _Shard(pa.Table.from_batches(waiting), carried).rows()
    return run


def _join_ids(batches):
    """Comma-joined ids of rows in order of node and id, in pieces."""
    node, first, ids, size = None, None, [], 0
    for batch in batches:
        for own, conv in zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist()):
            if own != node or size > PIECE_CHARS:
                if ids:
                    yield _piece(node, first, ids)
                node, first, ids, size = own, conv, [], 0
            ids.append(str(conv))
            size += len(ids[-1]) + 1
    if ids:
        yield _piece(node, first, ids)


def _piece(node, first, ids) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([first]), pa.array([",".join(ids)])], ["node", "first", "ids"])


def _digest_ids(batches):
    node, state = None, None
    for batch in batches:
        nodes, digests = [], []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own == node:
                state.update(b"," + ids.encode())
                continue
            if state:
                nodes.append(node)
                digests.append(state.hexdigest())
            node, state = own, sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included:
    conv (smallest id of its members), depth, parent_conv, n_convs, n_children, n_leaves
    (nodes without children in its subtree), saved (words that storing each turn of the
    subtree once saves) and ends_sha256 (of the comma-joined ids of the conversations
    that end there, ascending).

    A conversation's turns are in the order of ``turn_col``, nulls first; equal values
    are ordered by a digest of role and text.  Null roles and texts count as empty.
    ``conversations`` may name ids without turns; they end at the empty beginning.  Rows
    without an id take no part, other columns are ignored, and without any
    conversation there are no rows."""
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    item = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    items = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), item.alias("item"),
                         word_count(text).alias("words"))
    if conversations is not None:
        items = items.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")), allowMissingColumns=True)
    paths = materialize(items.where("conv is not null").repartition("conv").sortWithinPartitions("conv", "turn", "item")
                        .mapInArrow(_chain, _PATHS), "paths")
    nodes = materialize(paths.groupBy("node").agg(
        F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words"),
        F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends")), "nodes")

    owned = nodes.select("conv", "depth", F.lit(True).alias("owned"), (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    sums = (paths.select("conv", "depth", "node").join(owned, ["conv", "depth"], "left").fillna(0, ["leaves", "saved"])
            .withColumn("owned", F.col("owned").isNotNull())
            .repartition("conv").sortWithinPartitions("conv", F.desc("depth"))
            .mapInArrow(_subtrees(shard_rows), "node binary, n_leaves long, saved long, n_children long")
            .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_leaves", "saved", "n_children"))))

    ends = (paths.where("last").select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
            .mapInArrow(_join_ids, "node binary, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digest_ids, "node binary, ends_sha256 string"))
    found = materialize(nodes.join(sums, "node").join(ends, "node", "left"), "trie")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    return found.join(parents, "parent", "left").select(
        "conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
