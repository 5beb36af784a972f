"""Merkle manifest of a dataset: a digest for every row, every tree and the whole.

Rows become leaves.  Each tree holds the leaves of one group in key order; runs of
``fanout`` consecutive nodes are hashed into their parent until one is left, the
subroot.  The subroots of all trees, in order, form one more tree up to the root.

A parent is hashed child by child, and a copy of the hash state before each child is
kept.  To fold another digest up from a leaf, the state kept before its slot is
resumed with that digest and the siblings to its right; what lies to its left is
never hashed again.

Trees are cut into blocks of whole subtrees.  A block is one task's group, so neither
a tree nor the manifest passes through a single task: the tops of the blocks form a
table that is ``fanout ** levels`` times smaller, and are treated the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.session import materialize, ship_package

_STEPS = "array<struct<left string, right string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values in turn: ``-`` for null, else the length in bytes, a colon and the value."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class _Block:
    """The levels above a run of nodes, with the hash states before each child."""

    def __init__(self, nodes: list[bytes], whole: bool, fanout: int, levels: int):
        self.levels, self.before, self.fanout = [nodes], [], fanout
        while len(nodes) > 1 if whole else len(self.before) < levels:
            parents, kept = [], []
            for start in range(0, len(nodes), fanout):
                state = sha256()
                for node in nodes[start:start + fanout]:
                    kept.append(state.copy())
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.before.append(kept)
            self.levels.append(parents)
            nodes = parents
        self.top = nodes[0]

    def steps(self, place: int) -> list[tuple[bytes, bytes]]:
        """The siblings left and right of the way from a node to the top."""
        found = []
        for nodes in self.levels[:-1]:
            start = place - place % self.fanout
            found.append((b"".join(nodes[start:place]), b"".join(nodes[place + 1:start + self.fanout])))
            place //= self.fanout
        return found

    def fold(self, digest: bytes, place: int, steps: list[tuple[bytes, bytes]]) -> bytes:
        """The top that results when a node has another digest."""
        for kept, (_, right) in zip(self.before, steps):
            digest = _resume(kept[place], digest, right)
            place //= self.fanout
        return digest


def _resume(state, digest: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(digest + right)
    return state.hexdigest().encode()


def _in_order(table: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    table = table.sort_by("place")
    return table, [digest.encode() for digest in table["digest"].to_pylist()], table["count"][0].as_py()


def _tops(fanout: int, levels: int):
    def run(key, table):
        table, nodes, count = _in_order(table)
        whole = count <= fanout ** levels
        return pa.table({
            "tree": [key[0].as_py()], "place": [key[1].as_py()],
            "count": [1 if whole else -(-count // fanout ** levels)],
            "digest": [_Block(nodes, whole, fanout, levels).top.decode()]})
    return run


def _nested(paths: list[list[tuple[bytes, bytes]]]) -> pa.Array:
    ends = [0]
    for path in paths:
        ends.append(ends[-1] + len(path))
    sides = [pa.array([step[side] for path in paths for step in path], pa.binary()).cast(pa.string()) for side in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))


def _steps_above(table: pa.Table) -> list[tuple[bytes, bytes]]:
    steps = table["steps"][0].as_py() if len(table) else []
    return [(step["left"].encode(), step["right"].encode()) for step in steps]


def _paths(fanout: int, levels: int):
    def run(key, table, above):
        table, nodes, count = _in_order(table)
        block, upper = _Block(nodes, count <= fanout ** levels, fanout, levels), _steps_above(above)
        return pa.table({"tree": table["tree"], "block": table["place"],
                         "steps": _nested([block.steps(i) + upper for i in range(len(nodes))])})
    return run


def _proofs(fanout: int, levels: int):
    def run(key, table, above):
        table, nodes, count = _in_order(table)
        block, upper = _Block(nodes, count <= fanout ** levels, fanout, levels), _steps_above(above)
        kept = [sha256(left) for left, _ in upper]
        subroot = above["subroot"][0].as_py()
        paths, folded = [], []
        for i, digest in enumerate(table["delivered"].to_pylist()):
            steps = block.steps(i)
            digest = block.fold(digest.encode(), i, steps)
            for state, (_, right) in zip(kept, upper):
                digest = _resume(state, digest, right)
            paths.append(steps + upper)
            folded.append(digest.decode())
        return pa.table({"key": table["key"], "leaf": table["digest"], "subroot": [subroot] * len(table),
                         "proof": _nested(paths), "folded_root": folded})
    return run


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in their tree's order and the tree's row count.

    Rows are range-partitioned, so a large tree is spread over many tasks; counts a
    task and tree shift the positions within the tasks."""
    dealt = materialize(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "in_order")
    runs = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("count"))
    return dealt.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


class _Forest:
    """The levels of blocks above the placed nodes (tree, place, count, digest)."""

    def __init__(self, nodes: DataFrame, fanout: int, span: int):
        self.shape, self.width, self.levels = (fanout, span), fanout ** span, [nodes]
        while True:
            size = self.levels[-1].agg(F.max("count")).first()[0] or 0
            tops = materialize(self._blocks(self.levels[-1].select("tree", "place", "count", "digest")).applyInArrow(
                _tops(*self.shape), "tree string, place long, count long, digest string"), "tops")
            if size <= self.width:
                self.roots = tops.select("tree", "digest")
                break
            self.levels.append(tops)

    def blocks(self, level: int = 0):
        return self._blocks(self.levels[level])

    def _blocks(self, nodes: DataFrame):
        return nodes.withColumn("block", F.floor(F.col("place") / self.width)).groupBy("tree", "block")

    def paths(self, steps: DataFrame, level: int = 0) -> DataFrame:
        """Siblings from each node (its place as block) of a level up to the root,
        given (tree, steps), those above the trees."""
        above = self.above(steps, level)
        return materialize(self.blocks(level).cogroup(above.groupBy("tree", "block")).applyInArrow(
            _paths(*self.shape), f"tree string, block long, steps {_STEPS}"), "steps")

    def above(self, steps: DataFrame, level: int = 0) -> DataFrame:
        """The same from the tops of a level's blocks."""
        if level + 1 < len(self.levels):
            return self.paths(steps, level + 1)
        return steps.select("tree", F.lit(0).cast("long").alias("block"), "steps")


def manifest(rows: DataFrame, columns: list[str], tree_col: str = "source", key_col: str = "doc_id", fanout: int = 3,
             delivered: dict[str, Column] | None = None, levels: int = 7) -> DataFrame:
    """One row for each row of ``rows``: ``key_col``, leaf, subroot, root, proof and folded_root.

    ``columns`` are hashed into the leaf.  ``proof`` lists, from the leaf up to the
    root, the joined digests left and right of the way.  ``folded_root`` is the root
    that results from the row as delivered: ``delivered`` names columns whose values
    in the received copy differ, with expressions for them.  It equals ``root`` exactly
    if the row arrived unchanged.  ``levels`` is the height of a block: with three
    children a node, 7 levels have 2,187 nodes at their bottom.

    Trees and keys are in ascending order, nulls first and text by its UTF-8 bytes;
    rows with the same key are ordered by their digests, and exact repeats are leaves of
    their own.  A group with one row has its leaf as subroot.  An empty table gives no
    rows.  Columns that are not named are ignored."""
    ship_package(rows.sparkSession)
    received = [(delivered or {}).get(name, F.col(name)) for name in columns]
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = materialize(rows.select(
        F.col(key_col).alias("key"), tree.alias("tree"), row_digest([F.col(name) for name in columns]).alias("digest"),
        row_digest(received).alias("delivered"), F.monotonically_increasing_id().alias("row")), "leaves")
    forest = _Forest(materialize(_placed(leaves, ["key", "digest", "row"]), "placed"), fanout, levels)

    # The trees' tops are the leaves of the last tree, which has no name and nothing above it.
    subroots = forest.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = materialize(_placed(subroots, ["name"]), "subroots")
    crown = _Forest(subroots, fanout, levels)
    nothing = crown.roots.select("tree", F.array().cast(_STEPS).alias("steps"))
    ways = materialize(crown.paths(nothing).join(subroots.withColumnRenamed("place", "block"), ["tree", "block"]).select(
        F.col("name").alias("tree"), "steps", F.col("digest").alias("subroot")), "ways")

    above = forest.above(ways).join(ways.select("tree", "subroot"), "tree")
    proofs = forest.blocks().cogroup(above.groupBy("tree", "block")).applyInArrow(
        _proofs(fanout, levels), f"key {dict(leaves.dtypes)['key']}, leaf string, subroot string, proof {_STEPS}, folded_root string")
    root = crown.roots.first()
    return proofs.select(F.col("key").alias(key_col), "leaf", "subroot", F.lit(root and root["digest"]).alias("root"),
                         "proof", "folded_root")
