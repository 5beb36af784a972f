"""Exact similarity join of documents in the metric space of the Jaccard distance.

1. Each document becomes its set of word shingles; equal sets collapse to one node.
   Shingles have a global order, frequent ones last.  Two sets that are similar enough
   share one of their first shingles, so every such shingle has a pivot, the lowest
   node that holds it there, and a node joins the regions of all its shingles' pivots.
   Each pair to be linked thus meets in a region.
2. Within a region, sizes and parity signatures bound the distance from below; nodes
   without any possible partner leave.
3. A region that is too large for a task is divided again.  Some of its nodes become
   pivots, and every node goes to the Voronoi region of the nearest one.  By the
   triangle inequality, two nodes no further apart than ``e`` differ by at most ``2 e`` in
   how far they are from each other's nearest pivot and their own.  So nodes are
   copied to all pivots within that window, and no pair is parted.  This repeats until the
   regions are small.
4. Small regions are joined exactly on the full sets.

Where all nodes are about equally far from each other, new pivots don't divide them.
Such a region is dealt into parts instead, and all pairs of parts are joined.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.components import connected_components
from creatorlens.llm.near_dedup import shingle_sets
from creatorlens.llm.words import mix
from creatorlens.session import materialize, materialize_result, ship_package

#: A shingle is noted as frequent if a batch of documents holds it so often.  This and
#: ``FREQUENT`` only order shingles: they change the size of regions, never the result.
SEEN = 4
#: At most so many frequent shingles (16 bytes each) go to all tasks.
FREQUENT = 2**20
#: Nodes in a region up to which signatures are compared within one task.
COMPARED = 4096
#: Shingles that a region joined in one task holds.
REGION_SHINGLES = 2**19
#: Pivots that divide a large region.
PIVOTS = 16
#: Up to so many ids (16 bytes each) are broadcast to pick their documents; more are joined by shuffle.
BROADCAST_IDS = 1_000_000

#: Bits of a signature for each shingle, at least; few shingles then cancel each other out.
_DENSITY = 0.6


def _set_key(items: np.ndarray) -> bytes:
    return hashlib.blake2b(items.tobytes(), digest_size=16).digest()


def _frequent(words: int):
    """Shingles that several documents of a batch hold, with their number."""
    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            items, counts = np.unique(np.concatenate(sets) if sets else np.empty(0, np.uint64), return_counts=True)
            often = counts >= SEEN
            yield pa.RecordBatch.from_arrays([pa.array(items[often].view(np.int64)), pa.array(counts[often])], ["item", "n"])
    return run


def _signature(items: np.ndarray) -> bytes:
    """For each of 1,024 classes of shingles, or 4, 16 ... times as many for large sets,
    whether the set holds an odd number of them.  Two signatures of the same
    length never differ in more bits than the sets differ in shingles."""
    bits = 1024
    while bits < _DENSITY * len(items):
        bits *= 4
    return np.packbits(np.bincount((mix(items) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def _folded(signatures: list[bytes], length: int) -> np.ndarray:
    """Signatures brought to one length, each in a row of 64-bit words."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, length // 8), axis=0) for s in signatures])


def _sketches(words: int, percent: int, common, id_type: pa.DataType):
    def run(batches):
        frequent, rarity = common.value
        for batch in batches:
            sets, keys = shingle_sets(batch.column("text"), words), []
            for items in sets:
                first = len(items) - -(-percent * len(items) // 100) + 1
                if len(frequent) and len(items):
                    at = np.minimum(np.searchsorted(frequent, items), len(frequent) - 1)
                    items = items[np.argsort(np.where(frequent[at] == items, rarity[at], 0), kind="stable")]
                keys.append(items[:first].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").cast(id_type), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(map(_set_key, sets), pa.binary()), pa.array(map(_signature, sets), pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))], ["id", "size", "set_key", "signature", "keys"])
    return run


def _full_sets(words: int):
    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            fits = [i for i, (s, key) in enumerate(zip(sets, batch.column("set_key").to_pylist())) if _set_key(s) == key]
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(fits, pa.int64())),
                                              pa.array([sets[i].tobytes() for i in fits], pa.binary())], ["node", "items"])
    return run


def _whole_regions(batches):
    """Tables of one region each, from rows in order of their region."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        regions = table["region"].to_numpy()
        cuts = [0, *(np.flatnonzero(regions[1:] != regions[:-1]) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        held = table.slice(cuts[-1]) if len(table) else None
    if held is not None:
        yield held


def _with_partners(percent: int):
    """The nodes of each region that may have a partner in it."""
    def run(batches):
        for table in _whole_regions(batches):
            table = table.sort_by("size")
            sizes, signatures = table["size"].to_numpy(), table["signature"].to_pylist()
            ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
            lengths, fits, start = np.array([len(s) for s in signatures]), np.zeros(len(sizes), bool), 0
            while start < len(sizes):
                length, after = lengths[start], np.searchsorted(lengths, lengths[start], side="right")
                bits = _folded(signatures[start:ends[after - 1]], length)
                for i in range(start, after):
                    apart = np.bitwise_count(bits[i + 1 - start:ends[i] - start] ^ bits[i - start]).sum(axis=1, dtype=np.int64)
                    near = (100 + percent) * apart <= (100 - percent) * (sizes[i + 1:ends[i]] + sizes[i])
                    fits[i + 1:ends[i]] |= near
                    fits[i] |= near.any()
                start = after
            if fits.any():
                yield table.select(["region", "node"]).filter(pa.array(fits)).combine_chunks().to_batches()[0]
    return run


class _Sets:
    """The sets of a region, as runs of numbers."""

    def __init__(self, items: list[bytes]):
        self.sizes = np.array([len(i) // 8 for i in items])
        self.items = np.unique(np.frombuffer(b"".join(items), np.uint64), return_inverse=True)[1]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.own = np.zeros(self.items.max() + 1, np.int32)

    def common(self, row: int, start: int, end: int) -> np.ndarray:
        """Shingles that a set has in common with each of the rows from ``start`` to ``end``."""
        mine = self.items[self.starts[row]:self.starts[row + 1]]
        self.own[mine] = 1
        both = np.add.reduceat(self.own[self.items[self.starts[start]:self.starts[end]]], self.starts[start:end] - self.starts[start])
        self.own[mine] = 0
        return both


def _links(percent: int):
    """Links that hold each region's similar sets together."""
    def run(batches):
        for table in _whole_regions(batches):
            table = table.take(pa.array(np.argsort(pc.binary_length(table["items"]).to_numpy(), kind="stable")))
            nodes, sets, found = table["node"].to_numpy(), _Sets(table["items"].to_pylist()), []
            roots, ends = np.arange(len(nodes)), np.searchsorted(sets.sizes, sets.sizes * 100 // percent, side="right")
            for row, end in enumerate(ends):
                if (roots[row + 1:end] == roots[row]).all():
                    continue
                both = sets.common(row, row + 1, end)
                near = 100 * both >= percent * (sets.sizes[row] + sets.sizes[row + 1:end] - both)
                for other in np.flatnonzero(near) + row + 1:
                    if roots[other] != roots[row]:
                        found.append((nodes[row], nodes[other]))
                        roots[roots == roots[other]] = roots[row]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])
    return run


def _voronoi(percent: int):
    """The pivots whose regions each node belongs to, or borders on."""
    def run(batches):
        for table in _whole_regions(batches):
            table = table.sort_by([("is_pivot", "descending")])
            pivots = int(np.sum(table["is_pivot"].to_numpy()))
            nodes, sets = table["node"].to_numpy(), _Sets(table["items"].to_pylist())
            both = np.stack([sets.common(row, 0, len(nodes)) for row in range(pivots)])
            far = 1 - both / (sets.sizes[:pivots, None] + sets.sizes[None, :] - both)
            pivot, row = np.nonzero((far <= far.min(axis=0) + 2 * (1 - percent / 100) + 1e-9)[:, pivots:])
            yield pa.RecordBatch.from_arrays([table["within"].combine_chunks().take(pa.array(row + pivots)),
                                              pa.array(nodes[pivot]), pa.array(nodes[row + pivots])], ["within", "pivot", "node"])
    return run


def _by_region(rows: DataFrame, run, schema: str) -> DataFrame:
    return rows.repartition("region").sortWithinPartitions("region").mapInArrow(run, schema)


class _Join:
    """The distinct sets of a table and the regions they meet in."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, words: int, percent: int, region_shingles: int):
        self.docs, self.nodes, self.words, self.percent, self.most = docs, nodes, words, percent, region_shingles

    def first_regions(self) -> DataFrame:
        """(region, node) for the nodes that may have a partner there."""
        # Dealt by key once, for the count and for the join.
        keys = self.nodes.select("node", F.explode("keys").alias("key")).repartition("key")
        pivots = keys.groupBy("key").agg(F.min("node").alias("region"), F.count("*").alias("n")).where("n > 1").select("key", "region")
        members = materialize(keys.join(pivots, "key").select("region", "node").distinct(), "members")
        counts = members.groupBy("region").count()
        rows = members.join(counts, "region")
        small = rows.where(F.col("count").between(2, COMPARED)).join(self.nodes.select("node", "size", "signature"), "node")
        small = _by_region(small.select("region", "node", "size", "signature"), _with_partners(self.percent), "region long, node long")
        return small.union(rows.where(F.col("count") > COMPARED).select("region", "node"))

    def full_sets(self, wanted: DataFrame) -> DataFrame:
        used = materialize(wanted.distinct().join(self.nodes.select("node", "id", "set_key"), "node"), "wanted")
        if used.count() <= BROADCAST_IDS:
            used = F.broadcast(used)
        texts = self.docs.join(used, self.docs["id"].eqNullSafe(used["id"])).select("node", "set_key", "text")
        return materialize(texts.mapInArrow(_full_sets(self.words), "node long, items binary").dropDuplicates(["node"]), "sets")

    def links(self) -> DataFrame:
        regions = materialize_result(self.docs.sparkSession, self.first_regions, "regions")
        sets, sizes = self.full_sets(regions.select("node")), self.nodes.select("node", "size")
        regions, small = regions.withColumn("before", F.lit(None).cast("long")), []
        while True:
            load = regions.join(sizes, "node").groupBy("region").agg(F.sum("size").alias("load"))
            regions = materialize(regions.join(load, "region"), "regions")
            fits = F.col("load") <= self.most
            stuck = ~fits & (F.col("load") > 0.6 * F.col("before"))
            small += [regions.where(fits).select("region", "node"), self.dealt(regions.where(F.coalesce(stuck, F.lit(False))))]
            regions = regions.where(~fits & ~F.coalesce(stuck, F.lit(False)))
            if not regions.take(1):
                break
            regions = materialize(self.divided(regions, sets), "divided")
        rows = small[0]
        for more in small[1:]:
            rows = rows.union(more)
        return _by_region(rows.join(sets, "node").select("region", "node", "items"), _links(self.percent), "a long, b long")

    def parts(self, shingles: float):
        return F.ceil(F.col("load") / F.lit(float(shingles)))

    def dealt(self, regions: DataFrame) -> DataFrame:
        """All pairs of the parts of regions that pivots don't divide."""
        parts = self.parts(self.most / 2)
        mine = F.pmod(F.xxhash64("node"), parts)
        other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
        return regions.select("region", "node", mine.alias("mine"), other.alias("other")).select(
            F.xxhash64("region", F.least("mine", "other"), F.greatest("mine", "other")).alias("region"), "node")

    def divided(self, regions: DataFrame, sets: DataFrame) -> DataFrame:
        """Voronoi regions of new pivots, with the nodes on their borders."""
        place = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("region", "node"), "node"))
        pivots = regions.withColumn("place", place).where(F.col("place") <= PIVOTS).select(
            "region", "load", "node", F.explode(F.sequence(F.lit(0).cast("long"), self.parts(self.most) - 1)).alias("part"),
            F.lit(True).alias("is_pivot"))
        nodes = regions.select("region", "load", "node", F.pmod(F.xxhash64("node"), self.parts(self.most)).alias("part"),
                               F.lit(False).alias("is_pivot"))
        rows = pivots.union(nodes).join(sets, "node").select(
            F.xxhash64("region", "part").alias("region"), F.struct("region", "load").alias("within"), "node", "is_pivot", "items")
        found = _by_region(rows, _voronoi(self.percent), "within struct<region: long, load: long>, pivot long, node long")
        return found.select(F.xxhash64("within.region", "pivot").alias("region"), "node", F.col("within.load").alias("before")).distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
                      region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """One row a document: id, size of its shingle set and component, the smallest id
    reachable over links.  Documents are linked when 100 * |common shingles| is at least
    ``percent`` * |all shingles|; no such link is missed.

    Words are split at spaces and controls and A-Z count as a-z.  A text with fewer than
    ``words`` words is one shingle.  Texts without words, null texts among them, are
    linked with nothing.  Rows that repeat an id are judged by their own text.  Null ids
    take part; a component of null ids only has a null id.  Other columns are ignored."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_name = dict(docs.dtypes)["id"]
    counts = materialize(docs.select("text").mapInArrow(_frequent(words), "item long, n long").groupBy("item").agg(F.sum("n").alias("n")), "frequent")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Fewer than FREQUENT shingles can each have more than that share of the total.
    often = counts.where(F.col("n") > total / FREQUENT).toPandas()
    items, order = np.unique(often["item"].to_numpy(np.int64).view(np.uint64), return_index=True)
    rarity = np.log2(np.maximum(often["n"].to_numpy(float)[order], 1) / SEEN).astype(np.int64) + 1
    common = spark.sparkContext.broadcast((items, rarity))

    sketched = materialize(docs.mapInArrow(
        _sketches(words, percent, common, pa.string() if id_name == "string" else pa.int64()),
        f"id {id_name}, size long, set_key binary, signature binary, keys array<long>"), "sketches")
    nodes = materialize(
        sketched.where("size > 0").groupBy("set_key")
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("size", "signature", "keys")))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    links = materialize_result(spark, _Join(docs, nodes, words, percent, region_shingles).links, "similar")
    roots = connected_components(links, "a", "b")
    named = nodes.select("node", "set_key", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = materialize(named, "named")
    component = named.groupBy("root").agg(F.min("id").alias("component"))
    named = named.join(component, "root").select("set_key", "component")
    return sketched.select("id", "size", "set_key").join(named, "set_key", "left").select(
        F.col("id").alias(id_col), "size", F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component")).alias("component"))
